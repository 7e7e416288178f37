"""Synthetic test documents covering typical inputs and edge cases."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from searoom.sources.stored import create_local_df
from searoom.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """row row_id row_hash count copy copies size words host host_hash kept score spans
    token node component source_key source_hash target offset n_tokens n_words toxic length rank
    has_letter language payload digest capture vector point is_query""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int = 80, syllables: str = "ka lo mi ne su ra ti vo be du"
) -> str:
    """Generate random words, ten per line. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, n_words, 10)
    )


def make_document(
    doc_id: int | None, text: str | None, source="site", lang="xx"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def numbered(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting_columns = {name: lit("other") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**conflicting_columns, "odd.name": create_map(lit(1), lit(2))}
    )


EDGE_CASE_ROWS = [
    make_document(1, generate_text(1)),
    make_document(1, generate_text(1)),
    make_document(2, generate_text(1), source="mirror"),
    make_document(3, generate_text(3)),
    make_document(3, generate_text(4)),
    make_document(4, None),
    make_document(5, ""),
    make_document(6, " \t\r\n\x0b\x0c"),
    make_document(7, "one"),
    make_document(8, "1 2 3 ... 4"),
    make_document(9, generate_text(9, 60_000)),
    make_document(10, "x" * 200_000),
    make_document(11, f"Ünï cödé 😀 \x00 ÄB {generate_text(11)}", source="Ä"),
    make_document(12, generate_text(12), source=None, lang=None),
    make_document(-13, "again and again " * 40, source=""),
    make_document(None, generate_text(14)),
    make_document(None, generate_text(3)),
    make_document(None, None, None, None),
]


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each tuple of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()
