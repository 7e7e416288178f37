"""Predefined corpus queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    substring_index,
    transform,
    try_element_at,
)

from searoom.llm.captures import assemble_captures
from searoom.llm.host_quality import evaluate_documents
from searoom.llm.language import identify_languages, train_language_model
from searoom.llm.mixing import plan_mix, round_robin_weights
from searoom.llm.near_duplicates import cluster_near_duplicates
from searoom.llm.neighbours import nearest_neighbours
from searoom.llm.odd_sketch import SimilarityConfig
from searoom.llm.packing import assign_batches
from searoom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from searoom.llm.token_counts import count_tokens, read_vocabulary
from searoom.llm.toxicity import score_toxicity, train_toxicity_model
from searoom.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from searoom.sources.files import escape_glob
from searoom.sources.scratch import create_scratch_folder, scratch_scope
from searoom.sources.tables import table_path

# Mixing weights, assigned round-robin to sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = load(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and summarize each page's capture."""

    def extract_page_id(metadata_col: str) -> Column:
        return try_element_at(f"{metadata_col}.fields", lit(PAGE_ID_FIELD)).cast("long")

    with scratch_scope() as materialize:
        archive_dir = f"{create_scratch_folder(spark, 'crawl')}/archives"
        write_archives(load(spark, data_dir, "pages"), archive_dir)
        records = materialize(read_records(spark, archive_dir), "records")
    return assemble_captures(records).select(
        extract_page_id("metadata").alias("page_id"),
        octet_length("response.payload").cast("long").alias("payload_bytes"),
        sha1("response.payload").alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        substring_index("request.http_head", "\r\n", 1).alias("request_line"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles and flag the ones to keep."""
    clusters = cluster_near_duplicates(
        load(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    counts = count_tokens(load(spark, data_dir), read_vocabulary())
    return counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, host block status and ``kept`` flag."""
    return evaluate_documents(load(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_rate", "host_blocked"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return find_secrets(load(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix."""
    mix = plan_mix(load(spark, data_dir), round_robin_weights(*SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_shard"
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token sequence a length bucket, batch and slot."""
    return assign_batches(count_tokens(load(spark, data_dir), read_vocabulary()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = load(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_matches"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th ``vec_id`` among all embeddings."""
    return nearest_neighbours(
        load(spark, data_dir, "embeddings"), col("vec_id") % 50 == 0
    )
