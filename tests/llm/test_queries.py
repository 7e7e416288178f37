"""Tests for the built-in queries against their reference SQL, and for shared operator helpers."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, sequence

from searoom.llm import queries, queries_sql, rows
from searoom.llm.expressions import running_totals
from tests.comparison import assert_same_rows
from tests.llm.corpus import run_sql


@pytest.mark.parametrize("name", ["archived_pages", "near_duplicates", "host_quality"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(getattr(queries_sql, name.upper()), sample_dir))


def test_archived_pages_computes_metrics_from_assembled_payloads(
    spark, sample_dir, monkeypatch
):
    original_assemble = queries.assemble_captures
    placeholder_columns = {
        "payload_bytes": lit(-1).cast("long"),
        "payload_digest": lit(""),
    }
    monkeypatch.setattr(
        queries,
        "assemble_captures",
        lambda records_df: original_assemble(
            records_df.withColumns(placeholder_columns)
        ),
    )
    actual = queries.archived_pages(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.ARCHIVED_PAGES, sample_dir))


def test_running_totals_handles_variable_length_arrays(spark):
    arrays_df = spark.range(1, 40).select(
        sequence(lit(1), col("id").cast("int")).alias("items")
    )
    for items, totals in arrays_df.select(
        "items", running_totals(col("items"))
    ).collect():
        assert totals == list(accumulate(items))


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text intentionally contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert rows.select_id_and_text(docs_df).toArrow()["text"].to_pylist() == [
        "a\ufffdb"
    ]


def test_offsets_are_contiguous_per_group_in_seeded_order(spark):
    input_df = spark.range(3000).select("id", (col("id") % 10 > 0).alias("hot"))

    def collect_offsets(seed: int, n_partitions: int) -> list:
        offsets_df = rows.with_offsets(
            input_df.repartition(n_partitions), "hot", col("id") % 7 + 1, seed
        )
        return offsets_df.orderBy("hot", "offset").collect()

    baseline = collect_offsets(0, 3)
    for is_hot_key in (False, True):
        group = [row for row in baseline if row.hot == is_hot_key]
        expected_offsets = accumulate((row.id % 7 + 1 for row in group[:-1]), initial=0)
        assert [row.offset for row in group] == list(expected_offsets)
    assert baseline == collect_offsets(0, 7) != collect_offsets(1, 3)


def test_expand_copies_handles_counts_above_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_TASK", 7)
    counts_df = spark.createDataFrame(
        [(1, 1, 100), (2, 2, 1)], [*rows.ROW_KEY, "count"]
    )
    copies = sorted(
        map(tuple, rows.expand_copies(counts_df).select("row_id", "copy").collect())
    )
    assert copies == [*((1, copy_index) for copy_index in range(100)), (2, 0)]
