"""Tests for the corpus pipeline. All credentials in this file are fake test data."""

from collections import Counter

import pytest

import corpus_pipeline
from searoom.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
    generate_text,
    count_row_values,
    with_conflicting_columns,
)


def run_stages_separately(spark, docs_df) -> list:
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs.append(docs_df := materialize(stage(spark, docs_df, ""), name))
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark):
    rows = [make_document(n, generate_text(n, 100), "ab"[n % 2]) for n in range(42)]
    rows[0] = make_document(0, f"{generate_text(0, 100)} password=swordfish", "a")
    rows += [
        make_document(50, "too short"),
        make_document(51, generate_text(1, 100) + " more", "a"),
        rows[2],
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = (
        run_stages_separately(spark, docs_df)
    )

    assert all(
        df.dtypes == docs_df.dtypes
        for df in (filtered_df, deduplicated_df, redacted_df, mixed_df)
    )
    assert count_row_values(docs_df, "doc_id") - count_row_values(
        filtered_df, "doc_id"
    ) == {(50,): 1}
    assert count_row_values(filtered_df, "doc_id") - count_row_values(
        deduplicated_df, "doc_id"
    ) == {(51,): 1, (2,): 1}
    ((text, n_chars),) = count_row_values(
        redacted_df, "text", "n_chars"
    ) - count_row_values(deduplicated_df, "text", "n_chars")
    assert text.endswith("password=[REDACTED]") and n_chars == len(text)
    assert count_row_values(mixed_df, "source") == {("a",): 30, ("b",): 12}
    assert count_row_values(packed_df, "doc_id") == count_row_values(mixed_df, "doc_id")


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    *intermediate_dfs, packed_df = run_stages_separately(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    assert count_row_values(
        packed_df.filter("token_start = 0"), "doc_id"
    ) == count_row_values(intermediate_dfs[-1], "doc_id")
    assert packed_df.isEmpty() == (not rows)


def test_run_is_deterministic_and_drops_intermediate_tables(
    spark, sample_dir, scratch_dir
):
    first_run = Counter(corpus_pipeline.run(spark, sample_dir).collect())
    assert len(list(scratch_dir.iterdir())) == 1
    assert len(first_run) > 500 and first_run == Counter(
        corpus_pipeline.run(spark, sample_dir).collect()
    )
