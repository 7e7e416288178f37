from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm import queries
from searoom.llm.packing import BatchConfig, assign_batches, optimal_boundaries
from searoom.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
    create_edge_case_df,
    count_row_values,
    with_conflicting_columns,
    split_words,
)


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def assert_well_packed(rows: list, config: BatchConfig) -> None:
    packed_rows = [row for row in rows if row.length]
    boundaries = optimal_boundaries(
        Counter(row.length for row in packed_rows), config.buckets
    )
    batches = defaultdict(list)
    for row in packed_rows:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(b for b in boundaries if b >= row.length)
        )
        batches[row.batch_id].append(row)
    assert (
        sorted(batches) == list(range(len(batches)))
        and boundaries[-1] <= config.max_length
    )
    partial_batch_counts = Counter()
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= config.token_budget
        partial_batch_counts[padded_length] += (
            len(batch) + 1
        ) * padded_length <= config.token_budget
    assert max(partial_batch_counts.values()) <= 1


def sum_tokens_by_id(pairs) -> Counter:
    totals = Counter()
    for doc_id, n_tokens in pairs:
        totals[doc_id] += n_tokens
    return totals


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    min_padded_tokens = min(
        count_padded_tokens(histogram, (*candidate, max_length))
        for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert (
        len(boundaries) <= n_buckets
        and count_padded_tokens(histogram, boundaries) == min_padded_tokens
    )


def test_sample_batches_preserve_tokens_with_low_padding_overhead(spark, sample_dir):
    rows = queries.length_batches(spark, sample_dir).collect()
    assert_well_packed(rows, BatchConfig())
    token_counts = (
        queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    assert sum_tokens_by_id(
        (row.doc_id, row.length) for row in rows
    ) == sum_tokens_by_id(token_counts)
    assert sum(row.padded_length for row in rows) < 1.08 * sum(
        row.length for row in rows
    )


def test_batches_depend_on_seed_but_not_row_order(spark):
    rows = [make_document(n, "word " * (n % 17)) for n in range(200)] + [
        make_document(7, "a b c")
    ] * 100
    config = BatchConfig(max_length=12, token_budget=40, buckets=3)

    def collect_batches(rows: list[dict], seed: int) -> list:
        return assign_batches(
            count_tokens(create_documents_df(spark, rows), []), config, seed
        ).collect()

    assert_well_packed(baseline := collect_batches(rows, 0), config)
    assert (
        set(baseline)
        == set(collect_batches(rows[::-1], 0))
        != set(collect_batches(rows, 1))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    # With an empty vocabulary, each word counts as one unknown token.
    rows = assign_batches(count_tokens(create_edge_case_df(spark), [])).collect()
    assert_well_packed(rows, BatchConfig())
    expected = sum_tokens_by_id(
        (row["doc_id"], len(split_words(row["text"]))) for row in EDGE_CASE_ROWS
    )
    assert sum_tokens_by_id((row.doc_id, row.length) for row in rows) == expected
    assert {row.doc_id for row in rows if row.batch_id is None} == {4, 5, 6, None}
    assert sorted(row.copy for row in rows if row.doc_id == 1) == [0, 1]
    assert sorted(row.token_start for row in rows if row.doc_id == 9) == [
        *range(0, 60_000, 2048)
    ]
    assert assign_batches(count_tokens(create_documents_df(spark, []), [])).isEmpty()


def test_packs_any_dataframe_with_token_counts(spark):
    counts_df = spark.createDataFrame([(1, 5), (2, None)], "doc_id long, tokens int")
    input_df = with_conflicting_columns(counts_df).withColumn(
        "n_tokens", counts_df.tokens
    )
    actual = count_row_values(assign_batches(input_df), "doc_id", "length", "batch_id")
    assert actual == {(1, 5, 0): 1, (2, 0, None): 1}


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchConfig(max_length=100, token_budget=99)
