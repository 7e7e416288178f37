import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, when

from searoom.llm import queries
from searoom.llm.mixing import (
    MixRules,
    allocate_quotas,
    mix_documents,
    plan_mix,
    round_robin_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
    create_edge_case_df,
    generate_text,
    count_row_values,
    split_words,
)

SKEWED_DOCUMENTS = [
    make_document(n, generate_text(n, 5 + n % 90), f"s{min(n % 40, 6)}")
    for n in range(1200)
]


def compute_capped_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        scale = (sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if scale * weights[source] > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(planned_rows: list, input_rows: list[dict]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for row in input_rows:
        source_sizes[row["source"]] += len(split_words(row["text"]))
    targets = compute_capped_targets(source_sizes)
    expected = Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in input_rows
    )
    assert Counter((row.doc_id, row.size) for row in planned_rows) == expected
    for row in planned_rows:
        assert (
            row.source_size == source_sizes[row.source]
            and 0 <= row.taken <= 3 * row.size
        )
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, rel=0.002, abs=1)
    partial_doc_counts = Counter(
        row.source for row in planned_rows if row.size and row.taken % row.size
    )
    assert max(partial_doc_counts.values(), default=0) <= 1


def test_sample_mix_meets_targets(spark, sample_dir):
    rows = queries.load(spark, sample_dir).toArrow().to_pylist()
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)


@pytest.mark.parametrize(("blocks", "shards"), [(1000, 7), (5, 9)])
def test_quotas_match_sequential_block_allocation(spark, blocks, shards):
    rng = random.Random(0)
    targets = {
        f"s{n:02}": rng.choice([10.0, 30.0, rng.lognormvariate(3, 2)])
        for n in range(25)
    }
    allocated, expected = Counter(), defaultdict(list)
    for shard in range(shards):
        while allocated.total() < blocks * (shard + 1) // shards:
            source = max(
                targets, key=lambda name: targets[name] / (2 * allocated[name] + 1)
            )
            expected[source, shard].append(allocated[source])
            allocated[source] += 1
    targets_df = spark.createDataFrame(
        list(targets.items()), "source_key string, target double"
    )
    quotas = {
        tuple(row) for row in allocate_quotas(targets_df, blocks, shards).collect()
    }
    assert quotas == {
        (*key, block_indices[0], len(block_indices))
        for key, block_indices in expected.items()
    }


def test_segments_fill_quotas_without_overlap_within_an_epoch(spark):
    mix = plan_mix(
        create_documents_df(spark, SKEWED_DOCUMENTS),
        round_robin_weights(5, 2, 1),
        MixRules(shards=16),
    )
    assert_meets_targets(mix.documents.collect(), SKEWED_DOCUMENTS)
    assigned_words = Counter()
    position_counts = Counter()
    for row in mix.segments.collect():
        assigned_words[row.shard, row.source] += row.words
        position_counts.update(
            (row.doc_id, row.epoch, row.word_start + n) for n in range(row.words)
        )
    assert max(position_counts.values()) == 1
    blocks_per_shard = Counter()
    for shard, source, blocks, block_words in mix.quotas.collect():
        shortfall = blocks * block_words - assigned_words[shard, source]
        assert shortfall == 0 or (shard == 15 and 0 < shortfall < block_words)
        blocks_per_shard[shard] += blocks
    assert (
        block_words > 1
        and max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def get_sampled_word_counts(rows: list[dict], seed: int) -> Counter:
        mix = plan_mix(
            create_documents_df(spark, rows),
            round_robin_weights(5, 2, 1),
            MixRules(seed=seed),
        )
        return count_row_values(mix.documents, "doc_id", "taken")

    assert (
        get_sampled_word_counts(SKEWED_DOCUMENTS, 0)
        == get_sampled_word_counts(SKEWED_DOCUMENTS[::-1], 0)
        != get_sampled_word_counts(SKEWED_DOCUMENTS, 1)
    )


def test_resamples_whole_documents_with_custom_weight_expression(spark):
    weight = when(col("source") == "s0", 1).when(col("source") == "s6", 3)
    mixed_rows = mix_documents(
        create_documents_df(spark, SKEWED_DOCUMENTS), weight, MixRules(share=0.25)
    ).collect()
    words_per_source = Counter()
    total_words = sum(len(split_words(row["text"])) for row in SKEWED_DOCUMENTS)
    for row in mixed_rows:
        assert row.asDict() == SKEWED_DOCUMENTS[row.doc_id]
        words_per_source[row.source] += len(split_words(row.text))
    assert dict(words_per_source) == pytest.approx(
        {"s0": total_words / 16, "s6": 3 * total_words / 16}, abs=50
    )


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_df(spark)
    weight = round_robin_weights(5, 2, 1)
    planned_rows = plan_mix(docs_df, weight).documents.collect()
    assert_meets_targets(planned_rows, EDGE_CASE_ROWS)
    mixed_df = mix_documents(docs_df, weight)
    assert mixed_df.dtypes == docs_df.dtypes
    assert mixed_df.count() == sum(
        round(row.taken / row.size) for row in planned_rows if row.size
    )


def test_handles_null_text_and_empty_input(spark):
    weight = round_robin_weights(5, 2, 1)
    planned_df = plan_mix(
        create_documents_df(spark, [make_document(1, None)]), weight
    ).documents
    assert count_row_values(planned_df, "size", "source_size", "target", "taken") == {
        (0, 0, 0.0, 0): 1
    }
    assert plan_mix(create_documents_df(spark, []), weight).documents.isEmpty()
