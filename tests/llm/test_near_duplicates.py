import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, input_file_name, lit

from searoom.llm import near_duplicates, odd_sketch
from searoom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from searoom.llm.odd_sketch import SimilarityConfig
from searoom.llm.tiled_links import link_members
from searoom.operators.joins import broadcast_if_small
from tests.hot_keys import simulate_large_tables, max_task_row_fraction
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
    numbered,
    create_edge_case_df,
    generate_text,
    count_row_values,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(rows: list[dict], shingle_words: int) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = [extract_shingles(row["text"]) for row in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for row, shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            member["doc_id"]
            for member, member_label in zip(rows, labels)
            if member_label == label
        ]
        min_id = min(set(member_ids) - {None}, default=None)
        expected[row["doc_id"], len(shingles), min_id, min_id == row["doc_id"]] += 1
    return expected


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(400)]
    texts = [
        " ".join(words[:104]),
        " ".join(words[:84]).upper(),
        " ".join(words[21:104]),
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(150, 290, 10)]
    results = (
        cluster_near_duplicates(create_documents_df(spark, numbered(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in results] == [0, 0, 2] + [3] * 14


def test_large_groups_near_threshold_match_brute_force_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "MIN_CROWD", 20)
    monkeypatch.setattr(near_duplicates, "TEXT_BYTES_PER_BLOCK", 20_000)
    shared_prefix = generate_text(1, 100)
    texts = [
        apply_random_edits(generate_text(0, 120), 2 + seed % 2, seed)
        for seed in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_text(seed, seed % 50 + 8)}"
        for seed in range(100, 220)
    ]
    texts += [
        apply_random_edits(generate_text(2, 200), 1, seed) for seed in range(150)
    ] + [generate_text(3)] * 100
    random.Random(0).shuffle(texts)
    rows = numbered(texts)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert count_row_values(
        clusters_df, *RESULT_COLUMNS
    ) == brute_force_near_duplicates(rows, 4)


@pytest.mark.parametrize("has_original", [True, False])
def test_mutually_dissimilar_variants_are_not_paired(spark, monkeypatch, has_original):
    original_confirm = near_duplicates._confirm
    max_group_sizes = []

    def confirm_spy(members_df, *args):
        max_group_sizes.append(
            max(count_row_values(members_df, "group").values(), default=0)
        )
        return original_confirm(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    monkeypatch.setattr(near_duplicates, "MIN_CROWD", 5)
    texts = [
        f"{generate_text(0, 104)} {generate_text(seed, 15)}" for seed in range(1, 900)
    ]
    texts += [generate_text(0, 104)] * has_original
    clusters_df = cluster_near_duplicates(create_documents_df(spark, numbered(texts)))
    assert clusters_df.filter("kept").count() == (1 if has_original else len(texts))
    assert max_group_sizes[-1] < 50


def test_large_group_uses_bounded_tiles_and_avoids_pair_explosion(spark):
    skewed_key_expr = "if(id < 3, id, 3)"
    members_df = spark.range(5000).selectExpr(
        "0L AS group",
        "id AS node",
        f"{skewed_key_expr} AS component",
        f"{skewed_key_expr} AS part",
        "1 AS weight",
    )

    def match_all(tile):
        assert len(tile["node"]) < 200
        return lambda row, candidates: candidates

    assert (
        4997
        <= link_members(members_df, members_df.select("node"), match_all, 100).count()
        < 5200
    )


@pytest.mark.parametrize(
    ("shift", "similarity"), [(0, 1.0), (10, 170 / 190), (20, 0.8), (60, 0.5)]
)
def test_odd_sketches_estimate_high_similarities_precisely(shift, similarity):
    texts = [
        " ".join(f"{pair_id}-{word_index}" for word_index in range(start, start + 184))
        for pair_id in range(300)
        for start in (0, shift)
    ]
    sketch_columns = odd_sketch.sketch_texts(pa.array(texts), SimilarityConfig())
    sketches = np.stack(sketch_columns["sketch"])
    bands = np.stack(sketch_columns["bands"])
    distances = odd_sketch.hamming_distances(sketches[::2], sketches[1::2])
    estimates = odd_sketch.estimate_similarity(distances)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= 0.15 * (1 - similarity)
    assert set(distances <= SimilarityConfig().max_odd_bits) == {similarity >= 0.8}
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(similarity**5, abs=0.02)


def test_clusters_many_exact_duplicates_without_task_skew(spark):
    docs_df = spark.range(9000).select(
        col("id").alias("doc_id"), lit(generate_text(0, 9)).alias("text")
    )
    with simulate_large_tables(spark):
        clusters_df = cluster_near_duplicates(docs_df)
    assert count_row_values(clusters_df, "component_id") == {(0,): 9000}
    assert max_task_row_fraction(clusters_df, input_file_name()) < 1 / 2


def test_handles_edge_case_rows(spark):
    assert count_row_values(
        cluster_near_duplicates(create_edge_case_df(spark)), *RESULT_COLUMNS
    ) == brute_force_near_duplicates(EDGE_CASE_ROWS, 5)


def test_keeps_one_unmodified_row_per_cluster(spark):
    docs_df = create_edge_case_df(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    duplicates = {(2, generate_text(1)), (None, generate_text(3))}
    expected = {(row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS} - duplicates
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_row_values(deduplicated_df, "doc_id", "text") == Counter(expected)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_minimum_row_among_many_duplicates(spark, monkeypatch, broadcast_rows):
    broadcast_with_limit = partial(broadcast_if_small, max_rows=broadcast_rows)
    monkeypatch.setattr(near_duplicates, "broadcast_if_small", broadcast_with_limit)
    rows = [
        make_document(n % 2, generate_text(0), f"s{n:04}")
        for n in reversed(range(2000))
    ]
    rows += [make_document(n, generate_text(n)) for n in range(2, 30)]
    with simulate_large_tables(spark):
        actual = count_row_values(
            drop_near_duplicates(create_documents_df(spark, rows)), "doc_id", "source"
        )
    assert actual == Counter([(0, "s0000"), *((n, "site") for n in range(2, 30))])


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
