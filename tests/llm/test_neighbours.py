import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from searoom.llm import neighbours, queries
from searoom.llm.hilbert import hilbert_keys
from searoom.llm.neighbours import Search, nearest_neighbours
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]],
) -> dict[tuple[int, int], tuple[int, float]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.linalg.norm(matrix, axis=1)
    expected = {}
    for query_index in np.flatnonzero(ids % 50 == 0):
        similarities = (
            (matrix * matrix[query_index]).sum(axis=1) / norms / norms[query_index]
        )
        nearest_indices = [
            i for i in np.lexsort([ids, -similarities]) if i != query_index
        ][:5]
        expected |= {
            (ids[query_index], ids[i]): (rank, similarities[i])
            for rank, i in enumerate(nearest_indices, 1)
        }
    return expected


def compute_recall(results: list, vectors: dict) -> float:
    expected = brute_force_neighbours(vectors)
    hits = [row for row in results if (row.query_id, row.vec_id) in expected]
    for row in hits:
        assert row.score == pytest.approx(
            expected[row.query_id, row.vec_id][1], abs=1e-14
        )
    assert len(results) == len(expected)
    return len(hits) / len(expected)


def search_neighbours(spark, rows, config: Search = Search()) -> list:
    vectors_df = with_conflicting_columns(spark.createDataFrame(list(rows), SCHEMA))
    return nearest_neighbours(vectors_df, col("vec_id") % 50 == 0, config).collect()


def ranks(results: list) -> dict:
    return {(row.query_id, row.vec_id): row.rank for row in results}


@pytest.mark.parametrize(("axes", "levels"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, levels):
    cells = np.array(list(product(range(1 << levels), repeat=axes)), np.uint8)
    keys = hilbert_keys(cells.T, levels)
    assert sorted(keys) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[keys.argsort()].astype(int), axis=0)).sum(axis=1)
    ) == {1}


def test_recall_on_sample_embeddings(spark, large_sample_dir):
    vectors_df = queries.load(spark, large_sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    results = queries.similar_vectors(spark, large_sample_dir).collect()
    assert compute_recall(results, dict(vectors_df.collect())) >= 0.9


def test_low_rank_data_meets_recall_with_narrow_windows_and_small_tiles(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 50)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 60)
    caplog.set_level("INFO", neighbours.__name__)
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate((rng.normal(size=(8000, 6)) @ rng.normal(size=(6, 24))).tolist())
    )
    results = search_neighbours(
        spark, vectors.items(), Search(curves=8, calibration_vectors=40)
    )
    assert compute_recall(results, vectors) >= 0.9
    assert caplog.records[-1].args[0] < 100


def test_search_is_independent_of_pass_count_and_drops_intermediate_tables(
    spark, scratch_dir
):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(3000, 32)).tolist()))
    single_pass = search_neighbours(
        spark, vectors, Search(curves=11, curves_per_pass=11, target_recall=0.5)
    )
    assert len(list(scratch_dir.iterdir())) == 1
    multi_pass = search_neighbours(
        spark, vectors, Search(curves=11, curves_per_pass=3, target_recall=0.5)
    )
    assert sorted(multi_pass) == sorted(single_pass)
    assert 0.3 < compute_recall(single_pass, dict(vectors)) < 0.8


def test_breaks_ties_among_duplicate_vectors_by_lowest_id(spark):
    rng = np.random.default_rng(0)
    vectors = {
        n: [1.0, 2.0, 3.0] if n % 70 else rng.normal(size=3).tolist()
        for n in range(2000)
    }
    expected = {
        pair: rank for pair, (rank, _) in brute_force_neighbours(vectors).items()
    }
    assert ranks(search_neighbours(spark, vectors.items())) == expected


def test_handles_edge_case_rows(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [3.0, 0.0], 2: [-1.0, 0.0], -50: [1.0, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_vectors.items(),
        (0, [1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(50 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)]
    expected = {
        pair: rank for pair, (rank, _) in brute_force_neighbours(valid_vectors).items()
    }
    assert ranks(search_neighbours(spark, rows)) == expected and len(expected) == 6


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search_neighbours(spark, rows) == []
