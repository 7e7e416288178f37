"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Vectors that are close in space tend to be close on at least one curve. Spark sorts all vectors
along each curve, each query is compared with the candidates in a window around its position, and
the matches from all curves are merged by exact cosine similarity. The required window size depends
on the data, so it is calibrated on the exact neighbours of a small sample.

Each curve costs one shuffle of the vectors. Curves are therefore processed a few at a time, which
limits disk usage to the index and the current pass regardless of the number of curves.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    mode,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from searoom.llm.hilbert import Curves
from searoom.operators.kernels import Columns, map_sorted_groups, take
from searoom.operators.ranking import with_row_numbers
from searoom.session import overridden
from searoom.sources.scratch import drop_scratch_tables, scratch_scope, materialize
from searoom.sources.stored import create_local_df

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
FIND_SCHEMA = "query long, point long, score double"
MIN_WINDOW = 32
CURVES_PER_SORT = 8
# Maximum candidates and queries per tile, and the number of queries scored per matrix product.
TILE_CANDIDATES = 4096
TILE_QUERIES = 16_384
QUERIES_PER_PRODUCT = 256
VECTORS_PER_SLICE = 2000
ROUNDING = 1e-14
# Without this, shuffle files from completed passes remain until the next garbage collection.
DROP_SPENT_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Search:
    """Search settings, including maximum sample sizes for curve fitting and window calibration.

    A higher ``curves_per_pass`` uses fewer jobs and more disk, and never changes the result.
    """

    neighbours: int = 5
    curves: int = 32
    target_recall: float = 0.97
    fitting_vectors: int = 2048
    calibration_vectors: int = 256
    seed: int = 0
    curves_per_pass: int = 2


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    matrix = np.stack(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _top_k_matches(
    queries: np.ndarray, scores: np.ndarray, candidates: np.ndarray, count: int
) -> tuple:
    """Return row indices, column indices and cosines of each query's top ``count`` finite scores.

    Ties go to the lowest column indices. Cosines are recomputed because the floating-point rounding
    of a matrix product depends on its shape.
    """
    cutoff_index = max(scores.shape[1] - count, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index, None]
    is_above_cutoff = scores > cutoff + ROUNDING
    is_tied = (scores > cutoff - ROUNDING) & ~is_above_cutoff
    rows, columns = np.nonzero(
        is_above_cutoff | is_tied & (is_tied.cumsum(axis=1) <= count)
    )
    return rows, columns, (queries[rows] * candidates[columns]).sum(axis=1)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_PER_SLICE):
            chunk = batch.slice(start, VECTORS_PER_SLICE)
            yield {
                name: chunk[name].to_numpy(zero_copy_only=False)
                for name in chunk.schema.names
            }


def _top_k_per_query(
    matches: DataFrame, query_col: str, match_col: str, count: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), match_col)
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= count)


def _sample_points(points: DataFrame, size: int, seed: int) -> Columns:
    table = points.orderBy(xxhash64("point", lit(seed))).limit(size).toArrow()
    return {name: table[name].to_numpy() for name in table.schema.names}


def _get_valid_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    ).select(
        col("vec_id").cast("long"), vector.alias("vector"), is_query.alias("is_query")
    )
    return (
        valid_rows.filter(
            F.size("vector") == valid_rows.agg(mode(F.size("vector"), True)).first()[0]
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), bool_or("is_query").alias("is_query"))
    )


def _deduplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Merge identical vectors into one ``point`` with their ``count`` smallest ids.

    Ties are broken by id, so larger ids can never appear in the results.
    """
    rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    smallest_ids = vectors.withColumn("place", rank).filter(col("place") <= count)
    return smallest_ids.groupBy("vector").agg(
        F.min("vec_id").alias("point"), collect_list("vec_id").alias("ids")
    )


def _rank_on_curves(keys: DataFrame, first: int, size: int) -> DataFrame:
    """Rank points on a batch of curves starting at ``first``, using one range-partitioned sort."""
    batch_keys = F.slice("keys", first + 1, CURVES_PER_SORT)
    entries = keys.select(posexplode(batch_keys).alias("curve", "key"), "point")
    # Each curve occupies ``size`` consecutive sorted rows, so the modulo is the rank within a curve.
    ranks = transform(sort_array(collect_list("row_number")), lambda rank: rank % size)
    with scratch_scope() as persist_result:
        numbered = with_row_numbers(entries, entries.columns)
        return persist_result(
            numbered.groupBy("point").agg(ranks.alias("ranks")), "ranks"
        )


def _build_index(points: DataFrame, size: int, config: Search) -> DataFrame:
    """Materialize the points with ``positions``, their rank on each curve."""
    sample = _sample_points(points, config.fitting_vectors, config.seed)
    curves = Curves.fit(
        _normalise_vectors(sample["vector"]), config.curves, config.seed
    )

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _slice_batches(batches):
            keys = curves.keys(_normalise_vectors(chunk["vector"]))
            yield pa.record_batch({"point": chunk["point"], "keys": list(keys)})

    with scratch_scope() as persist_result:
        keys = points.select("point", "vector").mapInArrow(
            compute_keys, "point long, keys array<long>"
        )
        keys = materialize(keys, "keys")
        rank_dfs = [
            _rank_on_curves(keys, first, size)
            for first in range(0, config.curves, CURVES_PER_SORT)
        ]
        drop_scratch_tables(keys)
        ranked_points = reduce(lambda acc, df: acc.join(df, "point"), rank_dfs, points)
        positions = concat(*(df["ranks"] for df in rank_dfs)).alias("positions")
        return persist_result(ranked_points.select(*points.columns, positions), "index")


def _calibrate_window(index: DataFrame, config: Search) -> int:
    """Return a window size that meets the target recall on a sample's brute-force neighbours."""
    sample = _sample_points(index, config.calibration_vectors, config.seed)
    query_vectors = _normalise_vectors(sample["vector"])
    query_positions = np.stack(sample["positions"])

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _slice_batches(batches):
            candidate_vectors = _normalise_vectors(chunk["vector"])
            scores = np.where(
                sample["point"][:, None] == chunk["point"],
                -np.inf,
                query_vectors @ candidate_vectors.T,
            )
            rows, columns, cosines = _top_k_matches(
                query_vectors, scores, candidate_vectors, config.neighbours
            )
            gaps = np.abs(
                query_positions[rows] - np.stack(chunk["positions"])[columns]
            ).min(axis=1)
            matches = [rows, chunk["point"][columns], cosines, gaps]
            yield pa.record_batch(matches, ["query", "point", "score", "gap"])

    sorted_index = index.drop("ids").sortWithinPartitions("point")
    matches = sorted_index.mapInArrow(find_exact_neighbours, f"{FIND_SCHEMA}, gap long")
    gaps = (
        _top_k_per_query(matches, "query", "point", config.neighbours)
        .toArrow()["gap"]
        .to_numpy()
    )
    window = max(MIN_WINDOW, config.neighbours)
    if len(gaps):
        window = max(
            window, int(np.quantile(gaps, config.target_recall, method="higher"))
        )
        log.info(
            "Windows of %d give the sample a recall of %.3f",
            window,
            np.mean(gaps <= window),
        )
    return window


def _search_tile(tile: Columns, window: int, count: int) -> Columns:
    candidates = take(tile, ~tile["is_query"])
    queries = take(tile, tile["is_query"])
    candidate_vectors = _normalise_vectors(candidates["vector"])
    matches = [(np.empty(0, int),) * 2 + (np.empty(0),)]
    for start in range(0, len(queries["point"]), QUERIES_PER_PRODUCT):
        query_batch = take(queries, slice(start, start + QUERIES_PER_PRODUCT))
        query_vectors = _normalise_vectors(query_batch["vector"])
        in_window = (
            np.abs(query_batch["position"][:, None] - candidates["position"]) <= window
        )
        scores = np.where(in_window, query_vectors @ candidate_vectors.T, -np.inf)
        rows, columns, cosines = _top_k_matches(
            query_vectors, scores, candidate_vectors, count
        )
        matches.append(
            (query_batch["point"][rows], candidates["point"][columns], cosines)
        )
    return dict(zip(("query", "point", "score"), map(np.concatenate, zip(*matches))))


def _search_windows(
    index: DataFrame, queries: DataFrame, size: int, window: int, count: int
) -> DataFrame:
    """Return the top matches for each ``query`` point in every tile that overlaps its windows."""
    tile_size = min(2 * window, TILE_CANDIDATES)
    num_salts = math.ceil((tile_size + 2 * window) / TILE_QUERIES)
    position = col("position")

    def assign_tiles(
        points: DataFrame, radius: int, salt: Column, is_query: bool
    ) -> DataFrame:
        first = greatest(position - radius, lit(0))
        last = least(position + radius, lit(size - 1))
        tile_indices = sequence(floor(first / tile_size), floor(last / tile_size))
        return (
            points.select(
                "point", "vector", posexplode("positions").alias("curve", "position")
            )
            .withColumn("stretch", explode(tile_indices))
            .withColumn("lane", salt)
            .withColumn("is_query", lit(is_query))
        )

    candidates = assign_tiles(
        index, 0, explode(sequence(lit(0), lit(num_salts - 1))), False
    )
    return map_sorted_groups(
        candidates.union(assign_tiles(queries, window, position % num_salts, True)),
        ["curve", "stretch", "lane"],
        ["point"],
        partial(_search_tile, window=window, count=count),
        FIND_SCHEMA,
    )


def _search_curves(
    index: DataFrame, queries: DataFrame, size: int, config: Search
) -> DataFrame:
    """Return the top matches for each ``query`` point across all curves, including the self-match."""
    window = _calibrate_window(index, config)
    count = config.neighbours + 1
    previous_results = []
    for first in range(0, config.curves, config.curves_per_pass):
        pass_positions = F.slice("positions", first + 1, config.curves_per_pass)
        pass_inputs = (
            points.withColumn("positions", pass_positions)
            for points in (index, queries)
        )
        matches = reduce(
            DataFrame.union,
            previous_results,
            _search_windows(*pass_inputs, size, window, count),
        )
        pairs = matches.repartition("query").groupBy("query", "point")
        top_matches = _top_k_per_query(
            pairs.agg(F.max("score").alias("score")), "query", "point", count
        )
        top_matches = materialize(top_matches.drop("rank"), "best")
        drop_scratch_tables(*previous_results)
        previous_results = [top_matches]
    return top_matches


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, config: Search = Search()
) -> DataFrame:
    """Find the nearest other rows for each ``vec_id, embedding`` row selected by ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine similarity as
    ``score``. Ties go to the smaller id. If there are fewer other rows than requested, all of them
    are returned.

    Rows are excluded if their id is null, or if their vector is null, all zeros, not of the most
    common dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping
    the vector that sorts first. Other columns are ignored. With no queries, the result is empty.
    """
    spark = embeddings.sparkSession
    with scratch_scope() as persist_result, overridden(spark, DROP_SPENT_SHUFFLES):
        vectors = materialize(_get_valid_vectors(embeddings, is_query), "vectors")
        query_rows = vectors.filter("is_query").select(
            col("vec_id").alias("query_id"), "vector"
        )
        if query_rows.isEmpty():
            return create_local_df(spark, [], RESULT_SCHEMA)
        points = materialize(
            _deduplicate_vectors(vectors, config.neighbours + 1), "points"
        )
        query_rows = query_rows.join(points, "vector").select(
            "query_id", col("point").alias("query")
        )
        query_rows, size = materialize(query_rows, "askers"), points.count()
        drop_scratch_tables(vectors)

        index = _build_index(points, size, config)
        drop_scratch_tables(points)
        queries = index.join(
            query_rows.select(col("query").alias("point")).distinct(), "point"
        )

        matches = _search_curves(
            index, materialize(queries, "queries"), size, config
        ).join(index, "point")
        matches = matches.select("query", explode("ids").alias("vec_id"), "score")
        neighbours = query_rows.join(matches, "query").filter(
            col("vec_id") != col("query_id")
        )
        ranked = _top_k_per_query(neighbours, "query_id", "vec_id", config.neighbours)
        return persist_result(
            ranked.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )
