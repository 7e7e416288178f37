"""Cluster proximity events into partner groups, multi-vessel situations and hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    min_by,
    sort_array,
)

from searoom.functions.geo import grid_indexes, point
from searoom.operators.encounters import EVENT_POSITION_COLUMNS
from searoom.operators.graphs import EDGE_COLUMNS, connected_components
from searoom.operators.joins import prepare_skew_join
from searoom.operators.proximity import PAIR_KEY
from searoom.operators.traffic import SQUARE_KEY
from searoom.sources.scratch import materialize

# Square IDs are row-major. The stride exceeds any grid's width, so neighbours never wrap across rows.
ROW_STRIDE = 2**32


def _label_vessel_components(
    links: DataFrame, block_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each linked vessel's ``component``, ``n_links`` and its links' ``min_distance``."""
    links = materialize(
        links.select(*block_keys, *PAIR_KEY, "pair_distance_nm"), "links"
    )
    labels = connected_components(
        links.withColumnsRenamed(dict(zip(PAIR_KEY, EDGE_COLUMNS))), block_keys
    )
    return (
        links.withColumn("mmsi", explode(array(*PAIR_KEY)))
        .groupBy(*block_keys, "mmsi")
        .agg(
            count("*").alias("n_links"), F.min("pair_distance_nm").alias("min_distance")
        )
        .join(labels.withColumnRenamed("node", "mmsi"), [*block_keys, "mmsi"])
    )


def find_partner_groups(candidates: DataFrame, min_events: int = 5) -> DataFrame:
    """Group vessels connected, directly or transitively, by pairs with at least ``min_events``."""
    pairs = candidates.groupBy(*PAIR_KEY).agg(
        count("*").alias("n_events"),
        F.min("pair_distance_nm").alias("pair_distance_nm"),
    )
    vessels = materialize(
        _label_vessel_components(pairs.filter(col("n_events") >= min_events)),
        "partners",
    )
    group_sizes = vessels.groupBy("component").agg(count("*").alias("group_size"))
    return vessels.join(
        prepare_skew_join(group_sizes, "component"), "component"
    ).select(
        "mmsi",
        col("component").alias("group_id"),
        "group_size",
        col("n_links").alias("n_partners"),
    )


def find_multi_vessel_situations(pairs: DataFrame, min_vessels: int = 3) -> DataFrame:
    """Return the connected components of vessels in each minute of ``find_all_close_pairs``."""
    return (
        _label_vessel_components(pairs, ["time_bucket"])
        .groupBy("time_bucket", col("component").alias("first_mmsi"))
        .agg(
            sort_array(collect_list("mmsi")).alias("members"),
            count("*").cast("int").alias("n_vessels"),
            floor(F.sum("n_links") / 2).alias("n_links"),
            F.min("min_distance").alias("min_distance"),
        )
        .filter(col("n_vessels") >= min_vessels)
    )


def find_hotspots(
    candidates: DataFrame, degrees: float = 0.02, min_pairs: int = 2
) -> DataFrame:
    """Find clusters of adjacent grid squares that each have at least ``min_pairs`` vessel pairs.

    A hotspot is identified by its first square, ordered south to north and then west to east.
    """
    square = col("square")
    pair_stats = materialize(
        candidates.groupBy(
            *grid_indexes(point(*EVENT_POSITION_COLUMNS), degrees), *PAIR_KEY
        )
        .agg(
            count("*").alias("n_events"),
            F.min("pair_distance_nm").alias("min_distance"),
        )
        .withColumn("square", col("lat_index") * ROW_STRIDE + col("lon_index")),
        "meetings",
    )
    dense_squares = pair_stats.groupBy(square).count().filter(col("count") >= min_pairs)

    # Link each square to itself, its eastern neighbour and its three northern neighbours.
    offsets = (0, 1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1)
    neighbour = explode(array(*[square + offset for offset in offsets]))
    candidate_edges = dense_squares.select(
        square.alias("source"), neighbour.alias("target")
    )
    edges = candidate_edges.join(
        dense_squares.select(square.alias("target")), "target", "left_semi"
    )

    return (
        pair_stats.join(
            connected_components(edges).withColumnRenamed("node", "square"), "square"
        )
        .groupBy("component")
        .agg(
            *[min_by(index, square).alias(index) for index in SQUARE_KEY],
            count_distinct(square).alias("n_squares"),
            F.sum("n_events").alias("n_events"),
            count_distinct(*PAIR_KEY).alias("n_pairs"),
            F.min("min_distance").alias("min_distance"),
        )
        .drop("component")
    )
