"""Proximity searches for pairs of vessels.

There are three searches, from the cheapest to the most thorough. ``find_candidates`` compares
snapshots in the same minute and grid cell. ``find_all_close_pairs`` compares all snapshots in the
same minute. ``find_full_rate_passes`` compares all clean pings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    nth_value,
    shiftright,
    struct,
    when,
)

from searoom.functions.clock import midpoint_timestamp, time_bucket, utc_date
from searoom.functions.geo import distance_nm, grid_indexes, point, interpolate_point
from searoom.functions.ordering import unpack_struct
from searoom.operators.receptions import PING_CORE, POSITION
from searoom.operators.spatial import find_pairs_in_cells, find_pairs_within_radius
from searoom.operators.timeline import within_slice_window
from searoom.settings import ProximityRules
from searoom.sources.scratch import materialize

PAIR_KEY = ("mmsi_1", "mmsi_2")
CELL_KEY = ("time_bucket", "lat_cell", "lon_cell")


def mark_snapshots(
    clean_pings: DataFrame,
    rules: ProximityRules = ProximityRules(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_snapshot``, which is true for each vessel's earliest ping in every time bucket.

    This needs no shuffle directly after cleaning, so call it before writing the clean pings.
    """
    bucket = time_bucket("timestamp", rules.bucket_seconds)
    prev_bucket = lag(bucket).over(within_slice_window(["mmsi", *scope]))
    return clean_pings.withColumn("is_snapshot", ~bucket.eqNullSafe(prev_bucket))


def filter_marked_snapshots(
    marked_pings: DataFrame, rules: ProximityRules = ProximityRules()
) -> DataFrame:
    """Keep the pings flagged by ``mark_snapshots`` and add the ``CELL_KEY`` columns."""
    bucket = time_bucket("timestamp", rules.bucket_seconds).alias("time_bucket")
    snapshots = marked_pings.filter("is_snapshot").drop("is_snapshot")
    return snapshots.select(
        "*", bucket, *grid_indexes(point(), rules.cell_degrees, "cell")
    )


def get_minute_snapshots(
    clean_pings: DataFrame,
    rules: ProximityRules = ProximityRules(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each vessel's earliest clean ping per time bucket, with the ``CELL_KEY`` columns."""
    return filter_marked_snapshots(mark_snapshots(clean_pings, rules, scope), rules)


def pair_ids() -> list[Column]:
    """Return ``mmsi_1`` and ``mmsi_2`` from a pair's ``a`` and ``b`` structs."""
    return [col("a.mmsi").alias("mmsi_1"), col("b.mmsi").alias("mmsi_2")]


def find_same_cell_pairs(
    snapshots: DataFrame,
    carry: Sequence[str] = (),
    scope: Sequence[str] = (),
    min_nm: float = 0.0,
) -> DataFrame:
    """Return pairs of snapshots in the same cell, with columns suffixed ``_1`` and ``_2``.

    Each side has its MMSI, ``carry`` columns, timestamp and position. Pairs closer than
    ``min_nm`` may be omitted.
    """
    side_columns = ["mmsi", *carry, "timestamp", *POSITION]
    cell_keys = [*CELL_KEY, *scope]
    points = snapshots.select(*cell_keys, *side_columns)
    # Co-locate a snapshot's copies from different scopes so they compress well in the shuffle.
    pairs = find_pairs_in_cells(
        points.repartition(*CELL_KEY) if scope else points, cell_keys, min_nm
    )
    return pairs.select(
        *scope,
        *unpack_struct("a", side_columns, "_1"),
        *unpack_struct("b", side_columns, "_2"),
    )


def side_point(side: int) -> Column:
    """Return the position of vessel 1 or 2 of a pair."""
    return point(f"latitude_{side}", f"longitude_{side}")


def _is_in_box(a: Column, b: Column, rules: ProximityRules) -> Column:
    max_delta_degrees = greatest(
        F.abs(a.latitude - b.latitude), F.abs(a.longitude - b.longitude)
    )
    return max_delta_degrees <= rules.box_degrees


def within_box(pairs: DataFrame, rules: ProximityRules = ProximityRules()) -> DataFrame:
    """Keep the pairs that pass the latitude/longitude bounding-box filter."""
    return pairs.filter(_is_in_box(side_point(1), side_point(2), rules))


def within_band(
    pairs: DataFrame, rules: ProximityRules = ProximityRules()
) -> DataFrame:
    """Add ``pair_distance_nm`` and keep the pairs within the configured distance range.

    The lower bound excludes implausibly close pairs.
    """
    with_distance = pairs.withColumn(
        "pair_distance_nm", distance_nm(side_point(1), side_point(2))
    )
    is_in_range = col("pair_distance_nm").between(
        rules.min_distance_nm, rules.max_distance_nm
    )
    return with_distance.filter(is_in_range)


def with_event(pairs: DataFrame) -> DataFrame:
    """Add each pair's event time and position, averaged over its two sides."""
    return pairs.select(
        "*",
        midpoint_timestamp("timestamp_1", "timestamp_2").alias("event_timestamp"),
        *[
            ((col(f"{axis}_1") + col(f"{axis}_2")) / 2).alias(f"event_{axis}")
            for axis in POSITION
        ],
    )


def find_candidates(
    snapshots: DataFrame,
    rules: ProximityRules = ProximityRules(),
    carry: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return one candidate event per vessel pair that was close in the same minute and cell.

    Pairs that span a cell boundary are missed; ``count_grid_misses`` counts them.
    """
    return (
        find_same_cell_pairs(snapshots, carry, scope, rules.min_distance_nm)
        .transform(within_box, rules)
        .transform(within_band, rules)
        .transform(with_event)
    )


def _pair_count(count: Column) -> Column:
    return shiftright(count * (count - 1), 1)


def find_shared_cells(snapshots: DataFrame) -> DataFrame:
    """Return ``n_pairs`` for each ``CELL_KEY`` with multiple vessels, without generating pairs."""
    shared_cells = (
        snapshots.groupBy(*CELL_KEY)
        .agg(F.count("*").alias("n_vessels"))
        .filter("n_vessels > 1")
    )
    return shared_cells.withColumn("n_pairs", _pair_count(col("n_vessels")))


def count_box_pairs(
    snapshots: DataFrame, rules: ProximityRules = ProximityRules()
) -> DataFrame:
    """Count the pairs per ``CELL_KEY`` that pass the bounding-box filter, omitting cells with none.

    Vessels that report identical positions are compared as a single weighted point.
    """
    a, b = col("a"), col("b")
    points = snapshots.groupBy(*CELL_KEY, *POSITION)
    points = materialize(
        points.agg(F.min("mmsi").alias("mmsi"), F.count("*").alias("n")), "spots"
    )
    same_point_counts = points.filter("n > 1").select(
        *CELL_KEY, _pair_count(col("n")).alias("n_pairs")
    )
    cross_point_counts = (
        find_pairs_in_cells(points, CELL_KEY)
        .filter(_is_in_box(a, b, rules))
        .select(*CELL_KEY, a.n * b.n)
    )
    return (
        same_point_counts.union(cross_point_counts)
        .groupBy(*CELL_KEY)
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )


def compute_cell_workload(
    snapshots: DataFrame, rules: ProximityRules = ProximityRules()
) -> DataFrame:
    """Compute the comparison count, peak vessel count and candidate count per grid cell.

    Only cells that ever hold multiple vessels at once are included. ``snapshots`` is read twice.
    """
    grid_keys = ["lat_cell", "lon_cell"]
    peak_bucket = max_by("time_bucket", struct("n_vessels", -col("time_bucket")))
    comparison_stats = (
        find_shared_cells(snapshots)
        .groupBy(grid_keys)
        .agg(
            F.count("*").alias("n_minutes"),
            F.sum("n_pairs").alias("n_comparisons"),
            F.max("n_vessels").alias("peak_vessels"),
            peak_bucket.alias("peak_bucket"),
        )
    )
    candidates = find_candidates(snapshots, rules)
    candidates_by_cell = candidates.groupBy(
        grid_indexes(side_point(1), rules.cell_degrees, "cell")
    )
    candidate_counts = candidates_by_cell.agg(F.count("*").alias("n_candidates"))
    return comparison_stats.join(candidate_counts, grid_keys, "left").fillna(
        0, ["n_candidates"]
    )


def _find_pairs_in_distance_range(
    snapshots: DataFrame, rules: ProximityRules, *carry: str
) -> DataFrame:
    points = snapshots.select("time_bucket", *PING_CORE, *carry)
    return find_pairs_within_radius(
        points,
        rules.max_distance_nm,
        same=["time_bucket"],
        min_nm=rules.min_distance_nm,
    )


def find_all_close_pairs(
    snapshots: DataFrame, rules: ProximityRules = ProximityRules()
) -> DataFrame:
    """Return one event per close vessel pair and minute, with no cell or bounding-box filter."""
    midpoint = interpolate_point(col("a"), col("b"), 0.5)
    return _find_pairs_in_distance_range(snapshots, rules).select(
        *pair_ids(),
        "time_bucket",
        "pair_distance_nm",
        midpoint_timestamp("a.timestamp", "b.timestamp").alias("event_timestamp"),
        midpoint.latitude.alias("event_latitude"),
        midpoint.longitude.alias("event_longitude"),
    )


def count_grid_misses(
    snapshots: DataFrame, rules: ProximityRules = ProximityRules()
) -> DataFrame:
    """Count, per UTC day, the close pairs that become candidates and those missed, by reason."""
    a, b = col("a"), col("b")
    is_same_cell = (a.lat_cell == b.lat_cell) & (a.lon_cell == b.lon_cell)
    is_candidate = is_same_cell & _is_in_box(a, b, rules)
    return (
        _find_pairs_in_distance_range(snapshots, rules, "lat_cell", "lon_cell")
        .groupBy(
            utc_date(midpoint_timestamp(a.timestamp, b.timestamp)).alias("utc_date")
        )
        .agg(
            F.count("*").alias("n_complete"),
            count_if(is_candidate).alias("n_found"),
            count_if(~is_same_cell).alias("n_other_cell"),
            count_if(is_same_cell & ~is_candidate).alias("n_outside_box"),
            F.min(when(~is_candidate, col("pair_distance_nm"))).alias(
                "closest_missed_nm"
            ),
        )
    )


def find_full_rate_passes(
    clean_pings: DataFrame, rules: ProximityRules = ProximityRules()
) -> DataFrame:
    """Return, per vessel pair, the number of ping matches in space and time and the closest one.

    Pings match if they are less than one time bucket apart. There is no minimum distance, so
    actual contact is included.
    """
    matches = find_pairs_within_radius(
        clean_pings.select(*PING_CORE),
        rules.max_distance_nm,
        max_seconds=rules.bucket_seconds - 1,
    )
    match = struct(
        col("pair_distance_nm").alias("min_distance"),
        col("a.timestamp").alias("timestamp_1"),
        col("b.timestamp").alias("timestamp_2"),
    )
    return (
        matches.groupBy(*pair_ids())
        .agg(F.count("*").alias("n_matches"), F.min(match).alias("closest"))
        .select(*PAIR_KEY, "n_matches", "closest.*")
    )


def find_nearest_vessels(snapshots: DataFrame, radius_nm: float = 1.0) -> DataFrame:
    """Return each snapshot's neighbour count and nearest neighbour within ``radius_nm``.

    Vessels that report identical positions, as misconfigured transmitters do, are searched as a
    single weighted point, represented by the smallest MMSI.
    """

    def build_neighbour(distance: Column, mmsi: Column) -> Column:
        return struct(distance.alias("distance"), mmsi.alias("mmsi"))

    def build_directed_pair(source: Column, target: Column) -> Column:
        nearest = build_neighbour(col("pair_distance_nm"), target.mmsi).alias("nearest")
        return struct(
            source.mmsi.alias("leader"), target.n_here.alias("n_around"), nearest
        )

    position_window = (
        Window.partitionBy("time_bucket", *POSITION)
        .orderBy("mmsi")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    vessels = snapshots.select(
        "time_bucket",
        "mmsi",
        *POSITION,
        F.count("*").over(position_window).alias("n_here"),
        F.min("mmsi").over(position_window).alias("leader"),
        nth_value("mmsi", 2).over(position_window).alias("deputy"),
    )
    vessels = materialize(vessels, "spots")
    is_representative = col("mmsi") == col("leader")
    points = vessels.filter(is_representative).drop("leader", "deputy")

    a, b = col("a"), col("b")
    neighbour_stats = (
        find_pairs_within_radius(points, radius_nm, same=["time_bucket"])
        .select(
            "time_bucket",
            inline(array(build_directed_pair(a, b), build_directed_pair(b, a))),
        )
        .groupBy("time_bucket", "leader")
        .agg(F.sum("n_around").alias("n_around"), F.min("nearest").alias("nearest"))
    )

    colocated_mmsi = when(is_representative, col("deputy")).otherwise(col("leader"))
    nearest = least(
        "nearest", when(col("n_here") > 1, build_neighbour(lit(0.0), colocated_mmsi))
    )
    return vessels.join(neighbour_stats, ["time_bucket", "leader"], "left").select(
        "mmsi",
        "time_bucket",
        (col("n_here") - 1 + coalesce("n_around", lit(0))).alias("n_neighbours"),
        nearest.mmsi.alias("nearest_mmsi"),
        nearest.distance.alias("nearest_distance_nm"),
    )
