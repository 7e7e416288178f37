"""Circular geofences: spatial joins, vessel visits and voyages between geofences."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lag,
    lit,
    when,
)

from searoom.functions.clock import SECONDS_PER_DAY, seconds_between
from searoom.functions.geo import EARTH_RADIUS_NM, distance_nm, point
from searoom.operators.joins import broadcast_if_small
from searoom.operators.medians import low_cardinality_median
from searoom.operators.spatial import CUBE_KEY, EPSILON, with_cube, with_cubes_around
from searoom.operators.timeline import find_runs, with_previous
from searoom.settings import SIGNAL_GAP_SECONDS, Circle

# A circle is indexed on the finest of these grids on which its radius spans at most
# CUBES_PER_RADIUS cubes, so it never needs more than 729 index entries.
CUBE_SIDES_NM = (4, 64, 1024)
CUBES_PER_RADIUS = 4


def is_in_bounding_box(circle: Circle) -> Column:
    """Check whether the row lies in the circle's bounding box.

    Uses plain comparisons so that the predicate can be pushed down to a Parquet scan. The box
    allows one arcminute per NM, and is widened where that would clip a large or high-latitude circle.
    """
    half_height = circle.radius_nm / 60
    latitude = col("latitude")
    longitude = col("longitude")
    in_lat_range = latitude.between(
        circle.latitude - half_height, circle.latitude + half_height
    )
    if abs(circle.latitude) + half_height >= 90:
        return in_lat_range

    lon_scale = math.cos(math.radians(circle.latitude))
    max_lon_delta = math.asin(math.sin(circle.radius_nm / EARTH_RADIUS_NM) / lon_scale)
    half_width = max(half_height / lon_scale, math.degrees(max_lon_delta) + EPSILON)
    west = circle.longitude - half_width
    east = circle.longitude + half_width
    if west <= -180:
        return in_lat_range & ((longitude >= west + 360) | (longitude <= east))
    if east >= 180:
        return in_lat_range & ((longitude >= west) | (longitude <= east - 360))
    return in_lat_range & longitude.between(west, east)


def distance_from_centre(circle: Circle) -> Column:
    """Return the row's distance from the circle's centre in NM."""
    return distance_nm(point(lit(circle.latitude), lit(circle.longitude)), point())


def distance_if_in_bounding_box(circle: Circle) -> Column:
    """Return the distance from the centre, or null outside the box to skip the trigonometry."""
    return when(is_in_bounding_box(circle), distance_from_centre(circle))


def filter_within_circle(pings: DataFrame, circle: Circle = Circle()) -> DataFrame:
    """Return the pings inside the circle, with their ``distance_from_center_nm``."""
    return (
        pings.filter(is_in_bounding_box(circle))
        .withColumn("distance_from_center_nm", distance_from_centre(circle))
        .filter(col("distance_from_center_nm") <= circle.radius_nm)
    )


def _centre_point() -> Column:
    return point("center_latitude", "center_longitude")


def index_geofences(geofences: DataFrame) -> DataFrame:
    """Build a spatial grid index of the geofences for ``join_geofences``."""
    radius = col("radius_nm")
    fitting_sides = [
        when(radius <= side * CUBES_PER_RADIUS, side) for side in CUBE_SIDES_NM[:-1]
    ]
    circles = geofences.select(
        "geofence_id",
        "center_latitude",
        "center_longitude",
        "radius_nm",
        coalesce(*fitting_sides, lit(CUBE_SIDES_NM[-1]))
        .cast("smallint")
        .alias("cube_side"),
    )
    return broadcast_if_small(
        with_cubes_around(circles.filter(radius >= 0), _centre_point(), radius)
    )


def join_geofences(pings: DataFrame, index: DataFrame) -> DataFrame:
    """Join pings to each containing geofence, adding ``geofence_id`` and ``distance_from_center_nm``.

    Each ping needs one lookup per grid, regardless of the number of geofences.
    """
    distance = distance_nm(_centre_point(), point()).alias("distance_from_center_nm")
    return (
        with_cube(pings, CUBE_SIDES_NM)
        .join(index, ["cube_side", *CUBE_KEY])
        .select("geofence_id", *pings.columns, distance, "radius_nm")
        .filter(col("distance_from_center_nm") <= col("radius_nm"))
        .drop("radius_nm")
    )


def crossings(pings: DataFrame, index: DataFrame) -> DataFrame:
    """Return the geofence entries and exits between each ping and its ``previous`` position.

    A vessel with no previous position is treated as starting outside every geofence.
    """
    endpoints = array(
        point().withField("change", lit(1)),
        point("previous.latitude", "previous.longitude").withField("change", lit(-1)),
    )
    change = col("change")
    return (
        join_geofences(pings.select("mmsi", "timestamp", inline(endpoints)), index)
        .groupBy("geofence_id", "mmsi", "timestamp")
        .agg(F.sum(change).alias("change"))
        .filter(change != 0)
        .withColumn("crossing", when(change > 0, "enter").otherwise("exit"))
        .drop("change")
    )


def find_visits(
    unique_pings: DataFrame, geofences: DataFrame, gap_seconds: int = SIGNAL_GAP_SECONDS
) -> DataFrame:
    """Return each maximal run of a vessel's unique pings in a geofence, split at signal gaps."""

    def is_same_visit(earlier: Column, later: Column) -> Column:
        is_next_ping = later.previous == earlier.timestamp
        return is_next_ping & (
            seconds_between(earlier.timestamp, later.timestamp) <= gap_seconds
        )

    lagged_pings = with_previous(unique_pings, ["mmsi"], col("timestamp"))
    matched_pings = join_geofences(lagged_pings, index_geofences(geofences))
    return find_runs(
        matched_pings, ["geofence_id", "mmsi"], ["previous"], is_same_visit
    ).select(
        "geofence_id",
        "mmsi",
        col("head.timestamp").alias("entered_at"),
        col("tail.timestamp").alias("left_at"),
        col("n_rows").alias("n_pings"),
    )


def aggregate_harbour_flows(
    harbour_visits: DataFrame,
    min_call_seconds: int = 600,
    max_voyage_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return direct voyage counts and median duration per origin and destination harbour.

    A port call is a visit of at least ``min_call_seconds``, which bounds the calls per vessel in a
    given period. ``max_voyage_seconds`` bounds the cardinality of the durations in each median.
    """
    vessel_window = Window.partitionBy("mmsi").orderBy("entered_at", "geofence_id")
    port_calls = harbour_visits.filter(
        seconds_between("entered_at", "left_at") >= min_call_seconds
    )
    voyages = port_calls.select(
        "mmsi",
        lag("geofence_id").over(vessel_window).alias("from_geofence_id"),
        col("geofence_id").alias("to_geofence_id"),
        seconds_between(lag("left_at").over(vessel_window), "entered_at").alias(
            "seconds"
        ),
    )
    return (
        voyages.filter(col("from_geofence_id") != col("to_geofence_id"))
        .filter(col("seconds").between(1, max_voyage_seconds))
        .groupBy("from_geofence_id", "to_geofence_id")
        .agg(
            count("*").alias("n_voyages"),
            count_distinct("mmsi").alias("n_vessels"),
            low_cardinality_median("seconds").cast("bigint").alias("median_seconds"),
        )
    )
