"""Encounter geometry: observed and predicted closest point of approach, and encounter angle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hypot,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    rint,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from searoom.functions.clock import SECONDS_PER_HOUR, seconds_between
from searoom.functions.geo import (
    METRES_PER_NM,
    east_nm,
    north_nm,
    point,
    velocity_components,
    wrap_degrees,
)
from searoom.operators.encounters import EVENT_POSITION_COLUMNS
from searoom.operators.proximity import pair_ids
from searoom.operators.receptions import PING_CORE
from searoom.operators.spatial import find_pairs_within_radius
from searoom.operators.timeline import join_as_of
from searoom.operators.trajectories import EVENT_KEY, explode_by_vessel

# Thresholds on the angle between two vessels' directions, used to classify encounters.
MAX_PARALLEL_DEGREES = 22.5
MIN_HEAD_ON_DEGREES = 157.5


def _time_to_closest_approach(x: Column, y: Column, dx: Column, dy: Column) -> Column:
    """Return the time at which offset (x, y) with velocity (dx, dy) is smallest; null if constant."""
    return try_divide(-(x * dx + y * dy), dx * dx + dy * dy)


def _offsets_at_pings(trajectories: DataFrame) -> DataFrame:
    """Compute vessel 2's offset ``x``, ``y`` from vessel 1 at each ``second`` either one reported.

    Seconds that are not covered by both tracks are dropped.
    """
    origin = point(*EVENT_POSITION_COLUMNS)
    second = col("second")
    projected = trajectories.select(
        *EVENT_KEY,
        "mmsi",
        seconds_between("event_timestamp", "timestamp").alias("second"),
        east_nm(origin, point()).alias("x"),
        north_nm(origin, point()).alias("y"),
    )
    event_window = Window.partitionBy(*EVENT_KEY)
    adjacent_pings = {}
    for side in (1, 2):
        side_ping = when(col("mmsi") == col(f"mmsi_{side}"), struct("second", "x", "y"))
        nearest = last(side_ping, ignorenulls=True)
        adjacent_pings[f"before_{side}"] = nearest.over(event_window.orderBy(second))
        adjacent_pings[f"after_{side}"] = nearest.over(
            event_window.orderBy(second.desc())
        )

    def interpolate(side: int, axis: str) -> Column:
        before = col(f"before_{side}")
        after = col(f"after_{side}")
        fraction = (second - before.second) / greatest(
            after.second - before.second, lit(1)
        )
        return before[axis] + (after[axis] - before[axis]) * fraction

    offset = [
        (interpolate(2, axis) - interpolate(1, axis)).alias(axis) for axis in "xy"
    ]
    return (
        projected.withColumns(adjacent_pings)
        .select(*EVENT_KEY, second, *offset)
        .dropna(subset="x")
    )


def interpolated_approach(events: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Compute the distance and time of each event's closest approach from interpolated tracks.

    Positions are interpolated linearly between pings, so the offset is also linear and its minimum
    length has a closed form. Both results are null if the tracks do not overlap in time.
    """
    event_window = Window.partitionBy(*EVENT_KEY).orderBy("second")
    deltas = {
        f"d{name}": zeroifnull(lead(name).over(event_window) - col(name))
        for name in ("second", "x", "y")
    }
    x, y, dx, dy = map(col, ("x", "y", "dx", "dy"))
    fraction = least(
        lit(1.0), greatest(lit(0.0), _time_to_closest_approach(x, y, dx, dy))
    )
    second = col("second") + rint(col("dsecond") * fraction).cast("bigint")
    closest = struct(
        hypot(x + dx * fraction, y + dy * fraction).alias("closest_nm"),
        timestamp_seconds(unix_seconds("event_timestamp") + second).alias("closest_at"),
    )
    approaches = (
        _offsets_at_pings(trajectories)
        .withColumns(deltas)
        .groupBy(*EVENT_KEY)
        .agg(F.min(closest).alias("closest"))
    )
    return events.join(approaches, list(EVENT_KEY), "left").select(
        *EVENT_KEY, "closest.*"
    )


def predicted_approach(
    snapshots: DataFrame,
    search_radius_nm: float = 1.0,
    horizon_seconds: int = 600,
    max_cpa_nm: float = 0.1,
) -> DataFrame:
    """Find pairs within ``search_radius_nm`` on course for a close pass within the time horizon.

    ``cpa_nm`` is the distance at the closest point of approach, and ``tcpa_seconds`` is the time
    to reach it, measured from the later of the two pings.
    """
    east, north = velocity_components(col("sog") / SECONDS_PER_HOUR, col("cog"))
    velocities = snapshots.filter(isnotnull("sog") & isnotnull("cog")).select(
        "time_bucket", *PING_CORE, east.alias("east"), north.alias("north")
    )
    a, b = col("a"), col("b")
    latest_ts = greatest(a.timestamp, b.timestamp)
    age_a = seconds_between(a.timestamp, latest_ts)
    age_b = seconds_between(b.timestamp, latest_ts)
    east_offset = east_nm(a, b, true_at=(a.latitude + b.latitude) / 2)
    relative_motion = find_pairs_within_radius(
        velocities, search_radius_nm, same=["time_bucket"]
    ).select(
        *pair_ids(),
        "time_bucket",
        (east_offset + b.east * age_b - a.east * age_a).alias("x"),
        (north_nm(a, b) + b.north * age_b - a.north * age_a).alias("y"),
        (b.east - a.east).alias("dx"),
        (b.north - a.north).alias("dy"),
    )
    x, y, dx, dy = map(col, ("x", "y", "dx", "dy"))
    tcpa = _time_to_closest_approach(x, y, dx, dy)
    return (
        relative_motion.withColumn("cpa_nm", hypot(x + dx * tcpa, y + dy * tcpa))
        .withColumn("tcpa_seconds", tcpa)
        .filter((col("tcpa_seconds") > 0) & (col("tcpa_seconds") <= horizon_seconds))
        .filter(col("cpa_nm") <= max_cpa_nm)
        .drop("x", "y", "dx", "dy")
    )


def classify_encounter_geometry(
    events: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Classify events as head-on, crossing or parallel, from each vessel's heading or course."""
    directions = {
        f"direction_{side}": coalesce(
            col(f"heading_{side}").cast("double"), f"cog_{side}"
        )
        for side in (1, 2)
    }
    angle = col("angle")
    situation = (
        when(isnull(angle), "unknown")
        .when(angle <= MAX_PARALLEL_DEGREES, "parallel")
        .when(angle >= MIN_HEAD_ON_DEGREES, "head_on")
        .otherwise("crossing")
    )
    direction_diff = wrap_degrees(col("direction_1") - col("direction_2"))
    return (
        events.withColumns(directions)
        .withColumn("angle", F.round(F.abs(direction_diff), 1))
        .select(*EVENT_KEY, *carry, *directions, angle, situation.alias("situation"))
    )


def hull_clearance(candidates: DataFrame, static_reports: DataFrame) -> DataFrame:
    """Express each event's distance in ship lengths, using the lengths reported as of the event.

    ``candidates`` is read several times.
    """
    lookup_keys = explode_by_vessel(candidates).select(
        "mmsi", col("event_timestamp").alias("timestamp")
    )
    reports = static_reports.withColumnRenamed("reported_at", "timestamp")
    lengths = join_as_of(
        lookup_keys, reports.filter(col("length_m") > 0), ["mmsi"], "length_m"
    )
    for side in (1, 2):
        join_keys = [f"mmsi_{side}", "event_timestamp"]
        candidates = candidates.join(
            lengths.toDF(*join_keys, f"length_{side}"), join_keys
        )
    distance = col("pair_distance_nm") * METRES_PER_NM
    mean_length = (col("length_1").cast("double") + col("length_2")) / 2
    return candidates.select(
        *EVENT_KEY,
        "length_1",
        "length_2",
        distance.alias("distance_m"),
        (distance / mean_length).alias("lengths_apart"),
    )
