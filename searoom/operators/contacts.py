"""Detect the seconds in which two hulls overlapped, including between pings.

Tracks are split into *sweeps*: short linear segments within one minute, each with a bounding sphere
that contains the hull throughout. For intersecting spheres, relative motion gives the candidate
seconds in which contact is possible, and only those seconds get the exact overlap test.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    cos,
    count_if,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    lag,
    least,
    lit,
    radians,
    row_number,
    sequence,
    shiftright,
    sin,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from searoom.functions.geo import (
    METRES_PER_NM,
    NM_PER_DEGREE,
    cartesian_nm,
    point,
    interpolate_point,
    wrap_degrees,
)
from searoom.operators.joins import broadcast_if_small
from searoom.operators.proximity import PAIR_KEY, pair_ids
from searoom.operators.ranking import find_hot_keys
from searoom.operators.receptions import POSITION
from searoom.operators.spatial import CUBE_KEY, find_pairs_in_cells, with_cubes_around
from searoom.operators.timeline import SLICE, SLICE_SECONDS, with_recent_previous
from searoom.sources.scratch import scratch_scope, materialize

METRES_PER_DEGREE = 111195.08
SWEEP_SECONDS = 60
# A cleaned track can still contain very large position jumps, so sweep length is capped too.
SWEEP_NM = 1.0
# Rounding tolerance for the coarse filters, which must never drop a real contact.
MARGIN_M = 1.0
# Grid cell sizes in NM. An implausibly large hull is indexed on a coarser grid, and smaller hulls
# are replicated to that grid.
CUBE_SIDES = (2, 32, 512, 8192)
CELL = ["minute", "cube_side", *CUBE_KEY]
CENTRE = ["centre_x", "centre_y", "centre_z"]
RATES = ["east_rate", "north_rate"]
# A region spans eight cells in time and on each axis. One task pairs at most REGION_SWEEPS sweeps.
REGION = ["cube_side", "minute_region", *[f"{axis}_region" for axis in CUBE_KEY]]
REGION_BITS = 3
REGION_SWEEPS = 10_000


def _hull_dimensions(register: DataFrame) -> DataFrame:
    radius = hypot("length_m", "width_m") / 2 / METRES_PER_NM
    fitting_sides = [when(radius <= side / 2, side) for side in CUBE_SIDES]
    own_side = coalesce(*fitting_sides, lit(CUBE_SIDES[-1])).alias("own_side")
    with_dimensions = register.dropna(subset=["length_m", "width_m"])
    return with_dimensions.select(
        "mmsi", "length_m", "width_m", radius.alias("reach_nm"), own_side
    )


def _position(start: Column, end: Column, second: Column) -> Column:
    fraction = (second - start.second) / (end.second - start.second)
    end_point = point(end.latitude, end.longitude)
    return when(second >= end.second, end_point).otherwise(
        interpolate_point(start, end, fraction)
    )


def _coordinate_rates(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the east and north rates in degrees per second, or zero if ``start`` is null."""
    deltas = (
        wrap_degrees(end.longitude - start.longitude),
        end.latitude - start.latitude,
    )
    east, north = (zeroifnull(delta / (end.second - start.second)) for delta in deltas)
    return east, north


def _build_legs(pings: DataFrame, hulls: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return each ping as ``end``, with hull dimensions and the ``previous`` ping if recent."""
    direction = coalesce(col("heading").cast("double"), "cog").alias("direction")
    current = struct(unix_seconds("timestamp").alias("second"), *POSITION, direction)
    legs = with_recent_previous(
        pings.join(hulls, "mmsi"), ["mmsi"], current, max_gap_seconds
    )
    return legs.select(*hulls.columns, "previous", current.alias("end"))


def _build_sweeps(legs: DataFrame) -> DataFrame:
    """Split each leg (``previous`` to ``end``) into sweeps from second ``first`` to ``last``."""
    start, end, minute, first, last = map(
        col, ("previous", "end", "minute", "first", "last")
    )
    leg_start = coalesce(start.second + 1, end.second)
    minutes = sequence(
        floor(leg_start / SWEEP_SECONDS), floor(end.second / SWEEP_SECONDS)
    )
    minute_end = least(end.second, (minute + 1) * SWEEP_SECONDS - 1)
    sweep_starts = sequence(
        greatest(leg_start, minute * SWEEP_SECONDS), minute_end, "stride"
    )

    # Upper bound, over the leg, on the length of a degree of longitude relative to one of latitude.
    min_abs_latitude = F.abs(end.latitude) - F.abs(end.latitude - start.latitude)
    lon_scale = cos(radians(greatest(min_abs_latitude, lit(0.0))))
    east, north = _coordinate_rates(start, end)
    max_duration = least(try_divide(lit(SWEEP_NM), "nm_per_second"), lit(SWEEP_SECONDS))
    sweep_nm = (last - first) * col("nm_per_second")
    return (
        legs.withColumn("nm_per_second", hypot(north, east * lon_scale) * NM_PER_DEGREE)
        .withColumn("stride", floor(max_duration) + 1)
        .withColumn("minute", explode(minutes))
        .withColumn("first", explode(sweep_starts))
        .withColumn("last", least(first + col("stride") - 1, minute_end))
        .withColumn("reach_nm", (col("reach_nm") + sweep_nm / 2) * 1.001)
        .drop("nm_per_second", "stride")
    )


def _sweep_midpoint() -> Column:
    return _position(col("previous"), col("end"), (col("first") + col("last")) / 2)


def _pair_sweeps_by_cell(indexed: DataFrame) -> DataFrame:
    """Pair sweeps ``a`` and ``b`` of different vessels per ``CELL``, with ``CENTRE`` and ``RATES``.

    Sweeps are partitioned by ``REGION`` so that those of one leg are co-located and compress well
    in the shuffle. Only hot regions are split into tiles, which requires a second shuffle.
    """

    def with_centre_and_rates(sweeps: DataFrame) -> DataFrame:
        located = sweeps.withColumn("middle", _sweep_midpoint()).select(
            *sweeps.columns, "middle.*"
        )
        values = [
            *cartesian_nm(point()).values(),
            *_coordinate_rates(col("previous"), col("end")),
        ]
        return located.withColumns(dict(zip([*CENTRE, *RATES], values)))

    def pair_by_region(sweeps: DataFrame) -> DataFrame:
        located = with_centre_and_rates(sweeps.repartition(*REGION))
        sweep = struct(*located.drop(*REGION, *CELL).columns)
        cell_window = Window.partitionBy(*dict.fromkeys([*CELL, *REGION]))
        return (
            located.select(*CELL, *regions, sweep.alias("a"))
            .withColumn("mates", collect_list("a").over(cell_window))
            .select(*CELL, "a", explode("mates").alias("b"))
            .filter("a.mmsi < b.mmsi")
        )

    regions = {
        f"{name}_region": shiftright(name, REGION_BITS)
        for name in ("minute", *CUBE_KEY)
    }
    indexed = indexed.withColumns(regions)
    if (hot_regions := find_hot_keys(indexed, REGION, REGION_SWEEPS)) is None:
        return pair_by_region(indexed)
    regular, skewed = (
        indexed.join(hot_regions, REGION, how) for how in ("left_anti", "left_semi")
    )
    return pair_by_region(regular).unionByName(
        find_pairs_in_cells(with_centre_and_rates(skewed.drop(*regions)), CELL)
    )


def _find_overlapping_sweeps(sweeps: DataFrame, sides: list[int]) -> DataFrame:
    """Return sweep pairs whose bounding spheres and time ranges overlap, once per shared cube."""
    sweeps_per_grid = (
        sweeps.withColumn("middle", _sweep_midpoint())
        .withColumn("cube_side", explode(lit(sides).cast("array<int>")))
        .filter(col("cube_side") >= col("own_side"))
    )
    indexed = with_cubes_around(sweeps_per_grid, col("middle"), col("reach_nm")).drop(
        "middle"
    )
    if len(sides) > 1:
        is_own_grid = col("cube_side") == col("own_side")
        coarse_cells = (
            indexed.filter(is_own_grid & (col("own_side") > sides[0]))
            .select(CELL)
            .distinct()
        )
        replicated = indexed.filter(~is_own_grid).join(coarse_cells, CELL, "left_semi")
        indexed = indexed.filter(is_own_grid).unionByName(replicated)

    a, b = col("a"), col("b")
    centre_distance = sqrt(
        sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in CENTRE)
    )
    return (
        _pair_sweeps_by_cell(indexed)
        .filter(col("cube_side") == greatest(a.own_side, b.own_side))
        .filter((a["first"] <= b["last"]) & (b["first"] <= a["last"]))
        .filter(centre_distance <= a.reach_nm + b.reach_nm)
    )


def _prevent_projection_collapse(rows: DataFrame) -> DataFrame:
    """Pass rows through a generator so that later steps do not re-evaluate column expressions."""
    return rows.select(inline(array(struct("*"))))


def _explode_candidate_seconds(pairs: DataFrame) -> DataFrame:
    """Return one row per pair and ``second`` in which the hulls' bounding circles may overlap.

    Relative motion is linear in a planar projection that never overestimates the distance.
    Longitude is ignored if its difference exceeds 180 degrees, which can happen at a pole.
    """
    a, b, first, span, lon_scale = map(col, ("a", "b", "first", "span", "narrowing"))
    a_lag, b_lag, speed, radius = map(col, ("a_lag", "b_lag", "speed", "reach"))
    east, north, east_rate, north_rate = map(
        col, ("east", "north", "east_rate", "north_rate")
    )
    lags = {
        name: first - (sweep["first"] + sweep["last"]) / 2
        for name, sweep in (("a_lag", a), ("b_lag", b))
    }
    a_latitude = a.latitude + a.north_rate * a_lag
    b_latitude = b.latitude + b.north_rate * b_lag
    diagonals = sum(hypot(sweep.length_m, sweep.width_m) for sweep in (a, b))
    relative_motion = {
        "east": b.longitude + b.east_rate * b_lag - a.longitude - a.east_rate * a_lag,
        "north": b_latitude - a_latitude,
        **{rate: b[rate] - a[rate] for rate in RATES},
        "highest": (
            F.abs(a_latitude + b_latitude) + F.abs(a.north_rate + b.north_rate) * span
        )
        / 2,
        "reach": (diagonals / 2 + MARGIN_M) / METRES_PER_DEGREE,
    }
    is_linear = F.abs(east + east_rate * span) <= 180
    min_lon_scale = cos(radians(least("highest", lit(90.0))))

    is_moving = speed * SWEEP_SECONDS * METRES_PER_DEGREE > MARGIN_M / 2
    along_track = col("ahead")
    cross_track = col("abeam")
    closest_approach = {
        "ahead": when(is_moving, -(east * east_rate + north * north_rate) / speed),
        "abeam": when(is_moving, F.abs(east * north_rate - north * east_rate) / speed),
    }
    min_distance = coalesce(cross_track, hypot(east, north))
    half_chord = sqrt(greatest(radius * radius - cross_track * cross_track, lit(0.0)))
    entry_offset = ceil(
        greatest((along_track - half_chord) / when(is_moving, speed), lit(0.0))
    )
    exit_offset = floor(
        least((along_track + half_chord) / when(is_moving, speed), span)
    )
    is_near = (min_distance <= radius) & (col("entry") <= col("leave"))
    return (
        pairs.select(a, b, greatest(a["first"], b["first"]).alias("first"))
        .withColumn("span", least(a["last"], b["last"]) - first)
        .withColumns(lags)
        .withColumns(relative_motion)
        .transform(_prevent_projection_collapse)
        .withColumn("east", wrap_degrees(east))
        .withColumn("narrowing", when(is_linear, min_lon_scale).otherwise(0.0))
        .withColumns({"east": east * lon_scale, "east_rate": east_rate * lon_scale})
        .withColumn("speed", sqrt(east_rate * east_rate + north_rate * north_rate))
        .withColumns(closest_approach)
        .withColumns({"entry": first + entry_offset, "leave": first + exit_offset})
        .select(
            a, b, explode(when(is_near, sequence("entry", "leave"))).alias("second")
        )
    )


def _hull_at(sweep: Column, second: Column) -> Column:
    start, end = sweep.previous, sweep["end"]
    heading = radians(
        when(second == end.second, end.direction).otherwise(start.direction)
    )
    return struct(
        _position(start, end, second).alias("centre"),
        sin(heading).alias("east"),
        cos(heading).alias("north"),
        (sweep.length_m / 2).alias("half_length"),
        (sweep.width_m / 2).alias("half_width"),
    )


def _hulls_overlap(
    hull_a: Column, hull_b: Column, east: Column, north: Column
) -> Column:
    """Check whether two hull rectangles intersect, using the separating axis theorem."""
    cosine = F.abs(hull_a.east * hull_b.east + hull_a.north * hull_b.north)
    sine = F.abs(hull_a.east * hull_b.north - hull_a.north * hull_b.east)
    conditions = []
    for own, other in ((hull_a, hull_b), (hull_b, hull_a)):
        ahead = F.abs(east * own.east + north * own.north)
        abeam = F.abs(east * own.north - north * own.east)
        conditions.append(
            ahead
            <= own.half_length + other.half_length * cosine + other.half_width * sine
        )
        conditions.append(
            abeam
            <= own.half_width + other.half_length * sine + other.half_width * cosine
        )
    return reduce(and_, conditions)


def _find_contact_seconds(pairs: DataFrame) -> DataFrame:
    a, b, second, hull_a, hull_b = map(col, ("a", "b", "second", "one", "other"))
    lon_scale = cos(radians((hull_a.centre.latitude + hull_b.centre.latitude) / 2))
    lon_delta = wrap_degrees(hull_b.centre.longitude - hull_a.centre.longitude)
    offsets = {
        "east": lon_delta * lon_scale * METRES_PER_DEGREE,
        "north": (hull_b.centre.latitude - hull_a.centre.latitude) * METRES_PER_DEGREE,
    }
    # Use a generator so the hulls are computed once per second, not in every overlap condition.
    hulls = struct(_hull_at(a, second).alias("one"), _hull_at(b, second).alias("other"))
    return (
        _explode_candidate_seconds(pairs)
        .select(*pair_ids(), second, inline(array(hulls)))
        .withColumns(offsets)
        .transform(_prevent_projection_collapse)
        .filter(_hulls_overlap(hull_a, hull_b, col("east"), col("north")))
        .groupBy(*PAIR_KEY, second)
        .agg(F.min(hypot("east", "north")).alias("distance"))
    )


def _merge_consecutive_seconds(seconds: DataFrame) -> DataFrame:
    """Merge consecutive seconds into runs per time slice, so only runs are shuffled by pair."""
    slice_window = Window.partitionBy(*PAIR_KEY, SLICE).orderBy("second")
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("first")
    aggregates = [F.min("first").alias("first"), F.max("last").alias("last")]
    aggregates.append(F.min("distance").alias("distance"))
    second = col("second")
    return (
        seconds.withColumns({"first": second, "last": second})
        .withColumn(SLICE, floor(second / SLICE_SECONDS))
        .withColumn("run", second - row_number().over(slice_window))
        .groupBy(*PAIR_KEY, SLICE, "run")
        .agg(*aggregates)
        .withColumn(
            "goes_on", (col("first") - 1).eqNullSafe(lag("last").over(pair_window))
        )
        .withColumn("run", count_if(~col("goes_on")).over(pair_window))
        .groupBy(*PAIR_KEY, "run")
        .agg(*aggregates)
    )


def find_hull_contacts(
    clean_pings: DataFrame, register: DataFrame, max_gap_seconds: int = 600
) -> DataFrame:
    """Return each maximal run of consecutive seconds in which two vessels' hulls intersected.

    A hull is a rectangle sized from ``register`` and centred on the vessel's position, interpolated
    over gaps of up to ``max_gap_seconds``. It is oriented by the latest ping's heading, falling back
    to its course; without a direction or a size, the hull is skipped. ``min_distance_m`` is measured
    between the centres.
    """
    with scratch_scope() as materialize_result:
        hulls = materialize(_hull_dimensions(register), "hulls")
        sides = sorted(hulls.agg(collect_set("own_side")).first()[0])
        sweeps = _build_sweeps(
            materialize(
                _build_legs(clean_pings, broadcast_if_small(hulls), max_gap_seconds),
                "legs",
            )
        )
        contacts = _merge_consecutive_seconds(
            _find_contact_seconds(_find_overlapping_sweeps(sweeps, sides))
        ).select(
            *PAIR_KEY,
            timestamp_seconds("first").alias("started_at"),
            timestamp_seconds("last").alias("ended_at"),
            col("distance").alias("min_distance_m"),
        )
        return materialize_result(contacts, "contacts")
