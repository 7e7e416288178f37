"""Position prediction and course anomaly models. Both are lookup tables fitted by aggregation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    atan2,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    degrees,
    floor,
    get,
    hypot,
    lit,
    log,
    log2,
    percentile_approx,
    struct,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from searoom.functions.clock import SECONDS_PER_HOUR, seconds_between
from searoom.functions.geo import (
    east_nm,
    fix,
    grid_indexes,
    offset_point,
    north_nm,
    point,
    velocity_components,
)
from searoom.operators.receptions import POSITION
from searoom.operators.timeline import with_recent_previous
from searoom.operators.traffic import SQUARE_KEY
from searoom.sources.scratch import materialize

SECTORS = 8

# Grid cell size for local corrections, and the minimum number of examples required to apply one.
LOCAL_DEGREES = 0.02
MIN_LOCAL_EXAMPLES = 20


def _course_sector(course: Column) -> Column:
    return floor(course / (360 / SECTORS)).cast("int")


def _with_dead_reckoning(snapshots: DataFrame, horizon_seconds: int) -> DataFrame:
    """Estimate each snapshot's ``east`` and ``north`` displacement by dead reckoning.

    Falls back to the velocity since the previous snapshot if speed or course is not reported.
    """
    previous = col("previous")
    scale = horizon_seconds / seconds_between(previous.timestamp, "timestamp")
    observed = (east_nm(previous, fix()) * scale, north_nm(previous, fix()) * scale)
    reported = velocity_components(
        col("sog") * (horizon_seconds / SECONDS_PER_HOUR), col("cog")
    )
    return with_recent_previous(snapshots, ["mmsi"], fix(), horizon_seconds).select(
        "mmsi",
        "time_bucket",
        point().alias("here"),
        coalesce(reported[0], observed[0], lit(0.0)).alias("east"),
        coalesce(reported[1], observed[1], lit(0.0)).alias("north"),
    )


def predict_positions(
    snapshots: DataFrame, train_cutoff: datetime, horizon_seconds: int = 600
) -> DataFrame:
    """Predict positions ``horizon_seconds`` ahead for snapshots from ``train_cutoff`` onwards.

    The model learns the actual along-track and cross-track displacement as ratios of the
    dead-reckoning distance. It fits these per grid cell, course sector and speed band where there
    is enough traffic, which captures bends and berths, and falls back to the speed band alone
    elsewhere. Without training data, it predicts no movement.

    Only snapshots with a known future position are returned, together with that position.
    """
    east, north, origin, actual = map(col, ("east", "north", "here", "actual"))
    targets = snapshots.select(
        "mmsi",
        (col("time_bucket") - horizon_seconds).alias("time_bucket"),
        fix().alias("actual"),
    )
    examples = materialize(
        _with_dead_reckoning(snapshots, horizon_seconds)
        .join(targets, ["mmsi", "time_bucket"])
        .select(
            "*",
            *grid_indexes(origin, LOCAL_DEGREES),
            _course_sector(degrees(atan2(east, north))).alias("sector"),
            floor(log2(hypot(east, north))).alias("speed_band"),
        ),
        "examples",
    )

    actual_east = east_nm(origin, actual)
    actual_north = north_nm(origin, actual)
    squared_distance = east * east + north * north
    ratios = {
        "along": try_divide(
            actual_east * east + actual_north * north, squared_distance
        ),
        "across": try_divide(
            actual_north * east - actual_east * north, squared_distance
        ),
    }
    correction = struct(
        *[
            percentile_approx(ratio, 0.5, 200).alias(name)
            for name, ratio in ratios.items()
        ]
    )
    train_df = examples.filter(actual.timestamp < train_cutoff)
    local_key = [*SQUARE_KEY, "sector", "speed_band"]
    local_model = train_df.groupBy(local_key).agg(
        correction.alias("local"), count("*").alias("n")
    )
    global_model = train_df.groupBy("speed_band").agg(correction.alias("general"))

    along, across = (
        coalesce(f"local.{name}", f"general.{name}", lit(0.0)) for name in ratios
    )
    predicted = offset_point(
        origin, along * east - across * north, along * north + across * east
    )
    return (
        examples.filter(timestamp_seconds("time_bucket") >= train_cutoff)
        .join(local_model.filter(col("n") >= MIN_LOCAL_EXAMPLES), local_key, "left")
        # Safe to broadcast: one speed band per power of two limits a double to about 2,000 rows.
        .join(broadcast(global_model), "speed_band", "left")
        .select(
            "mmsi",
            "time_bucket",
            *[actual[axis].alias(f"actual_{axis}") for axis in POSITION],
            *[predicted[axis].alias(f"predicted_{axis}") for axis in POSITION],
        )
    )


def score_course_anomalies(
    snapshots: DataFrame,
    train_cutoff: datetime,
    cells_per_square: int = 25,
    min_sog: float = 0.5,
) -> DataFrame:
    """Score snapshots from ``train_cutoff`` onwards by how unusual their course is historically.

    ``surprise`` is the negative log of the smoothed fraction of the grid square's training
    snapshots with a course in the same compass sector. ``snapshots`` is read twice.
    """
    cog = col("cog")
    courses = snapshots.filter(
        (col("sog") >= min_sog) & (cog >= 0) & (cog < 360)
    ).withColumns(
        {
            "lat_index": floor(col("lat_cell") / cells_per_square),
            "lon_index": floor(col("lon_cell") / cells_per_square),
            "sector": _course_sector(cog),
        }
    )
    is_before_cutoff = col("timestamp") < train_cutoff
    histogram = array(*[count_if(col("sector") == sector) for sector in range(SECTORS)])
    model = (
        courses.filter(is_before_cutoff)
        .groupBy(*SQUARE_KEY)
        .agg(count("*").alias("n"), histogram.alias("rose"))
    )
    n_square = zeroifnull("n")
    n_sector = zeroifnull(get("rose", "sector"))
    return (
        courses.filter(~is_before_cutoff)
        .join(model, list(SQUARE_KEY), "left")
        .select(
            "mmsi",
            "time_bucket",
            n_square.alias("n_square"),
            n_sector.alias("n_sector"),
            log((n_square + SECTORS) / (n_sector + 1)).alias("surprise"),
        )
    )
