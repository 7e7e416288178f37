"""Per-vessel track analysis: steps, reporting gaps, trips and stops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from searoom.functions.clock import SECONDS_PER_HOUR, period_index, seconds_between
from searoom.functions.geo import (
    distance_nm,
    fix,
    point,
    interpolate_point,
    speed_knots,
)
from searoom.functions.ordering import latest_first_sort_fields, sortable_struct
from searoom.functions.text import ship_category
from searoom.operators.cleaning import is_declared_stationary
from searoom.operators.joins import broadcast_if_small, drop_null_keys
from searoom.operators.medians import SKETCH_ACCURACY
from searoom.operators.receptions import PING_CORE, POSITION, deduplicate_fixes
from searoom.operators.timeline import (
    SLICE,
    SLICE_SECONDS,
    across_periods_window,
    group_by_slice,
    find_runs,
    sessionise_periods,
    time_slice,
    with_previous,
    with_recent_previous,
)
from searoom.settings import SIGNAL_GAP_SECONDS, CleaningRules
from searoom.sources.scratch import materialize

# Maximum number of copies of one row that a single task emits.
COPIES_PER_BATCH = 10_000

# Skew threshold: no single transmitter can send this many pings in one time slice.
MAX_PINGS_PER_SLICE = 100_000


def _restore_duplicates(steps_df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Reverse ``deduplicate_fixes``. Each copy after the first has its own fix as ``previous``."""
    n_copies = col("n_copies")
    start = col("start")
    copy_numbers = sequence(start, least(start + (COPIES_PER_BATCH - 1), n_copies))
    overflow_starts = sequence(
        lit(COPIES_PER_BATCH + 1), n_copies, lit(COPIES_PER_BATCH)
    )
    overflow_batches = (
        fixes.filter(n_copies > COPIES_PER_BATCH)
        .withColumn("start", explode(overflow_starts))
        .repartition(
            fixes.sparkSession.sparkContext.defaultParallelism, *PING_CORE, "start"
        )
    )
    return (
        steps_df.withColumn("start", lit(1))
        .unionByName(overflow_batches, allowMissingColumns=True)
        .withColumn("copy_no", explode(copy_numbers))
        .withColumn(
            "previous", when(col("copy_no") == 1, col("previous")).otherwise(fix())
        )
    )


def _with_part(pings: DataFrame, max_slice_pings: int) -> DataFrame:
    """Add the partition key ``part``: the slice start, or the row's timestamp in a skewed slice."""
    slice_start = timestamp_seconds(time_slice() * SLICE_SECONDS)
    skewed_slices = (
        group_by_slice(pings, ["mmsi"]).count().filter(col("count") > max_slice_pings)
    )
    if skewed_slices.isEmpty():
        return pings.withColumn("part", slice_start)
    return (
        pings.withColumn(SLICE, time_slice())
        .join(
            broadcast_if_small(materialize(skewed_slices, "crowded")),
            ["mmsi", SLICE],
            "left",
        )
        .withColumn(
            "part", when(isnull("count"), slice_start).otherwise(col("timestamp"))
        )
    )


def get_previous_pings(
    pings: DataFrame, max_slice_pings: int = MAX_PINGS_PER_SLICE
) -> DataFrame:
    """Return each row's fix with the vessel's previous fix, preserving duplicates.

    An MMSI shared by thousands of transmitters has many fixes per second, all of which must be
    kept. Its time slices are therefore subpartitioned by second to limit skew.
    """
    partitioned = drop_null_keys(_with_part(pings, max_slice_pings), "mmsi", "part")
    last_fixes = partitioned.groupBy("mmsi", col("part").alias("timestamp")).agg(
        F.max(fix()).alias("tail")
    )
    boundary_fixes = with_previous(last_fixes, ["mmsi"], col("tail")).withColumnRenamed(
        "timestamp", "part"
    )
    partition_window = Window.partitionBy("mmsi", "part").orderBy(
        "timestamp", *POSITION
    )
    fixes = deduplicate_fixes(partitioned, scope=["part"])
    steps_df = fixes.join(boundary_fixes, ["mmsi", "part"]).withColumn(
        "previous", coalesce(lag(fix()).over(partition_window), "previous")
    )
    prev_cols = [
        col(f"previous.{name}").alias(f"prev_{name}")
        for name in ("timestamp", *POSITION)
    ]
    return _restore_duplicates(steps_df, fixes).select(*PING_CORE, *prev_cols)


def step_kinematics(pings: DataFrame) -> DataFrame:
    """Return ``get_previous_pings`` with each step's elapsed time, distance and implied speed."""
    elapsed = seconds_between("prev_timestamp", "timestamp").cast("double")
    distance = distance_nm(point("prev_latitude", "prev_longitude"), point())
    hours = col("delta_seconds") / SECONDS_PER_HOUR
    return (
        get_previous_pings(pings)
        .withColumns({"delta_seconds": elapsed, "step_distance_nm": distance})
        .withColumn("implied_speed_knots", try_divide("step_distance_nm", hours))
    )


def steps(unique_pings: DataFrame) -> DataFrame:
    """Add ``step_nm`` and ``knots`` from the previous ping, dropping each vessel's first ping."""
    previous = col("previous")
    return (
        with_previous(unique_pings, ["mmsi"], fix())
        .filter(isnotnull(previous))
        .withColumn("step_nm", distance_nm(previous, fix()))
        .withColumn("knots", speed_knots(previous, fix()))
        .drop("previous")
    )


def compute_speed_quantiles(
    unique_pings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute implied speed quantiles and count steps over the speed limit, per ship category."""
    quantiles = {"p50_knots": 0.5, "p95_knots": 0.95, "p99_knots": 0.99}
    return (
        steps(unique_pings)
        .groupBy(ship_category("ship_type").alias("ship_type"))
        .agg(
            count("*").alias("n_steps"),
            count_if(col("knots") > rules.max_speed_knots).alias("n_too_fast"),
            percentile_approx("knots", list(quantiles.values()), SKETCH_ACCURACY).alias(
                "found"
            ),
        )
        .withColumns({name: col("found")[idx] for idx, name in enumerate(quantiles)})
        .drop("found")
    )


def find_reporting_gaps(
    pings: DataFrame, gap_seconds: int = SIGNAL_GAP_SECONDS
) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` between a vessel's consecutive unique pings."""
    summaries = sessionise_periods(
        pings,
        ["mmsi"],
        "timestamp",
        gap_seconds,
        F.min(fix()).alias("head"),
        F.min(
            sortable_struct(
                [*latest_first_sort_fields("timestamp"), *POSITION], ["sog"]
            )
        ).alias("tail"),
    )
    prev_fix = col("last_heard")
    next_fix = col("head")
    return (
        summaries.withColumn(
            "last_heard", lag("tail").over(across_periods_window(["mmsi"]))
        )
        .filter(col("opens_session") & isnotnull(prev_fix))
        .select(
            "mmsi",
            prev_fix.timestamp.alias("silent_from"),
            next_fix.timestamp.alias("silent_until"),
            seconds_between(prev_fix.timestamp, next_fix.timestamp).alias(
                "gap_seconds"
            ),
            *[prev_fix[name].alias(f"last_{name}") for name in (*POSITION, "sog")],
            distance_nm(prev_fix, next_fix).alias("displacement_nm"),
        )
    )


def blackouts(pings: DataFrame, gap_seconds: int = SIGNAL_GAP_SECONDS) -> DataFrame:
    """Return each vessel's reporting gaps, including open-ended ones with a null ``silent_until``.

    An open-ended gap counts only if the overall feed continued for more than ``gap_seconds``.
    """
    feed_end = pings.agg(F.max("timestamp")).scalar()
    resumed_at = lead("started_at").over(across_periods_window(["mmsi"]))
    return (
        sessionise_periods(pings, ["mmsi"], "timestamp", gap_seconds)
        .select(
            "mmsi",
            col("ended_at").alias("silent_from"),
            resumed_at.alias("silent_until"),
        )
        .filter(
            seconds_between("silent_from", coalesce("silent_until", feed_end))
            > gap_seconds
        )
    )


def segments(
    clean_pings: DataFrame, gap_seconds: int = SIGNAL_GAP_SECONDS
) -> DataFrame:
    """Split clean tracks into trips at reporting gaps and compute per-trip metrics."""
    if SLICE_SECONDS % gap_seconds:
        raise ValueError(f"gap_seconds must divide {SLICE_SECONDS}")
    period = period_index("timestamp", gap_seconds)
    period_window = Window.partitionBy("mmsi", time_slice(), period).orderBy(
        "timestamp"
    )
    summaries = sessionise_periods(
        clean_pings.withColumn("before", lag(point()).over(period_window)),
        ["mmsi"],
        "timestamp",
        gap_seconds,
        count("*").alias("n_pings"),
        F.sum(distance_nm(col("before"), point())).alias("inner_nm"),
        F.max("sog").alias("max_sog"),
        F.min(fix()).alias("head"),
        F.max(fix()).alias("tail"),
    )
    cross_period_nm = when(
        ~col("opens_session"), distance_nm(col("before"), col("head"))
    )
    return (
        summaries.withColumn(
            "before", lag("tail").over(across_periods_window(["mmsi"]))
        )
        .groupBy("mmsi", col("session_no").cast("int").alias("segment_no"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_pings").alias("n_pings"),
            F.sum(zeroifnull("inner_nm") + zeroifnull(cross_period_nm)).alias(
                "distance_nm"
            ),
            F.max("max_sog").alias("max_sog"),
        )
    )


def resample(
    clean_pings: DataFrame, interval_seconds: int = 60, max_gap_seconds: int = 600
) -> DataFrame:
    """Resample positions at a fixed interval, interpolating only gaps up to ``max_gap_seconds``."""
    previous, tick = col("previous"), col("tick")
    first_tick = 1 + coalesce(
        period_index(previous.timestamp, interval_seconds),
        period_index("timestamp", interval_seconds, shift=-1),
    )
    last_tick = period_index("timestamp", interval_seconds)
    elapsed = seconds_between(previous.timestamp, tick)
    interpolated_point = interpolate_point(
        previous, point(), elapsed / seconds_between(previous.timestamp, "timestamp")
    )
    is_interpolated = tick < col("timestamp")
    return (
        with_recent_previous(clean_pings, ["mmsi"], fix(), max_gap_seconds)
        .filter(first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .withColumn("tick", timestamp_seconds(tick * interval_seconds))
        .select(
            "mmsi",
            tick.alias("timestamp"),
            *[
                when(is_interpolated, interpolated_point[axis])
                .otherwise(col(axis))
                .alias(axis)
                for axis in POSITION
            ],
            is_interpolated.alias("interpolated"),
        )
    )


def find_stops(
    unique_pings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    stop_threshold_knots: float = 0.5,
    min_seconds: int = 600,
    gap_seconds: int = SIGNAL_GAP_SECONDS,
) -> DataFrame:
    """Return each stop's time range, position and count of pings declaring a stationary status."""

    def is_same_run(previous: Column, current: Column) -> Column:
        is_contiguous = (
            seconds_between(previous.timestamp, current.timestamp) <= gap_seconds
        )
        return is_contiguous & (previous.is_still == current.is_still)

    states = unique_pings.filter(isnotnull("sog")).withColumns(
        {
            "is_still": col("sog") < stop_threshold_knots,
            "n_declared": when(is_declared_stationary(rules), 1).otherwise(0),
        }
    )
    head, tail = col("head"), col("tail")
    return (
        find_runs(
            states,
            ["mmsi"],
            ["is_still", *POSITION],
            is_same_run,
            counts=["n_declared"],
        )
        .filter(
            head.is_still
            & (seconds_between(head.timestamp, tail.timestamp) >= min_seconds)
        )
        .select(
            "mmsi",
            head.timestamp.alias("started_at"),
            tail.timestamp.alias("ended_at"),
            "head.latitude",
            "head.longitude",
            col("n_rows").alias("n_pings"),
            "n_declared",
        )
    )
