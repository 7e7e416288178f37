"""Post-encounter analysis. A vessel that stops moving or transmitting may have had a collision."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from searoom.operators.medians import low_cardinality_median
from searoom.operators.proximity import PAIR_KEY
from searoom.operators.receptions import PING_CORE, deduplicate_pings
from searoom.operators.timeline import join_time_range
from searoom.operators.trajectories import explode_by_vessel, get_tracks_around_events
from searoom.settings import TRAJECTORY_SECONDS


def blackouts_after(
    episodes: DataFrame,
    blackouts: DataFrame,
    before_seconds: int = 60,
    after_seconds: int = 600,
) -> DataFrame:
    """Return blackouts of either vessel that began around an episode's closest approach."""
    blackout_starts = blackouts.withColumnRenamed("silent_from", "timestamp")
    matched = join_time_range(
        explode_by_vessel(episodes),
        "closest_at",
        blackout_starts,
        ["mmsi"],
        before_seconds,
        after_seconds,
    )
    return matched.select(
        *PAIR_KEY,
        "closest_at",
        "min_distance",
        col("mmsi").alias("silent_mmsi"),
        col("timestamp").alias("silent_from"),
        "silent_until",
    )


def find_suspected_collisions(
    passes: DataFrame, pings: DataFrame, window_seconds: int = TRAJECTORY_SECONDS
) -> DataFrame:
    """Return the passes after which a vessel lost over half its speed or stopped reporting.

    ``passes`` is the output of ``find_full_rate_passes``, and ``pings`` holds the raw pings it was
    derived from. Only pings near a pass are deduplicated.
    """
    pass_columns = [*PAIR_KEY, "closest_at", "min_distance"]
    events = passes.withColumn("closest_at", greatest("timestamp_1", "timestamp_2"))
    speeds = pings.select(*PING_CORE, "sog")
    tracks = get_tracks_around_events(
        events.select(pass_columns), speeds, "closest_at", window_seconds
    )
    is_before = col("timestamp") < col("closest_at")
    is_after = col("timestamp") > col("closest_at")
    vessel_stats = (
        deduplicate_pings(tracks, keep=["sog"], scope=pass_columns)
        .withColumn("sog_before", when(is_before, col("sog")))
        .withColumn("sog_after", when(is_after, col("sog")))
        .groupBy(*pass_columns, "mmsi")
        .agg(
            low_cardinality_median("sog_before").alias("speed_before"),
            low_cardinality_median("sog_after").alias("speed_after"),
            count_if(is_after).alias("n_after"),
        )
    )
    is_affected = (col("n_after") == 0) | (col("speed_after") < col("speed_before") / 2)
    speeds_by_side = [
        F.max(when(col("mmsi") == col(f"mmsi_{side}"), col(speed))).alias(
            f"{speed}_{side}"
        )
        for side in (1, 2)
        for speed in ("speed_before", "speed_after")
    ]
    return (
        vessel_stats.groupBy(*pass_columns)
        .agg(*speeds_by_side, count_if(is_affected).cast("int").alias("n_affected"))
        .filter(col("n_affected") > 0)
    )
