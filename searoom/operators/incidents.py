"""Cross-check manually reported incidents against vessel pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from searoom.functions.geo import distance_nm, point
from searoom.operators.proximity import PAIR_KEY
from searoom.operators.receptions import PING_CORE, POSITION
from searoom.operators.spatial import CUBE_KEY, with_cube, with_cubes_around
from searoom.operators.timeline import join_time_range
from searoom.operators.trajectories import (
    with_sequence_numbers,
    get_tracks_around_events,
)
from searoom.settings import TRAJECTORY_SECONDS


def deduplicate_incidents(reports: DataFrame, *columns: str) -> DataFrame:
    """Return one row per incident with its vessels, time and ``columns``.

    Redelivered reports are assumed to be exact duplicates.
    """
    return reports.select("incident_id", *PAIR_KEY, "occurred_at", *columns).distinct()


def get_incident_tracks(
    reports: DataFrame, clean_pings: DataFrame, window_seconds: int = TRAJECTORY_SECONDS
) -> DataFrame:
    """Return the involved vessels' clean pings around each incident time, numbered in ``seq``."""
    tracks = get_tracks_around_events(
        deduplicate_incidents(reports), clean_pings, "occurred_at", window_seconds
    )
    return with_sequence_numbers(tracks, ["incident_id"]).select(
        "incident_id", "seq", *clean_pings.columns
    )


def check_incident_detection(
    reports: DataFrame,
    pings: DataFrame,
    clean_pings: DataFrame,
    candidates: DataFrame,
    window_seconds: int = TRAJECTORY_SECONDS,
) -> DataFrame:
    """Report whether the proximity search detected each incident, or which step missed it."""
    incidents = deduplicate_incidents(reports)
    is_pair = coalesce(col("mmsi_1") != col("mmsi_2"), lit(False))
    pairs = incidents.filter(is_pair).withColumns(
        {"mmsi_1": least(*PAIR_KEY), "mmsi_2": greatest(*PAIR_KEY)}
    )

    def flag_both_present(tracks: DataFrame, flag_name: str) -> DataFrame:
        window_pings = get_tracks_around_events(
            pairs, tracks.select("mmsi", "timestamp"), "occurred_at", window_seconds
        )
        return window_pings.groupBy("incident_id").agg(
            (F.min("mmsi") < F.max("mmsi")).alias(flag_name)
        )

    events = candidates.withColumnRenamed("event_timestamp", "timestamp")
    candidate_stats = (
        join_time_range(
            pairs, "occurred_at", events, PAIR_KEY, window_seconds, window_seconds
        )
        .groupBy("incident_id")
        .agg(
            count("*").alias("n_candidates"),
            F.min("pair_distance_nm").alias("min_distance"),
        )
    )
    finding = (
        when(~is_pair, "no_pair")
        .when(col("n_candidates") > 0, "found")
        .when(~col("both_heard"), "no_reports")
        .when(~col("both_clean"), "cleaned_away")
        .otherwise("not_paired")
    )
    return (
        incidents.join(candidate_stats, "incident_id", "left")
        .join(flag_both_present(pings, "both_heard"), "incident_id", "left")
        .join(flag_both_present(clean_pings, "both_clean"), "incident_id", "left")
        .fillna({"n_candidates": 0, "both_heard": False, "both_clean": False})
        .select("incident_id", "n_candidates", "min_distance", finding.alias("finding"))
    )


def find_witnesses(
    reports: DataFrame,
    pings: DataFrame,
    radius_nm: float = 2.0,
    window_seconds: int = TRAJECTORY_SECONDS,
) -> DataFrame:
    """Find uninvolved vessels near each incident's reported position and time."""
    cube_side_nm = 1 + int(2 * radius_nm)
    incident_cubes = (
        deduplicate_incidents(reports, *POSITION)
        .dropna(subset=list(POSITION))
        .withColumns({"scene": point(), "cube_side": lit(cube_side_nm)})
        .drop(*POSITION)
        .transform(with_cubes_around, col("scene"), radius_nm)
    )
    indexed_pings = with_cube(pings.select(*PING_CORE), [cube_side_nm]).drop(
        "cube_side"
    )
    mmsi = col("mmsi")
    return (
        join_time_range(
            incident_cubes,
            "occurred_at",
            indexed_pings,
            CUBE_KEY,
            window_seconds,
            window_seconds,
        )
        .filter((mmsi != col("mmsi_1")) & ~mmsi.eqNullSafe(col("mmsi_2")))
        .withColumn("distance", distance_nm(col("scene"), point()))
        .filter(col("distance") <= radius_nm)
        .groupBy("incident_id", "mmsi")
        .agg(
            F.min("distance").alias("min_distance"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
