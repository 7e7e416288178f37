"""Summarise and rank proximity events.

An *encounter* is all events of two vessels under one combination of names. An *episode* is one
session of a pair's events, regardless of names. All selection uses aggregation or top-k, so a pair
that stays close for a whole year does not overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from searoom.functions.clock import utc_date
from searoom.functions.geo import speed_knots
from searoom.functions.ordering import unpack_struct
from searoom.functions.text import ship_category
from searoom.operators.proximity import PAIR_KEY
from searoom.operators.timeline import sessionise_periods
from searoom.settings import EPISODE_GAP_SECONDS

NAME_COLUMNS = ("name_1", "name_2")
EVENT_POSITION_COLUMNS = ("event_latitude", "event_longitude")
EVENT_COLUMNS = (
    "mmsi_1",
    "name_1",
    "mmsi_2",
    "name_2",
    "event_timestamp",
    *EVENT_POSITION_COLUMNS,
    "pair_distance_nm",
)
DEFAULT_TOP_N = 20


def _distance_sort_key(*payload: str) -> Column:
    """Return a struct that sorts events by ascending distance, then by timestamp."""
    return struct("pair_distance_nm", "event_timestamp", *payload)


def summarise_encounters_with_events(
    candidates: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each encounter's ``n_events``, ``min_distance`` and closest ``event`` as a struct."""
    return candidates.groupBy(*scope, *PAIR_KEY, *NAME_COLUMNS).agg(
        count("*").alias("n_events"),
        F.min("pair_distance_nm").alias("min_distance"),
        F.min(
            _distance_sort_key(*PAIR_KEY, *NAME_COLUMNS, *EVENT_POSITION_COLUMNS)
        ).alias("event"),
    )


def summarise_encounters(candidates: DataFrame) -> DataFrame:
    """Return each encounter's ``n_events`` and ``min_distance``. Null names group separately."""
    return summarise_encounters_with_events(candidates).drop("event")


def leaderboard(encounters: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` closest encounters with their ``place``; fewer events wins a tie."""
    order = [
        "min_distance",
        "n_events",
        *PAIR_KEY,
        *[asc_nulls_last(name) for name in NAME_COLUMNS],
    ]
    rank = row_number().over(Window.orderBy(*order))
    return encounters.orderBy(*order).limit(top_n).select(rank.alias("place"), "*")


def get_closest_encounter(encounters: DataFrame) -> DataFrame:
    """Return the closest encounter, breaking ties by highest event count."""
    name_order = [asc_nulls_last(name) for name in NAME_COLUMNS]
    return encounters.orderBy(
        "min_distance", desc("n_events"), *PAIR_KEY, *name_order
    ).limit(1)


def get_closest_pair_events(candidates: DataFrame) -> DataFrame:
    """Return all candidates for the closest encounter's vessel pair, regardless of names."""
    closest_pair = get_closest_encounter(summarise_encounters(candidates)).select(
        *PAIR_KEY
    )
    return candidates.join(broadcast(closest_pair), list(PAIR_KEY), "left_semi").select(
        candidates.columns
    )


def get_primary_events(encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the closest event of the top-ranked encounter's pair per scope, regardless of names.

    Takes the output of ``summarise_encounters_with_events``, and returns the scope columns,
    ``EVENT_COLUMNS`` and the scope's ``n_candidates``.
    """
    sort_key = struct("min_distance", -col("n_events"), *PAIR_KEY)
    pairs = encounters.groupBy(*scope, *PAIR_KEY).agg(
        F.min(sort_key).alias("rank"),
        F.min("event").alias("event"),
        F.sum("n_events").alias("n"),
    )
    return (
        pairs.groupBy(*scope)
        .agg(min_by("event", "rank").alias("event"), F.sum("n").alias("n_candidates"))
        .filter(isnotnull("event"))
        .select(*scope, *unpack_struct("event", EVENT_COLUMNS), "n_candidates")
    )


def primary_event(encounters: DataFrame) -> DataFrame:
    """Return the overall primary event's ``EVENT_COLUMNS``; empty if there are no encounters."""
    return get_primary_events(encounters).select(*EVENT_COLUMNS)


def get_closest_event_per_pair(
    candidates: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each pair's closest candidate with all its columns, taking the earliest on a tie."""
    keys = [*scope, *PAIR_KEY]
    sort_columns = ("pair_distance_nm", "event_timestamp")
    payload = [
        name for name in candidates.columns if name not in (*keys, *sort_columns)
    ]
    closest = candidates.groupBy(keys).agg(
        F.min(_distance_sort_key(*payload)).alias("event")
    )
    return closest.select(*keys, "event.*")


def rank_daily_closest_pairs(
    candidates: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank each UTC day's closest pairs. Spark applies ``top_n`` per task before the shuffle."""
    with_date = candidates.withColumn("utc_date", utc_date("event_timestamp"))
    daily_window = Window.partitionBy("utc_date").orderBy("pair_distance_nm", *PAIR_KEY)
    return (
        get_closest_event_per_pair(with_date, scope=["utc_date"])
        .withColumn("place", row_number().over(daily_window))
        .filter(col("place") <= top_n)
        .select("utc_date", "place", *PAIR_KEY, "event_timestamp", "pair_distance_nm")
    )


def events_to_episodes(events: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Convert each event to a single-event episode for ``merge_episodes``."""
    event_time = col("event_timestamp")
    return events.select(
        *PAIR_KEY,
        event_time.alias("started_at"),
        event_time.alias("ended_at"),
        lit(1).cast("bigint").alias("n_events"),
        col("pair_distance_nm").alias("min_distance"),
        event_time.alias("closest_at"),
        *totals,
    )


def merge_episodes(
    partial_episodes: DataFrame,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge each pair's non-overlapping episodes that are at most ``gap_seconds`` apart.

    The columns in ``totals`` are summed per merged episode.
    """
    aggregates = [F.min("since").alias("since"), F.min("closest").alias("closest")]
    aggregates += [F.sum(name).alias(name) for name in ("n_events", *totals)]
    packed = partial_episodes.withColumns(
        {"since": col("started_at"), "closest": struct("min_distance", "closest_at")}
    )
    return (
        sessionise_periods(packed, PAIR_KEY, "ended_at", gap_seconds, *aggregates)
        .groupBy(*PAIR_KEY, "session_no")
        .agg(F.max("ended_at").alias("ended_at"), *aggregates)
        .withColumnRenamed("since", "started_at")
        .select(*PAIR_KEY, "started_at", "ended_at", "n_events", "closest.*", *totals)
    )


def episodes(
    events: DataFrame,
    gap_seconds: int = EPISODE_GAP_SECONDS,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Sessionise each pair's events into episodes with time range, count and closest approach."""
    return merge_episodes(events_to_episodes(events, totals), gap_seconds, totals)


def find_sustained_proximity(
    events: DataFrame,
    min_minutes: int = 10,
    loitering_knots: float = 2.0,
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Find long episodes and classify them as ``loitering`` or ``in_company`` by net speed."""
    event = struct(
        col("event_timestamp").alias("timestamp"),
        col("event_latitude").alias("latitude"),
        col("event_longitude").alias("longitude"),
    )
    aggregates = [
        F.min("head").alias("head"),
        F.max("tail").alias("tail"),
        F.sum("n_minutes").alias("n_minutes"),
        F.sum("pair_distance_nm").alias("pair_distance_nm"),
    ]
    partial_episodes = events.withColumns(
        {"head": event, "tail": event, "n_minutes": lit(1)}
    )
    net_speed = speed_knots(col("head"), col("tail"))
    behaviour = when(net_speed < loitering_knots, "loitering").otherwise("in_company")
    return (
        sessionise_periods(
            partial_episodes, PAIR_KEY, "event_timestamp", gap_seconds, *aggregates
        )
        .groupBy(*PAIR_KEY, "session_no")
        .agg(*aggregates)
        .filter(col("n_minutes") >= min_minutes)
        .select(
            *PAIR_KEY,
            col("head.timestamp").alias("started_at"),
            col("tail.timestamp").alias("ended_at"),
            "n_minutes",
            (col("pair_distance_nm") / col("n_minutes")).alias("mean_distance_nm"),
            net_speed.alias("progress_knots"),
            behaviour.alias("behaviour"),
        )
    )


def build_ship_type_matrix(candidates: DataFrame) -> DataFrame:
    """Return event count, pair count and minimum distance per unordered pair of ship categories."""
    categories = [ship_category("ship_type_1"), ship_category("ship_type_2")]
    return candidates.groupBy(
        least(*categories).alias("type_a"), greatest(*categories).alias("type_b")
    ).agg(
        count("*").alias("n_events"),
        count_distinct(*PAIR_KEY).alias("n_pairs"),
        F.min("pair_distance_nm").alias("min_distance"),
    )
