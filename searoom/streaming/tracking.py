"""Streaming jobs that track each vessel in event-time order, regardless of arrival order.

Pings are buffered until their minute is complete, so each batch consists of whole minutes that all
follow those of the previous batch. With each vessel's last fix from earlier batches, a micro-batch
can then use the same operators as the batch jobs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by
from pyspark.sql.streaming import StreamingQuery

from searoom.functions.clock import seconds_between, utc_date
from searoom.functions.geo import fix
from searoom.functions.ordering import latest_first_sort_fields, sortable_struct
from searoom.operators.cleaning import is_plausible_step, is_service_craft, is_under_way
from searoom.operators.encounters import (
    EVENT_COLUMNS,
    events_to_episodes,
    merge_episodes,
)
from searoom.operators.geofences import crossings, index_geofences
from searoom.operators.proximity import PAIR_KEY, find_candidates, get_minute_snapshots
from searoom.operators.receptions import (
    FLOOD_ROWS,
    PING_CORE,
    POSITION,
    get_tiebreak_columns,
    deduplicate_pings,
)
from searoom.operators.timeline import (
    SLICE,
    last_from_earlier_slices,
    group_by_slice,
    time_slice,
    with_slice_previous,
)
from searoom.settings import EPISODE_GAP_SECONDS, CleaningRules, ProximityRules
from searoom.sources.scratch import materialize
from searoom.sources.stored import upsert
from searoom.streaming.feed import filter_watermark_rows
from searoom.streaming.targets import BatchStateTable, StreamTarget

CLEAN_PING_SCHEMA = "mmsi bigint, timestamp timestamp, latitude double, longitude double, sog double, name string"
ALERT_SCHEMA = (
    "mmsi_1 bigint, name_1 string, mmsi_2 bigint, name_2 string, event_timestamp timestamp, "
    "event_latitude double, event_longitude double, pair_distance_nm double"
)
EPISODE_SCHEMA = (
    "mmsi_1 bigint, mmsi_2 bigint, started_at timestamp, ended_at timestamp, n_events bigint, "
    "min_distance double, closest_at timestamp"
)
CROSSING_SCHEMA = (
    "geofence_id bigint, mmsi bigint, timestamp timestamp, crossing string"
)

BatchHandler = Callable[[DataFrame, int], None]


def _start_ping_stream(
    watermark_rows: DataFrame,
    target: StreamTarget,
    handler: BatchHandler,
    last_fix_agg: Column,
    extra_columns: Sequence[str] = (),
    bucket_seconds: int = ProximityRules.bucket_seconds,
) -> StreamingQuery:
    """Pass ``handler`` batches deduplicated by vessel and timestamp, with a ``previous`` fix column.

    ``last_fix_agg`` aggregates a vessel's pings to the fix that its next ping is compared with.
    """
    vessel_key = ["mmsi"]
    last_fix_state = BatchStateTable(target, "last_fixes", keys=vessel_key)

    def process_batch(pings: DataFrame, batch_id: int) -> None:
        slices = group_by_slice(pings, vessel_key).agg(
            last_fix_agg.alias("tail"), count("*").alias("n_pings")
        )
        slices = materialize(slices, "slices")
        latest_fixes = slices.groupBy(vessel_key).agg(F.max("tail").alias("carried"))
        saved_fixes = last_fix_state.load(
            pings.sparkSession, batch_id, latest_fixes.schema
        )
        previous_fix = coalesce(last_from_earlier_slices("tail", vessel_key), "carried")
        slice_boundaries = slices.join(saved_fixes, vessel_key, "left").withColumn(
            "previous", previous_fix
        )
        # Deduplication and ordering share one shuffle, unless a skewed slice must be reduced first.
        if slices.filter(col("n_pings") > FLOOD_ROWS).isEmpty():
            pings = pings.repartition(*vessel_key, time_slice())
        sliced_pings = pings.withColumn(SLICE, time_slice())
        deduplicated = deduplicate_pings(
            sliced_pings, extra_columns, [SLICE], tail=last_fix_agg
        ).drop(SLICE)
        handler(
            with_slice_previous(
                deduplicated, slice_boundaries, vessel_key, col("tail")
            ).drop("tail"),
            batch_id,
        )
        last_fix_state.save(latest_fixes, batch_id)

    projected = watermark_rows.select(
        *PING_CORE, *get_tiebreak_columns(watermark_rows, extra_columns)
    )
    return target.for_each_settled(projected, process_batch, bucket_seconds)


def _start_clean_ping_stream(
    feed: DataFrame,
    target: StreamTarget,
    handler: BatchHandler,
    rules: CleaningRules,
    bucket_seconds: int,
) -> StreamingQuery:
    """Pass ``handler`` batches filtered by every cleaning rule that does not need full history."""

    def drop_jumps(steps: DataFrame, batch_id: int) -> None:
        handler(
            steps.filter(is_plausible_step(rules.max_speed_knots)).drop("previous"),
            batch_id,
        )

    watermark_rows = filter_watermark_rows(
        feed, wanted=~is_service_craft(rules) & is_under_way(rules)
    )
    return _start_ping_stream(
        watermark_rows,
        target,
        drop_jumps,
        F.max(fix()),
        ["sog", "name"],
        bucket_seconds,
    )


def _start_alert_stream(
    feed: DataFrame,
    target: StreamTarget,
    handler: BatchHandler,
    cleaning: CleaningRules,
    proximity: ProximityRules,
) -> StreamingQuery:
    def emit_alerts(clean_pings: DataFrame, batch_id: int) -> None:
        candidates = find_candidates(
            get_minute_snapshots(clean_pings, proximity), proximity, carry=["name"]
        )
        handler(candidates.select(*EVENT_COLUMNS), batch_id)

    return _start_clean_ping_stream(
        feed, target, emit_alerts, cleaning, proximity.bucket_seconds
    )


def start_jump_filter(
    feed: DataFrame, target: StreamTarget, rules: CleaningRules = CleaningRules()
) -> StreamingQuery:
    """Filter service craft, stationary statuses and GPS jumps out of the feed."""
    return _start_clean_ping_stream(
        feed, target, target.write_batch, rules, ProximityRules.bucket_seconds
    )


def start_proximity_alerts(
    feed: DataFrame,
    target: StreamTarget,
    cleaning: CleaningRules = CleaningRules(),
    proximity: ProximityRules = ProximityRules(),
) -> StreamingQuery:
    """Emit one finalized alert per minute for each pair of nearby vessels."""
    write_alerts = partial(target.write_batch, time="event_timestamp")
    return _start_alert_stream(feed, target, write_alerts, cleaning, proximity)


def start_episodes(
    feed: DataFrame,
    target: StreamTarget,
    cleaning: CleaningRules = CleaningRules(),
    proximity: ProximityRules = ProximityRules(),
    gap_seconds: int = EPISODE_GAP_SECONDS,
) -> StreamingQuery:
    """Upsert one row per encounter episode, from its first alert until the episode ends."""
    open_episodes = BatchStateTable(target, "open_episodes")

    def upsert_episodes(alerts: DataFrame, batch_id: int) -> None:
        new_episodes = events_to_episodes(alerts)
        partial_episodes = new_episodes.unionByName(
            open_episodes.load(new_episodes.sparkSession, batch_id, new_episodes.schema)
        )
        episodes = materialize(
            merge_episodes(partial_episodes, gap_seconds), "episodes"
        )
        updates = episodes.withColumn("utc_date", utc_date("started_at"))
        upsert(target.table_dir, updates, [*PAIR_KEY, "started_at"], "utc_date")
        idle_seconds = seconds_between(
            "ended_at", episodes.agg(F.max("ended_at")).scalar()
        )
        open_episodes.save(episodes.filter(idle_seconds <= gap_seconds), batch_id)

    return _start_alert_stream(feed, target, upsert_episodes, cleaning, proximity)


def start_geofence_crossings(
    feed: DataFrame, target: StreamTarget, geofences: DataFrame
) -> StreamingQuery:
    """Emit an event for each ping at which a vessel enters or exits a geofence."""
    geofence_index = index_geofences(geofences)

    def write_crossings(steps: DataFrame, batch_id: int) -> None:
        target.write_batch(crossings(steps, geofence_index), batch_id)

    last_fix_agg = min_by(
        fix(), sortable_struct([*latest_first_sort_fields("timestamp"), *POSITION])
    )
    return _start_ping_stream(
        filter_watermark_rows(feed), target, write_crossings, last_fix_agg
    )
