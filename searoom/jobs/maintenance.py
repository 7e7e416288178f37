"""Incremental table updates for new, late-arriving and duplicate reports.

Each job creates its table on first use, writes only changed data, and is idempotent.
"""

import logging
from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, timestamp_seconds, when

from searoom.functions.clock import SECONDS_PER_DAY, period_index, utc_date
from searoom.functions.ordering import (
    latest_first_sort_fields,
    sortable_struct,
    unpack_struct,
)
from searoom.operators.cleaning import (
    clean_tracks,
    filter_valid_slices,
    summarise_slices,
)
from searoom.operators.encounters import NAME_COLUMNS, summarise_encounters_with_events
from searoom.operators.identity import merge_register_entries, to_register_entries
from searoom.operators.proximity import PAIR_KEY, find_candidates, get_minute_snapshots
from searoom.operators.receptions import POSITION, REPORTED
from searoom.operators.timeline import SLICE, SLICE_SECONDS
from searoom.settings import CleaningRules, ProximityRules
from searoom.sources.change_log import ChangeLog
from searoom.sources.scratch import scratch_scope, materialize
from searoom.sources.stored import (
    SHARD,
    truncate_partitions,
    merge_into,
    collect_partition_values,
    read_table,
    replace_partitions,
    shard_id,
)

log = logging.getLogger(__name__)

ENCOUNTER_KEY = (*PAIR_KEY, *NAME_COLUMNS)
ENCOUNTER_METRICS = ("n_events", "min_distance")


def merge_pings(table_dir: str, new_pings: DataFrame) -> DataFrame:
    """Upsert pings into a table partitioned by ``utc_date``, and return that table.

    Rows are deduplicated by vessel and timestamp, keeping the most recently received record.
    """
    value_cols = [*POSITION, *REPORTED, "received_at"]
    latest = F.min(
        sortable_struct([*latest_first_sort_fields("received_at"), *POSITION], REPORTED)
    )

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        grouped = existing.unionByName(incoming).groupBy(
            "timestamp", "mmsi", "utc_date"
        )
        deduped = grouped.agg(latest.alias("winner"))
        return deduped.select(
            "mmsi", "timestamp", *unpack_struct("winner", value_cols), "utc_date"
        )

    updates = new_pings.select(
        "mmsi", "timestamp", *value_cols, utc_date("timestamp").alias("utc_date")
    )
    merge_into(table_dir, updates, "utc_date", merge_latest)
    return read_table(new_pings.sparkSession, table_dir, updates.schema)


def update_register(table_dir: str, static_reports: DataFrame) -> DataFrame:
    """Upsert static reports into the vessel register (a ``ChangeLog``), and return the register.

    Only entries for vessels present in ``static_reports`` are written.
    """
    spark = static_reports.sparkSession
    register = ChangeLog(table_dir, ["mmsi"])
    incoming = to_register_entries(static_reports)
    incoming_keys = incoming.select("mmsi").distinct()
    existing = register.read(spark, incoming.schema).join(
        incoming_keys, "mmsi", "left_semi"
    )
    register.upsert(merge_register_entries(existing.unionByName(incoming)))
    return register.read(spark, incoming.schema)


def diff_encounters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two versions of the encounter table."""

    def pack_metrics(encounters: DataFrame, version: str) -> DataFrame:
        return encounters.select(
            *ENCOUNTER_KEY, struct(*ENCOUNTER_METRICS).alias(version)
        )

    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    metric_cols = [
        col(f"{version}.{name}").alias(f"{version}_{name}")
        for version in ("old", "new")
        for name in ENCOUNTER_METRICS
    ]
    return (
        pack_metrics(old, "old")
        .unionByName(pack_metrics(new, "new"), allowMissingColumns=True)
        .groupBy(*ENCOUNTER_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*ENCOUNTER_KEY, change_kind.alias("change_kind"), *metric_cols)
    )


def store_encounters(table_dir: str, encounters: DataFrame) -> DataFrame:
    """Sync the stored table to ``encounters`` by rewriting changed shards, and return the diff."""
    spark = encounters.sparkSession
    with scratch_scope() as materialize_output:
        new = materialize(
            encounters.withColumn(SHARD, shard_id(*PAIR_KEY)), "encounters"
        )
        changes = materialize_output(
            diff_encounters(read_table(spark, table_dir, new.schema), new), "changes"
        )
        changed_shards = collect_partition_values(
            changes.withColumn(SHARD, shard_id(*PAIR_KEY)), SHARD
        )
        replace_partitions(
            new.filter(col(SHARD).isin(changed_shards)), table_dir, SHARD
        )
        truncate_partitions(
            new, table_dir, SHARD, changed_shards - collect_partition_values(new, SHARD)
        )
    return changes


def _day_index(timestamp: Column | str) -> Column:
    return period_index(timestamp, SECONDS_PER_DAY).alias("day")


def _filter_by_days(pings: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter pings to the given days, using timestamp ranges to allow predicate pushdown."""
    first_days = sorted(day for day in days if day - 1 not in days)
    last_days = sorted(day for day in days if day + 1 not in days)

    def day_start(day: int) -> Column:
        return timestamp_seconds(lit(day * SECONDS_PER_DAY))

    ts = col("timestamp")
    ranges = [
        (ts >= day_start(first)) & (ts < day_start(last + 1))
        for first, last in zip(first_days, last_days)
    ]
    return pings.filter(reduce(or_, ranges, lit(False)))


def _find_changed_days(old: DataFrame, new: DataFrame) -> set[int]:
    """Return the days on which a vessel's validity or carried-forward position fix changed."""
    changed_slices = (
        old.union(new).groupBy(old.columns).count().filter(col("count") == 1)
    )
    slice_start = timestamp_seconds(col(SLICE) * SLICE_SECONDS)
    return collect_partition_values(
        changed_slices.select(_day_index(slice_start)), "day"
    )


def refresh_encounters(
    table_dir: str,
    history: DataFrame,
    arrivals: DataFrame,
    cleaning: CleaningRules = CleaningRules(),
    proximity: ProximityRules = ProximityRules(),
) -> DataFrame:
    """Incrementally update the encounter table with ``arrivals``, and return the changes.

    ``history`` holds all pings, including ``arrivals``, but only the affected days are read: days
    with new pings, and days on which a new ping changes a ping's predecessor or the result of a
    vessel's median or length check. Slice summaries and daily aggregates are stored as state in
    hidden subdirectories, so the rules must not change between runs. To recover from a crash,
    rerun the same refresh.
    """
    spark = history.sparkSession
    daily_dir = f"{table_dir}/_state/days"
    summary_log = ChangeLog(f"{table_dir}/_state/slices", ["mmsi", SLICE])
    incoming_days = collect_partition_values(
        arrivals.select(_day_index("timestamp")), "day"
    )
    with scratch_scope():
        new_slices = materialize(
            summarise_slices(_filter_by_days(history, incoming_days), cleaning),
            "slices",
        )
        stored_slices = summary_log.read(spark, new_slices.schema)
        merged_slices = stored_slices.join(
            new_slices, ["mmsi", SLICE], "left_anti"
        ).unionByName(new_slices)
        valid_slices = materialize(
            filter_valid_slices(merged_slices, cleaning), "slices"
        )
        affected_days = incoming_days | _find_changed_days(
            filter_valid_slices(stored_slices, cleaning), valid_slices
        )
        log.info("Searching %d days for encounters", len(affected_days))

        tracks = clean_tracks(
            _filter_by_days(history, affected_days),
            cleaning,
            keep=["name"],
            slices=valid_slices,
        )
        candidates = find_candidates(
            get_minute_snapshots(tracks, proximity), proximity, carry=["name"]
        )
        with_day = candidates.select("*", _day_index("event_timestamp"))
        daily = materialize(
            summarise_encounters_with_events(with_day, ["day"]).drop("event"), "days"
        )
        replace_partitions(daily, daily_dir, "day")
        truncate_partitions(
            daily,
            daily_dir,
            "day",
            affected_days - collect_partition_values(daily, "day"),
        )
        summary_log.upsert(new_slices)

    grouped = read_table(spark, daily_dir, daily.schema).groupBy(*ENCOUNTER_KEY)
    aggregates = [
        F.sum("n_events").alias("n_events"),
        F.min("min_distance").alias("min_distance"),
    ]
    return store_encounters(table_dir, grouped.agg(*aggregates))
