"""Streaming aggregation jobs. Spark partially aggregates a hot key's rows before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, window
from pyspark.sql.streaming import StreamingQuery

from searoom.functions.geo import grid_indexes, point
from searoom.functions.ordering import (
    latest_first_sort_fields,
    sortable_struct,
    unpack_struct,
)
from searoom.operators.receptions import (
    PING_CORE,
    POSITION,
    REPORTED,
    repartition_by_slice,
)
from searoom.operators.timeline import SLICE
from searoom.operators.traffic import SQUARE_KEY
from searoom.settings import SIGNAL_GAP_SECONDS, GRID_CELL_DEGREES
from searoom.sources.change_log import ChangeLog
from searoom.streaming.feed import (
    drop_heartbeats,
    filter_watermark_rows,
    filter_late_pings,
    filter_on_time_pings,
)
from searoom.streaming.targets import StreamTarget

_FIX_SCHEMA = (
    "mmsi bigint, timestamp timestamp, latitude double, longitude double, sog double"
)
DEDUPLICATED_PING_SCHEMA = f"{_FIX_SCHEMA}, navigational_status string, name string, ship_type string, received_at timestamp"
LATEST_POSITION_SCHEMA = f"{_FIX_SCHEMA}, navigational_status string, n_pings bigint"
BLACKOUT_SCHEMA = (
    "mmsi bigint, silent_from timestamp, latitude double, longitude double, sog double"
)
TRAFFIC_SCHEMA = (
    "window_start timestamp, lat_index bigint, lon_index bigint, n_pings bigint, "
    "n_vessels bigint, max_sog double"
)


def start_deduplication(
    feed: DataFrame, target: StreamTarget, late_target: StreamTarget
) -> list[StreamingQuery]:
    """Deduplicate on-time pings, keeping the first received. Route late ones to ``late_target``."""
    value_columns = [*POSITION, *REPORTED, "received_at"]
    first_received = F.min(sortable_struct(["received_at", *POSITION], REPORTED)).alias(
        "first"
    )

    def write_deduplicated(pings: DataFrame, batch_id: int) -> None:
        aggregated = (
            repartition_by_slice(pings)
            .groupBy("timestamp", "mmsi", SLICE)
            .agg(first_received)
        )
        deduplicated = aggregated.select(
            "mmsi", "timestamp", *unpack_struct("first", value_columns)
        )
        target.write_batch(deduplicated, batch_id, time=None)

    watermark_rows = filter_watermark_rows(feed).select(
        "mmsi", "timestamp", *value_columns
    )
    return [
        target.for_each_settled(watermark_rows, write_deduplicated),
        late_target.append(filter_late_pings(feed)),
    ]


def start_latest_positions(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain one row per vessel with its latest ping, regardless of arrival delay.

    Each batch upserts only the changed vessels. Read the table with ``read_latest_positions``.
    """
    detail_columns = ["sog", "navigational_status"]
    # Include mmsi in the struct because Spark 4.1 cannot cache a batch sorted by its grouping key.
    latest_ping = F.min(
        sortable_struct(
            ["mmsi", *latest_first_sort_fields("timestamp"), *POSITION], detail_columns
        )
    )
    latest_positions = (
        drop_heartbeats(feed)
        .groupBy("mmsi")
        .agg(latest_ping.alias("newest"), count("*").alias("n_pings"))
        .select(*unpack_struct("newest", [*PING_CORE, *detail_columns]), "n_pings")
    )
    table = ChangeLog(target.table_dir, ["mmsi"])
    return target.for_each_batch(
        latest_positions, lambda updates, _: table.upsert(updates), "update"
    )


def read_latest_positions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table maintained by ``start_latest_positions``."""
    return ChangeLog(table_dir, ["mmsi"]).read(spark, LATEST_POSITION_SCHEMA)


def start_blackout_alerts(
    feed: DataFrame,
    target: StreamTarget,
    min_sog: float = 0.5,
    silence_seconds: int = SIGNAL_GAP_SECONDS,
) -> StreamingQuery:
    """Emit an alert with a moving vessel's last ping before a signal gap.

    The alert fires when Spark closes the session window, so no on-time ping can still fill the gap.
    """
    last_ping = F.min(
        sortable_struct([*latest_first_sort_fields("timestamp"), *POSITION], ["sog"])
    ).alias("last")
    alerts = (
        filter_on_time_pings(feed)
        .groupBy("mmsi", session_window("timestamp", f"{silence_seconds} seconds"))
        .agg(last_ping)
        .filter(col("last.sog") >= min_sog)
        .select("mmsi", *unpack_struct("last", ["timestamp", *POSITION, "sog"]))
        .withColumnRenamed("timestamp", "silent_from")
    )
    return target.append(alerts)


def start_traffic_windows(
    feed: DataFrame,
    target: StreamTarget,
    length: str = "1 hour",
    step: str = "15 minutes",
    degrees: float = GRID_CELL_DEGREES,
) -> StreamingQuery:
    """Count pings and vessels per grid cell in sliding windows.

    ``length`` must be a multiple of ``step``. Pings are pre-aggregated per vessel and ``step``, and
    only those panes are expanded into the overlapping windows. Each window then has one row per
    cell and vessel, so vessel counts are exact.
    """
    aggregations = [
        F.sum("n_pings").alias("n_pings"),
        F.max("max_sog").alias("max_sog"),
    ]
    panes = (
        filter_on_time_pings(feed)
        .groupBy(window("timestamp", step), *grid_indexes(point(), degrees), "mmsi")
        .agg(count("*").alias("n_pings"), F.max("sog").alias("max_sog"))
    )
    per_vessel = panes.groupBy(window("window", length, step), *SQUARE_KEY, "mmsi").agg(
        *aggregations
    )
    per_cell = per_vessel.groupBy("window", *SQUARE_KEY).agg(
        *aggregations, count("*").alias("n_vessels")
    )
    traffic = per_cell.select(col("window.start").alias("window_start"), "*")
    return target.append(traffic.drop("window"))
