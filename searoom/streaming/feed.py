"""The live feed: a directory where Parquet files of pings land in arrival order.

Results are emitted as the watermark advances, based on the maximum event time of on-time pings. A
*heartbeat* is a row with a null MMSI that only advances the watermark of an idle or finished feed.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from searoom.operators.receptions import delay_seconds
from searoom.settings import MAX_DELAY_SECONDS
from searoom.sources.stored import create_local_df
from searoom.sources.tables import PING_SCHEMA

END_OF_FEED = datetime(2200, 1, 1, tzinfo=timezone.utc)


def read_feed(
    spark: SparkSession, feed_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream, oldest files first, at most ``files_per_batch`` per batch."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(PING_SCHEMA).options(**options).parquet(feed_dir)


def send_heartbeat(
    spark: SparkSession, feed_dir: str, timestamp: datetime = END_OF_FEED
) -> None:
    """Signal that all pings received before ``timestamp`` have landed. The default ends the feed."""
    heartbeat = create_local_df(
        spark, [{"timestamp": timestamp, "received_at": timestamp}], PING_SCHEMA
    )
    heartbeat.write.mode("append").parquet(feed_dir)


def drop_heartbeats(feed: DataFrame) -> DataFrame:
    """Remove heartbeat rows from the feed."""
    return feed.filter(isnotnull("mmsi"))


def _is_on_time(max_delay_seconds: int) -> Column:
    return delay_seconds().between(0, max_delay_seconds)


def filter_late_pings(
    feed: DataFrame, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Return pings that arrived after the maximum delay or before their own timestamp."""
    return drop_heartbeats(feed).filter(~_is_on_time(max_delay_seconds))


def filter_watermark_rows(
    feed: DataFrame,
    wanted: Column | None = None,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Return rows that advance the watermark: heartbeats and on-time pings matching ``wanted``."""
    if wanted is not None:
        feed = feed.filter(wanted | isnull("mmsi"))
    return feed.filter(_is_on_time(max_delay_seconds))


def filter_on_time_pings(
    feed: DataFrame,
    wanted: Column | None = None,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Return on-time pings, with a watermark on ``timestamp`` that drops none of them.

    Lateness is a property of the row, so results do not depend on how the feed is batched. Pass
    any filter as ``wanted``: a downstream filter could be pushed down and drop the heartbeats.
    """
    # Spark counts a row at the watermark as late, hence the extra second.
    watermarked = filter_watermark_rows(feed, wanted, max_delay_seconds).withWatermark(
        "timestamp", f"{max_delay_seconds + 1} seconds"
    )
    # Heartbeats must advance the watermark before they are dropped. Spark would push a predicate
    # on mmsi alone below the watermark, but not one that also references the event time.
    return watermarked.dropna(subset=["mmsi", "timestamp"])
