"""Streaming sinks and the state persisted between micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, unix_seconds, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from searoom.functions.clock import utc_date
from searoom.session import overridden
from searoom.settings import MAX_DELAY_SECONDS
from searoom.sources.change_log import ChangeLog
from searoom.sources.scratch import cached, scratch_scope
from searoom.sources.stored import overwrite_partitions
from searoom.streaming.feed import drop_heartbeats

# How often a running query is checked for dropped pings.
POLL_INTERVAL_SECONDS = 2

# Without this setting, session windows are not merged locally before the shuffle.
MERGE_SESSIONS_LOCALLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class FeedOutOfOrderError(RuntimeError):
    """On-time pings landed behind the watermark and are missing from the results."""


class MonitoredQuery(StreamingQuery):
    """A streaming query that raises an error instead of silently dropping pings."""

    def __init__(
        self, query: StreamingQuery, data_loss_event: Event | None = None
    ) -> None:
        super().__init__(query._jsq)
        self._lost = data_loss_event or Event()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        """Wait for termination, but stop and raise if the watermark dropped any rows."""
        while True:
            terminated = super().awaitTermination(timeout or POLL_INTERVAL_SECONDS)
            state_operators = [
                op for progress in self.recentProgress for op in progress.stateOperators
            ]
            if self._lost.is_set() or any(
                op.numRowsDroppedByWatermark for op in state_operators
            ):
                self.stop()
                raise FeedOutOfOrderError(
                    "Pings landed after the feed was closed, or out of their order of arrival. "
                    "Run the job on a feed in the right order, with a new checkpoint."
                )
            if terminated or timeout:
                return terminated if timeout else None


@dataclass(frozen=True)
class StreamTarget:
    """A stream's output table and checkpoint, both on shared storage.

    With a trigger ``interval`` such as ``"1 minute"``, the stream runs until stopped. Without one,
    it processes the available data and then stops. For a job that uses Spark's state store,
    ``partitions`` overrides the session's shuffle partition count. The count is fixed on the first
    run, and each partition writes state files in every batch.
    """

    table_dir: str
    checkpoint_dir: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        data_loss_event: Event | None = None,
    ) -> StreamingQuery:
        """Start a writer with this target's checkpoint, trigger and partitions."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {MERGE_SESSIONS_LOCALLY: "true"}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        writer = writer.options(checkpointLocation=self.checkpoint_dir).trigger(
            **trigger
        )
        # A query copies the session settings when it starts.
        with overridden(spark, settings):
            return MonitoredQuery(writer.start(), data_loss_event)

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Start appending the stream's finalized rows to the table."""
        writer = stream.writeStream.format("parquet").options(path=self.table_dir)
        return self.start(stream.sparkSession, writer)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start passing each non-empty batch to ``handler``, cached for repeated reads.

        The last batch is replayed after a failure, so ``handler`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df), scratch_scope():
                if batch_df.count():
                    handler(batch_df, batch_id)

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self.start(stream.sparkSession, writer)

    def for_each_settled(
        self,
        watermark_rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        bucket_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start passing pings to ``handler`` once their timestamp or time bucket is finalized.

        Expects the output of ``filter_watermark_rows``. Only the last few minutes, which can still
        receive on-time pings, are buffered for a later batch. Spark's state store would first load
        the entire backlog, using a fixed number of tasks.
        ``handler`` may read its input multiple times and must be idempotent.
        """
        pending_state = BatchStateTable(self, "waiting")
        data_loss_event = Event()
        event_seconds = unix_seconds("timestamp")
        is_new = col("is_new")

        def get_cutoff(max_event_seconds: Column) -> Column:
            # As in Spark's aggregations, a timestamp or window end equal to the watermark is final.
            watermark = max_event_seconds - MAX_DELAY_SECONDS - 1
            if bucket_seconds is None:
                return watermark + 1
            return floor(watermark / bucket_seconds) * bucket_seconds

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            pending_df = pending_state.load(
                batch_df.sparkSession, batch_id, batch_df.schema
            )
            df = batch_df.withColumn("is_new", lit(True))
            df = df.unionByName(pending_df.withColumn("is_new", lit(False)))
            # The row with the maximum event time is always buffered, so it gives the last cutoff.
            start, cutoff, earliest = df.agg(
                get_cutoff(F.max(when(~is_new, event_seconds))),
                get_cutoff(F.max(event_seconds)),
                F.min(when(isnotnull("mmsi"), event_seconds)),
            ).first()
            if cutoff is None:
                return
            df = df.drop("is_new")
            earliest = cutoff if earliest is None else earliest
            start = earliest if start is None else max(start, earliest)
            if start < cutoff:
                with scratch_scope():
                    handler(
                        drop_heartbeats(df).filter(
                            event_seconds.between(start, cutoff - 1)
                        ),
                        batch_id,
                    )
            pending_state.save(df.filter(event_seconds >= cutoff), batch_id)
            if earliest < start:
                data_loss_event.set()

        writer = watermark_rows.writeStream.foreachBatch(process_batch)
        return replace(self, partitions=None).start(
            watermark_rows.sparkSession, writer, data_loss_event
        )

    def write_batch(
        self, df: DataFrame, batch_id: int, time: str | None = "timestamp"
    ) -> None:
        """Write a batch partitioned by date and batch, so only a replay of it overwrites its rows.

        The partition value includes the checkpoint's query ID, since batch IDs restart from zero
        with a new checkpoint. If ``time`` is None, there is no date partition, avoiding a shuffle.
        """
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        date_partition = {"utc_date": utc_date(time)} if time else {}
        partition_columns = {**date_partition, "batch": lit(f"{query_id}-{batch_id}")}
        output_df = df.withColumns(partition_columns)
        rebalanced_df = (
            output_df.hint("rebalance", *date_partition)
            if date_partition
            else output_df
        )
        overwrite_partitions(rebalanced_df, self.table_dir, *partition_columns)


class BatchStateTable:
    """A versioned table of state between micro-batches, stored in the checkpoint directory.

    Spark's state store would send all of a key's rows to one task. Storing state as a table lets a
    batch use the regular operators, which spread a hot key over many tasks. A replayed batch reads
    the same version as its first attempt.
    """

    def __init__(
        self, target: StreamTarget, name: str, keys: Sequence[str] = ()
    ) -> None:
        self._table = ChangeLog(f"{target.checkpoint_dir}/carry-over/{name}", keys)

    def load(self, spark: SparkSession, batch_id: int, schema: StructType) -> DataFrame:
        """Load the state saved by batches before ``batch_id``, which is initially empty."""
        return self._table.read(spark, schema, before=batch_id)

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` into the state by key, or replace the entire state if there are no keys."""
        self._table.upsert(df, version=batch_id)
