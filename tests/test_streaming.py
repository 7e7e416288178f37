"""Tests that run each streaming job on a synthetic feed, restarting it after every input batch."""

import json
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from searoom.sources.stored import read_table, create_local_df
from searoom.sources.tables import PING_SCHEMA, SCHEMAS
from searoom.streaming import summaries, tracking
from searoom.streaming.feed import read_feed, send_heartbeat
from searoom.streaming.targets import (
    MERGE_SESSIONS_LOCALLY,
    BatchStateTable,
    FeedOutOfOrderError,
    StreamTarget,
)
from tests.hot_keys import simulate_large_tables, max_task_row_fraction
from tests.made_up import SECONDS_PER_DAY, timestamp_at, ping, rows, write_parquet


class StreamHarness:
    """Test harness that manages a streaming job's input directory and output table."""

    def __init__(self, spark, base_dir, start, schema: str, *output_columns: str):
        self._spark = spark
        self._start = start
        self._schema = schema
        self._shown = output_columns
        self._feed = base_dir / "feed"
        self._file_numbers = count()
        self._feed.mkdir()
        self.target = StreamTarget(
            str(base_dir / "table"), str(base_dir / "checkpoint")
        )

    def after(self, *pings: dict, close: bool = False) -> list[tuple]:
        """Write pings to the feed, process all available input, and return the full sorted output."""
        if pings:
            write_parquet(
                self._feed / f"{next(self._file_numbers)}.parquet", pings, PING_SCHEMA
            )
        if close:
            send_heartbeat(self._spark, str(self._feed))
        queries = self._start(read_feed(self._spark, str(self._feed)), self.target)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
        if self._start is summaries.start_latest_positions:
            output_df = summaries.read_latest_positions(
                self._spark, self.target.table_dir
            )
        else:
            output_df = read_table(self._spark, self.target.table_dir, self._schema)
        return sorted(
            tuple(row.values()) for row in rows(output_df.select(*self._shown))
        )


def test_deduplication_keeps_first_record_and_quarantines_late_pings(spark, tmp_path):
    late_target = StreamTarget(
        str(tmp_path / "late"), str(tmp_path / "late-checkpoint")
    )

    def start(feed_df, target):
        return summaries.start_deduplication(feed_df, target, late_target)

    stream = StreamHarness(
        spark, tmp_path, start, summaries.DEDUPLICATED_PING_SCHEMA, "mmsi", "name"
    )
    initial_pings = [
        ping(1, -5, name="FIRST"),
        ping(1, -5, 50.0, delay=9),
        ping(3, 600, delay=0),
    ]
    assert stream.after(*initial_pings, ping(2, 0, delay=600, name=None)) == [
        (1, "FIRST")
    ]
    # This duplicate ties with a ping in the previous batch and arrives exactly at the lateness limit.
    boundary_ping = ping(2, 0, delay=600, name="NAMED")
    result = stream.after(
        boundary_ping, ping(4, 0, delay=601), ping(5, 900, delay=-1), close=True
    )
    assert result == [(1, "FIRST"), (2, "NAMED"), (3, "V3")]
    assert sorted(
        row.mmsi for row in spark.read.parquet(late_target.table_dir).collect()
    ) == [4, 5]


def test_backlog_deduplication_scales_beyond_initial_partition_count(spark, tmp_path):
    late_target = StreamTarget(
        str(tmp_path / "late"), str(tmp_path / "late-checkpoint")
    )

    def start(feed_df, target):
        return summaries.start_deduplication(
            feed_df, replace(target, partitions=1), late_target
        )

    stream = StreamHarness(
        spark, tmp_path, start, summaries.DEDUPLICATED_PING_SCHEMA, "timestamp"
    )
    backlog = [
        ping(step, 60 * step, delay=delay) for step in range(200) for delay in (1, 2)
    ]
    with simulate_large_tables(spark):
        assert stream.after(*backlog, close=True) == [
            (timestamp_at(60 * step),) for step in range(200)
        ]
    assert (
        max_task_row_fraction(
            spark.read.parquet(stream.target.table_dir), input_file_name()
        )
        < 1 / 3
    )


def test_jump_filter_uses_event_time_order_across_restarts_and_crash(
    spark, tmp_path, monkeypatch
):
    start = tracking.start_jump_filter
    schema = tracking.CLEAN_PING_SCHEMA
    stream = StreamHarness(spark, tmp_path, start, schema, "mmsi", "timestamp")
    excluded_pings = [ping(3, 0, ship_type="Tug"), ping(3, 1, navigational_status=None)]
    assert stream.after(
        ping(1, 0, 0.0, 0.0), *excluded_pings, ping(2, SECONDS_PER_DAY + 60)
    ) == [(1, timestamp_at(0))]

    original_save = BatchStateTable.save

    def crash_after_saving(self, state, batch_id):
        original_save(self, state, batch_id)
        raise InterruptedError

    # Vessel 1 cannot have travelled this far in a day. Vessel 2's first ping arrives after its second.
    out_of_order_ping = ping(2, SECONDS_PER_DAY, 56.0, delay=300)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchStateTable, "save", crash_after_saving)
        stream.after(
            ping(1, SECONDS_PER_DAY + 100),
            ping(1, SECONDS_PER_DAY + 160),
            out_of_order_ping,
            close=True,
        )
    assert stream.after() == [
        (1, timestamp_at(0)),
        (1, timestamp_at(SECONDS_PER_DAY + 160)),
        (2, timestamp_at(SECONDS_PER_DAY)),
    ]
    stream_id = json.loads((tmp_path / "checkpoint" / "metadata").read_text())["id"]
    batch_dirs = list(tmp_path.glob("table/utc_date=*/batch=*"))
    assert {batch_dir.parent.name[-10:] for batch_dir in batch_dirs} == {
        "2021-12-22",
        "2021-12-23",
    }
    assert all(stream_id in batch_dir.name for batch_dir in batch_dirs)


@pytest.mark.parametrize(
    "start", [tracking.start_jump_filter, summaries.start_blackout_alerts]
)
def test_ping_after_feed_close_raises_out_of_order_error(spark, tmp_path, start):
    stream = StreamHarness(spark, tmp_path, start, "mmsi bigint", "mmsi")
    assert stream.after(ping(1, 0), close=True) == [(1,)]
    with pytest.raises(FeedOutOfOrderError):
        stream.after(ping(2, 60))


def test_proximity_alert_waits_for_earliest_ping_in_minute(spark, tmp_path):
    start = tracking.start_proximity_alerts
    schema = tracking.ALERT_SCHEMA
    stream = StreamHarness(
        spark, tmp_path, start, schema, "mmsi_1", "mmsi_2", "event_timestamp"
    )
    assert (
        stream.after(ping(1, 0), ping(2, 50, 55.2255), ping(3, 620, 50.0, delay=0))
        == []
    )
    assert stream.after(ping(2, 30, 55.2255, delay=595), close=True) == [
        (1, 2, timestamp_at(15))
    ]


def test_open_episode_is_emitted_then_extended(spark, tmp_path):
    def make_encounter(second: int) -> list[dict]:
        return [ping(1, second), ping(2, second, 55.2255)]

    start = tracking.start_episodes
    schema = tracking.EPISODE_SCHEMA
    stream = StreamHarness(
        spark, tmp_path, start, schema, "started_at", "ended_at", "n_events"
    )
    partial_result = stream.after(
        *make_encounter(-120), *make_encounter(480), ping(3, 900, 50.0)
    )
    assert partial_result == [(timestamp_at(-120), timestamp_at(-120), 1)]
    result = stream.after(*make_encounter(1081), close=True)
    assert result == [
        (timestamp_at(-120), timestamp_at(480), 2),
        (timestamp_at(1081), timestamp_at(1081), 1),
    ]


def test_episodes_buffer_only_last_minutes_of_backlog(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, tracking.start_episodes, tracking.EPISODE_SCHEMA, "n_events"
    )
    backlog = [
        ping(mmsi, 60 * step, 55.225 + mmsi / 2000)
        for mmsi in (1, 2)
        for step in range(99)
    ]
    assert stream.after(*backlog) == [(87,)]
    assert not list(tmp_path.glob("checkpoint/state/*"))
    assert spark.read.parquet(f"{tmp_path}/checkpoint/carry-over/waiting").count() == 24
    assert stream.after(close=True) == [(99,)]


def test_geofence_entries_and_exits_alternate_across_reporting_gaps(spark, tmp_path):
    circle = {
        "geofence_id": 7,
        "center_latitude": 55,
        "center_longitude": 14.245,
        "radius_nm": 1,
    }

    def start(feed_df, target):
        geofences_df = create_local_df(spark, [circle], SCHEMAS["geofences"])
        return tracking.start_geofence_crossings(feed_df, target, geofences_df)

    stream = StreamHarness(
        spark, tmp_path, start, tracking.CROSSING_SCHEMA, "timestamp", "crossing"
    )
    # When two positions share a timestamp, the one with the lower latitude is used.
    assert stream.after(ping(1, 0, 55.0), ping(1, 0, 56.0), ping(2, 900)) == [
        (timestamp_at(0), "enter")
    ]
    next_day_pings = [
        ping(1, SECONDS_PER_DAY, 55.0),
        ping(1, SECONDS_PER_DAY + 9, 55.0),
        ping(1, SECONDS_PER_DAY + 5, 56.0, delay=60),
    ]
    result = stream.after(*next_day_pings, close=True)
    assert result == [
        (timestamp_at(0), "enter"),
        (timestamp_at(SECONDS_PER_DAY + 5), "exit"),
        (timestamp_at(SECONDS_PER_DAY + 9), "enter"),
    ]


def test_blackout_alert_is_emitted_when_watermark_passes_gap_threshold(spark, tmp_path):
    start = summaries.start_blackout_alerts
    schema = summaries.BLACKOUT_SCHEMA
    stream = StreamHarness(spark, tmp_path, start, schema, "mmsi", "silent_from")
    pings_before_gap = [
        ping(1, 0),
        ping(2, 0),
        ping(3, 0),
        ping(4, 0, sog=0.4),
        ping(5, 0, sog=None),
    ]
    assert stream.after(*pings_before_gap, ping(9, 2400, delay=0)) == []
    pings_after_gap = [ping(2, 1800, delay=600, sog=None), ping(3, 1801, delay=600)]
    assert stream.after(*pings_after_gap, ping(9, 2401, delay=0)) == [
        (1, timestamp_at(0)),
        (3, timestamp_at(0)),
    ]
    assert spark.conf.get(MERGE_SESSIONS_LOCALLY) == "false"


def test_late_ping_is_counted_but_does_not_update_latest_position(spark, tmp_path):
    start = summaries.start_latest_positions
    schema = summaries.LATEST_POSITION_SCHEMA
    stream = StreamHarness(
        spark, tmp_path, start, schema, "mmsi", "latitude", "n_pings"
    )
    unchanged_rows = [(mmsi, 1.0, 1) for mmsi in range(3, 40)]
    stream.after(*[ping(mmsi, 0, 1.0) for mmsi in range(1, 40)])
    result = stream.after(
        ping(1, -SECONDS_PER_DAY, 2.0, delay=2 * SECONDS_PER_DAY),
        ping(2, SECONDS_PER_DAY, 2.0),
        close=True,
    )
    assert result == [(1, 1.0, 2), (2, 2.0, 2), *unchanged_rows]
    version_counts_df = (
        spark.read.parquet(stream.target.table_dir).groupBy("version").count()
    )
    assert dict(version_counts_df.collect()) == {0: 39, 1: 2}


def test_ping_is_counted_in_four_sliding_traffic_windows(spark, tmp_path):
    start = summaries.start_traffic_windows
    schema = summaries.TRAFFIC_SCHEMA
    stream = StreamHarness(
        spark, tmp_path, start, schema, "window_start", "n_pings", "n_vessels"
    )
    stream.after(ping(1, 899), ping(1, 899))
    result = stream.after(
        ping(1, 900), ping(2, 900), ping(3, 900, delay=601), close=True
    )
    shared_windows = [(timestamp_at(second), 4, 2) for second in (-1800, -900, 0)]
    assert result == [
        (timestamp_at(-2700), 2, 1),
        *shared_windows,
        (timestamp_at(900), 2, 2),
    ]


def test_shuffle_partitions_are_configurable_per_stream(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, summaries.start_blackout_alerts, "mmsi bigint", "mmsi"
    )
    stream.target = replace(stream.target, partitions=2)
    assert stream.after(ping(1, 0), close=True) == [(1,)]
    assert sorted(path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")) == [
        "0",
        "1",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batch_state_retains_only_versions_needed_for_retry(spark, tmp_path):
    state = BatchStateTable(StreamTarget("unused", str(tmp_path)), "numbers")
    for batch_id in (1, 3, 10, 11):
        state.save(spark.range(batch_id), batch_id)
    assert {path.name for path in tmp_path.glob("*/numbers/*")} == {
        "version=10",
        "version=11",
    }
    assert state.load(spark, 11, spark.range(0).schema).count() == 10
