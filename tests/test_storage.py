"""Tests for stored tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from searoom.jobs import maintenance
from searoom.jobs.analysis import analyse
from searoom.operators.cleaning import clean_tracks
from searoom.operators.encounters import summarise_encounters
from searoom.operators.proximity import find_candidates, get_minute_snapshots
from searoom.sources import scratch, stored
from searoom.sources.change_log import ChangeLog
from searoom.sources.files import OwnedFolder
from searoom.sources.stored import read_table, create_local_df
from searoom.sources.tables import SCHEMAS, table_path
from tests.comparison import assert_same_records
from tests.made_up import (
    SECONDS_PER_DAY,
    timestamp_at,
    collect_sorted_column,
    ping,
    create_pings_df,
    rows,
)

ENCOUNTER_SCHEMA = (
    "mmsi_1 bigint, mmsi_2 bigint, name_1 string, name_2 string, n_events bigint, "
    "min_distance double"
)


def test_merge_pings_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table_dir = tmp_path / "pings"
    initial_pings = [
        ping(1, -SECONDS_PER_DAY),
        ping(1, 0, name="SUPERSEDED"),
        ping(1, 5, delay=900, name="NEWER"),
    ]
    maintenance.merge_pings(str(table_dir), create_pings_df(spark, initial_pings))
    unaffected_files = set(table_dir.glob("utc_date=2021-12-21/*.parquet"))

    late_pings = [
        ping(1, 0, delay=3 * SECONDS_PER_DAY, name=None),
        ping(1, 5, name="OLDER"),
        ping(1, SECONDS_PER_DAY),
    ]
    for _ in range(2):
        merged_df = maintenance.merge_pings(
            str(table_dir), create_pings_df(spark, late_pings)
        )
        names = [row["name"] for row in rows(merged_df.orderBy("timestamp"))]
        assert names == ["V1", None, "NEWER", "V1"]
    assert (
        unaffected_files
        and set(table_dir.glob("utc_date=2021-12-21/*.parquet")) == unaffected_files
    )


def test_crash_during_partition_overwrite_loses_no_rows(spark, tmp_path, monkeypatch):
    table_dir = tmp_path / "pings"
    original_replace = stored.replace_partitions

    def merge(mmsi: int) -> list[int]:
        batch_df = create_pings_df(spark, [ping(mmsi, 0)])
        return collect_sorted_column(
            maintenance.merge_pings(str(table_dir), batch_df), "mmsi"
        )

    def crash_after_partial_write(merged_df, *args):
        original_replace(merged_df.filter("mmsi = 2"), *args)
        raise InterruptedError

    merge(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored, "replace_partitions", crash_after_partial_write)
        merge(2)
    assert merge(3) == [1, 2, 3]
    assert merge(4) == [1, 2, 3, 4]
    assert len(list((table_dir / stored.DRAFTS).iterdir())) == 1


def test_stale_or_missing_vessel_attributes_do_not_overwrite_known_values(
    spark, tmp_path
):
    reports = [
        {
            "reported_at": timestamp_at(10),
            "name": "NEW",
            "ship_type": "Cargo",
            "length_m": 80,
        },
        {
            "reported_at": timestamp_at(20),
            "name": None,
            "ship_type": "Undefined",
            "length_m": 0,
        },
        {"reported_at": timestamp_at(0), "name": "OLD", "length_m": 99, "width_m": 12},
    ]
    for report in reports:
        reports_df = create_local_df(
            spark, [{"mmsi": 1, **report}], SCHEMAS["static_reports"]
        )
        register_df = maintenance.update_register(
            str(tmp_path / "register"), reports_df
        )
    (entry,) = rows(register_df)
    assert list(entry.values())[:7] == [
        1,
        "NEW",
        "Cargo",
        80,
        12,
        timestamp_at(0),
        timestamp_at(20),
    ]


def test_store_encounters_applies_inserts_updates_and_deletes(spark, tmp_path):
    def refresh(events_by_vessel: dict[int, int]) -> dict[int, str]:
        encounters = [
            {"mmsi_1": mmsi, "mmsi_2": 99, "n_events": n_events, "min_distance": 0.05}
            for mmsi, n_events in events_by_vessel.items()
        ]
        table_dir = str(tmp_path / "encounters")
        current_df = create_local_df(spark, encounters, ENCOUNTER_SCHEMA)
        changes_df = maintenance.store_encounters(table_dir, current_df)
        assert_same_records(read_table(spark, table_dir, ENCOUNTER_SCHEMA), encounters)
        return dict(changes_df.select("mmsi_1", "change_kind").collect())

    assert refresh({1: 1, 2: 1, 3: 1}) == dict.fromkeys([1, 2, 3], "insert")
    assert refresh({1: 1, 2: 5, 4: 1}) == {2: "update", 3: "delete", 4: "insert"}
    assert refresh({}) == dict.fromkeys([1, 2, 4], "delete")


def test_incremental_refresh_matches_full_run_and_recomputes_only_affected_days(
    spark, tmp_path
):
    def make_encounter(day: int, mmsi_1: int, mmsi_2: int) -> list[dict]:
        seconds = range(day * SECONDS_PER_DAY, day * SECONDS_PER_DAY + 180, 60)
        latitude_by_mmsi = {mmsi_1: 55.225, mmsi_2: 55.2255}
        return [
            ping(mmsi, second, latitude_by_mmsi[mmsi])
            for second in seconds
            for mmsi in latitude_by_mmsi
        ]

    table_dir, history = tmp_path / "encounters", []

    def refresh(new_pings: list[dict]) -> tuple[list, int]:
        existing_files = set(table_dir.glob("_state/days/*/*.parquet"))
        history.extend(new_pings)
        history_df = create_pings_df(spark, history)
        changes_df = maintenance.refresh_encounters(
            str(table_dir), history_df, create_pings_df(spark, new_pings)
        )
        candidates_df = find_candidates(
            get_minute_snapshots(clean_tracks(history_df)), carry=["name"]
        )
        expected = rows(summarise_encounters(candidates_df))
        assert_same_records(
            read_table(spark, str(table_dir), ENCOUNTER_SCHEMA), expected
        )
        new_files = set(table_dir.glob("_state/days/*/*.parquet")) - existing_files
        change_kinds = sorted(
            map(tuple, changes_df.select("mmsi_1", "change_kind").collect())
        )
        return change_kinds, len({file.parent for file in new_files})

    initial_pings = [
        *make_encounter(0, 1, 2),
        *make_encounter(2, 3, 4),
        *make_encounter(4, 5, 6),
    ]
    assert refresh(initial_pings) == ([(1, "insert"), (3, "insert"), (5, "insert")], 3)
    stationary_pings = [
        ping(1, 9 * SECONDS_PER_DAY + second, sog=0.0) for second in range(3)
    ]
    assert refresh(stationary_pings) == ([(1, "delete")], 1)
    assert refresh([ping(1, 7 * SECONDS_PER_DAY)]) == ([(1, "insert")], 1)
    # A late-arriving outlier just before midnight makes the next day's first ping a GPS jump.
    assert refresh([ping(3, 2 * SECONDS_PER_DAY - 1, 50.0)]) == ([(3, "update")], 1)
    assert refresh([]) == ([], 0)


def test_change_log_writes_deltas_and_compacts_periodically(spark, tmp_path):
    change_log = ChangeLog(str(tmp_path / "log [1]"), ["id"], max_changes=2)
    expected = {}
    for version, keys in enumerate(
        [range(5000), *(range(n, n + 50) for n in (0, 25, 4990, 0))]
    ):
        changes_df = spark.range(keys.start, keys.stop).selectExpr(
            "id", f"{version} AS value"
        )
        change_log.upsert(changes_df)
        expected |= dict.fromkeys(keys, version)
        assert dict(change_log.read(spark, changes_df.schema).collect()) == expected

    # A partially written version has no commit marker and is ignored on read.
    changes_df.selectExpr("id", "-1 AS value").write.parquet(
        str(tmp_path / "log [1]" / "version=5")
    )
    assert dict(change_log.read(spark, changes_df.schema).collect()) == expected
    version_counts_df = (
        spark.read.parquet(str(tmp_path / "log*")).groupBy("version").count()
    )
    assert dict(version_counts_df.collect()) == {3: 5040, 4: 50, 5: 50}


def test_scratch_scope_keeps_only_results_and_cleans_up_on_error(spark, scratch_dir):
    with pytest.raises(InterruptedError), scratch.scratch_scope():
        with scratch.scratch_scope() as keep_result:
            result_df = keep_result(
                scratch.materialize(spark.range(5), "step"), "result"
            )
        assert result_df.count() == 5 and len(list(scratch_dir.iterdir())) == 1
        raise InterruptedError
    assert not any(scratch_dir.iterdir())


def test_analysis_leaves_only_trajectory_in_scratch_dir(spark, sample_dir, scratch_dir):
    analysis = analyse(spark, table_path(sample_dir, "pings"))
    assert [path.name.split("-")[1] for path in scratch_dir.iterdir()] == ["trajectory"]
    assert analysis.event.count() == 1 and analysis.trajectory.count() > 1


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    settings = {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default: settings.get(key, default)
    )
    df = scratch.materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert {Path(file).parent.parent.name for file in df.inputFiles()} == {
        tmp_path.name
    }


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))
