"""Tests for track operators that cannot use window functions, on whole and chunked tracks."""

import random

import numpy as np
import pytest

from searoom.operators import repair, tracklets, untangle
from searoom.operators.receptions import deduplicate_fixes
from searoom.operators.repair import repair_jumps
from searoom.operators.simplify import simplify_trips
from searoom.operators.smoothing import smooth_trips
from searoom.operators.untangle import split_shared_ids
from searoom.plans import cleaning, stages_sql, tracks, vessels
from searoom.sources.tables import load
from tests import brute_force
from tests.comparison import assert_same_records, run_sql
from tests.made_up import SECONDS_PER_DAY, ping, create_pings_df, rows

FIX_COLUMNS = ("mmsi", "timestamp", "latitude", "longitude")


def enforce_max_group_size(monkeypatch, module, max_rows: int) -> None:
    """Patch a module so that its kernels raise on any group larger than `max_rows`."""
    original_map_groups = module.map_sorted_groups

    def map_groups_with_limit(df, keys, order, kernel, schema):
        def checked_kernel(group):
            if len(group["mmsi"]) > max_rows:
                raise OverflowError(f"{len(group['mmsi'])} rows by {keys}")
            return kernel(group)

        return original_map_groups(df, keys, order, checked_kernel, schema)

    monkeypatch.setattr(module, "map_sorted_groups", map_groups_with_limit)


def repaired(pings: list[dict]) -> list[dict]:
    sorted_pings = sorted(pings, key=lambda row: [row[name] for name in FIX_COLUMNS])
    vessel_tracks = brute_force.group_records(sorted_pings, "mmsi").values()
    return [
        row
        for track in vessel_tracks
        if len(track) >= 3
        for row in brute_force.repaired(track)
    ]


def test_repair_matches_brute_force_with_and_without_chunking(spark, data_dir):
    expected = repaired(
        run_sql(f"{stages_sql.ANALYSIS_CTES} FROM moving", data_dir).to_pylist()
    )
    assert_same_records(cleaning.repair_gps_jumps(spark, data_dir), expected)
    assert_same_records(
        repair_jumps(load(spark, data_dir, "pings"), chunk_pings=40), expected
    )


def test_chunked_repair_follows_correct_transmitter_across_days(spark):
    rng = random.Random(5)
    positions = [(55.0, 14.0), (-30.0, -170.0), (55.0, 20.0), (55.3, 14.0), (0.0, 0.0)]
    pings = [
        ping(
            mmsi,
            rng.randrange(14 * SECONDS_PER_DAY) // 300 * 300,
            *rng.choice(positions[: 2 + mmsi]),
        )
        for mmsi in range(4)
        for _ in range(600 // (1 + mmsi))
    ]
    # An initial outlier remains the last accepted ping for several chunks.
    pings += [ping(9, -1, 0.0, 0.0)] + [ping(9, hour * 3600) for hour in range(120)]
    assert_same_records(
        repair_jumps(create_pings_df(spark, pings), chunk_pings=5), repaired(pings)
    )


def test_repair_splits_dense_time_slice_into_chunks(spark, monkeypatch):
    rng = random.Random(8)
    pings = [
        ping(1, rng.randrange(300), 55 + rng.randrange(8) / 500) for _ in range(3000)
    ]
    pings += [ping(1, 150, 55.001, 14.245 + step / 1e5) for step in range(250)]
    enforce_max_group_size(monkeypatch, repair, 1000)
    assert_same_records(
        repair_jumps(create_pings_df(spark, pings), chunk_pings=100), repaired(pings)
    )


def assert_smoothed(actual, trips) -> None:
    expected = [row for trip in trips for row in brute_force.smooth_trip(trip)]
    actual = rows(actual.orderBy("mmsi", "timestamp"))
    for name in ("mmsi", "timestamp", "segment_no"):
        assert [row[name] for row in actual] == [row[name] for row in expected]
    tolerances = {
        "latitude": 1e-8,
        "longitude": 1e-8,
        "north_knots": 1e-4,
        "east_knots": 1e-4,
    }
    for name, tolerance in tolerances.items():
        actual_values, expected_values = (
            np.array([row[name] for row in records], float)
            for records in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=0, atol=tolerance, err_msg=name
        )


def test_smoothing_matches_dense_solution(spark, data_dir):
    trips_sql = stages_sql.sessions("clean", "mmsi", "timestamp", 1800)
    sql = f"""{stages_sql.ANALYSIS_CTES}
        SELECT *, session_no AS segment_no FROM ({trips_sql}) ORDER BY mmsi, timestamp"""
    trips = brute_force.group_records(
        run_sql(sql, data_dir).to_pylist(), "mmsi", "segment_no"
    )
    assert_smoothed(tracks.smooth_tracks(spark, data_dir), trips.values())


def test_chunked_smoothing_matches_whole_trip_smoothing(spark):
    noise = random.Random(4).gauss
    trip = [
        ping(
            1,
            second,
            10 + noise(0, 1e-3),
            (second / 1e4 + noise(-0.1, 1e-3)) % 360 - 180,
        )
        for second in range(2000)
    ]
    trips = [
        [{**row, "segment_no": 1} for row in pings] for pings in (trip, [ping(2, 0)])
    ]
    smoothed_df = smooth_trips(
        create_pings_df(spark, [*trip, ping(2, 0)]), gap_seconds=30, chunk_pings=100
    )
    assert_smoothed(smoothed_df, trips)


def test_simplification_matches_brute_force(spark, data_dir):
    trips_sql = stages_sql.sessions("clean", "mmsi", "timestamp", 1800)
    sql = f"""{stages_sql.ANALYSIS_CTES}
        SELECT *, session_no AS segment_no FROM ({trips_sql}) ORDER BY timestamp"""
    trips = brute_force.group_records(
        run_sql(sql, data_dir).to_pylist(), "mmsi", "segment_no"
    )
    expected = [
        row for trip in trips.values() for row in brute_force.simplify_trip(trip)
    ]
    assert_same_records(tracks.simplify_tracks(spark, data_dir), expected)


def test_simplification_handles_trips_larger_than_task_limit(spark):
    rng = random.Random(6)
    curve = [
        (55 + step * 1e-3 + rng.gauss(0, 5e-3), 14 + step**2 * 1e-5)
        for step in range(60)
    ]
    trips = [
        [ping(1, 60 * step, *position) for step, position in enumerate(curve)],
        [ping(2, 60 * step, 55 + step * 1e-3) for step in range(60)],
        [
            ping(3, 60 * step, 0.0, (179.99, -179.99)[step // 14 % 2])
            for step in range(42)
        ],
        [ping(4, 0)],
    ]
    clean_df = create_pings_df(spark, [row for trip in trips for row in trip])
    expected = [
        {**row, "segment_no": 1}
        for trip in trips
        for row in brute_force.simplify_trip(trip)
    ]
    assert_same_records(simplify_trips(clean_df, task_pings=40), expected)


def test_split_shared_ids_preserves_all_fixes_and_yields_plausible_tracks(
    spark, data_dir
):
    fixes = rows(vessels.split_shared_ids(spark, data_dir).orderBy("timestamp"))
    assert_same_records(deduplicate_fixes(load(spark, data_dir, "pings")), fixes)
    originals = [row for row in fixes if not row["is_echo"]]
    for (_, transmitter), track in brute_force.group_records(
        originals, "mmsi", "transmitter"
    ).items():
        if transmitter is not None:
            assert 1 <= transmitter <= track[0]["n_transmitters"]
            assert all(map(brute_force.can_sail, track, track[1:]))


@pytest.mark.parametrize("task_rows", [100, untangle.TASK_ROWS])
def test_vessels_sharing_an_mmsi_are_separated(spark, sample_dir, task_rows):
    pings_df = load(spark, sample_dir, "pings")
    baseline = rows(split_shared_ids(pings_df))
    n_transmitters = {row["mmsi"]: row["n_transmitters"] for row in baseline}
    assert sum(count > 1 for count in n_transmitters.values()) <= 0.02 * len(
        n_transmitters
    )
    assert sum(row["transmitter"] is None for row in baseline) <= 0.01 * len(baseline)

    mmsi_by_fix = {
        tuple(row[name] for name in FIX_COLUMNS[1:]): row["mmsi"] for row in baseline
    }
    result = split_shared_ids(
        pings_df.withColumn("mmsi", pings_df.mmsi % 4), task_rows=task_rows
    )
    result = rows(result.orderBy("timestamp"))
    mmsi_pairs = [
        [
            mmsi_by_fix.get(tuple(row[name] for name in FIX_COLUMNS[1:]))
            for row in fix_pair
        ]
        for (_, transmitter), track in brute_force.group_records(
            result, "mmsi", "transmitter"
        ).items()
        for fix_pair in zip(track, track[1:])
        if transmitter is not None
    ]
    assert len(mmsi_pairs) >= 0.98 * len(result)
    assert sum(previous == current for previous, current in mmsi_pairs) >= 0.97 * len(
        mmsi_pairs
    )


def test_parallel_tracks_stay_separate_and_echo_inherits_transmitter(spark):
    pings = [
        ping(
            1,
            10 * step,
            55 + vessel * 0.04 / 60,
            14 + step / 3600 / 0.5736,
            sog=6.0,
            cog=90.0,
        )
        for vessel in range(20)
        for step in range(30)
    ]
    echo = {**pings[5], "latitude": 55.0001}
    fixes = rows(split_shared_ids(create_pings_df(spark, [*pings, echo])))
    assert len(fixes) == 601 and [
        row["latitude"] for row in fixes if row["is_echo"]
    ] == [55.0001]
    assignments = {
        (round((row["latitude"] - 55) * 1500), row["transmitter"]) for row in fixes
    }
    assert assignments == {(vessel, vessel + 1) for vessel in range(20)}


def test_split_shared_ids_limits_task_size_for_hot_key(spark, monkeypatch):
    uniform = random.Random(3).uniform
    starts = [(uniform(0, 3), uniform(-2, 2), int(uniform(0, 60))) for _ in range(400)]
    pings = [
        ping(1, 60 * step + delay, latitude + step / 300, longitude, sog=12.0, cog=0.0)
        for latitude, longitude, delay in starts
        for step in range(25)
    ]
    enforce_max_group_size(monkeypatch, untangle, 200)
    result_df = split_shared_ids(create_pings_df(spark, pings), task_rows=200)
    track_counts = result_df.groupBy("longitude", "transmitter").count().collect()
    assert sum(row["count"] for row in track_counts) == len(pings)
    complete_tracks = {
        row.transmitter
        for row in track_counts
        if row["count"] == 25 and row.transmitter
    }
    assert len(complete_tracks) >= 0.97 * len(starts)


@pytest.mark.parametrize("pause", [900, 7200])
def test_vessel_keeps_one_transmitter_when_tracklets_exceed_task_limit(spark, pause):
    pings = [
        ping(1, pause * step, 55 + abs(step % 20 - 10) / 10) for step in range(1000)
    ]
    result_df = split_shared_ids(create_pings_df(spark, pings), task_rows=100)
    assert result_df.groupBy("transmitter", "n_transmitters").count().collect() == [
        (1, 1, 1000)
    ]


def test_sparse_second_transmitter_keeps_fixes_regardless_of_task_size(spark):
    # Synthetic data: a frequently reporting vessel, a distant sparse one with one burst, and an outlier.
    seconds = {
        *range(0, 2 * SECONDS_PER_DAY, 600),
        *range(SECONDS_PER_DAY, SECONDS_PER_DAY + 900, 60),
    }
    pings = [
        ping(1, second + 7, 55.0, 14.0) for second in range(0, 2 * SECONDS_PER_DAY, 400)
    ]
    pings += [ping(1, second, 40.0, -30.0) for second in seconds] + [
        ping(1, 5000, -60.0, 150.0)
    ]
    pings_df = create_pings_df(spark, pings)
    chunked, unchunked = (
        rows(split_shared_ids(pings_df, task_rows=n).orderBy(*FIX_COLUMNS))
        for n in (120, 1000)
    )
    assignments = {
        (row["latitude"], row["transmitter"], row["n_transmitters"]) for row in chunked
    }
    assert assignments == {(55.0, 1, 2), (40.0, 2, 2), (-60.0, None, 2)}
    assert chunked == unchunked


def test_hot_key_transmitters_are_stable_across_week_long_gaps(spark, monkeypatch):
    # Synthetic data: each vessel sails north once a week, resuming from its last reported position.
    pings = [
        ping(
            1,
            7 * SECONDS_PER_DAY * week + 9000 * vessel + 60 * step,
            latitude,
            vessel / 4,
            sog=12.0,
            cog=0.0,
        )
        for vessel in range(30)
        for week in range(1, 7)
        for step in range(15)
        for latitude in [(15 * week + step - 50) / 300]
    ]
    pings += [
        ping(1, 60 * step, (step - 50) / 300, vessel / 4, sog=12.0, cog=0.0)
        for vessel in range(30)
        for step in range(15)
    ]
    enforce_max_group_size(monkeypatch, untangle, 100)
    result_df = split_shared_ids(create_pings_df(spark, pings), task_rows=100)
    track_counts = (
        result_df.groupBy("longitude", "transmitter", "n_transmitters")
        .count()
        .collect()
    )
    assert set(track_counts) == {
        (vessel / 4, vessel + 1, 30, 105) for vessel in range(30)
    }


def test_chunked_linking_of_ambiguous_tracklets_matches_single_pass(spark):
    # Synthetic data: long and short stops at random times, at only a few positions so that distances tie.
    rng = random.Random(11)
    stops = [
        (
            rng.randrange(20 * SECONDS_PER_DAY),
            50.0 + rng.randrange(6),
            10.0 + 3 * rng.randrange(3),
        )
        for _ in range(400)
    ]
    pings = [
        ping(1, start + 400 * step, latitude, longitude, sog=0.0, cog=0.0)
        for start, latitude, longitude in stops
        for step in range(rng.choice([1, 2, 3, 5]))
    ]
    chunked, unchunked = (
        rows(
            split_shared_ids(
                create_pings_df(spark, pings), min_fixes=3, task_rows=n
            ).orderBy(*FIX_COLUMNS)
        )
        for n in (80, 1000)
    )
    assert chunked == unchunked


def test_small_groups_share_kernel_calls_but_not_tracklets(spark, monkeypatch):
    original_find_tracklets = tracklets.find_tracklets

    def find_tracklets_with_batch_size(fixes, max_knots):
        batch_size = len(fixes["mmsi"])
        return original_find_tracklets(fixes, max_knots) | {
            "n_copies": np.full(batch_size, batch_size)
        }

    monkeypatch.setattr(tracklets, "find_tracklets", find_tracklets_with_batch_size)
    # Each vessel's track starts exactly where the previous vessel's track ends.
    pings = [ping(step // 3, 10 * step, sog=0.0, cog=0.0) for step in range(600)]
    fixes = rows(
        untangle._build_tracklets(
            create_pings_df(spark, pings), 40.0, untangle.TASK_ROWS
        )
    )
    assert len({row["piece"] for row in fixes}) == 200
    assert len({(row["mmsi"], row["piece"]) for row in fixes}) == 200
    assert max(row["n_copies"] for row in fixes) > 30


def test_position_jumps_and_outliers_do_not_create_second_transmitter(spark):
    def make_segment(start: int, latitude: float) -> list[dict]:
        return [
            ping(1, start + 6 * step, latitude, sog=0.0, cog=0.0) for step in range(20)
        ]

    shifted_segment = make_segment(120, 55.01)
    outlier_after_gap = ping(1, 4000, 55.1, sog=0.0, cog=0.0)
    pings = [
        *make_segment(0, 55.0),
        *shifted_segment,
        outlier_after_gap,
        *make_segment(4006, 55.01),
    ]
    fixes = rows(split_shared_ids(create_pings_df(spark, pings)).orderBy("timestamp"))
    track = [row for row in fixes if row["transmitter"] == 1]
    assert {row["n_transmitters"] for row in fixes} == {1}
    assert len(track) > 50 and all(map(brute_force.can_sail, track, track[1:]))


@pytest.mark.parametrize("motion", [{"sog": 6.0, "cog": 0.0}, {"sog": None}])
def test_two_transmitters_are_separated_and_outlier_is_unassigned(spark, motion):
    pings = [
        ping(1, 60 * step + delay, 55 + step / 600, longitude, **motion)
        for step in range(-30, 30)
        for delay, longitude in ((0, 14.0), (step % 2, 15.0))
    ]
    pings.append(ping(1, 90, 0.0, 0.0))
    counts_df = (
        split_shared_ids(create_pings_df(spark, pings))
        .groupBy("longitude", "transmitter")
        .count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (0, None, 1),
        (14, 1, 60),
        (15, 2, 60),
    ]
