import numpy as np
import pytest

from searoom import ProximityRules
from searoom.operators import encounters, proximity, trajectories
from searoom.plans import collisions, stages_sql
from searoom.sources.stored import create_local_df
from tests import brute_force
from tests.comparison import run_sql
from tests.made_up import (
    timestamp_at,
    collect_sorted_column,
    ping,
    create_pings_df,
    rows,
)

# Each case holds two pings as (second, latitude, longitude), followed by whether the same-cell
# search and the complete search should each detect the pair.
PAIR_CASES = {
    "close": ((0, 55.225, 14.245), (59, 55.2255, 14.245), True, True),
    "across a cell edge": ((0, 55.2279, 14.245), (0, 55.2281, 14.245), False, True),
    "outside the box": ((0, 55.225, 14.2442), (0, 55.225, 14.2467), False, True),
    "across the date line": ((0, 0.0, 179.9995), (0, 0.0, -179.9997), False, True),
    "below the floor": ((0, 55.225, 14.245), (0, 55.2251, 14.245), False, False),
    "too far": ((0, 55.2241, 14.245), (0, 55.2259, 14.245), False, False),
    "in different minutes": ((59, 55.225, 14.245), (60, 55.2255, 14.245), False, False),
}


@pytest.fixture(scope="module")
def snapshots(spark):
    pings = [
        ping(
            10 * case_index + vessel_index,
            3600 * case_index + second,
            latitude,
            longitude,
        )
        for case_index, case in enumerate(PAIR_CASES.values())
        for vessel_index, (second, latitude, longitude) in enumerate(case[:2])
    ]
    return proximity.get_minute_snapshots(create_pings_df(spark, pings))


def get_detected_cases(events_df) -> list[str]:
    return [
        list(PAIR_CASES)[mmsi // 10]
        for mmsi in collect_sorted_column(events_df, "mmsi_1")
    ]


def test_same_cell_search_detects_expected_pairs(snapshots):
    candidates_df = proximity.find_candidates(snapshots)
    assert get_detected_cases(candidates_df) == [
        name for name, case in PAIR_CASES.items() if case[2]
    ]
    (event,) = rows(candidates_df)
    assert event["pair_distance_nm"] == pytest.approx(0.030020, abs=1e-6)
    assert event["event_timestamp"] == timestamp_at(29)


def test_complete_search_detects_expected_pairs(snapshots):
    pairs_df = proximity.find_all_close_pairs(snapshots)
    assert get_detected_cases(pairs_df) == [
        name for name, case in PAIR_CASES.items() if case[3]
    ]
    assert max(collect_sorted_column(pairs_df, "event_longitude")) == pytest.approx(
        179.9999
    )


def test_min_distance_can_be_disabled(snapshots):
    candidates_df = proximity.find_candidates(
        snapshots, ProximityRules(min_distance_nm=0)
    )
    assert get_detected_cases(candidates_df) == ["close", "below the floor"]


def test_snapshot_takes_all_columns_from_earliest_ping(spark):
    pings_df = create_pings_df(
        spark, [ping(1, 40, name="LATER"), ping(1, 5, name=None)]
    )
    (snapshot,) = rows(proximity.get_minute_snapshots(pings_df))
    assert (snapshot["timestamp"], snapshot["name"]) == (timestamp_at(5), None)


def create_candidates_df(spark, events):
    records = [
        {
            "mmsi_1": mmsi,
            "mmsi_2": mmsi + 1,
            "name_1": name,
            "event_timestamp": timestamp_at(second),
            "pair_distance_nm": distance,
        }
        for mmsi, name, second, distance in events
    ]
    return create_local_df(
        spark,
        records,
        "mmsi_1 bigint, mmsi_2 bigint, name_1 string, name_2 string, event_timestamp timestamp, "
        "event_latitude double, event_longitude double, pair_distance_nm double",
    )


def test_leaderboard_and_closest_encounter_use_opposite_tiebreakers(spark):
    rare_events = [(1, "A", 0, 0.02)] + [(1, name, 60, 0.09) for name in "BCDEF"]
    frequent_events = [(5, "A", 120, 0.02), (5, "A", 180, 0.05), (5, None, 60, 0.02)]
    candidates_df = create_candidates_df(spark, rare_events + frequent_events)
    summary_df = encounters.summarise_encounters(candidates_df)
    ranked_rows = rows(encounters.leaderboard(summary_df, 3).orderBy("place"))
    assert [(row["mmsi_1"], row["name_1"]) for row in ranked_rows] == [
        (1, "A"),
        (5, None),
        (5, "A"),
    ]
    assert collect_sorted_column(
        encounters.get_closest_encounter(summary_df), "n_events"
    ) == [2]
    # The closest pair's earliest minimum-distance event is selected, even though its name differs.
    (event,) = rows(
        encounters.primary_event(
            encounters.summarise_encounters_with_events(candidates_df)
        )
    )
    assert (event["mmsi_1"], event["name_1"], event["event_timestamp"]) == (
        5,
        None,
        timestamp_at(60),
    )


def test_episodes_split_only_on_gaps_over_ten_minutes(spark):
    events = [(1, "A", second, 0.05) for second in (-601, -1, 599, 1200)]
    actual = rows(
        encounters.episodes(create_candidates_df(spark, events)).orderBy("started_at")
    )
    spans = [(row["started_at"], row["ended_at"], row["closest_at"]) for row in actual]
    assert spans == [
        (timestamp_at(-601), timestamp_at(599), timestamp_at(-601)),
        (timestamp_at(1200), timestamp_at(1200), timestamp_at(1200)),
    ]


def test_trajectory_window_bounds_are_inclusive(spark):
    pings = [ping(mmsi, second) for mmsi in (1, 3) for second in (-601, -600, 600, 601)]
    event_df = create_candidates_df(spark, [(1, "A", 0, 0.05)])
    tracks_df = trajectories.get_tracks_around_events(
        event_df, create_pings_df(spark, pings)
    )
    assert collect_sorted_column(tracks_df, "timestamp") == [
        timestamp_at(-600),
        timestamp_at(600),
    ]


@pytest.fixture(scope="module")
def paths(data_dir):
    """Map each vessel pair to both vessels' clean pings around the pair's closest event."""
    sql = f"""{stages_sql.ANALYSIS_CTES}
        SELECT mmsi_1, mmsi_2, event_latitude, event_longitude, mmsi, timestamp, latitude, longitude
        FROM {stages_sql.join_event_pings("pair_events")} ORDER BY mmsi, timestamp"""
    pings_by_pair = brute_force.group_records(
        run_sql(sql, data_dir).to_pylist(), "mmsi_1", "mmsi_2"
    )
    return {
        pair: list(brute_force.group_records(pings, "mmsi").values())
        for pair, pings in pings_by_pair.items()
    }


def test_path_similarity_matches_brute_force(spark, data_dir, paths):
    actual = rows(collisions.track_similarity(spark, data_dir))
    assert len(actual) == len(paths) > 0
    for row in actual:
        path_1, path_2 = paths[row["mmsi_1"], row["mmsi_2"]]
        assert (row["n_points_1"], row["n_points_2"]) == (len(path_1), len(path_2))
        assert row["frechet_nm"] == pytest.approx(
            brute_force.frechet_nm(path_1, path_2)
        )


def test_interpolated_approach_matches_dense_sampling(spark, data_dir, paths):
    def interpolate_positions(path, sample_times):
        origin = {
            "latitude": path[0]["event_latitude"],
            "longitude": path[0]["event_longitude"],
        }
        points = [complex(*brute_force.project_to_plane(origin, row)) for row in path]
        return np.interp(
            sample_times, [row["timestamp"].timestamp() for row in path], points
        )

    actual = rows(collisions.interpolated_closest_approach(spark, data_dir))
    assert len(actual) == len(paths) > 0
    for row in actual:
        path_1, path_2 = paths[row["mmsi_1"], row["mmsi_2"]]
        start = max(path_1[0]["timestamp"], path_2[0]["timestamp"]).timestamp()
        end = min(path_1[-1]["timestamp"], path_2[-1]["timestamp"]).timestamp()
        if start > end:
            assert row["closest_nm"] is None and row["closest_at"] is None
            continue
        sample_times = np.linspace(start, end, int(end - start) * 200 + 1)
        distances = np.abs(
            interpolate_positions(path_1, sample_times)
            - interpolate_positions(path_2, sample_times)
        )
        near_closest_mask = np.abs(sample_times - row["closest_at"].timestamp()) <= 1
        assert row["closest_nm"] <= distances.min() + 1e-9
        assert row["closest_nm"] == pytest.approx(
            distances[near_closest_mask].min(), abs=1e-4
        )
