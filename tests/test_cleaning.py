import random
import statistics

import pytest

from searoom import CleaningRules
from searoom.operators import cleaning, medians
from searoom.sources.stored import create_local_df
from tests.made_up import (
    SECONDS_PER_DAY,
    MIDNIGHT,
    collect_sorted_column,
    ping,
    create_pings_df,
    rows,
)


def track(**columns) -> list[dict]:
    """Build one vessel's ping fields from column values, a minute apart unless ``second`` is given."""
    records = [dict(zip(columns, row)) for row in zip(*columns.values())]
    return [{"second": 60 * index, **row} for index, row in enumerate(records)]


# Each case holds an input track and the offsets, in seconds, of the pings expected after cleaning.
CASES = {
    "the lower middle speed decides": (track(sog=[0, 0.4, 0.8, 9]), []),
    "a median at the threshold is enough": (track(sog=[0, 0.5, 9]), [0, 60, 120]),
    "null speeds do not count": (track(sog=[None, None, 1]), [0, 60, 120]),
    "a vessel without any speed goes": (track(sog=[None] * 3), []),
    "moored pings count towards the median": (
        track(
            sog=[9] * 3 + [0] * 3,
            navigational_status=["Under way"] * 3 + ["Moored"] * 3,
        ),
        [],
    ),
    "service craft pings do not": (
        track(sog=[9] * 3 + [0] * 3, ship_type=["Cargo"] * 3 + ["Tug"] * 3),
        [0, 60, 120],
    ),
    "statuses match exactly and may not be null": (
        track(
            navigational_status=["Moored", "moored", None, "At anchor ", "Aground", ""]
        ),
        [60, 180, 300],
    ),
    "ship types match anywhere and may be null": (
        track(ship_type=["TUG", "Towing long/wide", "Pilot", None, "Caesarean", ""]),
        [120, 180, 300],
    ),
    "a spike also costs the ping after it": (
        track(latitude=[55.2, 55.201, 55.3, 55.203, 55.204]),
        [0, 60, 240],
    ),
    "track length is counted before the speed test": (
        track(latitude=[55.2, 55.3, 55.202]),
        [0],
    ),
    "two pings are too few": (track(sog=[8, 8]), []),
    "copies count towards the length, and one stays": (
        track(second=[0, 0, 60]),
        [0, 60],
    ),
    "the last copy is the next ping's predecessor": (
        track(second=[0, 0, 60], latitude=[55.2, 55.3, 55.2]),
        [0],
    ),
    "a jump across midnight is seen": (
        track(second=[-61, -1, 0], latitude=[55.2, 55.2, 55.3]),
        [-61, -1],
    ),
    "the predecessor is found beyond days of dropped pings": (
        track(
            second=[0, 60, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY],
            latitude=[55.2, 55.2, 0, 0],
            navigational_status=["Under way", "Under way", "Moored", "Under way"],
        ),
        [0, 60],
    ),
}


@pytest.fixture(scope="module")
def case_pings(spark):
    tracks_by_id = enumerate(records for records, _ in CASES.values())
    return create_pings_df(
        spark,
        [ping(mmsi, **record) for mmsi, records in tracks_by_id for record in records],
    )


@pytest.fixture(scope="module")
def clean(case_pings):
    return rows(cleaning.clean_tracks(case_pings).orderBy("mmsi", "timestamp"))


@pytest.mark.parametrize("case", CASES)
def test_cleaning_rule(clean, case):
    offsets = [
        row["timestamp"] - MIDNIGHT
        for row in clean
        if row["mmsi"] == list(CASES).index(case)
    ]
    assert [offset.total_seconds() for offset in offsets] == CASES[case][1]


def test_chained_stages_match_clean_tracks(case_pings, clean):
    chained_df = (
        case_pings.transform(cleaning.drop_service_craft)
        .transform(cleaning.keep_moving_vessels)
        .transform(cleaning.drop_gps_jumps)
    )
    assert rows(chained_df.orderBy("mmsi", "timestamp")) == clean


def test_deduplication_orders_nulls_last_and_strings_by_code_point(spark):
    duplicates = [ping(1, 0, name=name) for name in (None, "\U0001f6a2", "Ａ")]
    duplicates.append(ping(1, 0, sog=None, name="A"))
    assert collect_sorted_column(
        cleaning.clean_tracks(create_pings_df(spark, duplicates), keep=["name"]), "name"
    ) == ["Ａ"]


def test_name_and_ship_type_columns_are_optional(spark):
    pings_df = create_pings_df(spark, [ping(1, second) for second in (0, 1, 2)]).drop(
        "name", "ship_type"
    )
    assert collect_sorted_column(cleaning.clean_tracks(pings_df), "name") == [None] * 3
    assert cleaning.drop_service_craft(pings_df) is pings_df


def test_every_rule_can_be_relaxed(spark):
    pings = [
        ping(
            1,
            60 * step,
            55 + step,
            sog=0.0,
            ship_type="Tug",
            navigational_status="Moored",
        )
        for step in range(2)
    ]
    rules = CleaningRules((), (), min_median_sog=0, max_speed_knots=4000, min_pings=1)
    assert cleaning.clean_tracks(create_pings_df(spark, pings), rules).count() == 2


def test_medians_are_exact_for_groups_larger_than_sketch(spark):
    rng = random.Random(2)
    sizes = (1, 2, 3, 1000, 150_000)
    groups = {size: [rng.gauss(17, 0.01) for _ in range(size)] for size in sizes}
    groups[0] = [0.0] * 60_000 + [1.0] * 60_000
    records = [
        {"key": key, "value": value} for key in groups for value in (*groups[key], None)
    ]
    df = create_local_df(spark, records, "key int, value double")
    actual = dict(medians.compute_exact_medians(df, ["key"], "value").collect())
    assert actual == {
        key: statistics.median_low(values) for key, values in groups.items()
    }
