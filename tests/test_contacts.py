"""Tests for hull contact detection.

The synthetic vessels are on the equator, where degrees of latitude and longitude are equally long.
"""

import pytest

from searoom.operators import contacts as search
from searoom.operators.contacts import METRES_PER_DEGREE, find_hull_contacts
from tests.made_up import (
    timestamp_at,
    collect_sorted_column,
    ping,
    create_pings_df,
    rows,
)


def fix(
    mmsi: int, second: int, east_m: float, north_m: float = 0.0, **direction
) -> dict:
    longitude = (east_m / METRES_PER_DEGREE + 360) % 360 - 180
    return ping(mmsi, second, north_m / METRES_PER_DEGREE, longitude, **direction)


def contacts(spark, pings: list[dict], dimensions: dict[int, tuple]) -> list[tuple]:
    records = [(mmsi, *size) for mmsi, size in dimensions.items()]
    register_df = spark.createDataFrame(
        records, "mmsi bigint, length_m int, width_m int"
    )
    contacts_df = find_hull_contacts(create_pings_df(spark, pings), register_df)
    return sorted(tuple(row.values()) for row in rows(contacts_df))


def test_detects_contact_between_pings_across_midnight_and_antimeridian(spark):
    stationary = [fix(1, -100, 0, heading=0), fix(1, 100, 0, heading=0)]
    crossing = [fix(2, -300, -600, 30, cog=90.0), fix(2, 300, 600, 30, cog=90.0)]
    near_miss = [fix(3, -300, -600, 56, cog=90.0), fix(3, 300, 600, 56, cog=90.0)]
    dimensions = {1: (100, 20), 2: (43, 10), 3: (43, 10)}
    actual = contacts(spark, stationary + crossing + near_miss, dimensions)
    assert actual == [(1, 2, timestamp_at(-15), timestamp_at(15), pytest.approx(30))]


def test_skips_long_gaps_and_null_directions_or_dimensions(spark):
    regular_pings = [
        fix(mmsi, second, 0, heading=0) for mmsi in (1, 3) for second in (0, 600, 1200)
    ]
    irregular_pings = [
        fix(2, 0, 5, cog=0.0),
        fix(2, 10, 5),
        fix(2, 20, 5, cog=0.0),
        fix(2, 621, 5, cog=0.0),
    ]
    actual = contacts(
        spark, regular_pings + irregular_pings, {1: (30, 8), 2: (30, 8), 3: (30, None)}
    )
    intervals = [(0, 9), (20, 20), (621, 621)]
    assert [row[:4] for row in actual] == [
        (1, 2, timestamp_at(start), timestamp_at(end)) for start, end in intervals
    ]


def test_oversized_hull_uses_coarser_grid(spark):
    pings = [
        fix(mmsi, 0, east_m, heading=90)
        for mmsi, east_m in ((1, 0), (2, 400_000), (3, 600_000))
    ]
    actual = contacts(spark, pings, {1: (1_000_000, 10), 2: (30, 8), 3: (30, 8)})
    assert actual == [(1, 2, timestamp_at(0), timestamp_at(0), pytest.approx(400_000))]


def compute_sweeps(spark, pings: list[dict]):
    register_df = spark.range(1, 4).selectExpr(
        "id AS mmsi", "30 AS length_m", "8 AS width_m"
    )
    return search._build_sweeps(
        search._build_legs(
            create_pings_df(spark, pings), search._hull_dimensions(register_df), 600
        )
    )


def test_large_position_jump_uses_small_bounding_spheres_and_detects_contact(spark):
    jump_pings = [fix(1, 0, 0, heading=90), fix(1, 100, 6_000_000, heading=90)]
    obstacle_pings = [fix(2, second, 2_220_010, heading=0) for second in (0, 100)]
    radii_nm = collect_sorted_column(compute_sweeps(spark, jump_pings), "reach_nm")
    assert len(radii_nm) == 101 and max(radii_nm) < search.CUBE_SIDES[0] / 2
    actual = contacts(spark, jump_pings + obstacle_pings, {1: (30, 8), 2: (30, 8)})
    assert actual == [(1, 2, timestamp_at(37), timestamp_at(37), pytest.approx(10))]


def test_candidate_seconds_are_limited_to_close_pass(spark):
    start_positions = {1: (-300, 0), 2: (300, 0), 3: (-300, 100)}
    pings = [
        fix(mmsi, second, sign * east_m, north_m, heading=90)
        for mmsi, (east_m, north_m) in start_positions.items()
        for second, sign in ((0, 1), (60, -1))
    ]
    candidates_df = search._explode_candidate_seconds(
        search._find_overlapping_sweeps(compute_sweeps(spark, pings), [2])
    )
    actual = (
        candidates_df.selectExpr("a.mmsi", "b.mmsi", "second % 60").distinct().collect()
    )
    assert sorted(map(tuple, actual)) == [(1, 2, 29), (1, 2, 30), (1, 2, 31)]


def test_detects_contacts_in_all_regions_when_dense_region_is_tiled(spark, monkeypatch):
    monkeypatch.setattr(search, "REGION_SWEEPS", 2)
    east_offsets = {1: 0, 2: 5, 3: 10, 4: 500_000, 5: 500_005}
    pings = [fix(mmsi, 0, east_m, heading=0) for mmsi, east_m in east_offsets.items()]
    actual = contacts(spark, pings, dict.fromkeys(east_offsets, (30, 8)))
    assert [row[:2] for row in actual] == [(1, 2), (2, 3), (4, 5)]
