import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from searoom import Circle
from searoom.operators import geofences, joins, spatial
from searoom.plans.ingest import geofence_radius
from searoom.sources.stored import create_local_df
from searoom.sources.tables import SCHEMAS
from tests import brute_force
from tests.made_up import PLACES, collect_sorted_column, ping, create_pings_df


def random_point_near(
    rng: random.Random, centre: tuple, max_offset_nm: float
) -> tuple[float, float]:
    latitude = min(max(centre[0] + rng.uniform(-1, 1) * max_offset_nm / 60, -90), 90)
    spread = min(max_offset_nm / 60 / math.cos(math.radians(latitude)), 180)
    return latitude, math.remainder(centre[1] + rng.uniform(-spread, spread), 360)


@pytest.mark.parametrize(
    "block_points, min_nm", [(3, 0), (2, 0.03), (spatial.MAX_POINTS_PER_BLOCK, 0.03)]
)
def test_each_pair_within_radius_is_found_exactly_once(spark, block_points, min_nm):
    rng = random.Random(3)
    points = [
        random_point_near(rng, centre, 0.3) for centre in [*PLACES, (-90.0, 0.0)] * 70
    ]
    pings = [
        ping(rng.randrange(12), rng.randrange(-90, 90), *point, heading=row_id)
        for row_id, point in enumerate(points + PLACES * 10)
    ]
    expected = [
        (a["heading"], b["heading"])
        for a, b in combinations(sorted(pings, key=lambda row: row["mmsi"]), 2)
        if a["mmsi"] < b["mmsi"]
        and abs((a["timestamp"] - b["timestamp"]).total_seconds()) <= 59
        and min_nm <= brute_force.distance_nm(a, b) <= 0.1
    ]
    pairs_df = spatial.find_pairs_within_radius(
        create_pings_df(spark, pings),
        0.1,
        max_seconds=59,
        min_nm=min_nm,
        block_points=block_points,
    )
    assert len(expected) > 500
    assert sorted(
        map(tuple, pairs_df.select("a.heading", "b.heading").collect())
    ) == sorted(expected)


CIRCLES = [
    Circle(),
    Circle(55.225, 14.245, 200),
    Circle(80, 4, 50),
    Circle(-24.5, 179.9, 12),
    Circle(10, -179.99, 0.5),
    Circle(89, -150, 660),
    Circle(-70, 20, 1150),
    Circle(0, 0, 9000),
]


@pytest.fixture(scope="module")
def pings_around_circles():
    rng = random.Random(4)
    points = [
        random_point_near(
            rng, (circle.latitude, circle.longitude), 1.2 * circle.radius_nm
        )
        for circle in CIRCLES * 1500
    ]
    return [ping(mmsi, 0, *point) for mmsi, point in enumerate(points)]


def inside(pings: list[dict], circle: Circle) -> list[int]:
    centre, radius = vars(circle), circle.radius_nm
    return [
        row["mmsi"] for row in pings if brute_force.distance_nm(centre, row) <= radius
    ]


@pytest.mark.parametrize("circle", CIRCLES, ids=str)
def test_bounding_box_filter_keeps_all_points_within_circle(
    spark, pings_around_circles, circle
):
    filtered_df = geofences.filter_within_circle(
        create_pings_df(spark, pings_around_circles), circle
    )
    assert collect_sorted_column(filtered_df, "mmsi") == inside(
        pings_around_circles, circle
    )


def test_geofence_grid_join_matches_brute_force(spark, pings_around_circles):
    fields = ("center_latitude", "center_longitude", "radius_nm")
    records = [
        {"geofence_id": geofence_id, **dict(zip(fields, vars(circle).values()))}
        for geofence_id, circle in enumerate(CIRCLES)
    ]
    index_df = geofences.index_geofences(
        create_local_df(spark, records, SCHEMAS["geofences"])
    )
    joined_df = geofences.join_geofences(
        create_pings_df(spark, pings_around_circles), index_df
    )
    members_df = joined_df.groupBy("geofence_id").agg(sort_array(collect_list("mmsi")))
    expected = [inside(pings_around_circles, circle) for circle in CIRCLES]
    assert dict(members_df.collect()) == dict(enumerate(expected))
    assert index_df.groupBy("geofence_id").count().agg(F.max("count")).first()[0] <= 729


@pytest.mark.parametrize(
    "max_rows, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcast_join_is_used_only_within_row_limit(spark, capsys, max_rows, join):
    spark.range(10**9).join(
        joins.broadcast_if_small(spark.range(10), max_rows), "id"
    ).explain()
    assert join in capsys.readouterr().out


def test_bounding_box_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    geofence_radius(spark, sample_dir).select("mmsi").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(latitude," in plan and "LessThanOrEqual(longitude," in plan
    )
    assert "ReadSchema: struct<mmsi:bigint,latitude:double,longitude:double>" in plan
