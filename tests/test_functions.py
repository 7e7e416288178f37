import json
import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import array, col, lit, struct, timestamp_seconds

from searoom import Circle, CleaningRules, ProximityRules
from searoom.functions import clock, fields, geo, geojson, text
from searoom.sources.stored import create_local_df
from tests import brute_force
from tests.made_up import timestamp_at, rows


def place(latitude, longitude):
    return geo.point(lit(latitude).cast("double"), lit(longitude).cast("double"))


@pytest.fixture
def evaluate(spark):
    return lambda expression: rows(spark.range(1).select(expression.alias("value")))[0][
        "value"
    ]


@pytest.fixture
def apply(spark):
    def apply_to_strings(function, values):
        df = create_local_df(
            spark, [{"text": value} for value in values], "text string"
        )
        return dict(
            tuple(row.values()) for row in rows(df.select("text", function(df.text)))
        )

    return apply_to_strings


@pytest.mark.parametrize(
    "start, end, expected",
    [
        ((0, 0), (1, 0), 60.040540),
        ((55.225, 14.245), (55.225, 15.245), 34.244142),
        ((55.225, 14.245), (56.0, 15.6), 65.391935),
        ((0, 179.9995), (0, -179.9995), 0.060041),
        ((55.225, 14.245), (55.225, 14.245), 0),
        ((None, 14.245), (55.225, 14.245), None),
    ],
)
def test_known_distances(evaluate, start, end, expected):
    distance = evaluate(geo.distance_nm(place(*start), place(*end)))
    assert distance == pytest.approx(expected, abs=1e-6)


def test_distance_is_symmetric_accurate_and_finite_for_antipodes(spark):
    rng = random.Random(1)
    points = [
        {"latitude": rng.uniform(-90, 90), "longitude": rng.uniform(0, 180)}
        for _ in range(2000)
    ]
    schema = "struct<latitude: double, longitude: double>"
    pairs = [{"a": a, "b": b} for a, b in zip(points, points[1:])]
    a, b = col("a"), col("b")
    distances_df = create_local_df(spark, pairs, f"a {schema}, b {schema}").withColumns(
        {
            "there": geo.distance_nm(a, b),
            "back": geo.distance_nm(b, a),
            "opposite": geo.distance_nm(a, geo.point(-a.latitude, a.longitude - 180)),
        }
    )
    for row in rows(distances_df):
        assert row["there"] == row["back"]
        assert row["there"] == pytest.approx(
            brute_force.distance_nm(row["a"], row["b"])
        )
        assert row["opposite"] == pytest.approx(math.pi * geo.EARTH_RADIUS_NM)


def test_midpoint_takes_shortest_path_across_antimeridian(evaluate):
    midpoint = evaluate(geo.interpolate_point(place(10, 179), place(20, -177), 0.5))
    assert midpoint == {"latitude": 15, "longitude": -179}


def test_offset_past_pole_or_antimeridian_returns_valid_point(evaluate):
    assert evaluate(
        geo.is_valid_position(geo.offset_point(place(90, 0), lit(5.0), lit(5.0)))
    )
    wrapped = evaluate(
        geo.offset_point(place(0, 179.5), lit(geo.NM_PER_DEGREE), lit(0.0))
    )
    assert wrapped == {"latitude": 0, "longitude": -179.5}


def test_grid_indexes_round_towards_negative_infinity(evaluate):
    indexes = evaluate(struct(*geo.grid_indexes(place(-0.001, 0.001), 0.004)))
    assert indexes == {"lat_index": -1, "lon_index": 0}


def test_time_functions_ignore_session_time_zone(evaluate):
    assert evaluate(clock.utc_date(lit(timestamp_at(1)))) == date(2021, 12, 22)
    assert evaluate(clock.utc_date(lit(timestamp_at(-1)))) == date(2021, 12, 21)
    assert evaluate(clock.format_utc(lit(timestamp_at(61)))) == "2021-12-22 00:01:01"
    assert evaluate(
        clock.midpoint_timestamp(lit(timestamp_at(0)), lit(timestamp_at(59)))
    ) == timestamp_at(29)
    assert evaluate(clock.time_bucket(timestamp_seconds(lit(-1)), 60)) == -60


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(apply):
    expected = {
        "01/12/2021 10:00:59": datetime(2021, 12, 1, 10, 0, 59, tzinfo=timezone.utc),
        # This time falls in a daylight saving gap in the session time zone.
        "14/03/2021 02:30:00": datetime(2021, 3, 14, 2, 30, tzinfo=timezone.utc),
        "29/02/2021 10:00:00": None,
        "01/12/2021 24:00:00": None,
        "01/12/2021 23:59:60": None,
        "01/12/0000 10:00:00": None,
        "1/12/2021 10:00:00": None,
        " 01/12/2021 10:00:00": None,
        "01/12/2021 10:00:00+01": None,
        None: None,
    }
    assert apply(fields.parse_time, expected) == expected


def test_integers_are_parsed_strictly(apply):
    expected = {" +007 ": 7, "-5": -5, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(["123.7", "1e3", str(2**63), "\t1", "1 2", "٣", ""])
    assert apply(fields.parse_integer, expected) == expected


def test_decimals_are_parsed_strictly(apply):
    expected = {" -1.5 ": -1.5, "+.5": 0.5, "5.": 5.0, "1.2E1": 12.0}
    expected |= dict.fromkeys(
        ["NaN", "inf", "1e999", "8d", "0x1p3", "54,5", ".", "1e", ""]
    )
    assert apply(fields.parse_decimal, expected) == expected


def test_headers_are_split_and_normalised(apply):
    expected = {
        "# Timestamp,Ship  type": ["timestamp", "ship_type"],
        "A#B,Extra (unused)": ["ab", "extra_unused"],
        '"Unit, class",,_Name_,COG (°),': ["unit_class", "", "name", "cog", ""],
        "\ufeffMMSI," + "x" * 50_000: ["mmsi", "x" * 50_000],
        "": [],
        None: [],
    }
    assert apply(fields.column_names, expected) == expected


def test_vessel_names_and_ship_types_are_normalised(apply):
    names = {" Åsa@ @ ": " ÅSA", "a@b": "A@B", "@@ ": None, None: None}
    assert apply(text.tidy_name, names) == names
    ship_types = {" Cargo ": "cargo", " ": "undefined", None: "undefined"}
    assert apply(text.ship_category, ship_types) == ship_types


def test_single_point_path_becomes_geojson_point(evaluate):
    properties = struct(
        lit('"A"\n').alias("label"), lit(None).cast("int").alias("size")
    )
    line = json.loads(
        evaluate(geojson.path_feature(array(place(1, 2), place(3, 4)), properties))
    )
    assert line == {
        "type": "Feature",
        "geometry": {"type": "LineString", "coordinates": [[2, 1], [4, 3]]},
        "properties": {"label": '"A"\n', "size": None},
    }
    point = json.loads(evaluate(geojson.path_feature(array(place(1, 2)), properties)))
    assert point["geometry"] == {"type": "Point", "coordinates": [2, 1]}


@pytest.mark.parametrize(
    "settings, values",
    [
        (Circle, {"latitude": 91}),
        (Circle, {"radius_nm": -1}),
        (CleaningRules, {"max_speed_knots": 0}),
        (ProximityRules, {"bucket_seconds": 7}),
        (ProximityRules, {"min_distance_nm": 0.2}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        settings(**values)
