"""Tests for the analysis job and the map report."""

import json
import logging

import pytest

from searoom.jobs.analysis import analyse, report_map
from searoom.operators import trajectories
from searoom.operators.proximity import find_candidates, get_minute_snapshots
from searoom.plans import encounters, stages_sql
from tests import brute_force
from tests.comparison import assert_same_records, run_sql
from tests.made_up import ENCOUNTER_PINGS, timestamp_at, create_pings_df, rows


def write_test_pings(spark, tmp_path, pings, without=()) -> str:
    create_pings_df(spark, pings).drop(*without).write.parquet(
        str(tmp_path / "pings" / "a-day.parquet")
    )
    return str(tmp_path / "pings")


def test_report_logs_results_and_overwrites_map(spark, tmp_path, caplog):
    map_file = tmp_path / "closest.geojson"
    map_file.write_text("an earlier, longer map" * 1000)
    with caplog.at_level(logging.INFO, "searoom"):
        report = report_map(
            spark,
            write_test_pings(spark, tmp_path, ENCOUNTER_PINGS),
            str(tmp_path),
            map_file.name,
        )

    expected_funnel = [
        ("loaded", 9, 5),
        ("ship_types", 8, 4),
        ("moving", 7, 3),
        ("denoised", 6, 2),
    ]
    assert report.analysis.funnel == expected_funnel
    assert "Stage moving: 7 pings of 3 vessels" in caplog.text
    assert " 1. 1 and 2 " in caplog.text
    assert (
        "0.0300 NM apart at 2021-12-22 00:00:05 UTC, at (55.225250, 14.245000)"
        in caplog.text
    )

    vessel_1 = 'ÅSA "I" (1)'
    vessel_2 = "unknown (2)"
    day = "2021-12-22"
    format_label = "Vessel: {}\nTime: {}\nLat/Lon: ({}, 14.245000)\nSOG: {} kn".format
    event_label = f"Collision/proximity time: {day} 00:00:05\nVessel 1: {vessel_1}\nVessel 2: {vessel_2}\n"
    features = rows(report.features.orderBy("kind", "mmsi", "timestamp"))
    columns = ("kind", "mmsi", "timestamp", "latitude", "n_points", "label")
    assert [tuple(row[column] for column in columns) for row in features] == [
        (
            "event",
            1,
            timestamp_at(5),
            pytest.approx(55.22525),
            1,
            event_label + "Distance: 0.0300 nm",
        ),
        (
            "ping",
            1,
            timestamp_at(-60),
            55.224,
            1,
            format_label(vessel_1, "2021-12-21 23:59:00", "55.224000", "2.68"),
        ),
        (
            "ping",
            1,
            timestamp_at(0),
            55.225,
            1,
            format_label(vessel_1, f"{day} 00:00:00", "55.225000", "unknown"),
        ),
        (
            "ping",
            2,
            timestamp_at(11),
            55.2255,
            1,
            format_label(vessel_2, f"{day} 00:00:11", "55.225500", "8.00"),
        ),
        ("start", 1, timestamp_at(-60), 55.224, 1, None),
        ("start", 2, timestamp_at(11), 55.2255, 1, None),
        ("track", 1, timestamp_at(-60), 55.224, 2, vessel_1),
        ("track", 2, timestamp_at(11), 55.2255, 1, vessel_2),
    ]

    collection = json.loads(map_file.read_text(encoding="utf-8"))
    assert collection["type"] == "FeatureCollection"
    assert collection["features"] == [json.loads(row["feature"]) for row in features]
    for row, feature in zip(features, collection["features"]):
        assert feature["properties"]["label"] == row["label"]
        line = {
            "type": "LineString",
            "coordinates": [[14.245, 55.224], [14.245, 55.225]],
        }
        point = {"type": "Point", "coordinates": [row["longitude"], row["latitude"]]}
        assert feature["geometry"] == (line if row["n_points"] > 1 else point)


@pytest.mark.parametrize(
    "query, events",
    [
        (encounters.encounter_map_report, "primary_event"),
        (encounters.map_features, "pair_events"),
    ],
)
def test_map_features_match_brute_force(spark, data_dir, query, events):
    sql = f"""{stages_sql.ANALYSIS_CTES} SELECT {stages_sql.EVENT_COLUMNS}, p.*
        FROM {stages_sql.join_event_pings(events)} ORDER BY timestamp"""
    pings = run_sql(sql, data_dir).to_pylist()
    features_df = query(spark, data_dir)
    assert_same_records(
        features_df.drop("feature"), brute_force.build_map_features(pings)
    )
    for row in rows(features_df):
        assert json.loads(row["feature"])["properties"]["label"] == row["label"]


def test_report_without_events_logs_message_and_skips_map(spark, tmp_path, caplog):
    output_dir = tmp_path / "new" / "folder"
    with caplog.at_level(logging.INFO, "searoom"):
        report = report_map(
            spark,
            write_test_pings(spark, tmp_path, ENCOUNTER_PINGS[:3]),
            str(output_dir),
        )
    assert "No two moving vessels came close" in caplog.text
    assert report.path is None and report.features.isEmpty()
    assert list(output_dir.iterdir()) == []


def test_analysis_handles_missing_optional_columns(spark, tmp_path):
    analysis = analyse(
        spark,
        write_test_pings(
            spark, tmp_path, ENCOUNTER_PINGS, without=["name", "ship_type", "cog"]
        ),
    )
    analysis.save(str(tmp_path))
    (event,) = rows(spark.read.parquet(str(tmp_path / "event")))
    trajectory_df = spark.read.parquet(str(tmp_path / "trajectory"))
    assert (event["mmsi_1"], event["name_1"], event["mmsi_2"]) == (1, None, 2)
    assert [row["mmsi"] for row in rows(trajectory_df.orderBy("seq"))] == [1, 1, 2]


def test_polylines_convert_to_geojson_with_longitude_first(spark):
    clean_df = create_pings_df(spark, ENCOUNTER_PINGS[:6])
    events_df = find_candidates(get_minute_snapshots(clean_df), carry=["name"])
    polylines_df = trajectories.polylines(
        trajectories.get_tracks_around_events(events_df, clean_df)
    )
    (feature,) = trajectories.build_polyline_features(
        polylines_df.filter("mmsi = 1")
    ).first()
    assert json.loads(feature)["geometry"]["coordinates"] == [
        [14.245, 55.224],
        [14.245, 55.225],
    ]
    assert (
        json.loads(feature)["properties"]["event_timestamp"]
        == "2021-12-22T00:00:05.000Z"
    )
