"""Evaluate the models on held-out data."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, median, sin, timestamp_seconds

from searoom.functions.geo import distance_nm, is_valid_position, point
from searoom.functions.geo_numpy import distances_nm
from searoom.learning import classifiers, kinds, lanes, movement
from searoom.learning.scoring import score_held_out
from searoom.operators.proximity import find_candidates, get_minute_snapshots
from searoom.plans import learning, stages, stages_sql
from searoom.sources.tables import load
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    SECONDS_PER_DAY,
    MIDNIGHT,
    collect_sorted_column,
    ping,
    create_pings_df,
    rows,
)

LATER = "TIMESTAMPTZ '2021-12-22 00:00:00+00'"

# Maps each classifier to the SQL for its expected rows and labels, and its minimum ROC AUC.
CLASSIFIERS = {
    learning.learn_service_craft: (
        f"""SELECT mmsi, bool_or(NOT {stages_sql.IS_NOT_SERVICE_CRAFT}) FILTER (ship_type <> 'Undefined')
            AS is_service FROM pings GROUP BY mmsi HAVING mmsi % 3 = 0 OR is_service IS NULL""",
        0.9,
    ),
    learning.learn_collision_outcome: (
        f"""SELECT DISTINCT incident_id, outcome = 'collision' AS is_collision
            FROM incident_reports WHERE occurred_at >= {LATER}""",
        0.9,
    ),
    learning.learn_stationary_status: (
        f"""{stages_sql.ANALYSIS_CTES}
            SELECT mmsi, timestamp, {stages_sql.IS_STATIONARY} AS is_stationary
            FROM uniques WHERE timestamp >= {LATER}""",
        0.9,
    ),
}


def get_validated_scores(spark, query, data_dir):
    scored = query(spark, data_dir).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), run_sql(CLASSIFIERS[query][0], data_dir)
    )
    scored = scored.to_pandas()
    assert scored["score"].between(0, 1).all()
    return scored


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_classifier_meets_minimum_auc_on_held_out_data(spark, large_sample_dir, query):
    labelled = get_validated_scores(spark, query, large_sample_dir).dropna()
    is_positive = labelled.iloc[:, -2].astype(bool)
    mean_rank = labelled["score"].rank()[is_positive].mean()
    roc_auc = (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
    assert roc_auc >= CLASSIFIERS[query][1]


@pytest.mark.parametrize("query", CLASSIFIERS)
def test_classifier_scores_edge_case_rows(spark, odd_dir, query):
    get_validated_scores(spark, query, odd_dir)


def test_collision_scoring_ignores_duplicates_and_handles_empty_pings(
    spark, sample_dir
):
    reports_df = load(spark, sample_dir, "incident_reports")
    pings_df = load(spark, sample_dir, "pings")

    def get_scores(input_df) -> dict[int, float]:
        scored_df = classifiers.score_collisions(reports_df, input_df, MIDNIGHT)
        return dict(scored_df.select("incident_id", "score").collect())

    baseline = get_scores(pings_df)
    assert get_scores(pings_df.union(pings_df.where("sog < 2"))) == pytest.approx(
        baseline
    )
    assert get_scores(pings_df.limit(0)).keys() == baseline.keys()


def test_scores_are_independent_of_held_out_labels_and_row_order(spark):
    row_id = col("id")
    examples_df = spark.range(300).withColumns(
        {"size": F.hash(row_id) % 50 + 50, "age": row_id % 7}
    )
    is_training = row_id < 200
    label = col("size") + row_id % 30 > 60

    def get_scores(df):
        return rows(
            score_held_out(df, ["size", "age"], "is_big", is_training).orderBy("id")
        )

    baseline = get_scores(examples_df.withColumn("is_big", label))
    inverted = get_scores(
        examples_df.withColumn("is_big", label == is_training).repartition(3)
    )
    assert [row["score"] for row in baseline] == [row["score"] for row in inverted]


def test_scores_are_constant_with_single_class_training_data(spark):
    examples_df = spark.range(20).withColumns(
        {"size": col("id"), "is_big": col("id") > 15}
    )
    scored_df = score_held_out(examples_df, ["size"], "is_big", col("id") < 10)
    assert collect_sorted_column(scored_df, "score") == [0.5] * 10


def test_predicts_valid_position_for_every_held_out_example(spark, data_dir):
    expected_sql = f"""{stages_sql.ANALYSIS_CTES}
        SELECT now.mmsi, now.time_bucket, later.latitude AS actual_latitude,
            later.longitude AS actual_longitude
        FROM snapshots now JOIN snapshots later
            ON later.mmsi = now.mmsi AND later.time_bucket = now.time_bucket + 600
        WHERE now.timestamp >= {LATER}"""
    prediction_cols = ["predicted_latitude", "predicted_longitude"]
    valid_df = learning.learn_next_position(spark, data_dir).where(
        is_valid_position(point(*prediction_cols))
    )
    assert_same_rows(
        valid_df.drop(*prediction_cols).toArrow(), run_sql(expected_sql, data_dir)
    )


def test_predicted_positions_outperform_stationary_baseline(spark, sample_dir):
    predictions_df = learning.learn_next_position(spark, sample_dir)
    actual = point("actual_latitude", "actual_longitude")
    predicted = point("predicted_latitude", "predicted_longitude")
    error_nm, baseline_error_nm = (
        predictions_df.join(
            stages.snapshots(spark, sample_dir), ["mmsi", "time_bucket"]
        )
        .agg(
            median(distance_nm(actual, predicted)), median(distance_nm(actual, point()))
        )
        .first()
    )
    assert error_nm <= baseline_error_nm / 8


def test_predicts_no_movement_without_training_examples(spark):
    pings = [ping(1, 600 * step, 55.0 + step / 64, cog=0.0) for step in range(3)]
    predictions_df = movement.predict_positions(
        get_minute_snapshots(create_pings_df(spark, pings)), MIDNIGHT
    )
    assert collect_sorted_column(predictions_df, "predicted_latitude") == [
        55.0,
        55.0 + 1 / 64,
    ]


def test_encounter_clusters_explain_sufficient_variance(spark, data_dir):
    clustered = learning.learn_encounter_kinds(spark, data_dir).toArrow()
    features_sql = f"""{stages_sql.ANALYSIS_CTES}
        SELECT mmsi_1, mmsi_2, min(event_timestamp) AS started_at,
            ln(1 + epoch(max(event_timestamp)) - epoch(started_at)) AS log_duration,
            min(pair_distance_nm) AS min_distance, coalesce(avg(sog), 0) AS mean_sog
        FROM (SELECT *, unnest([a.sog, b.sog]) AS sog
            FROM ({stages_sql.sessions("candidates", "mmsi_1, mmsi_2", "event_timestamp", 600)}))
        GROUP BY mmsi_1, mmsi_2, session_no"""
    assert_same_rows(clustered.drop_columns("cluster"), run_sql(features_sql, data_dir))

    episodes = clustered.to_pandas()
    features = episodes[kinds.FEATURES]
    z_scores = (features - features.mean()) / features.std()
    residual = z_scores - z_scores.groupby(episodes["cluster"]).transform("mean")
    assert set(episodes["cluster"]) == {0, 1, 2, 3}
    assert (
        np.square(residual).to_numpy().sum()
        <= 0.55 * np.square(z_scores).to_numpy().sum()
    )


def test_single_episode_can_be_clustered(spark):
    pings_df = create_pings_df(
        spark, [ping(1, 0, sog=None), ping(2, 0, 55.2255, sog=None)]
    )
    candidates_df = find_candidates(get_minute_snapshots(pings_df), carry=["sog"])
    (episode,) = rows(kinds.cluster_episodes(candidates_df))
    assert (episode["log_duration"], episode["mean_sog"], episode["cluster"]) == (
        0,
        0,
        0,
    )


def test_lanes_cover_held_out_through_traffic(spark, large_sample_dir):
    clean_df = stages.clean(spark, large_sample_dir)
    network = rows(
        lanes.build_lane_network(clean_df.where(col("timestamp") < MIDNIGHT))
    )
    through_traffic_sql = f"""{stages_sql.ANALYSIS_CTES},
        trips AS ({stages_sql.sessions("clean", "mmsi", "timestamp", 1800)}),
        ends AS (
            SELECT mmsi, session_no, arg_min(t, timestamp) AS head, arg_max(t, timestamp) AS tail
            FROM trips t GROUP BY ALL)
        SELECT latitude, longitude FROM trips JOIN ends USING (mmsi, session_no)
        WHERE head.timestamp >= {LATER} AND {stages_sql.distance_between("head", "tail")} >= 100"""
    positions = run_sql(through_traffic_sql, large_sample_dir).to_pandas().to_numpy()

    nearest_nm = np.full(len(positions), np.inf)
    for element in network:
        vertices = [tuple(vertex.values()) for vertex in element["centre_line"]]
        for start, end in zip(vertices, vertices[1:]):
            distances = distances_nm(positions[:, None], np.linspace(start, end, 5))
            nearest_nm = np.minimum(nearest_nm, distances.min(axis=1))
    assert np.mean(nearest_nm <= 1) >= 0.9

    # The lanes must also occupy only a small share of the area where most traffic lies,
    # which is within 65 NM of one point.
    lane_area = sum(element["length_nm"] * element["width_nm"] for element in network)
    assert lane_area <= 0.25 * np.pi * 65**2
    adjacency = {element["element_id"]: element["connects"] for element in network}
    assert all(
        node in adjacency[neighbour]
        for node in adjacency
        for neighbour in adjacency[node]
    )


def test_loitering_vessels_produce_no_lanes(spark, odd_dir):
    assert learning.learn_shipping_lanes(spark, odd_dir).count() == 0


def test_lane_is_unaffected_by_heavy_traffic_elsewhere(spark):
    def create_eastbound_pings(
        n_voyages: int, first_mmsi: int, latitude: float, longitude: float
    ):
        voyage = floor(col("id") / 40)
        step = col("id") % 40
        return spark.range(40 * n_voyages).select(
            (voyage + first_mmsi).alias("mmsi"),
            timestamp_seconds(voyage * 10_000 + step * 180).alias("timestamp"),
            (latitude + sin(voyage) / 200).alias("latitude"),
            (longitude + step / 80).alias("longitude"),
        )

    def get_lanes(pings_df) -> set:
        network_df = lanes.build_lane_network(pings_df)
        return set(
            network_df.select(
                "element_id", "n_transits", F.round("length_nm", 6)
            ).collect()
        )

    baseline_df = create_eastbound_pings(40, 0, 50.0, 5.0)
    baseline = get_lanes(baseline_df)
    combined = get_lanes(
        baseline_df.union(create_eastbound_pings(4000, 100, 1.0, 104.0))
    )
    assert len(baseline) == 1 and len(combined) == 2 and baseline < combined


def test_recovers_synthetic_lanes_and_their_junction(spark):
    """Detect eastbound and northbound lanes crossing at the antimeridian, among random voyages."""
    rng, pings = random.Random(9), []

    def add_voyage(mmsi: int, start: complex, heading: complex) -> None:
        for step in range(70):
            offset_nm = start + heading * 0.6 * step
            longitude = (offset_nm.real / 60 / np.cos(np.radians(50)) + 360) % 360 - 180
            pings.append(
                ping(
                    mmsi,
                    mmsi * SECONDS_PER_DAY // 8 + 180 * step,
                    50 + offset_nm.imag / 60,
                    longitude,
                )
            )

    for voyage in range(40):
        add_voyage(voyage, complex(-20, rng.gauss(0, 0.3)), 1)
        add_voyage(100 + voyage, complex(rng.gauss(0, 0.15), -20), 1j)
    for voyage in range(12):
        start = complex(rng.uniform(-20, 20), rng.uniform(-20, 20))
        add_voyage(200 + voyage, start, np.exp(1j * rng.uniform(0, 2 * np.pi)))

    network = rows(
        lanes.build_lane_network(create_pings_df(spark, pings)).orderBy(
            "kind", "width_nm"
        )
    )
    assert [row["kind"] for row in network] == ["junction", "lane", "lane"]
    junction, northbound, eastbound = network

    assert all(
        abs(vertex["latitude"] - 50) < 0.2 / 60 for vertex in eastbound["centre_line"]
    )
    assert all(
        180 - abs(vertex["longitude"]) < 0.3 / 60
        for vertex in northbound["centre_line"]
    )
    latitudes = [vertex["latitude"] for vertex in northbound["centre_line"]]
    assert latitudes == sorted(latitudes)
    assert eastbound["width_nm"] == pytest.approx(1.2, rel=0.35)
    assert northbound["width_nm"] == pytest.approx(0.6, rel=0.35)
    for lane in (northbound, eastbound):
        assert 35 <= lane["length_nm"] <= 42 and 38 <= lane["n_transits"] <= 43
        assert lane["connects"] == [junction["element_id"]]
        assert json.loads(lane["feature"])["geometry"]["type"] == "LineString"

    (centre,) = junction["centre_line"]
    assert (
        abs(centre["latitude"] - 50) < 1 / 60
        and 180 - abs(centre["longitude"]) < 2 / 60
    )
    assert junction["connects"] == sorted(
        [northbound["element_id"], eastbound["element_id"]]
    )
