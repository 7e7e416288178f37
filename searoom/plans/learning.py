"""Queries that train a model on part of the data and apply it to the rest."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searoom.learning import classifiers, kinds, lanes, movement
from searoom.plans import stages
from searoom.sources.scratch import materialize
from searoom.sources.tables import load

TRAINED_UNTIL = datetime(2021, 12, 22, tzinfo=timezone.utc)


def learn_service_craft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service craft scores for vessels of unknown type and a held-out third of the rest."""
    is_train_split = col("mmsi") % 3 != 0
    return classifiers.score_service_craft(
        load(spark, data_dir, "pings"), is_train_split
    )


def learn_collision_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a collision classifier on incidents before the training cutoff and score the rest."""
    reports = load(spark, data_dir, "incident_reports")
    pings = load(spark, data_dir, "pings")
    return classifiers.score_collisions(reports, pings, TRAINED_UNTIL)


def learn_stationary_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stationary status for test-period pings, so those missing a status can be kept."""
    unique_pings = stages.load_unique_pings(
        spark, data_dir, "sog", "navigational_status"
    )
    return classifiers.score_stationary(unique_pings, TRAINED_UNTIL)


def learn_next_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual positions ten minutes after each test-period snapshot."""
    snapshots = materialize(
        stages.snapshots(spark, data_dir, "sog", "cog"), "snapshots"
    )
    return movement.predict_positions(snapshots, TRAINED_UNTIL)


def learn_usual_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test-period snapshots for course anomalies against past traffic in their grid square."""
    snapshots = materialize(
        stages.snapshots(spark, data_dir, "sog", "cog"), "snapshots"
    )
    return movement.score_course_anomalies(snapshots, TRAINED_UNTIL)


def learn_encounter_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all encounter episodes into four clusters by duration, distance and speed."""
    return kinds.cluster_episodes(stages.candidates(spark, data_dir, "sog"))


def learn_shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer shipping lanes from clean tracks, including centre lines, widths and junctions."""
    return lanes.build_lane_network(stages.clean(spark, data_dir))
