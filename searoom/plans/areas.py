"""Queries on geofences and grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searoom.operators import cleaning, encounters, geofences, proximity, traffic
from searoom.operators.receptions import PING_CORE
from searoom.plans import stages
from searoom.sources.scratch import create_scratch_folder, materialize
from searoom.sources.stored import read_table, replace_partitions
from searoom.sources.tables import load


def _load_geofenced_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    index = geofences.index_geofences(load(spark, data_dir, "geofences"))
    return geofences.join_geofences(load(spark, data_dir, "pings"), index)


def geofence_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write geofenced pings to a table partitioned by ``geofence_id`` and return it."""
    geofenced_pings = _load_geofenced_pings(spark, data_dir).select(
        "geofence_id", *PING_CORE, "distance_from_center_nm"
    )
    output_dir = create_scratch_folder(spark, "areas")
    replace_partitions(geofenced_pings, output_dir, "geofence_id")
    return read_table(spark, output_dir, geofenced_pings.schema)


def closest_encounter_per_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest encounter in each geofence, using only the pings inside it."""
    scope = ["geofence_id"]
    clean_pings = cleaning.clean_tracks(
        _load_geofenced_pings(spark, data_dir), keep=["name"], scope=scope
    )
    snapshots = proximity.get_minute_snapshots(clean_pings, scope=scope)
    candidates = proximity.find_candidates(snapshots, carry=["name"], scope=scope)
    return encounters.get_primary_events(
        encounters.summarise_encounters_with_events(candidates, scope), scope
    )


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's entry and exit times for each geofence."""
    return geofences.find_visits(
        stages.load_unique_pings(spark, data_dir), load(spark, data_dir, "geofences")
    )


def harbour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate voyage counts and durations by origin and destination harbour."""
    harbours = load(spark, data_dir, "geofences").filter(col("kind") == "harbour")
    return geofences.aggregate_harbour_flows(
        geofences.find_visits(stages.load_unique_pings(spark, data_dir), harbours)
    )


def approx_weekly_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct vessels per geofence from compact, materialized daily summaries."""
    summaries = materialize(
        traffic.summarise_areas_by_day(_load_geofenced_pings(spark, data_dir)),
        "daily-summaries",
    )
    return traffic.estimate_rolling_vessel_counts(summaries)


def traffic_density_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density of moving traffic at three zoom levels."""
    return traffic.compute_density_levels(stages.snapshots(spark, data_dir, "sog"))


def encounter_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise close encounters by traffic per grid cell to distinguish risk from volume."""
    snapshots = materialize(stages.snapshots(spark, data_dir), "snapshots")
    return traffic.compute_encounter_rates(
        snapshots, proximity.find_candidates(snapshots)
    )


def approx_vessels_per_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vessels per grid cell."""
    return traffic.estimate_vessels_per_square(load(spark, data_dir, "pings"))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells (mostly berths) that each contain at least 0.1% of all reports."""
    return traffic.find_hot_cells(load(spark, data_dir, "pings"))
