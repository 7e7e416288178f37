"""Cleaning queries: the full pipeline, individual rules and audits of dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import cleaning, repair
from searoom.operators.receptions import REPORTED
from searoom.plans import stages
from searoom.sources.scratch import materialize
from searoom.sources.tables import load


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings after removing service craft, stationary vessels and GPS jumps."""
    return stages.clean(spark, data_dir, *REPORTED)


def exclude_ship_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop pings from service craft."""
    return cleaning.drop_service_craft(load(spark, data_dir, "pings"))


def exclude_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop pings with a stationary or missing status."""
    return cleaning.drop_stationary_pings(load(spark, data_dir, "pings"))


def attach_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the vessel's exact median speed to each ping for comparison with its reported speed."""
    return cleaning.with_median_speed(load(spark, data_dir, "pings"))


def moving_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings sent while under way by vessels that are usually moving."""
    return cleaning.keep_moving_vessels(load(spark, data_dir, "pings"))


def min_track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop MMSIs with fewer than three pings."""
    return cleaning.drop_short_tracks(load(spark, data_dir, "pings"))


def remove_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop short tracks, duplicates and GPS jumps for all vessels, including moored ones."""
    return cleaning.drop_gps_jumps(load(spark, data_dir, "pings"))


def repair_gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tracks by checking each ping against the last accepted ping, not the previous row."""
    return repair.repair_jumps(load(spark, data_dir, "pings"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pings and vessels remaining after each cleaning stage."""
    pings = load(spark, data_dir, "pings")
    summaries = materialize(cleaning.summarise_slices(pings), "slices")
    clean_pings = cleaning.clean_tracks(
        pings, keep=[], slices=cleaning.filter_valid_slices(summaries)
    )
    return cleaning.cleaning_funnel(summaries, clean_pings)


def vessel_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vessel's retained ping counts and the rule that excluded it, if any."""
    return cleaning.cleaning_audit(
        load(spark, data_dir, "pings"), stages.clean(spark, data_dir)
    )


def vessel_ping_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per vessel."""
    return cleaning.ping_counts(load(spark, data_dir, "pings"))


def vessel_median_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's median reported speed, with a relative rank error of at most 1e-4."""
    return cleaning.median_speeds(load(spark, data_dir, "pings"))
