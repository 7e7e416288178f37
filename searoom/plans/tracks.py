"""Queries on individual vessel tracks."""

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import simplify, smoothing, tracks
from searoom.operators.receptions import POSITION
from searoom.plans import stages
from searoom.sources.scratch import materialize
from searoom.sources.tables import load


def previous_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ping with the timestamp and position of the vessel's previous ping."""
    return tracks.get_previous_pings(load(spark, data_dir, "pings"))


def step_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ping with the time, distance and implied speed since the vessel's previous ping."""
    return tracks.step_kinematics(load(spark, data_dir, "pings"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate implied speed quantiles per ship type to validate the position jump threshold."""
    return tracks.compute_speed_quantiles(
        stages.load_unique_pings(spark, data_dir, "ship_type")
    )


def minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first clean ping per moving vessel and minute, with its grid cell."""
    return stages.snapshots(spark, data_dir, "sog", "name").select(
        "mmsi",
        "time_bucket",
        "timestamp",
        *POSITION,
        "name",
        "sog",
        "lat_cell",
        "lon_cell"
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps over 30 minutes, with the last known position and distance across the gap."""
    return tracks.find_reporting_gaps(load(spark, data_dir, "pings"))


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into trips at reporting gaps and return each trip's length and maximum speed."""
    return tracks.segments(stages.clean(spark, data_dir, "sog"))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate clean tracks to whole minutes so timestamps align across vessels."""
    return tracks.resample(stages.clean(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip to a subset of its pings, with a tolerance of 0.05 NM."""
    return simplify.simplify_trips(materialize(stages.clean(spark, data_dir), "clean"))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed position and velocity for each clean ping, using only reported positions."""
    return smoothing.smooth_trips(materialize(stages.clean(spark, data_dir), "clean"))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops of at least ten minutes and whether the vessel reported a stationary status."""
    return tracks.find_stops(
        stages.load_unique_pings(spark, data_dir, "sog", "navigational_status")
    )
