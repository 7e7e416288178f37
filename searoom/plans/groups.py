"""Queries on connected components of proximity events."""

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import groups, proximity
from searoom.operators.convoys import find_convoys
from searoom.plans import stages


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vessels linked by repeated encounters, directly or through shared partners."""
    return groups.find_partner_groups(stages.candidates(spark, data_dir))


def multi_vessel_situations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of three or more nearby vessels in each minute and list their members."""
    return groups.find_multi_vessel_situations(
        proximity.find_all_close_pairs(stages.snapshots(spark, data_dir))
    )


def convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of three or more vessels that stayed clustered for at least five minutes."""
    return find_convoys(multi_vessel_situations(spark, data_dir))


def encounter_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous sea areas with proximity events from multiple vessel pairs."""
    return groups.find_hotspots(stages.candidates(spark, data_dir))
