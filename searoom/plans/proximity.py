"""Queries that run vessel proximity searches and measure their results."""

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import approach, proximity, sensitivity
from searoom.plans import stages
from searoom.sources.scratch import materialize
from searoom.sources.tables import load


def same_cell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs compared by the same-cell search per minute and grid cell."""
    return proximity.find_shared_cells(stages.snapshots(spark, data_dir))


def pair_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-cell pairs that pass the bounding-box prefilter and need a distance calculation."""
    return proximity.count_box_pairs(stages.snapshots(spark, data_dir))


def cell_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pair comparisons and resulting candidates per grid cell."""
    return proximity.compute_cell_workload(
        materialize(stages.snapshots(spark, data_dir), "snapshots")
    )


def proximity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels 0.01 to 0.1 NM apart in the same minute and grid cell."""
    return stages.candidates(spark, data_dir, "name")


def proximity_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels 0.01 to 0.1 NM apart in the same minute, regardless of cell."""
    return proximity.find_all_close_pairs(stages.snapshots(spark, data_dir))


def grid_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the close pairs missed by the same-cell search, by day and cause."""
    return proximity.count_grid_misses(stages.snapshots(spark, data_dir))


def proximity_full_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's close passes across all clean pings, with no lower bound on distance."""
    return proximity.find_full_rate_passes(stages.clean(spark, data_dir))


def nearest_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour count and nearest neighbour within 1 NM per moving vessel and minute."""
    return proximity.find_nearest_vessels(stages.snapshots(spark, data_dir))


def predicted_closest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs in each minute whose course and speed predict a close pass within ten minutes."""
    return approach.predicted_approach(stages.snapshots(spark, data_dir, "sog", "cog"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result counts for 12 combinations of the three main thresholds."""
    return sensitivity.sweep_thresholds(load(spark, data_dir, "pings"))
