"""Initial pipeline stages shared by many queries. ``keep`` lists the extra columns to retain."""

from pyspark.sql import DataFrame, SparkSession

from searoom.operators.cleaning import clean_tracks
from searoom.operators.proximity import (
    find_candidates,
    mark_snapshots,
    filter_marked_snapshots,
    get_minute_snapshots,
)
from searoom.operators.receptions import repartition_by_slice, deduplicate_pings
from searoom.operators.timeline import SLICE
from searoom.sources.scratch import materialize
from searoom.sources.tables import load


def load_unique_pings(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Load pings and deduplicate them by vessel and timestamp."""
    return deduplicate_pings(
        repartition_by_slice(load(spark, data_dir, "pings")), keep, [SLICE]
    ).drop(SLICE)


def clean(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Load pings and apply track cleaning."""
    return clean_tracks(load(spark, data_dir, "pings"), keep=keep)


def snapshots(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Downsample clean pings to one per vessel and minute."""
    return get_minute_snapshots(clean(spark, data_dir, *keep))


def candidates(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Return the proximity events found by the same-cell search."""
    return find_candidates(snapshots(spark, data_dir, *keep), carry=keep)


def load_clean_pings_and_candidates(
    spark: SparkSession, data_dir: str, *keep: str
) -> tuple[DataFrame, DataFrame]:
    """Return clean pings and proximity candidates, running the cleaning stage only once."""
    marked_pings = materialize(mark_snapshots(clean(spark, data_dir, *keep)), "clean")
    return marked_pings.drop("is_snapshot"), find_candidates(
        filter_marked_snapshots(marked_pings), carry=keep
    )
