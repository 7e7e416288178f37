"""Feed quality and vessel identity queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from searoom.operators import identity, receptions, untangle
from searoom.plans import stages
from searoom.sources.tables import load


def unique_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings by vessel and second, adding the copy count and first reception time."""
    return receptions.deduplicate_pings(
        load(spark, data_dir, "pings"),
        keep=[*receptions.REPORTED, "cog", "heading"],
        n_copies=count("*"),
        first_received_at=F.min("received_at"),
    )


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feed volume, duplicates, nulls and late arrivals per UTC day."""
    return receptions.summarise_feed_quality(load(spark, data_dir, "pings"))


def vessel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's name history, which explains why a pair's encounters are split."""
    return identity.build_name_history(
        stages.load_unique_pings(spark, data_dir, "name")
    )


def fill_vessel_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names and ship types in deduplicated pings from the vessel's other pings."""
    deduplicated = stages.load_unique_pings(spark, data_dir, "name", "ship_type")
    return identity.fill_identity(deduplicated.drop(*receptions.POSITION))


def shared_id_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the MMSIs and days with enough position jumps to indicate multiple transmitters."""
    return identity.shared_id_days(stages.load_unique_pings(spark, data_dir))


def split_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each position fix to a transmitter, splitting shared MMSIs into separate tracks."""
    return untangle.split_shared_ids(load(spark, data_dir, "pings"))
