"""Queries that build a stored table from an initial load and then update it incrementally."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searoom.jobs import maintenance
from searoom.operators import identity
from searoom.sources.scratch import create_scratch_folder
from searoom.sources.tables import load

MID_MONTH = datetime(2021, 12, 16, tzinfo=timezone.utc)
LAST_WEEK = datetime(2021, 12, 25, tzinfo=timezone.utc)


def merge_late_pings(
    spark: SparkSession, data_dir: str, cut: datetime = MID_MONTH
) -> DataFrame:
    """Write pings received before ``cut`` to daily partitions, upsert the rest and return the table."""
    pings = load(spark, data_dir, "pings")
    table_path = f"{create_scratch_folder(spark, 'merge')}/pings"
    maintenance.merge_pings(table_path, pings.filter(col("received_at") < cut))
    return maintenance.merge_pings(table_path, pings.filter(col("received_at") >= cut))


def vessel_register_upsert(
    spark: SparkSession, data_dir: str, cut: datetime = MID_MONTH
) -> DataFrame:
    """Write each vessel's latest name, type and size as of ``cut``, then upsert later reports."""
    reports = load(spark, data_dir, "static_reports")
    table_path = f"{create_scratch_folder(spark, 'register')}/vessels"
    maintenance.update_register(table_path, reports.filter(col("reported_at") < cut))
    register = maintenance.update_register(
        table_path, reports.filter(col("reported_at") >= cut)
    )
    return register.select(
        "mmsi", *identity.VESSEL_ATTRIBUTES, "first_reported_at", "last_reported_at"
    )


def refresh_encounter_table(
    spark: SparkSession, data_dir: str, cut: datetime = LAST_WEEK
) -> DataFrame:
    """Write the encounters as of ``cut``, refresh them with later pings and return the changes."""
    pings = load(spark, data_dir, "pings")
    table_path = f"{create_scratch_folder(spark, 'refresh')}/encounters"
    initial_pings = pings.filter(col("received_at") < cut)
    new_pings = pings.filter(col("received_at") >= cut)
    maintenance.refresh_encounters(
        table_path, history=initial_pings, arrivals=initial_pings
    )
    return maintenance.refresh_encounters(table_path, history=pings, arrivals=new_pings)
