"""Ingestion queries: header validation, raw line parsing and report filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searoom.jobs.ingest import FAULTY, QUARANTINE_SCHEMA, quarantine_lines
from searoom.operators import geofences, validation
from searoom.settings import DAILY_FILE_PATTERN, Circle
from searoom.sources import daily_csv
from searoom.sources.scratch import create_scratch_folder
from searoom.sources.stored import read_table
from searoom.sources.tables import load


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's normalised column names and whether its header passes validation."""
    return daily_csv.check_headers(load(spark, data_dir, "daily_files")).drop(
        "file_id", "header"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports read, valid and inside the study circle for each ingestible file."""
    accepted_files = daily_csv.check_headers(
        load(spark, data_dir, "daily_files")
    ).filter(daily_csv.name_matches("file_name", DAILY_FILE_PATTERN) & col("accepted"))
    reports = daily_csv.parse_lines(
        load(spark, data_dir, "daily_lines"), accepted_files
    )
    counts = validation.count_reports_by_file(validation.flag_reports(reports))
    all_file_counts = (
        accepted_files.select("file_name").join(counts, "file_name", "left").fillna(0)
    )
    source_file = daily_csv.source_name("file_name").alias("source_file")
    return all_file_counts.select(source_file, "*").drop("file_name")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid reports, quarantine invalid lines and return those lines with rejection reasons."""
    output_dir = create_scratch_folder(spark, "quarantine")
    lines = load(spark, data_dir, "daily_lines")
    catalogue = load(spark, data_dir, "daily_files")
    return read_table(
        spark, quarantine_lines(lines, catalogue, output_dir)[FAULTY], QUARANTINE_SCHEMA
    )


def complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files with valid headers and return reports with a timestamp, MMSI and position."""
    accepted_files = daily_csv.check_headers(
        load(spark, data_dir, "daily_files")
    ).filter("accepted")
    reports = daily_csv.parse_lines(
        load(spark, data_dir, "daily_lines"), accepted_files
    )
    return validation.drop_incomplete(
        reports.select("line_id", *daily_csv.REPORT_COLUMNS)
    )


def valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete reports whose latitude and longitude are in range."""
    return validation.drop_invalid_positions(complete_reports(spark, data_dir))


def geofence_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pings to the study circle's bounding box, using predicate pushdown."""
    return load(spark, data_dir, "pings").filter(geofences.is_in_bounding_box(Circle()))


def geofence_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings inside the study circle, with their distance from its centre."""
    return geofences.filter_within_circle(load(spark, data_dir, "pings"))
