"""Validation of position reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from searoom.functions.geo import is_valid_position, point
from searoom.operators.geofences import distance_if_in_bounding_box
from searoom.operators.receptions import PING_CORE
from searoom.settings import Circle


def rejection_reason() -> Column:
    """Return the first validation error for a typed report, or null if it is valid."""
    return (
        when(isnull("timestamp"), "bad_timestamp")
        .when(isnull("mmsi"), "bad_mmsi")
        .when(isnull("latitude") | isnull("longitude"), "bad_position")
        .when(~is_valid_position(point()), "out_of_range")
    )


def drop_incomplete(reports: DataFrame) -> DataFrame:
    """Drop reports with a missing timestamp, MMSI or position."""
    return reports.dropna(subset=list(PING_CORE))


def drop_invalid_positions(reports: DataFrame) -> DataFrame:
    """Drop out-of-range positions, such as the AIS *not available* sentinels 91 and 181."""
    return reports.filter(is_valid_position(point()))


def flag_reports(reports: DataFrame, circle: Circle = Circle()) -> DataFrame:
    """Add ``is_valid``, ``is_inside`` and, for reports in the circle, ``distance_from_center_nm``.

    No rows are dropped, so a single scan of the input serves both writing and counting.
    """
    distance = col("distance_from_center_nm")
    return (
        reports.withColumn("is_valid", isnull(rejection_reason()))
        .withColumn(
            "distance_from_center_nm",
            when(col("is_valid"), distance_if_in_bounding_box(circle)),
        )
        .withColumn("is_inside", coalesce(distance <= circle.radius_nm, lit(False)))
    )


def count_reports_by_file(flagged_reports: DataFrame) -> DataFrame:
    """Count total reports, valid reports and reports inside the circle per ``file_name``."""
    return flagged_reports.groupBy("file_name").agg(
        count("*").alias("rows_read"),
        count_if("is_valid").alias("rows_before"),
        count_if("is_inside").alias("rows_after"),
    )
