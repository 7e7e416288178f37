"""Vessel identity: name history, ship type, dimensions and detection of shared MMSIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from searoom.functions.clock import utc_date
from searoom.functions.text import known_ship_type, tidy_name
from searoom.operators.timeline import fill_forward, find_runs
from searoom.operators.tracks import steps
from searoom.settings import CleaningRules

VESSEL_ATTRIBUTES = ("name", "ship_type", "length_m", "width_m")


def build_name_history(unique_pings: DataFrame) -> DataFrame:
    """Return the validity periods of each vessel's names, ignoring case and padding."""
    named_pings = unique_pings.withColumn("name", tidy_name("name")).filter(
        isnotnull("name")
    )
    periods = find_runs(
        named_pings, ["mmsi"], ["name"], lambda prev, curr: prev["name"] == curr["name"]
    )
    return periods.select(
        "mmsi",
        "head.name",
        col("head.timestamp").alias("valid_from"),
        col("followed_at").alias("valid_to"),
        col("n_rows").alias("n_pings"),
    )


def fill_identity(unique_pings: DataFrame) -> DataFrame:
    """Forward-fill unknown names and ship types per vessel, then backfill any that remain.

    ``name_filled`` and ``type_filled`` flag the values that were filled from another ping.
    """
    flag_to_column = {"name_filled": "name", "type_filled": "ship_type"}
    flagged_pings = unique_pings.withColumn(
        "ship_type", known_ship_type("ship_type")
    ).withColumns({flag: isnull(name) for flag, name in flag_to_column.items()})
    return fill_forward(
        flagged_pings, ["mmsi"], list(flag_to_column.values()), backfill=True
    ).withColumns(
        {flag: col(flag) & isnotnull(name) for flag, name in flag_to_column.items()}
    )


def shared_id_days(
    unique_pings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    min_jump_nm: float = 1.0,
    min_jumps: int = 10,
    min_jump_share: float = 0.25,
) -> DataFrame:
    """Return the days on which an MMSI has enough position jumps to imply multiple transmitters."""
    is_jump = (col("step_nm") > min_jump_nm) & (col("knots") > rules.max_speed_knots)
    return (
        steps(unique_pings)
        .groupBy("mmsi", utc_date("timestamp").alias("utc_date"))
        .agg(
            count("*").alias("n_steps"),
            count_if(is_jump).alias("n_jumps"),
            F.max(when(is_jump, col("step_nm"))).alias("longest_jump_nm"),
        )
        .filter(
            col("n_jumps") >= greatest(lit(min_jumps), col("n_steps") * min_jump_share)
        )
    )


def to_register_entries(static_reports: DataFrame) -> DataFrame:
    """Convert each static report to a register entry for ``merge_register_entries``.

    Each attribute carries its report time in ``<attribute>_at``, so that a late-arriving report
    can never overwrite a newer value. Unknown values are null.
    """
    reported_at = col("reported_at")
    normalised_columns = {
        "name": col("name"),
        "ship_type": known_ship_type("ship_type"),
        "length_m": when(col("length_m") > 0, col("length_m")),
        "width_m": when(col("width_m") > 0, col("width_m")),
    }
    return static_reports.withColumns(normalised_columns).select(
        "mmsi",
        *VESSEL_ATTRIBUTES,
        reported_at.alias("first_reported_at"),
        reported_at.alias("last_reported_at"),
        *[
            when(isnotnull(name), reported_at).alias(f"{name}_at")
            for name in VESSEL_ATTRIBUTES
        ],
    )


def merge_register_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one per vessel, keeping the latest non-null value of each attribute."""
    return entries.groupBy("mmsi").agg(
        *[
            F.max(struct(f"{name}_at", name))[name].alias(name)
            for name in VESSEL_ATTRIBUTES
        ],
        F.min("first_reported_at").alias("first_reported_at"),
        F.max("last_reported_at").alias("last_reported_at"),
        *[F.max(f"{name}_at").alias(f"{name}_at") for name in VESSEL_ATTRIBUTES],
    )
