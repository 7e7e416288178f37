"""Input tables and their schemas.

Schemas are declared rather than inferred, so loading a table triggers no Spark job and optional
columns missing from a file are read as null.
"""

from pyspark.sql import DataFrame, SparkSession

from searoom.sources.files import escape_glob

PING_SCHEMA = (
    "mmsi bigint, timestamp timestamp, latitude double, longitude double, sog double, "
    "navigational_status string, name string, ship_type string, cog double, heading int, "
    "received_at timestamp"
)

LINE_SCHEMA = "line_id bigint, file_id bigint, line string"

SCHEMAS = {
    "pings": PING_SCHEMA,
    "daily_files": "file_id bigint, file_name string, header string",
    "daily_lines": LINE_SCHEMA,
    "resent_lines": LINE_SCHEMA,
    "geofences": (
        "geofence_id bigint, geofence_name string, kind string, center_latitude double, "
        "center_longitude double, radius_nm double"
    ),
    "static_reports": (
        "mmsi bigint, reported_at timestamp, name string, ship_type string, length_m int, "
        "width_m int"
    ),
    "incident_reports": (
        "incident_id bigint, mmsi_1 bigint, mmsi_2 bigint, occurred_at timestamp, "
        "latitude double, longitude double, outcome string, note string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all pings under a folder, regardless of subfolder names.

    ``folder`` may be a glob pattern, to select a subset of source files.
    """
    return (
        spark.read.schema(PING_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
