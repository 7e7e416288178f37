"""Parquet ping table partitioned by source file, with a ledger of fully ingested files."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, max_by

from searoom.sources import files
from searoom.sources.stored import (
    truncate_partitions,
    read_table,
    replace_partitions,
    create_local_df,
)

STORE_SCHEMA = (
    "source_file string, timestamp timestamp, mmsi bigint, latitude double, longitude double, "
    "sog double, navigational_status string, name string, ship_type string, "
    "distance_from_center_nm double"
)
LEDGER_SCHEMA = "source_file string, fingerprint string, page bigint"


class PingStore:
    """A ping table stored in one folder.

    The ledger is an append-only log of pages in a hidden subfolder. A file's latest entry holds
    the fingerprint of its ingested content, or null while its partition is being rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = f"{folder}/_ledger/pages"

    def read(self) -> DataFrame:
        """Read all stored pings. Filtering on ``source_file`` enables partition pruning."""
        return read_table(self._spark, self._folder, STORE_SCHEMA)

    def finished_files(self) -> DataFrame:
        """Return the ``source_file`` and ``fingerprint`` of each fully ingested file."""
        if files.exists(self._spark, self._ledger):
            entries = self._spark.read.schema(LEDGER_SCHEMA).json(
                files.escape_glob(self._ledger)
            )
        else:
            entries = create_local_df(self._spark, [], LEDGER_SCHEMA)
        latest = max_by("fingerprint", "page").alias("fingerprint")
        return (
            entries.groupBy("source_file").agg(latest).filter(isnotnull("fingerprint"))
        )

    def replace(
        self, pings: DataFrame, fingerprints: Mapping[str, str], emptied: set[str]
    ) -> None:
        """Overwrite the partitions of the source files in ``fingerprints`` with ``pings``.

        ``emptied`` lists those files with no rows in ``pings``; their partitions are truncated.
        """
        self._add_page(dict.fromkeys(fingerprints))
        replace_partitions(
            pings, self._folder, "source_file", order=["mmsi", "timestamp"]
        )
        truncate_partitions(pings, self._folder, "source_file", emptied)
        self._add_page(fingerprints)

    def describe(self) -> DataFrame:
        """Return the row count, vessel count and time range of each fully ingested file."""
        pings_by_file = self.read().groupBy("source_file")
        stats = pings_by_file.agg(
            count("*").alias("n_rows"),
            count_distinct("mmsi").alias("n_vessels"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        ingested = self.finished_files().select("source_file")
        return ingested.join(stats, "source_file", "left").fillna(
            0, ["n_rows", "n_vessels"]
        )

    def _add_page(self, fingerprints: Mapping[str, str | None]) -> None:
        page = len(files.list_entries(self._spark, self._ledger, "*.json"))
        lines = [
            json.dumps({"source_file": name, "fingerprint": fingerprint, "page": page})
            + "\n"
            for name, fingerprint in fingerprints.items()
        ]
        files.write_text(self._spark, f"{self._ledger}/{page:08d}.json", "".join(lines))
