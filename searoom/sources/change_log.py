"""A keyed merge-on-read table whose update cost scales with the number of changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from searoom.sources import files
from searoom.sources.stored import create_local_df

VERSION = "version"
# Commit markers for a delta version (changed rows only) and a full snapshot.
CHANGES, WHOLE = "_changes", "_whole"
MAX_CHANGES = 50


class ChangeLog:
    """A versioned table stored in one folder. Supports one writer at a time.

    Reads take each key's row from the latest committed version that contains it. After
    ``max_changes`` deltas the table is compacted into a full snapshot, which bounds read cost.
    Obsolete versions are deleted only if this instance wrote them; those of earlier runs are kept.
    """

    def __init__(
        self, folder: str, keys: Sequence[str], max_changes: int = MAX_CHANGES
    ) -> None:
        self._folder = folder
        self._keys = list(keys)
        self._max_changes = max_changes
        self._own_versions: dict[int, files.OwnedFolder] = {}

    def read(
        self, spark: SparkSession, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        """Read the latest state, or the state ``before`` a version; empty if there is none."""
        empty_df = create_local_df(spark, [], schema)
        versions = self._current(spark, before)
        if not versions:
            return empty_df
        reader = spark.read.schema(schema).option("basePath", self._folder)
        df = reader.parquet(
            *[files.escape_glob(self._path(version)) for version in versions]
        )
        if len(versions) == 1:
            return df.select(empty_df.columns)
        latest = max_by(struct(*empty_df.columns), VERSION).alias("latest")
        return df.groupBy(self._keys).agg(latest).select("latest.*")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key.

        A table without keys is fully overwritten. Rewriting the same ``version`` is idempotent.
        """
        spark = df.sparkSession
        if version is None:
            version = max(self._versions(spark), default=-1) + 1
        prior_versions = self._current(spark, version)
        is_snapshot = not self._keys or not 0 < len(prior_versions) <= self._max_changes
        if is_snapshot and self._keys and prior_versions:
            unchanged = self.read(spark, df.schema, version).join(
                df, self._keys, "left_anti"
            )
            df = df.unionByName(unchanged)

        path = self._path(version)
        if not files.exists(spark, path):
            self._own_versions[version] = files.OwnedFolder(spark, path)
        df.write.mode("overwrite").parquet(path)
        files.write_text(spark, f"{path}/{WHOLE if is_snapshot else CHANGES}", "")
        # Keep the previous table state readable for retries of this update and in-flight readers.
        for obsolete in [
            v for v in self._own_versions if v < min(prior_versions, default=0)
        ]:
            self._own_versions.pop(obsolete).remove()

    def _path(self, version: int) -> str:
        return f"{self._folder}/{VERSION}={version}"

    def _versions(self, spark: SparkSession) -> list[int]:
        entries = files.list_entries(spark, self._folder, f"{VERSION}=*")
        return sorted(int(entry.name.partition("=")[2]) for entry in entries)

    def _current(self, spark: SparkSession, before: int | None) -> list[int]:
        """Return committed versions, newest first, back to and including the last full snapshot."""
        delta_versions = []
        for version in reversed(self._versions(spark)):
            if before is None or version < before:
                if files.exists(spark, f"{self._path(version)}/{WHOLE}"):
                    return [*delta_versions, version]
                if files.exists(spark, f"{self._path(version)}/{CHANGES}"):
                    delta_versions.append(version)
        return delta_versions
