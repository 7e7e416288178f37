"""Parquet tables that are updated incrementally by partition.

Each table supports one writer at a time. Writes tolerate executor loss, since partitions are
committed only after every task has finished.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searoom.sources import files

# Tables without a natural partition column are spread over this many hash shards.
SHARD = "shard"
SHARD_COUNT = 16

# A table's staging folder, and the markers for a partition swap that has started or been recovered.
DRAFTS = "_drafts"
SWAPPING = "_swapping"
RECOVERED = "_recovered"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it launches no tasks."""
    struct = _to_struct_type(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def materialize_first_row(rows: DataFrame) -> DataFrame:
    """Eagerly collect the first row into a local DataFrame, which is empty if ``rows`` is."""
    return rows.sparkSession.createDataFrame(rows.limit(1).toArrow(), rows.schema)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table's ``schema`` columns, or return an empty DataFrame if it does not exist yet."""
    struct = _to_struct_type(schema)
    if not files.exists(spark, path):
        return create_local_df(spark, [], struct)
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in struct.names]
    return (
        spark.read.schema(struct)
        .parquet(files.escape_glob(path))
        .select(quoted_columns)
    )


def shard_id(*keys: str) -> Column:
    """Compute a row's hash shard from its key columns."""
    return pmod(xxhash64(*keys), SHARD_COUNT).cast("int")


def collect_partition_values(rows: DataFrame, partition: str) -> set:
    """Collect the distinct values of the ``partition`` column in ``rows``."""
    return {row[0] for row in rows.select(partition).distinct().collect()}


def overwrite_partitions(rows: DataFrame, path: str, *partition: str) -> None:
    """Write ``rows`` with dynamic partition overwrite, leaving other partitions unchanged."""
    writer = rows.write.partitionBy(*partition).mode("overwrite")
    writer.options(partitionOverwriteMode="dynamic", compression="snappy").parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, partition: str, order: Sequence[str] = ()
) -> None:
    """Overwrite partitions with well-sized files, each sorted by ``order``.

    Rebalancing gives a small partition one file and spreads a large one over many tasks.
    """
    rebalanced = rows.hint("rebalance", partition).sortWithinPartitions(
        partition, *order
    )
    overwrite_partitions(rebalanced, path, partition)


def _get_partition_paths(
    spark: SparkSession, path: str, partition: str, values: Collection
) -> dict:
    """Map the given partition values to their paths, omitting partitions that do not exist."""
    by_name = {f"{partition}={value}": value for value in values}
    entries = files.list_entries(spark, path, f"{partition}=*") if by_name else []
    return {
        by_name[name]: e.path for e in entries if (name := unquote(e.name)) in by_name
    }


def truncate_partitions(
    template: DataFrame, path: str, partition: str, values: Collection
) -> None:
    """Overwrite the given partitions with zero rows, which ``replace_partitions`` cannot do."""
    for folder in _get_partition_paths(
        template.sparkSession, path, partition, values
    ).values():
        template.drop(partition).limit(0).write.mode("overwrite").parquet(folder)


def merge_into(
    path: str,
    incoming: DataFrame,
    partition: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions present in ``incoming`` as ``merge(existing, incoming)``.

    No other partition is read or written, and the table is created if it is missing. New
    partitions are written directly. Existing ones go through a hidden staging folder, so a crash
    mid-swap loses no stored rows: the next merge completes the swap from the staged data.
    """
    spark = incoming.sparkSession
    schema = incoming.schema
    empty_df = create_local_df(spark, [], schema)
    if not files.exists(spark, path):
        replace_partitions(merge(empty_df, incoming), path, partition)
        return

    for prior_staging in files.list_entries(spark, f"{path}/{DRAFTS}"):
        markers = {
            entry.name for entry in files.list_entries(spark, prior_staging.path, "_*")
        }
        if SWAPPING in markers and RECOVERED not in markers:
            replace_partitions(
                read_table(spark, prior_staging.path, schema), path, partition
            )
            files.make_folder(spark, f"{prior_staging.path}/{RECOVERED}")

    affected_partitions = collect_partition_values(incoming, partition)
    existing_partitions = list(
        _get_partition_paths(spark, path, partition, affected_partitions)
    )
    is_existing = col(partition).isin(existing_partitions)
    if len(existing_partitions) < len(affected_partitions):
        replace_partitions(
            merge(empty_df, incoming.where(~is_existing)), path, partition
        )
    if not existing_partitions:
        return

    merged = merge(
        read_table(spark, path, schema).where(is_existing), incoming.where(is_existing)
    )
    staging = files.OwnedFolder(spark, f"{path}/{DRAFTS}/{uuid.uuid4().hex}")
    merged.write.mode("append").parquet(staging.path)
    marker = files.OwnedFolder(spark, f"{staging.path}/{SWAPPING}")
    replace_partitions(read_table(spark, staging.path, schema), path, partition)
    marker.remove()
    staging.remove()


def upsert(path: str, rows: DataFrame, keys: Sequence[str], partition: str) -> None:
    """Upsert ``rows``, replacing any existing rows with the same keys."""

    def prefer_incoming(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(incoming, list(keys), "left_anti").unionByName(incoming)

    merge_into(path, rows, partition, prefer_incoming)
