"""Helpers for testing data skew by making Spark plan small tables as if they were large."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from searoom.session import overridden


def simulate_large_tables(spark: SparkSession) -> AbstractContextManager:
    """Temporarily disable automatic broadcast joins and treat kilobyte-sized partitions as large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    return overridden(spark, settings)


def max_task_row_fraction(df: DataFrame, task_id: Column | None = None) -> float:
    """Return the largest task's row fraction. For stored tables, use the file name as ``task_id``."""
    counts = dict(
        df.groupBy(spark_partition_id() if task_id is None else task_id)
        .count()
        .collect()
    )
    return max(counts.values()) / sum(counts.values())
