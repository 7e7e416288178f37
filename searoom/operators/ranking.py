"""Distributed row numbering and hot-key splitting, without requiring a group to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from searoom.operators.joins import broadcast_if_small, prepare_skew_join
from searoom.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row index within a partition, and
# the upper bits for the partition id.
ROW_BITS = 33


def with_row_numbers(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based ``row_number`` using a range-partitioned sort, which is materialized."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_rows.withColumn("serial", monotonically_increasing_id()), "sorted"
    )
    with_partition_id = materialized.withColumn("range", shiftright("serial", ROW_BITS))
    # This unpartitioned window processes only one row per range partition.
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        with_partition_id.groupBy("range")
        .count()
        .select("range", offset.alias("range_start"))
    )
    row_number = col("range_start") + col("serial") % (1 << ROW_BITS)
    with_offsets = with_partition_id.join(broadcast(partition_offsets), "range")
    return with_offsets.select(*rows.columns, row_number.alias("row_number"))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, with a join hint, or ``None`` if none."""
    hot_keys = rows.groupBy(*keys).count().filter(col("count") > max_rows).drop("count")
    return (
        None
        if hot_keys.isEmpty()
        else broadcast_if_small(materialize(hot_keys, "crowded"))
    )


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    max_rows: int,
) -> DataFrame:
    """Add a zero-based ``part`` that splits each key's ordered rows into chunks of ``max_rows``.

    Only keys that exceed ``max_rows`` are sorted by ``order_by``. ``rows`` is read several times.
    """
    keys = list(keys)
    default_part = lit(0).cast("long")
    if (hot_keys := find_hot_keys(rows, keys, max_rows)) is None:
        return rows.withColumn("part", default_part)
    numbered_rows = with_row_numbers(
        rows.join(hot_keys, keys, "left_semi"), [*keys, *order_by]
    )
    key_offsets = numbered_rows.groupBy(keys).agg(
        F.min("row_number").alias("first_number")
    )
    part = floor((col("row_number") - col("first_number")) / max_rows).alias("part")
    split_rows = numbered_rows.join(prepare_skew_join(key_offsets, *keys), keys).select(
        *rows.columns, part
    )
    return (
        rows.join(hot_keys, keys, "left_anti")
        .withColumn("part", default_part)
        .unionByName(split_rows)
    )
