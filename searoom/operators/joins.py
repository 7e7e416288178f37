"""Join planning helpers for broadcast hints, skew handling and shuffle reuse."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, greatest, isnotnull

# Row limit for broadcast joins. With a few numeric columns per row, this is about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join for a narrow table of up to ``max_rows`` rows, else a sort-merge join.

    The rows are counted because Spark's size estimates ignore both rows added by ``explode`` and
    rows removed by aggregation. In a sort-merge join, adaptive query execution (AQE) splits skewed
    partitions.
    """
    return broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def prepare_skew_join(summary: DataFrame, *keys: str) -> DataFrame:
    """Prepare a table with one row per key for a join with a skewed table.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A
    side that is already partitioned by the join key, after an aggregation or another join, is not
    shuffled again. Recomputing the keys makes Spark discard that partitioning information.
    """
    return summary.withColumns({key: greatest(key, key) for key in keys})


def drop_null_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Drop rows with a null join key. Call this before reading ``rows`` twice.

    A join implies this filter, but Spark adds it to only one of the reads. Their plans then
    differ, which prevents reuse of the shuffle upstream of ``rows``.
    """
    return rows.filter(reduce(and_, map(isnotnull, keys)))
