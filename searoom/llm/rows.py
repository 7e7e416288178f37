"""Join keys, offsets and numbering for document rows whose ids may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

# Non-null composite key shared by rows with the same id and text.
ROW_KEY = ("row_id", "row_hash")

# Prefix sums are computed hierarchically over ranges of the seeded 64-bit hash. Each level
# drops this many low-order bits, leaving 16,384 ranges and then 128.
RANGE_SHIFTS = (50, 7)
COPIES_PER_TASK = 100_000


def row_key(content_col: str = "text") -> list[Column]:
    """Build the ``ROW_KEY`` columns from ``doc_id`` and ``content_col``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(0)).alias("row_id"),
        xxhash64(doc_id, col(content_col).cast("string")).alias("row_hash"),
    ]


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions.

    Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into its key and a ``row`` struct to avoid column collisions in joins."""
    return docs.select(*row_key(), struct("*").alias("row"))


def _compute_offsets(
    df: DataFrame, group: str, order: list[str], shifts: Sequence[int]
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``extent`` per group, ordered by ``draw``."""

    def prefix_sum(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("extent").over(window) - col("extent")

    if not shifts:
        return df.withColumn("offset", prefix_sum(group))
    bucketed = df.withColumn("range", shiftright("draw", shifts[0]))
    totals = (
        bucketed.groupBy(group, "range").sum("extent").toDF(group, "draw", "extent")
    )
    offsets = _compute_offsets(totals, group, ["draw"], shifts[1:]).select(
        group, "draw", "offset"
    )
    joined = bucketed.join(
        offsets.toDF(group, "range", "range_start"), [group, "range"]
    )
    return joined.withColumn("offset", col("range_start") + prefix_sum(group, "range"))


def with_offsets(df: DataFrame, group: str, weight: Column, seed: int) -> DataFrame:
    """Add ``offset``, the total ``weight`` of preceding rows in the group in seeded hash order.

    Rows must be distinct, and the input is scanned several times. To handle arbitrary skew, each
    group is sorted in thousands of separate ranges, and a single task combines only a few totals.
    """
    hashed = df.withColumns(
        {"draw": xxhash64(lit(seed), *df.columns), "extent": weight}
    )
    offsets = _compute_offsets(hashed, group, ["draw", *df.columns], RANGE_SHIFTS)
    return offsets.select(*df.columns, "offset")


def expand_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``count`` rows with a zero-based ``copy`` index.

    Rows with a very large count are expanded across multiple tasks.
    """
    last_index = col("count") - 1
    chunk_starts = explode(sequence(lit(0), last_index, lit(COPIES_PER_TASK)))
    copy_indices = sequence(
        "copy", least(col("copy") + COPIES_PER_TASK - 1, last_index)
    )
    chunks = df.withColumn("copy", chunk_starts).repartition(*ROW_KEY, "copy")
    return chunks.withColumn("copy", explode(copy_indices)).drop("count")
