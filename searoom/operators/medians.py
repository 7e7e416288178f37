"""Median aggregations. All use the lower middle value when the count is even."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from searoom.operators.joins import prepare_skew_join

# A quantile sketch with accuracy N has a relative rank error of at most 1/N.
SKETCH_ACCURACY = 20_000
MEDIAN_BRACKET_QUANTILES = (0.499, 0.501)


def median_balance(value_col: str, threshold: Column | float) -> Column:
    """Aggregate: return the count of values at or above ``threshold`` minus the count below it.

    The median is at least the threshold if and only if the result is positive. The result is
    additive, so this check is exact, needs no sort and uses constant memory.
    """
    return F.sum(
        when(col(value_col) >= threshold, 1).when(col(value_col) < threshold, -1)
    )


def approx_median(value_col: Column | str) -> Column:
    """Aggregate: return an input value that approximates the median, using bounded memory."""
    return percentile_approx(value_col, 0.5, SKETCH_ACCURACY)


def low_cardinality_median(value_col: str) -> Column:
    """Aggregate: return the exact median of a group known to have few distinct values."""
    return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_col})")


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values, for groups of any size.

    A quantile sketch gives lower and upper bounds on the median. Values outside the bounds are
    only counted, so at most about 0.2% of a group is sorted.
    """
    non_null_rows = rows.filter(isnotnull(value_col))
    bounds = non_null_rows.groupBy(*keys).agg(
        count("*").alias("n_values"),
        percentile_approx(value_col, MEDIAN_BRACKET_QUANTILES, SKETCH_ACCURACY).alias(
            "bracket"
        ),
    )
    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    # Group by a struct of the keys so the aggregation does not depend on the join's output
    # partitioning. This lets AQE split skewed partitions in the join.
    histogram = (
        non_null_rows.groupBy(*keys, value_col)
        .count()
        .join(prepare_skew_join(bounds, *keys), list(keys))
        .filter(col(value_col) <= upper_bound)
        .groupBy(
            struct(*keys).alias("key"),
            "n_values",
            greatest(value_col, lower_bound).alias("median"),
        )
        .agg(F.sum("count").alias("count"))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("key").orderBy("median"))
    return (
        histogram.withColumn("rank", cumulative_count)
        .filter(col("rank") * 2 >= col("n_values"))
        .groupBy("key")
        .agg(F.min("median").alias("median"))
        .select("key.*", "median")
    )
