"""Deduplicate receptions: multiple rows with the same vessel and timestamp.

Duplicates are ranked by latitude, longitude and then the remaining columns in order, nulls last.
Deduplication uses aggregation, so bursts of duplicates are reduced map-side before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from searoom.functions.clock import seconds_between, utc_date
from searoom.functions.ordering import sortable_struct, unpack_struct
from searoom.operators.timeline import SLICE, group_by_slice, time_slice
from searoom.settings import MAX_DELAY_SECONDS

POSITION = ("latitude", "longitude")
PING_CORE = ("mmsi", "timestamp", *POSITION)
REPORTED = ("sog", "navigational_status", "name", "ship_type")

# A vessel's time slice with more rows than this is a hot key, too large for one task.
FLOOD_ROWS = 1_000_000
# Target average number of rows sorted per task.
TASK_ROWS = 250_000


def get_detail_columns(pings: DataFrame, scope: Sequence[str] = ()) -> list[str]:
    """Return the column names other than ``scope``, MMSI, timestamp and position."""
    return [name for name in pings.columns if name not in (*scope, *PING_CORE)]


def get_tiebreak_columns(
    pings: DataFrame, keep: Sequence[str], scope: Sequence[str] = ()
) -> list[str]:
    """Return the detail columns that break ties between duplicates.

    Columns after the last ``keep`` column are omitted because they cannot change the result.
    """
    detail_columns = get_detail_columns(pings, scope)
    return detail_columns[
        : max((detail_columns.index(name) + 1 for name in keep), default=0)
    ]


def first_ranked_duplicate(
    pings: DataFrame, keep: Sequence[str], scope: Sequence[str] = ()
) -> Column:
    """Aggregate: return a struct with the first-ranked duplicate's position and ``keep`` columns."""
    return F.min(sortable_struct(POSITION, get_tiebreak_columns(pings, keep, scope)))


def deduplicate_pings(
    pings: DataFrame,
    keep: Sequence[str] = (),
    scope: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return one ping per vessel and timestamp.

    The position and ``keep`` columns come from the first-ranked duplicate. ``aggregates`` are
    additional aggregations over each group of duplicates.
    """
    # Put timestamp first because it is the most selective key, which speeds up the sort.
    deduplicated = pings.groupBy("timestamp", "mmsi", *scope).agg(
        first_ranked_duplicate(pings, keep, scope).alias("first"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    value_columns = unpack_struct("first", [*POSITION, *keep])
    return deduplicated.select(*scope, "mmsi", "timestamp", *value_columns, *aggregates)


def repartition_by_slice(pings: DataFrame) -> DataFrame:
    """Add the time ``SLICE`` and repartition by vessel and slice, sizing partitions by row count.

    Grouping by keys that include both then needs no shuffle. Rows are counted first because pings
    compress so well that a partition sized by bytes would hold millions of rows to sort. If any
    vessel's slice exceeds ``FLOOD_ROWS``, repartitioning is skipped so that partial aggregation
    can remove duplicates before the shuffle.
    """
    total_rows, max_slice_rows = (
        group_by_slice(pings, ["mmsi"])
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if total_rows and max_slice_rows <= FLOOD_ROWS:
        parallelism = pings.sparkSession.sparkContext.defaultParallelism
        pings = pings.repartition(
            max(math.ceil(total_rows / TASK_ROWS), parallelism), "mmsi", time_slice()
        )
    return pings.withColumn(SLICE, time_slice())


def deduplicate_fixes(pings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per vessel, timestamp and position, with the row count in ``n_copies``."""
    return pings.groupBy(*PING_CORE, *scope).agg(count("*").alias("n_copies"))


def delay_seconds() -> Column:
    """Return the delay in seconds between a report's event time and its arrival."""
    return seconds_between("timestamp", "received_at")


def summarise_feed_quality(
    pings: DataFrame, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Summarise feed volume, duplicates, nulls and late arrivals per UTC day."""
    metrics = {
        "n_repeats": count("*") - 1,
        "n_null_sog": count_if(isnull("sog")),
        "n_null_status": count_if(isnull("navigational_status")),
        "n_null_name": count_if(isnull("name")),
        "n_late": count_if(delay_seconds() > max_delay_seconds),
    }
    report_stats = pings.groupBy("mmsi", "timestamp").agg(
        count("*").alias("n_pings"),
        *[metric.alias(name) for name, metric in metrics.items()],
        F.max(delay_seconds()).alias("delay"),
    )
    return report_stats.groupBy(utc_date("timestamp").alias("utc_date")).agg(
        F.sum("n_pings").alias("n_pings"),
        count_distinct("mmsi").alias("n_vessels"),
        *[F.sum(name).alias(name) for name in metrics],
        F.max("delay").alias("max_delay_seconds"),
    )
