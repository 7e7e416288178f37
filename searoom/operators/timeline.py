"""Skew-resistant time series operators that never process a key's full history in one task.

A single vessel id can account for a third of a feed, so a window partitioned by vessel alone would
not scale. These operators bucket time into *slices*, do the row-level work within each slice, and
pass only a summary of each slice through a second, small window. With one row per key per second,
partition sizes at both levels are bounded by time span rather than data volume: 21,600 rows per
slice, and 1,461 slices per year.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from searoom.functions.clock import SECONDS_PER_HOUR, period_index, seconds_between
from searoom.operators.joins import drop_null_keys

SLICE_SECONDS = 6 * SECONDS_PER_HOUR
SLICE = "time_slice"

RunPredicate = Callable[[Column, Column], Column]


def time_slice() -> Column:
    """Return the index of the slice containing the row's ``timestamp``."""
    return period_index("timestamp", SLICE_SECONDS)


def group_by_slice(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows by key and time slice."""
    return df.groupBy(*keys, time_slice().alias(SLICE))


def within_slice_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and time slice, ordered by ``timestamp``."""
    return Window.partitionBy(*keys, time_slice()).orderBy("timestamp")


def across_slices_window(
    keys: Sequence[str], end: int = Window.unboundedFollowing
) -> WindowSpec:
    """Return a window over each key's slice summaries, from the first to row offset ``end``."""
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def last_from_earlier_slices(summary_col: Column | str, keys: Sequence[str]) -> Column:
    """Return the last non-null value of ``summary_col`` in the key's earlier slices."""
    return last(summary_col, ignorenulls=True).over(across_slices_window(keys, end=-1))


def repartition_and_sort_by_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key and slice, then sort each partition by key, slice and ``timestamp``.

    Downstream uses of ``within_slice_window`` and ``join_slice_summaries`` share this single
    shuffle and sort.
    """
    partitioned_df = df.repartition(*keys, time_slice())
    return partitioned_df.sortWithinPartitions(*keys, time_slice(), "timestamp")


def join_slice_summaries(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its slice's summary, dropping rows whose slice has none.

    The output of ``repartition_and_sort_by_slice`` needs no further shuffle or sort for this join.
    """
    sliced_df = df.withColumn(SLICE, time_slice())
    return sliced_df.join(summaries_df, [*keys, SLICE]).drop(SLICE)


def with_slice_previous(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: ``value`` lagged within the slice, or else the summary's ``previous``."""
    lagged_value = lag(value).over(within_slice_window(keys))
    lagged_df = repartition_and_sort_by_slice(df, keys).withColumn(
        "in_slice", lagged_value
    )
    joined_df = join_slice_summaries(
        lagged_df, summaries_df.select(*keys, SLICE, "previous"), keys
    )
    return joined_df.withColumn("previous", coalesce("in_slice", "previous")).drop(
        "in_slice"
    )


def with_previous(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Add ``previous``: ``value`` from the key's preceding row, regardless of the time gap.

    ``value`` must be non-null and increase in row order, as a position fix does. ``df`` is read
    twice.
    """
    df = drop_null_keys(df, *keys, time_slice())
    tails_df = group_by_slice(df, keys).agg(F.max(value).alias("tail"))
    lag_df = tails_df.select(
        *keys, SLICE, last_from_earlier_slices("tail", keys).alias("previous")
    )
    return with_slice_previous(df, lag_df, keys, value)


def with_recent_previous(
    df: DataFrame, keys: Sequence[str], value: Column, max_gap_seconds: int
) -> DataFrame:
    """Add ``previous``: ``value`` from the key's preceding row, if within ``max_gap_seconds``.

    ``previous`` is null after a longer gap. Rows near the end of a slice are replicated into the
    next one, so ``df`` is read only once.
    """
    last_slice = period_index("timestamp", SLICE_SECONDS, shift=max_gap_seconds)
    window = Window.partitionBy(*keys, SLICE).orderBy("timestamp")
    is_recent = (
        seconds_between(lag("timestamp").over(window), "timestamp") <= max_gap_seconds
    )
    return (
        df.withColumn(SLICE, explode(sequence(time_slice(), last_slice)))
        .withColumn("previous", when(is_recent, lag(value).over(window)))
        .filter(col(SLICE) == time_slice())
        .drop(SLICE)
    )


def across_periods_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's rows from ``sessionise_periods``, in time order."""
    return Window.partitionBy(*keys).orderBy("stretch")


def sessionise_periods(
    df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate each key's rows into periods of ``gap_seconds`` and assign session numbers.

    A session ends at a gap of more than ``gap_seconds``. No such gap fits inside a period, so
    sessions can be derived from the aggregates alone and the input rows are never sorted.

    Returns the keys, ``stretch`` (the period's index), ``started_at``, ``ended_at``, the
    aggregates in ``measures``, ``opens_session`` and ``session_no``, which starts at 1.
    """
    window = across_periods_window(keys)
    idle_seconds = seconds_between(lag("ended_at").over(window), "started_at")
    return (
        df.groupBy(*keys, period_index(time, gap_seconds).alias("stretch"))
        .agg(F.min(time).alias("started_at"), F.max(time).alias("ended_at"), *measures)
        .withColumn("opens_session", coalesce(idle_seconds > gap_seconds, lit(True)))
        .withColumn("session_no", count_if("opens_session").over(window))
    )


def _find_runs_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    is_same_run: RunPredicate,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Find runs in each slice independently, from rows packed into the ``head`` struct.

    Running totals allow the interior rows of each run to be dropped after a single window pass.
    """
    window = within_slice_window(keys)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head = col("head")
    prev_row = col("before")
    next_row = col("after")
    neighbours = {"before": lag(head).over(window), "after": lead(head).over(window)}
    running_sums = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    end_state = struct(
        head.alias("tail"), next_row.timestamp.alias("followed_at"), *running_sums
    )
    run_end = when(col("is_last"), end_state).otherwise(lead(end_state).over(window))
    return (
        df.withColumns({**neighbours, **running_sums})
        .withColumn("is_first", ~is_same_run(prev_row, head).eqNullSafe(True))
        .withColumn("is_last", ~is_same_run(head, next_row).eqNullSafe(True))
        .filter(col("is_first") | col("is_last"))
        .withColumn("end", run_end)
        .filter("is_first")
        .select(
            *keys,
            time_slice().alias(SLICE),
            isnull(prev_row).alias("opens_slice"),
            head,
            "end.tail",
            "end.followed_at",
            *[
                (col(f"end.running_{name}") - col(f"running_{name}") + col(name)).alias(
                    name
                )
                for name in sum_cols
            ],
        )
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    is_same_run: RunPredicate,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's consecutive rows into maximal runs. Timestamps must be unique per key.

    ``is_same_run(earlier, later)`` tests whether two adjacent rows belong to the same run; it
    receives each as a struct of ``timestamp`` and ``fields``. Runs are first found within each
    slice. Only a slice's first and last runs can cross its boundaries, so only those are merged
    per key.

    Returns the keys, the structs ``head`` and ``tail`` of the run's first and last row,
    ``n_rows``, the sum of each integer column in ``counts``, and ``followed_at``, the timestamp
    of the key's next row.
    """
    sum_cols = ["n_rows", *counts]
    packed_df = df.withColumns({"head": struct("timestamp", *fields), "n_rows": lit(1)})

    # Boundary runs get null, so they share one window partition per key. Interior runs stay
    # partitioned by slice.
    inner_slice = when(~col("opens_slice") & isnotnull("followed_at"), col(SLICE))
    merge_window = Window.partitionBy(*keys, "inner_slice").orderBy("head")
    neighbours = {
        "before": lag("tail").over(merge_window),
        "followed_at": coalesce(
            "followed_at", lead("head.timestamp").over(merge_window)
        ),
    }
    continues_run = col("opens_slice") & is_same_run(col("before"), col("head"))
    return (
        _find_runs_within_slices(packed_df, keys, is_same_run, sum_cols)
        .withColumn("inner_slice", inner_slice)
        .withColumns(neighbours)
        .withColumn(
            "run_no", count_if(~continues_run.eqNullSafe(True)).over(merge_window)
        )
        .groupBy(*keys, "inner_slice", "run_no")
        .agg(
            F.min("head").alias("head"),
            F.max("tail").alias("tail"),
            *[F.sum(name).alias(name) for name in sum_cols],
            max_by("followed_at", "tail.timestamp").alias("followed_at"),
        )
        .drop("inner_slice", "run_no")
    )


def join_time_range(
    events_df: DataFrame,
    ts_col: str,
    df: DataFrame,
    keys: Sequence[str],
    before_seconds: int,
    after_seconds: int,
) -> DataFrame:
    """Range-join each event to rows of ``df`` with the same key and a nearby ``timestamp``.

    The range spans ``before_seconds`` before to ``after_seconds`` after the event's ``ts_col``,
    inclusive. The join key includes a time bucket, so the cost stays close to the number of
    matches even for a key with many events and many rows.
    """
    width = max(before_seconds + after_seconds, 1)
    periods = sequence(
        period_index(ts_col, width, shift=-before_seconds),
        period_index(ts_col, width, shift=after_seconds),
    )
    join_keys = [*keys, "period"]
    aliases = {name: f"row_{name}" for name in join_keys}
    left_df = events_df.withColumn("period", explode(periods))
    right_df = df.withColumn(
        "period", period_index("timestamp", width)
    ).withColumnsRenamed(aliases)
    conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    conditions.append(
        seconds_between(ts_col, "timestamp").between(-before_seconds, after_seconds)
    )
    return left_df.join(right_df, conditions).drop("period", *aliases.values())


def fill_forward(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], backfill: bool = False
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the key's last non-null value, regardless of age.

    With ``backfill``, leading nulls take the key's first non-null value. Timestamps must be
    unique per key, and ``df`` is read twice.
    """
    # This window and the join share one sort, and input already partitioned by slice is not
    # reshuffled.
    window = Window.partitionBy(*keys, SLICE).orderBy("timestamp")
    boundary_aggs = []
    inherited_cols = []
    slice_fills = {}
    final_fills = {}
    for name in columns:
        observed_at = when(isnotnull(name), col("timestamp"))
        boundary_aggs.append(min_by(name, observed_at).alias(f"first_{name}"))
        boundary_aggs.append(max_by(name, observed_at).alias(f"last_{name}"))
        sources = [last_from_earlier_slices(f"last_{name}", keys)]
        if backfill:
            sources.append(
                first(f"first_{name}", ignorenulls=True).over(
                    across_slices_window(keys)
                )
            )
        inherited_cols.append(coalesce(*sources).alias(f"inherited_{name}"))
        slice_fills[name] = last(name, ignorenulls=True).over(window)
        final_fills[name] = coalesce(name, f"inherited_{name}")
    df = drop_null_keys(df, *keys, time_slice())
    summaries_df = (
        group_by_slice(df, keys)
        .agg(*boundary_aggs)
        .select(*keys, SLICE, *inherited_cols)
    )
    sliced_df = df.withColumn(SLICE, time_slice()).withColumns(slice_fills)
    return (
        sliced_df.join(summaries_df, [*keys, SLICE])
        .withColumns(final_fills)
        .select(df.columns)
    )


def join_as_of(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Look up ``value`` in the key's latest right row at or before each left row's ``timestamp``.

    Ties on ``timestamp`` resolve to the greatest value. Returns one row per distinct key and
    timestamp in ``left_df``: the keys, ``timestamp`` and ``value``, which is null before the key's
    first row in ``right_df``.
    """
    lookups_df = left_df.select(*keys, "timestamp", lit(True).alias("asked"))
    timeline_df = (
        lookups_df.unionByName(
            right_df.select(*keys, "timestamp", value), allowMissingColumns=True
        )
        .groupBy(*keys, "timestamp")
        .agg(F.max(value).alias(value), bool_or("asked").alias("asked"))
    )
    return fill_forward(timeline_df, keys, [value]).filter("asked").drop("asked")
