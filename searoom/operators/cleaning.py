"""Clean raw pings into tracks in three stages, each applied to the previous stage's output.

1. Drop service craft, which routinely come alongside other vessels.
2. Drop mostly stationary vessels, and pings with a stationary or null status.
3. Drop very short tracks, and pings implausibly far from the previous ping.

The ``scope`` columns partition the input into independent datasets, such as one per sea area.
When ``keep`` is given, only those detail columns are shuffled and returned.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    first,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    struct,
    timestamp_seconds,
    when,
)

from searoom.functions.geo import fix, speed_knots
from searoom.operators.joins import broadcast_if_small, drop_null_keys
from searoom.operators.medians import (
    compute_exact_medians,
    median_balance,
    approx_median,
)
from searoom.operators.receptions import (
    FLOOD_ROWS,
    PING_CORE,
    POSITION,
    get_tiebreak_columns,
    get_detail_columns,
    deduplicate_pings,
)
from searoom.operators.timeline import (
    SLICE,
    SLICE_SECONDS,
    across_slices_window,
    last_from_earlier_slices,
    group_by_slice,
    time_slice,
    with_slice_previous,
    within_slice_window,
)
from searoom.settings import CleaningRules
from searoom.sources.scratch import materialize

OPTIONAL_COLUMNS = ("name", "ship_type")

# Maps each funnel stage to the column that counts the pings remaining after it.
STAGE_TALLIES = {
    "loaded": "n_loaded",
    "ship_types": "n_after_types",
    "moving": "n_moving",
    "denoised": "n_clean",
}


def with_optional_columns(pings: DataFrame) -> DataFrame:
    """Add ``name`` and ``ship_type`` as null columns if they are missing."""
    missing = [name for name in OPTIONAL_COLUMNS if name not in pings.columns]
    return pings.select(
        "*", *[lit(None).cast("string").alias(name) for name in missing]
    )


def is_service_craft(rules: CleaningRules = CleaningRules()) -> Column:
    """Return whether the ping's ship type matches a service craft type; never null."""
    ship_type = lower(coalesce("ship_type", lit("")))
    matches = [ship_type.contains(term.lower()) for term in rules.service_types]
    return reduce(or_, matches, lit(False))


def is_declared_stationary(rules: CleaningRules = CleaningRules()) -> Column:
    """Return whether the ping has a stationary navigational status; null if the status is null."""
    return col("navigational_status").isin(*rules.stationary_statuses)


def is_under_way(rules: CleaningRules = CleaningRules()) -> Column:
    """Return whether the ping has a non-null, non-stationary status; never null."""
    return isnotnull("navigational_status") & ~is_declared_stationary(rules)


def is_plausible_step(max_speed_knots: Column | float) -> Column:
    """Return whether the ping starts its track or is reachable from the ``previous`` fix."""
    return isnull("previous") | (speed_knots(col("previous"), fix()) <= max_speed_knots)


def drop_service_craft(
    pings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Drop pings from service craft (stage 1). Pings without a ship type are kept."""
    return (
        pings.filter(~is_service_craft(rules))
        if "ship_type" in pings.columns
        else pings
    )


def drop_stationary_pings(
    pings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Drop pings with a stationary or null status (part of stage 2)."""
    return pings.filter(is_under_way(rules))


def _join_vessels(pings: DataFrame, vessels: DataFrame, how: str) -> DataFrame:
    """Join pings to a table with one row per vessel, broadcasting it if small to avoid a shuffle."""
    return pings.join(broadcast_if_small(materialize(vessels, "vessels")), "mmsi", how)


def keep_moving_vessels(
    pings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Keep under-way pings of moving vessels (stage 2). Median speed includes moored pings."""
    balance = median_balance("sog", rules.min_median_sog).alias("balance")
    moving_vessels = pings.groupBy("mmsi").agg(balance).filter(col("balance") > 0)
    return _join_vessels(
        drop_stationary_pings(pings, rules), moving_vessels, "left_semi"
    )


def ping_counts(pings: DataFrame) -> DataFrame:
    """Count each vessel's pings as ``n_pings``, including duplicates."""
    return pings.groupBy("mmsi").agg(count("*").alias("n_pings"))


def drop_short_tracks(
    pings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Drop vessels with fewer than ``rules.min_pings`` pings (part of stage 3)."""
    valid_vessels = ping_counts(pings).filter(col("n_pings") >= rules.min_pings)
    return _join_vessels(pings, valid_vessels, "left_semi")


def summarise_slices(
    pings: DataFrame, rules: CleaningRules = CleaningRules(), scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate raw pings per vessel and time slice into statistics for cleaning and its funnel.

    A single scan of a few columns covers every check that depends on a vessel's full history,
    so the pings themselves are never joined or grouped by vessel alone.
    """
    is_non_service = col("ordinary")
    is_on_track = col("on_track")
    flagged = with_optional_columns(pings).withColumn(
        "ordinary", ~is_service_craft(rules)
    )
    flagged = flagged.withColumn("sog", when(is_non_service, col("sog")))
    flagged = flagged.withColumn("on_track", is_non_service & is_under_way(rules))
    return group_by_slice(flagged, ["mmsi", *scope]).agg(
        count("*").alias("n_loaded"),
        count_if(is_non_service).alias("n_after_types"),
        median_balance("sog", rules.min_median_sog).alias("balance"),
        count_if(is_on_track).alias("n_pings"),
        F.max(when(is_on_track, fix())).alias("tail"),
    )


def filter_valid_slices(
    summaries: DataFrame,
    rules: CleaningRules = CleaningRules(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the slices of vessels that pass both the median speed and track length checks.

    Each slice includes the ``previous`` fix, carried forward from earlier slices.
    """
    vessel_key = [*scope, "mmsi"]
    balance, n_pings = (
        F.sum(name).over(across_slices_window(vessel_key))
        for name in ("balance", "n_pings")
    )
    is_valid = ((balance > 0) & (n_pings >= rules.min_pings)).alias("passes")
    previous = last_from_earlier_slices("tail", vessel_key).alias("previous")
    return (
        summaries.select(*vessel_key, SLICE, previous, is_valid)
        .filter("passes")
        .drop("passes")
    )


def get_moving_slices(
    pings: DataFrame, rules: CleaningRules = CleaningRules(), scope: Sequence[str] = ()
) -> DataFrame:
    """Summarise raw pings by slice and apply ``filter_valid_slices``."""
    return filter_valid_slices(summarise_slices(pings, rules, scope), rules, scope)


def _build_steps(
    pings: DataFrame,
    slices: DataFrame,
    keep: Sequence[str] | None,
    scope: Sequence[str],
) -> DataFrame:
    """Return one ping per timestamp, with its ``previous`` fix, for each vessel in ``slices``.

    Among pings with the same timestamp, only the first can pass the speed check and only the last
    can precede a later timestamp, so duplicates can be aggregated before the window is applied.
    """
    vessel_key = [*scope, "mmsi"]
    keep = get_detail_columns(pings, scope) if keep is None else keep
    deduped = deduplicate_pings(pings, keep, scope, last_copy=F.max(fix()))
    return with_slice_previous(deduped, slices, vessel_key, col("last_copy")).drop(
        "last_copy"
    )


def _build_steps_single_shuffle(
    pings: DataFrame,
    slices: DataFrame,
    keep: Sequence[str] | None,
    scope: Sequence[str],
) -> DataFrame:
    """Variant of ``_build_steps`` for unskewed input where a ping may belong to many scopes.

    The shuffle key excludes the scope, so copies of a ping are co-located and compress to little
    more than one row. Each slice's summary is unioned in and sorted before its pings to avoid a join.
    """
    vessel_key = ["mmsi", *scope]
    is_ping = col("is_ping")
    previous = col("previous")
    keep = get_detail_columns(pings, scope) if keep is None else keep
    tiebreak_columns = get_tiebreak_columns(pings, keep, scope)
    sort_order = [
        "timestamp",
        is_ping,
        *POSITION,
        *map(asc_nulls_last, tiebreak_columns),
    ]
    slice_window = within_slice_window(vessel_key).orderBy(*sort_order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        "previous": lag(when(is_ping, fix()).otherwise(previous)).over(slice_window),
        "has_summary": ~first(is_ping).over(running_window),
    }
    slice_start = timestamp_seconds(col(SLICE) * SLICE_SECONDS).alias("timestamp")
    summaries = slices.select(
        *vessel_key, slice_start, previous, lit(False).alias("is_ping")
    )
    return (
        drop_null_keys(pings, *vessel_key, "timestamp")
        .select(*scope, *PING_CORE, *tiebreak_columns, lit(True).alias("is_ping"))
        .unionByName(summaries, allowMissingColumns=True)
        .repartition("mmsi", time_slice())
        .sortWithinPartitions(*vessel_key, time_slice(), *sort_order)
        .withColumns(window_columns)
        .filter(
            is_ping
            & col("has_summary")
            & ~previous.timestamp.eqNullSafe(col("timestamp"))
        )
        .select(*scope, *PING_CORE, *keep, previous)
    )


def drop_gps_jumps(
    pings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Drop short tracks and pings implausibly far from the previous ping, kept or not (stage 3).

    An outlier therefore also removes the valid ping after it; ``repair_jumps`` avoids this.
    """
    summaries = group_by_slice(pings, ["mmsi"]).agg(
        lit(1).alias("balance"), count("*").alias("n_pings"), F.max(fix()).alias("tail")
    )
    steps = _build_steps(
        pings, filter_valid_slices(summaries, rules), keep=None, scope=()
    )
    return steps.filter(is_plausible_step(rules.max_speed_knots)).select(pings.columns)


def get_moving_steps(
    pings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    keep: Sequence[str] | None = None,
    scope: Sequence[str] = (),
    slices: DataFrame | None = None,
) -> DataFrame:
    """Apply all cleaning except the final speed check, and add each ping's ``previous`` fix."""
    build_steps = _build_steps
    if slices is None and scope:
        summaries = materialize(summarise_slices(pings, rules, scope), "slices")
        slices = filter_valid_slices(summaries, rules, scope)
        if summaries.filter(col("n_pings") > FLOOD_ROWS).isEmpty():
            build_steps = _build_steps_single_shuffle
    elif slices is None:
        slices = get_moving_slices(pings, rules)
    non_service_pings = drop_service_craft(with_optional_columns(pings), rules)
    return build_steps(
        drop_stationary_pings(non_service_pings, rules), slices, keep, scope
    )


def clean_tracks(
    pings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    keep: Sequence[str] | None = None,
    scope: Sequence[str] = (),
    slices: DataFrame | None = None,
) -> DataFrame:
    """Apply all three cleaning stages, leaving at most one ping per vessel and timestamp.

    If ``slices`` from ``filter_valid_slices`` is provided, ``pings`` is read only once and may be
    a subset of the history, as long as it consists of complete slices.
    """
    steps = get_moving_steps(pings, rules, keep, scope, slices)
    return steps.filter(is_plausible_step(rules.max_speed_knots)).drop("previous")


def median_speeds(pings: DataFrame) -> DataFrame:
    """Return each vessel's ping count, non-null speed count and approximate median speed."""
    return pings.groupBy("mmsi").agg(
        count("*").alias("n_pings"),
        count("sog").alias("n_speeds"),
        approx_median("sog").alias("median_sog"),
    )


def with_median_speed(pings: DataFrame) -> DataFrame:
    """Add the vessel's exact ``median_sog`` to each ping; null if it never reported a speed."""
    medians = compute_exact_medians(pings, ["mmsi"], "sog").withColumnRenamed(
        "median", "median_sog"
    )
    return _join_vessels(pings, medians, "left")


def _stage_counts_per_vessel(summaries: DataFrame, clean_pings: DataFrame) -> DataFrame:
    early_stage_counts = summaries.groupBy("mmsi").agg(
        F.sum("n_loaded").alias("n_loaded"),
        F.sum("n_after_types").alias("n_after_types"),
        when(F.sum("balance") > 0, F.sum("n_pings")).otherwise(0).alias("n_moving"),
    )
    clean_counts = ping_counts(clean_pings).withColumnRenamed("n_pings", "n_clean")
    return early_stage_counts.join(clean_counts, "mmsi", "left").fillna({"n_clean": 0})


def cleaning_funnel(summaries: DataFrame, clean_pings: DataFrame) -> DataFrame:
    """Count the pings and vessels left after each stage, using ``summarise_slices`` output."""
    stages = [
        struct(
            lit(stage).alias("stage"),
            coalesce(F.sum(count_column), lit(0)).alias("n_pings"),
            count_if(col(count_column) > 0).alias("n_vessels"),
        )
        for stage, count_column in STAGE_TALLIES.items()
    ]
    stage_counts = _stage_counts_per_vessel(summaries, clean_pings)
    return stage_counts.agg(array(*stages).alias("stages")).select(inline("stages"))


def cleaning_audit(
    pings: DataFrame, clean_pings: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Report each vessel's stage counts, exact median speed and the rule that removed it, if any."""
    medians = compute_exact_medians(drop_service_craft(pings, rules), ["mmsi"], "sog")
    verdict = (
        when(col("n_after_types") == 0, "service_craft")
        .when(isnull("median"), "no_speed")
        .when(col("n_moving") == 0, "stationary")
        .when(col("n_moving") < rules.min_pings, "short_track")
        .otherwise("kept")
    )
    return (
        _stage_counts_per_vessel(summarise_slices(pings, rules), clean_pings)
        .join(medians, "mmsi", "left")
        .select(
            "mmsi",
            "n_loaded",
            "n_after_types",
            col("median").alias("median_sog"),
            "n_moving",
            "n_clean",
            verdict.alias("verdict"),
        )
    )
