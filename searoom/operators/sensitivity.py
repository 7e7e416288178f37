"""Threshold sensitivity analysis that costs little more than a single analysis run."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from searoom.functions.geo import fix, speed_knots
from searoom.operators.cleaning import (
    drop_service_craft,
    is_plausible_step,
    get_moving_steps,
)
from searoom.operators.medians import median_balance
from searoom.operators.proximity import PAIR_KEY, find_candidates, get_minute_snapshots
from searoom.operators.receptions import PING_CORE
from searoom.settings import CleaningRules, ProximityRules
from searoom.sources.scratch import materialize
from searoom.sources.stored import create_local_df

THRESHOLD_COLUMNS = ["min_median_sog", "max_speed_knots", "proximity_nm"]


def _explode_values(values: Sequence[float]) -> Column:
    return explode(lit([float(value) for value in values]))


def _find_moving_vessels(pings: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return one row for each vessel and each ``min_median_sog`` threshold it meets."""
    thresholds_met = [
        when(median_balance("sog", knots) > 0, float(knots)) for knots in thresholds
    ]
    vessels = pings.groupBy("mmsi").agg(
        array_compact(array(*thresholds_met)).alias("reached")
    )
    return vessels.select("mmsi", explode("reached").alias("min_median_sog"))


def sweep_thresholds(
    pings: DataFrame,
    median_sogs: Sequence[float] = (0.5, 5.0),
    max_speeds: Sequence[float] = (25.0, 40.0),
    proximities: Sequence[float] = (0.025, 0.05, 0.1),
    cleaning_rules: CleaningRules = CleaningRules(),
    proximity_rules: ProximityRules = ProximityRules(),
) -> DataFrame:
    """Return clean ping, candidate and pair counts and minimum distance per threshold combination.

    Tracks are sorted once, using the loosest thresholds. The median threshold only filters whole
    vessels and the proximity threshold only filters pairs, so the search runs once per speed limit.
    """
    knots = zeroifnull(speed_knots(col("previous"), fix())).alias("knots")
    moving_steps = get_moving_steps(
        pings, replace(cleaning_rules, min_median_sog=min(median_sogs)), keep=()
    )
    plausible_steps = moving_steps.filter(is_plausible_step(max(max_speeds))).select(
        *PING_CORE, knots
    )
    clean_pings = (
        materialize(plausible_steps, "steps")
        .withColumn("max_speed_knots", _explode_values(max_speeds))
        .filter(col("knots") <= col("max_speed_knots"))
    )
    moving_vessels = _find_moving_vessels(
        drop_service_craft(pings, cleaning_rules), median_sogs
    )

    ping_counts = (
        clean_pings.groupBy("max_speed_knots", "mmsi")
        .count()
        .join(moving_vessels, "mmsi")
        .groupBy(THRESHOLD_COLUMNS[:2])
        .agg(F.sum("count").alias("n_clean"))
    )

    widest_rules = replace(proximity_rules, max_distance_nm=max(proximities))
    scope = ["max_speed_knots"]
    candidate_stats = (
        find_candidates(
            get_minute_snapshots(clean_pings, widest_rules, scope),
            widest_rules,
            scope=scope,
        )
        .withColumn("proximity_nm", _explode_values(proximities))
        .filter(col("pair_distance_nm") <= col("proximity_nm"))
        .groupBy(*THRESHOLD_COLUMNS[1:], *PAIR_KEY)
        .agg(count("*").alias("count"), F.min("pair_distance_nm").alias("distance"))
        .join(moving_vessels.withColumnRenamed("mmsi", "mmsi_1"), "mmsi_1")
        .join(
            moving_vessels.withColumnRenamed("mmsi", "mmsi_2"),
            ["mmsi_2", "min_median_sog"],
        )
        .groupBy(THRESHOLD_COLUMNS)
        .agg(
            F.sum("count").alias("n_candidates"),
            count("*").alias("n_pairs"),
            F.min("distance").alias("min_distance"),
        )
    )

    combinations = create_local_df(
        pings.sparkSession,
        [
            dict(zip(THRESHOLD_COLUMNS, values))
            for values in product(median_sogs, max_speeds, proximities)
        ],
        ", ".join(f"{name} double" for name in THRESHOLD_COLUMNS),
    )
    count_cols = ["n_clean", "n_candidates", "n_pairs"]
    return (
        combinations.join(ping_counts, THRESHOLD_COLUMNS[:2], "left")
        .join(candidate_stats, THRESHOLD_COLUMNS, "left")
        .fillna(0, count_cols)
        .select(*THRESHOLD_COLUMNS, *count_cols, "min_distance")
    )
