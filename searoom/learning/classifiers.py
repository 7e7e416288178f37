"""Classifiers that infer missing report attributes from movement features alone."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    first,
    floor,
    greatest,
    hypot,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    log2,
    max_by,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from searoom.functions.clock import SECONDS_PER_HOUR, period_index, seconds_between
from searoom.functions.geo import (
    distance_nm,
    fix,
    point,
    speed_knots,
    velocity_components,
)
from searoom.functions.text import known_ship_type
from searoom.learning.scoring import score_held_out
from searoom.operators.cleaning import is_declared_stationary, is_service_craft
from searoom.operators.incidents import deduplicate_incidents
from searoom.operators.receptions import POSITION, deduplicate_pings
from searoom.operators.trajectories import get_tracks_around_events
from searoom.settings import CleaningRules

# Bin edges, in knots, of each vessel's speed histogram.
SPEED_BANDS = (0, 0.5, 2, 4, 6, 8, 10, 13, 17, 40)

# Error margin of reported incident times. Pings within it count as neither before nor after.
REPORTING_ERROR_SECONDS = 300


def _extent_nm(min_coords: list[Column], max_coords: list[Column]) -> Column:
    return distance_nm(point(*min_coords), point(*max_coords))


def score_service_craft(
    pings: DataFrame, train_filter: Column, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Score vessels as likely service craft, which are often idle and stay near their base.

    Trains on labelled vessels matching ``train_filter`` and returns all others with ``score`` and
    ``is_service`` (null if the ship type is unknown). Pings are first aggregated per hour so that
    every hour has equal weight regardless of the reporting rate.
    """
    sog = col("sog")
    band_fractions = {
        f"share_in_band_{index}": avg(((sog >= low) & (sog < high)).cast("int"))
        for index, (low, high) in enumerate(pairwise(SPEED_BANDS))
    }
    hourly_aggs = {
        **band_fractions,
        "pings_per_hour": count("*"),
        "speed_spread": stddev_pop(when(sog < SPEED_BANDS[-1], sog)),
        "straightness": hypot(*map(avg, velocity_components(lit(1.0), col("cog")))),
        "hourly_reach": least(
            _extent_nm(list(map(F.min, POSITION)), list(map(F.max, POSITION))),
            lit(rules.max_speed_knots),
        ),
    }
    label = when(isnotnull(known_ship_type("ship_type")), is_service_craft(rules))
    hourly_stats = pings.groupBy(
        "mmsi", period_index("timestamp", SECONDS_PER_HOUR)
    ).agg(
        bool_or(label).alias("is_service"),
        *[avg(axis).alias(axis) for axis in POSITION],
        *[expr.alias(name) for name, expr in hourly_aggs.items()],
    )

    def position_quantile(probability: float) -> list[Column]:
        return [percentile_approx(axis, probability, 100) for axis in POSITION]

    features = {name: avg(name) for name in hourly_aggs}
    features["longest_reach"] = F.max("hourly_reach")
    features["home_range"] = _extent_nm(
        position_quantile(0.15), position_quantile(0.85)
    )
    features["n_hours"] = count("*")
    vessel_features = hourly_stats.groupBy("mmsi").agg(
        bool_or("is_service").alias("is_service"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    return score_held_out(vessel_features, list(features), "is_service", train_filter)


def _post_incident_aggregates(side: int, window_seconds: int) -> dict[str, Column]:
    """Build speed and signal coverage aggregates for one vessel over an incident's time buckets."""
    tick, speed = col("tick"), col(f"sog_{side}")
    observed_tick = when(isnotnull(f"latitude_{side}"), tick)
    is_before = tick < -REPORTING_ERROR_SECONDS
    is_after = tick > REPORTING_ERROR_SECONDS
    speed_before = avg(when(is_before, speed))
    speed_after = avg(when(is_after, speed))
    return {
        "speed_before": speed_before,
        "speed_after": speed_after,
        "speed_kept": try_divide(speed_after, speed_before),
        "final_speed": max_by(speed, when(isnotnull(speed), tick)),
        "heard_until": F.max(observed_tick) + window_seconds,
        "share_heard_after": avg((observed_tick > REPORTING_ERROR_SECONDS).cast("int")),
    }


def score_collisions(
    reports: DataFrame,
    pings: DataFrame,
    train_cutoff: datetime,
    window_seconds: int = SECONDS_PER_HOUR,
    tick_seconds: int = 30,
) -> DataFrame:
    """Score incidents as likely collisions, using their vessels' pings within ``window_seconds``.

    Trains on labelled incidents before ``train_cutoff`` and returns all incidents from then on
    with ``is_collision`` and ``score``. The features are independent of vessel order. Pings are
    deduplicated before the join, and incidents without pings are still scored.
    """
    incident_cols = ["incident_id", "occurred_at", "is_collision"]
    incidents = deduplicate_incidents(reports, "outcome").withColumn(
        "is_collision", col("outcome") == "collision"
    )
    tick = (
        floor(seconds_between("occurred_at", "timestamp") / tick_seconds) * tick_seconds
    )
    means = [
        avg(when(col("mmsi") == col(f"mmsi_{side}"), col(name))).alias(f"{name}_{side}")
        for side in (1, 2)
        for name in (*POSITION, "sog")
    ]
    tracks = get_tracks_around_events(
        incidents, deduplicate_pings(pings, ["sog"]), "occurred_at", window_seconds
    )
    tick_means = tracks.groupBy("incident_id", tick.alias("tick")).agg(*means)

    distance = distance_nm(
        point("latitude_1", "longitude_1"), point("latitude_2", "longitude_2")
    )
    features = {"least_apart": F.min(distance), "mean_apart": avg(distance)}
    aggs_1 = _post_incident_aggregates(1, window_seconds)
    aggs_2 = _post_incident_aggregates(2, window_seconds)
    for name in aggs_1:
        features[f"lesser_{name}"] = least(aggs_1[name], aggs_2[name])
        features[f"greater_{name}"] = greatest(aggs_1[name], aggs_2[name])
    aggregates = [expr.alias(name) for name, expr in features.items()]
    incident_features = tick_means.groupBy("incident_id").agg(*aggregates)
    examples = incidents.select(incident_cols).join(
        incident_features, "incident_id", "left"
    )

    is_before_cutoff = col("occurred_at") < train_cutoff
    scored = score_held_out(examples, list(features), "is_collision", is_before_cutoff)
    return scored.filter(~is_before_cutoff).drop("occurred_at")


def _speed_band(knots: Column) -> Column:
    """Bucket speeds on a log2 scale to keep the number of distinct training examples small."""
    return floor(log2(1 + 4 * F.abs(knots)))


def score_stationary(
    unique_pings: DataFrame,
    train_cutoff: datetime,
    rules: CleaningRules = CleaningRules(),
    context_seconds: int = 600,
) -> DataFrame:
    """Score deduplicated pings as likely stationary, without using the status as a feature.

    Trains on labelled pings before ``train_cutoff`` and returns all pings from then on with
    ``is_stationary`` and ``score``. Features from neighbouring pings compensate for missing speeds.
    """
    period = period_index("timestamp", context_seconds)
    ordered_window = Window.partitionBy("mmsi", period).orderBy("timestamp")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    features = {
        "speed": col("sog"),
        "speed_nearby": avg("sog").over(full_window),
        "speed_arriving": speed_knots(lag(fix()).over(ordered_window), fix()),
        "speed_leaving": speed_knots(fix(), lead(fix()).over(ordered_window)),
        "speed_made_good": speed_knots(
            first(fix()).over(full_window), last(fix()).over(full_window)
        ),
    }
    examples = unique_pings.select(
        "mmsi",
        "timestamp",
        is_declared_stationary(rules).alias("is_stationary"),
        *[_speed_band(knots).alias(name) for name, knots in features.items()],
    )
    is_before_cutoff = col("timestamp") < train_cutoff
    scored = score_held_out(examples, list(features), "is_stationary", is_before_cutoff)
    return scored.filter(~is_before_cutoff)
