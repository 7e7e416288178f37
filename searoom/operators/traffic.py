"""Traffic statistics per grid cell and sea area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from searoom.functions.clock import utc_date
from searoom.functions.geo import grid_indexes, point
from searoom.operators.receptions import PING_CORE
from searoom.settings import GRID_CELL_DEGREES, ProximityRules

SQUARE_KEY = ("lat_index", "lon_index")

# HyperLogLog sketches of 2^14 registers: at most 16 kB each, with a standard error under 1%.
SKETCH_BITS = 14


def compute_density_levels(
    snapshots: DataFrame, cell_factors: Sequence[int] = (1, 16, 256)
) -> DataFrame:
    """Aggregate traffic at several grid resolutions, each ``cell_factors`` base cells wide."""
    factor = col("cell_factor")
    return (
        snapshots.withColumn("cell_factor", explode(lit(list(cell_factors))))
        .groupBy(
            factor,
            floor(col("lat_cell") / factor).alias("lat_index"),
            floor(col("lon_cell") / factor).alias("lon_index"),
        )
        .agg(
            count("*").alias("vessel_minutes"),
            count_distinct("mmsi").alias("n_vessels"),
            avg("sog").alias("mean_sog"),
        )
    )


def compute_encounter_rates(
    snapshots: DataFrame, candidates: DataFrame, cell_degrees: float = GRID_CELL_DEGREES
) -> DataFrame:
    """Compute the fraction of vessel-minutes spent close to another vessel in each grid cell."""
    vessel_structs = [
        struct(*[col(f"{name}_{side}").alias(name) for name in PING_CORE])
        for side in (1, 2)
    ]
    encounter_pings = candidates.select(inline(array(*vessel_structs))).distinct()

    def count_by_cell(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*grid_indexes(point(), cell_degrees)).agg(
            count("*").alias(count_col)
        )

    return (
        count_by_cell(snapshots, "vessel_minutes")
        .join(count_by_cell(encounter_pings, "close_minutes"), list(SQUARE_KEY), "left")
        .fillna({"close_minutes": 0})
        .withColumn("close_share", col("close_minutes") / col("vessel_minutes"))
    )


def _vessel_sketch() -> Column:
    return hll_sketch_agg("mmsi", SKETCH_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself so the estimate depends only on its registers, not on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_vessels_per_square(
    pings: DataFrame, cell_degrees: float = GRID_CELL_DEGREES
) -> DataFrame:
    """Return the ping count and approximate distinct vessel count per grid cell."""
    return pings.groupBy(*grid_indexes(point(), cell_degrees)).agg(
        count("*").alias("n_pings"),
        _estimate_cardinality(_vessel_sketch()).alias("approx_vessels"),
    )


def summarise_areas_by_day(geofenced_pings: DataFrame) -> DataFrame:
    """Aggregate ``n_pings`` and a mergeable ``vessels`` sketch per sea area and UTC day."""
    daily_groups = geofenced_pings.groupBy(
        "geofence_id", utc_date("timestamp").alias("utc_date")
    )
    return daily_groups.agg(
        count("*").alias("n_pings"), _vessel_sketch().alias("vessels")
    )


def estimate_rolling_vessel_counts(
    daily_summaries: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct vessels over the trailing ``window_days`` for each daily summary."""
    day_offset = col("age")
    return (
        daily_summaries.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("geofence_id", date_add("utc_date", day_offset).alias("utc_date"))
        .agg(
            F.max(when(day_offset == 0, col("n_pings"))).alias("n_pings"),
            _estimate_cardinality(hll_union_agg("vessels")).alias(
                f"approx_vessels_{window_days}d"
            ),
        )
        .filter(isnotnull("n_pings"))
    )


def find_hot_cells(
    pings: DataFrame,
    share_denominator: int = 1000,
    rules: ProximityRules = ProximityRules(),
) -> DataFrame:
    """Find the proximity cells that contain at least ``1 / share_denominator`` of all pings.

    Map-side aggregation reduces hot cells such as berths to one row per task before the shuffle,
    so the counts can be exact.
    """
    total_pings = pings.agg(count("*")).scalar()
    return (
        pings.groupBy(*grid_indexes(point(), rules.cell_degrees, "cell"))
        .agg(count("*").alias("approx_pings"))
        .filter(col("approx_pings") * share_denominator >= total_pings)
    )
