"""Test that approximate queries stay within their stated error bounds."""

import math

from pyspark.sql.functions import col, lit

from searoom.operators import traffic
from searoom.plans import areas, cleaning, stages_sql, tracks
from tests.comparison import run_sql
from tests.made_up import rows


def pair_with_exact_rows(estimates_df, sql: str, data_dir: str, *keys: str):
    """Yield (estimated, exact) row pairs, asserting that each pair matches on ``keys``."""
    estimated_rows = rows(estimates_df.orderBy(*keys))
    exact_rows = run_sql(
        f"FROM ({sql}) ORDER BY {', '.join(keys)}", data_dir
    ).to_pylist()
    assert estimated_rows
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert [estimate[key] for key in keys] == [exact[key] for key in keys]
        yield estimate, exact


def is_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    min_rank = max(math.floor(len(values) * (quantile - rank_error)), 1)
    max_rank = min(math.ceil(len(values) * (quantile + rank_error)), len(values))
    return (
        values[min_rank - 1] * (1 - 1e-9)
        <= estimate
        <= values[max_rank - 1] * (1 + 1e-9)
    )


def is_near_count(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_median_speeds(spark, data_dir):
    sql = """SELECT mmsi, count(*) AS n_pings, count(sog) AS n_speeds,
        list(sog ORDER BY sog) FILTER (sog IS NOT NULL) AS speeds FROM pings GROUP BY mmsi"""
    medians_df = cleaning.vessel_median_speed(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        medians_df, sql, data_dir, "mmsi", "n_pings", "n_speeds"
    ):
        assert estimate["median_sog"] in (exact["speeds"] or [None])
        if exact["speeds"]:
            assert is_near_quantile(
                estimate["median_sog"], exact["speeds"], 0.5, 0.0001
            )


def test_speed_quantiles(spark, data_dir):
    sql = f"""{stages_sql.ANALYSIS_CTES}
        SELECT {stages_sql.ship_category("ship_type")} AS ship_type, count(*) AS n_steps,
            count(*) FILTER (knots > 40) AS n_too_fast, list(knots ORDER BY knots) AS speeds
        FROM steps GROUP BY ALL"""
    quantiles_df = tracks.approx_speed_quantiles(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        quantiles_df, sql, data_dir, "ship_type", "n_steps", "n_too_fast"
    ):
        for percentile in (50, 95, 99):
            estimated_knots = estimate[f"p{percentile}_knots"]
            assert is_near_quantile(
                estimated_knots, exact["speeds"], percentile / 100, 0.001
            )


def test_vessels_per_square(spark, data_dir):
    sql = f"""SELECT {stages_sql.grid_index("latitude", 0.1)} AS lat_index,
        {stages_sql.grid_index("longitude", 0.1)} AS lon_index, count(*) AS n_pings,
        count(DISTINCT mmsi) AS n_vessels FROM pings GROUP BY ALL"""
    squares_df = areas.approx_vessels_per_square(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        squares_df, sql, data_dir, "lat_index", "lon_index", "n_pings"
    ):
        assert is_near_count(estimate["approx_vessels"], exact["n_vessels"])


def test_high_cardinality_estimate_is_independent_of_row_order_and_duplicates(spark):
    def estimate_vessels(n_rows: int, n_partitions: int, stride: int) -> int:
        pings_df = spark.range(0, n_rows, 1, n_partitions).select(
            (col("id") * stride % 50_000).alias("mmsi"),
            lit(55.0).alias("latitude"),
            lit(14.0).alias("longitude"),
        )
        return traffic.estimate_vessels_per_square(pings_df).first().approx_vessels

    assert is_near_count(estimate_vessels(50_000, 1, 1), 50_000)
    assert (
        estimate_vessels(50_000, 1, 1)
        == estimate_vessels(100_000, 1, 7)
        == estimate_vessels(150_000, 200, 11)
    )


def test_weekly_vessels(spark, data_dir):
    sql = f"""WITH seen AS (
            SELECT geofence_id, {stages_sql.utc_date("timestamp")} AS utc_date, mmsi, count(*) AS n
            FROM ({stages_sql.inside_geofences("pings")}) GROUP BY ALL)
        SELECT geofence_id, utc_date, sum(n) AS n_pings,
            (SELECT count(DISTINCT mmsi) FROM seen WHERE geofence_id = today.geofence_id
                AND utc_date BETWEEN today.utc_date - 6 AND today.utc_date) AS n_vessels
        FROM seen today GROUP BY geofence_id, utc_date"""
    weekly_counts_df = areas.approx_weekly_vessels(spark, data_dir)
    for estimate, exact in pair_with_exact_rows(
        weekly_counts_df, sql, data_dir, "geofence_id", "utc_date", "n_pings"
    ):
        assert is_near_count(estimate["approx_vessels_7d"], exact["n_vessels"])
