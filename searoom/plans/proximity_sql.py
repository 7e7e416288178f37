"""Reference SQL for the proximity queries."""

from itertools import product

from searoom.plans.stages_sql import (
    ANALYSIS_CTES,
    analysis,
    seconds,
    utc_date,
    wrap_longitude,
)

_PAIR_COLUMNS = """
    mmsi_1, name_1, a.timestamp AS timestamp_1, a.latitude AS latitude_1,
    a.longitude AS longitude_1,
    mmsi_2, name_2, b.timestamp AS timestamp_2, b.latitude AS latitude_2,
    b.longitude AS longitude_2"""

SAME_CELL_PAIRS = f"""{ANALYSIS_CTES}
SELECT time_bucket, lat_cell, lon_cell, count(DISTINCT mmsi_1) + 1 AS n_vessels, count(*) AS n_pairs
FROM cell_pairs GROUP BY ALL"""

PAIR_BOX = f"""{ANALYSIS_CTES}
SELECT time_bucket, lat_cell, lon_cell, count(*) AS n_pairs
FROM cell_pairs WHERE in_box GROUP BY ALL"""

CELL_PAIR_COUNTS = f"""{ANALYSIS_CTES},
    minutes AS (
        SELECT time_bucket, lat_cell, lon_cell, count(DISTINCT mmsi_1) + 1 AS n, count(*) AS pairs,
            count(*) FILTER (in_box AND pair_distance_nm BETWEEN 0.01 AND 0.1) AS close
        FROM cell_pairs GROUP BY ALL)
SELECT lat_cell, lon_cell, count(*) AS n_minutes, CAST(sum(pairs) AS BIGINT) AS n_comparisons,
    max(n) AS peak_vessels, first(time_bucket ORDER BY n DESC, time_bucket) AS peak_bucket,
    CAST(sum(close) AS BIGINT) AS n_candidates
FROM minutes GROUP BY ALL"""

PROXIMITY_CANDIDATES = f"""{ANALYSIS_CTES}
SELECT {_PAIR_COLUMNS}, pair_distance_nm, event_timestamp, event_latitude, event_longitude
FROM candidates"""

PROXIMITY_COMPLETE = f"""{ANALYSIS_CTES}
SELECT mmsi_1, mmsi_2, time_bucket, pair_distance_nm, event_timestamp, event_latitude,
    event_longitude
FROM complete"""

GRID_MISS_AUDIT = f"""{ANALYSIS_CTES}
SELECT {utc_date("event_timestamp")} AS utc_date, count(*) AS n_complete,
    count(*) FILTER (same_cell AND in_box) AS n_found,
    count(*) FILTER (NOT same_cell) AS n_other_cell,
    count(*) FILTER (same_cell AND NOT in_box) AS n_outside_box,
    min(pair_distance_nm) FILTER (NOT (same_cell AND in_box)) AS closest_missed_nm
FROM (SELECT *, a.lat_cell = b.lat_cell AND a.lon_cell = b.lon_cell AS same_cell FROM complete)
GROUP BY ALL"""

PROXIMITY_FULL_RATE = f"{ANALYSIS_CTES} SELECT * FROM passes"

NEAREST_VESSEL = f"""{ANALYSIS_CTES},
    neighbours AS (
        SELECT time_bucket, pair_distance_nm, unnest([mmsi_1, mmsi_2]) AS mmsi,
            unnest([mmsi_2, mmsi_1]) AS other
        FROM minute_pairs WHERE pair_distance_nm <= 1)
SELECT mmsi, time_bucket, count(other) AS n_neighbours,
    first(other ORDER BY pair_distance_nm, other) AS nearest_mmsi,
    min(pair_distance_nm) AS nearest_distance_nm
FROM snapshots LEFT JOIN neighbours USING (mmsi, time_bucket) GROUP BY ALL"""

PREDICTED_CLOSEST_APPROACH = f"""{ANALYSIS_CTES},
    motions AS (
        SELECT *,
            a.sog / 3600 * sin(radians(a.cog)) AS a_east,
            a.sog / 3600 * cos(radians(a.cog)) AS a_north,
            b.sog / 3600 * sin(radians(b.cog)) AS b_east,
            b.sog / 3600 * cos(radians(b.cog)) AS b_north,
            greatest({seconds("a.timestamp", "b.timestamp")}, 0) AS a_age,
            greatest({seconds("b.timestamp", "a.timestamp")}, 0) AS b_age,
            {wrap_longitude("b.longitude - a.longitude")} * 60.04054 * cos(radians(event_latitude))
                + b_east * b_age - a_east * a_age AS x,
            (b.latitude - a.latitude) * 60.04054 + b_north * b_age - a_north * a_age AS y,
            b_east - a_east AS dx, b_north - a_north AS dy
        FROM minute_pairs WHERE pair_distance_nm <= 1)
SELECT mmsi_1, mmsi_2, time_bucket, abs(x * dy - y * dx) / sqrt(dx * dx + dy * dy) AS cpa_nm,
    -(x * dx + y * dy) / (dx * dx + dy * dy) AS tcpa_seconds
FROM motions
WHERE (dx <> 0 OR dy <> 0) AND tcpa_seconds > 0 AND tcpa_seconds <= 600 AND cpa_nm <= 0.1"""

THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""(WITH {analysis(min_median_sog=min_median_sog, max_knots=max_knots)}
    SELECT {min_median_sog}e0 AS min_median_sog, {max_knots}e0 AS max_speed_knots, {proximity_nm}e0 AS proximity_nm,
        (SELECT count(*) FROM clean) AS n_clean, count(*) AS n_candidates,
        count(DISTINCT (mmsi_1, mmsi_2)) AS n_pairs, min(pair_distance_nm) AS min_distance
    FROM candidates WHERE pair_distance_nm <= {proximity_nm})"""
    for min_median_sog, max_knots, proximity_nm in product(
        (0.5, 5), (25, 40), (0.025, 0.05, 0.1)
    )
)
