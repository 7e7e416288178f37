"""Reference SQL for the course anomaly model, the only model with a fully specified result."""

from searoom.plans.stages_sql import ANALYSIS_CTES

USUAL_COURSES = f"""{ANALYSIS_CTES},
    courses AS (
        SELECT mmsi, time_bucket, timestamp < TIMESTAMPTZ '2021-12-22 00:00:00+00' AS is_past,
            [floor(lat_cell / 25), floor(lon_cell / 25)] AS square, floor(cog / 45) AS sector
        FROM snapshots WHERE sog >= 0.5 AND cog >= 0 AND cog < 360)
SELECT *, ln((n_square + 8) / (n_sector + 1)) AS surprise FROM (
    SELECT mmsi, time_bucket, count(*) FILTER (is_past) OVER (PARTITION BY square) AS n_square,
        count(*) FILTER (is_past) OVER (PARTITION BY square, sector) AS n_sector
    FROM courses QUALIFY NOT is_past)"""
