"""Reference SQL for the geofence and grid cell queries."""

from searoom.plans.stages_sql import (
    ANALYSIS_CTES,
    EVENT_COLUMNS,
    analysis,
    grid_index,
    inside_geofences,
    seconds,
    sessions,
)

_VISITS_CTES = f"""
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY timestamp) AS seq FROM uniques),
    inside AS (
        SELECT *, seq - row_number() OVER (PARTITION BY geofence_id, mmsi ORDER BY seq) AS n_outside
        FROM ({inside_geofences("numbered")})),
    visits AS (
        SELECT geofence_id, kind, mmsi, min(timestamp) AS entered_at, max(timestamp) AS left_at,
            count(*) AS n_pings
        FROM ({sessions("inside", "geofence_id, mmsi, n_outside", "timestamp", 1800)})
        GROUP BY geofence_id, kind, mmsi, n_outside, session_no)"""

GEOFENCE_PINGS = f"""
SELECT geofence_id, mmsi, timestamp, latitude, longitude, distance_from_center_nm
FROM ({inside_geofences("pings")})"""

CLOSEST_ENCOUNTER_PER_GEOFENCE = f"""
WITH inside AS ({inside_geofences("pings")}), {analysis("inside", scope="geofence_id,")}
SELECT geofence_id, {EVENT_COLUMNS},
    (SELECT count(*) FROM candidates WHERE geofence_id = e.geofence_id) AS n_candidates
FROM primary_event e"""

GEOFENCE_VISITS = f"{ANALYSIS_CTES}, {_VISITS_CTES} SELECT * EXCLUDE (kind) FROM visits"

HARBOUR_FLOWS = f"""{ANALYSIS_CTES}, {_VISITS_CTES},
    legs AS (
        SELECT mmsi, geofence_id AS from_geofence_id,
            lead(geofence_id) OVER calls AS to_geofence_id,
            {seconds("left_at", "lead(entered_at) OVER calls")} AS duration
        FROM visits WHERE kind = 'harbour' AND {seconds("entered_at", "left_at")} >= 600
        WINDOW calls AS (PARTITION BY mmsi ORDER BY entered_at, geofence_id))
SELECT from_geofence_id, to_geofence_id, count(*) AS n_voyages, count(DISTINCT mmsi) AS n_vessels,
    quantile_disc(duration, 0.5) AS median_seconds
FROM legs WHERE from_geofence_id <> to_geofence_id AND duration BETWEEN 1 AND 86400 GROUP BY ALL"""

TRAFFIC_DENSITY_LEVELS = f"""{ANALYSIS_CTES}
SELECT cell_factor, CAST(floor(lat_cell / cell_factor) AS BIGINT) AS lat_index,
    CAST(floor(lon_cell / cell_factor) AS BIGINT) AS lon_index, count(*) AS vessel_minutes,
    count(DISTINCT mmsi) AS n_vessels, avg(sog) AS mean_sog
FROM (SELECT *, unnest([1, 16, 256]) AS cell_factor FROM snapshots) GROUP BY ALL"""

ENCOUNTER_RATE_GRID = f"""{ANALYSIS_CTES},
    close AS (
        SELECT DISTINCT time_bucket, unnest([mmsi_1, mmsi_2]) AS mmsi, true AS is_close
        FROM candidates)
SELECT {grid_index("latitude", 0.1)} AS lat_index, {grid_index("longitude", 0.1)} AS lon_index,
    count(*) AS vessel_minutes, count(is_close) AS close_minutes,
    count(is_close) / count(*) AS close_share
FROM snapshots LEFT JOIN close USING (mmsi, time_bucket) GROUP BY ALL"""

BUSY_CELLS = f"""
SELECT {grid_index("latitude", 0.004)} AS lat_cell, {grid_index("longitude", 0.004)} AS lon_cell,
    count(*) AS approx_pings
FROM pings GROUP BY ALL HAVING approx_pings * 1000 >= (SELECT count(*) FROM pings)"""
