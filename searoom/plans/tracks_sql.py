"""Reference SQL for the per-vessel track queries."""

from searoom.plans.stages_sql import (
    ANALYSIS_CTES,
    IS_STATIONARY,
    distance_between,
    distance,
    seconds,
    sessions,
    wrap_longitude,
)

PREVIOUS_PING = """
SELECT mmsi, timestamp, latitude, longitude, lag(timestamp) OVER track AS prev_timestamp,
    lag(latitude) OVER track AS prev_latitude, lag(longitude) OVER track AS prev_longitude
FROM pings WINDOW track AS (PARTITION BY mmsi ORDER BY timestamp, latitude, longitude)"""

STEP_KINEMATICS = f"""
SELECT *, CAST({seconds("prev_timestamp", "timestamp")} AS DOUBLE) AS delta_seconds,
    {distance("prev_latitude", "prev_longitude", "latitude", "longitude")} AS step_distance_nm,
    step_distance_nm / (nullif(delta_seconds, 0) / 3600) AS implied_speed_knots
FROM ({PREVIOUS_PING})"""

MINUTE_SNAPSHOTS = f"""{ANALYSIS_CTES}
SELECT mmsi, time_bucket, timestamp, latitude, longitude, name, sog, lat_cell, lon_cell
FROM snapshots"""

REPORTING_GAPS = f"""{ANALYSIS_CTES}
SELECT mmsi, before.timestamp AS silent_from, timestamp AS silent_until, elapsed AS gap_seconds,
    before.latitude AS last_latitude, before.longitude AS last_longitude, before.sog AS last_sog,
    step_nm AS displacement_nm
FROM steps WHERE elapsed > 1800"""

TRACK_SEGMENTS = f"""{ANALYSIS_CTES},
    trips AS ({sessions("clean", "mmsi", "timestamp", 1800)})
SELECT mmsi, session_no AS segment_no, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS n_pings, coalesce(sum({distance_between("before", "p")}), 0) AS distance_nm,
    max(sog) AS max_sog
FROM (SELECT *, lag(t) OVER (PARTITION BY mmsi, session_no ORDER BY timestamp) AS before
    FROM trips t) p
GROUP BY mmsi, session_no"""

RESAMPLE_TRACKS = f"""{ANALYSIS_CTES},
    ticks AS (
        SELECT *, CAST(epoch(before.timestamp) AS BIGINT) AS since,
            CAST(epoch(timestamp) AS BIGINT) AS until,
            {wrap_longitude("longitude - before.longitude")} AS eastwards,
            unnest(range(since // 60 * 60 + 60, until, 60)) AS tick
        FROM (SELECT *, lag(c) OVER (PARTITION BY mmsi ORDER BY timestamp) AS before FROM clean c)
        WHERE until - since <= 600),
    shares AS (SELECT *, (tick - since) / (until - since) AS share FROM ticks)
SELECT mmsi, timestamp, latitude, longitude, false AS interpolated
FROM clean WHERE epoch(timestamp) % 60 = 0
UNION ALL
SELECT mmsi, to_timestamp(tick), before.latitude + (latitude - before.latitude) * share,
    {wrap_longitude("before.longitude + eastwards * share")}, true
FROM shares"""

VESSEL_STOPS = f"""{ANALYSIS_CTES},
    still AS (
        SELECT *, count(*) FILTER (sog >= 0.5) OVER (PARTITION BY mmsi ORDER BY timestamp) AS moves
        FROM uniques QUALIFY sog < 0.5)
SELECT mmsi, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    arg_min(latitude, timestamp) AS latitude, arg_min(longitude, timestamp) AS longitude,
    count(*) AS n_pings, count(*) FILTER ({IS_STATIONARY}) AS n_declared
FROM ({sessions("still", "mmsi, moves", "timestamp", 1800)})
GROUP BY mmsi, moves, session_no HAVING {seconds("started_at", "ended_at")} >= 600"""
