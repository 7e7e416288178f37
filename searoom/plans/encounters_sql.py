"""Reference SQL for the encounter queries."""

from searoom.plans.stages_sql import (
    ANALYSIS_CTES,
    EVENT_COLUMNS,
    distance_between,
    join_event_pings,
    ship_category,
    seconds,
    sessions,
    utc_date,
)

CLOSEST_ENCOUNTER = PRIMARY_EVENT = (
    f"{ANALYSIS_CTES} SELECT {EVENT_COLUMNS} FROM primary_event"
)

ENCOUNTER_SUMMARY = f"{ANALYSIS_CTES} SELECT * FROM encounters"

TOP_ENCOUNTERS = f"""{ANALYSIS_CTES}
SELECT CAST(row_number() OVER (ORDER BY min_distance, n_events, mmsi_1, mmsi_2, name_1, name_2)
    AS INTEGER) AS place, *
FROM encounters QUALIFY place <= 20"""

BEST_PAIR = f"{ANALYSIS_CTES} SELECT * FROM best"

BEST_PAIR_EVENTS = f"""{ANALYSIS_CTES}
SELECT mmsi_1, name_1, a.timestamp AS timestamp_1, a.latitude AS latitude_1,
    a.longitude AS longitude_1,
    mmsi_2, name_2, b.timestamp AS timestamp_2, b.latitude AS latitude_2,
    b.longitude AS longitude_2,
    pair_distance_nm, event_timestamp, event_latitude, event_longitude
FROM candidates SEMI JOIN best USING (mmsi_1, mmsi_2)"""

EVENT_TRAJECTORY = f"""{ANALYSIS_CTES}
SELECT CAST(row_number() OVER (ORDER BY timestamp, mmsi) AS INTEGER) AS seq, event_timestamp,
    timestamp, mmsi, name, latitude, longitude, sog
FROM {join_event_pings("primary_event")}"""

PAIR_CLOSEST_EVENTS = f"{ANALYSIS_CTES} SELECT {EVENT_COLUMNS} FROM pair_events"

ENCOUNTER_POLYLINES = f"""{ANALYSIS_CTES}
SELECT mmsi_1, mmsi_2, mmsi, event_timestamp,
    coalesce(if(mmsi = mmsi_1, name_1, name_2), 'unknown') || ' (' || mmsi || ')' AS label,
    CAST(count(*) AS INTEGER) AS n_points, arg_min(latitude, timestamp) AS start_latitude,
    arg_min(longitude, timestamp) AS start_longitude,
    list(struct_pack(latitude, longitude) ORDER BY timestamp) AS points
FROM {join_event_pings("pair_events")} GROUP BY ALL"""

DAILY_CLOSEST_PAIRS = f"""{ANALYSIS_CTES},
    daily AS (
        SELECT *, {utc_date("event_timestamp")} AS utc_date FROM candidates
        QUALIFY row_number() OVER (PARTITION BY utc_date, mmsi_1, mmsi_2
            ORDER BY pair_distance_nm, event_timestamp) = 1)
SELECT utc_date,
    CAST(row_number() OVER (PARTITION BY utc_date ORDER BY pair_distance_nm, mmsi_1, mmsi_2)
        AS INTEGER) AS place,
    mmsi_1, mmsi_2, event_timestamp, pair_distance_nm
FROM daily QUALIFY place <= 20"""

ENCOUNTER_EPISODES = f"{ANALYSIS_CTES} SELECT * FROM episodes"

SUSTAINED_PROXIMITY = f"""{ANALYSIS_CTES},
    placed AS (
        SELECT *, struct_pack(latitude := event_latitude, longitude := event_longitude) AS place
        FROM complete),
    meetings AS (
        SELECT mmsi_1, mmsi_2, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
            count(*) AS n_minutes, avg(pair_distance_nm) AS mean_distance_nm,
            arg_min(place, event_timestamp) AS head, arg_max(place, event_timestamp) AS tail
        FROM ({sessions("placed", "mmsi_1, mmsi_2", "event_timestamp", 600)})
        GROUP BY mmsi_1, mmsi_2, session_no HAVING n_minutes >= 10)
SELECT * EXCLUDE (head, tail),
    {distance_between("head", "tail")} * 3600 / {seconds("started_at", "ended_at")} AS progress_knots,
    if(progress_knots < 2, 'loitering', 'in_company') AS behaviour
FROM meetings"""

SHIP_TYPE_ENCOUNTER_MATRIX = f"""{ANALYSIS_CTES}
SELECT least({ship_category("a.ship_type")}, {ship_category("b.ship_type")}) AS type_a,
    greatest({ship_category("a.ship_type")}, {ship_category("b.ship_type")}) AS type_b,
    count(*) AS n_events, count(DISTINCT (mmsi_1, mmsi_2)) AS n_pairs,
    min(pair_distance_nm) AS min_distance
FROM candidates GROUP BY ALL"""
