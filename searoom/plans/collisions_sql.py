"""Reference SQL for the collision and incident queries."""

from searoom.plans.maintenance_sql import VESSEL_REGISTER
from searoom.plans.stages_sql import (
    ANALYSIS_CTES,
    distance_between,
    join_event_pings,
    seconds,
    wrap_longitude,
)

_INCIDENTS_CTE = "incidents AS (SELECT DISTINCT * FROM incident_reports)"

GEOMETRY_OF_PAIR_EVENTS = """
SELECT mmsi_1, mmsi_2, event_timestamp, coalesce(a.heading, a.cog) AS direction_1,
    coalesce(b.heading, b.cog) AS direction_2,
    round(180 - abs(180 - abs(direction_1 - direction_2) % 360), 1) AS angle,
    CASE WHEN angle <= 22.5 THEN 'parallel' WHEN angle >= 157.5 THEN 'head_on'
        WHEN angle IS NULL THEN 'unknown' ELSE 'crossing' END AS situation
FROM pair_events"""

ENCOUNTER_GEOMETRY = ANALYSIS_CTES + GEOMETRY_OF_PAIR_EVENTS

HULL_CLEARANCE = f"""{ANALYSIS_CTES},
    lengths AS (
        SELECT mmsi, reported_at, max(length_m) AS length_m
        FROM static_reports WHERE length_m > 0 GROUP BY ALL)
SELECT mmsi_1, mmsi_2, event_timestamp, one.length_m AS length_1, other.length_m AS length_2,
    pair_distance_nm * 1852 AS distance_m, distance_m * 2 / (length_1 + length_2) AS lengths_apart
FROM candidates
ASOF LEFT JOIN lengths one ON mmsi_1 = one.mmsi AND event_timestamp >= one.reported_at
ASOF LEFT JOIN lengths other ON mmsi_2 = other.mmsi AND event_timestamp >= other.reported_at"""

HULL_CONTACTS = f"""{ANALYSIS_CTES},
    ticks AS (
        SELECT *, CAST(epoch(timestamp) AS BIGINT) AS since,
            lead(since) OVER track - since AS gap,
            lead(latitude) OVER track - latitude AS northwards,
            lead(longitude) OVER track - longitude AS eastwards
        FROM clean WINDOW track AS (PARTITION BY mmsi ORDER BY timestamp)),
    hulls AS (
        SELECT mmsi, since + step AS tick, radians(coalesce(heading, cog)) AS bow,
            length_m / 2 AS fore, width_m / 2 AS side,
            latitude + coalesce(northwards * step / gap, 0) AS latitude,
            longitude + coalesce({wrap_longitude("eastwards")} * step / gap, 0) AS longitude
        FROM (SELECT *, unnest(range(if(gap <= 600, gap, 1))) AS step FROM ticks)
        JOIN ({VESSEL_REGISTER}) USING (mmsi)),
    touches AS (
        SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, tick,
            (b.latitude - a.latitude) * 111195.08e0 AS north,
            {wrap_longitude("b.longitude - a.longitude")} * 111195.08e0
                * cos(radians((a.latitude + b.latitude) / 2)) AS east
        FROM hulls a JOIN hulls b USING (tick)
        WHERE a.mmsi < b.mmsi AND abs(north) <= a.fore + a.side + b.fore + b.side
            AND list_min([
                a.fore * abs(cos(a.bow - axis)) + a.side * abs(sin(a.bow - axis))
                + b.fore * abs(cos(b.bow - axis)) + b.side * abs(sin(b.bow - axis))
                - abs(east * sin(axis) + north * cos(axis))
                FOR axis IN [a.bow, a.bow + pi() / 2, b.bow, b.bow + pi() / 2]]) >= 0)
SELECT mmsi_1, mmsi_2, to_timestamp(min(tick)) AS started_at, to_timestamp(max(tick)) AS ended_at,
    min(sqrt(east * east + north * north)) AS min_distance_m
FROM (SELECT *, tick - row_number() OVER (PARTITION BY mmsi_1, mmsi_2 ORDER BY tick) AS run
    FROM touches)
GROUP BY mmsi_1, mmsi_2, run"""

POST_ENCOUNTER_BLACKOUTS = f"""{ANALYSIS_CTES},
    blackouts AS (
        SELECT mmsi, timestamp,
            lead(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp) AS silent_until
        FROM uniques
        QUALIFY {seconds("timestamp", "coalesce(silent_until, max(timestamp) OVER ())")} > 1800)
SELECT mmsi_1, mmsi_2, closest_at, min_distance, mmsi AS silent_mmsi, timestamp AS silent_from,
    silent_until
FROM {join_event_pings("episodes", "blackouts", "closest_at")}
WHERE {seconds("closest_at", "timestamp")} >= -60"""

COLLISION_SUSPECTS = f"""{ANALYSIS_CTES},
    moments AS (SELECT *, greatest(timestamp_1, timestamp_2) AS closest_at FROM passes),
    sides AS (
        SELECT mmsi_1, mmsi_2, closest_at, min_distance, mmsi,
            quantile_disc(sog, 0.5) FILTER (timestamp < closest_at) AS speed_before,
            quantile_disc(sog, 0.5) FILTER (timestamp > closest_at) AS speed_after,
            if(max(timestamp) <= min(closest_at) OR speed_after < speed_before / 2, 1, 0) AS hit
        FROM {join_event_pings("moments", "uniques", "closest_at")}
        GROUP BY mmsi_1, mmsi_2, closest_at, min_distance, mmsi)
SELECT mmsi_1, mmsi_2, one.closest_at, one.min_distance,
    one.speed_before AS speed_before_1, one.speed_after AS speed_after_1,
    other.speed_before AS speed_before_2, other.speed_after AS speed_after_2,
    one.hit + other.hit AS n_affected
FROM sides one JOIN sides other USING (mmsi_1, mmsi_2)
WHERE one.mmsi < other.mmsi AND n_affected > 0"""

INCIDENT_TRAJECTORIES = f"""{ANALYSIS_CTES}, {_INCIDENTS_CTE}
SELECT incident_id,
    CAST(row_number() OVER (PARTITION BY incident_id ORDER BY timestamp, mmsi) AS INTEGER) AS seq,
    mmsi, timestamp, name, p.latitude, p.longitude, sog
FROM {join_event_pings("incidents", at="occurred_at")}"""

INCIDENT_DETECTION_CHECK = f"""{ANALYSIS_CTES}, {_INCIDENTS_CTE},
    heard AS (
        SELECT incident_id FROM {join_event_pings("incidents", "pings", "occurred_at")}
        GROUP BY incident_id HAVING count(DISTINCT mmsi) = 2),
    kept AS (
        SELECT incident_id FROM {join_event_pings("incidents", "clean", "occurred_at")}
        GROUP BY incident_id HAVING count(DISTINCT mmsi) = 2)
SELECT incident_id, count(pair_distance_nm) AS n_candidates, min(pair_distance_nm) AS min_distance,
    CASE WHEN i.mmsi_2 IS NULL OR i.mmsi_1 = i.mmsi_2 THEN 'no_pair'
        WHEN n_candidates > 0 THEN 'found'
        WHEN incident_id NOT IN (FROM heard) THEN 'no_reports'
        WHEN incident_id NOT IN (FROM kept) THEN 'cleaned_away'
        ELSE 'not_paired' END AS finding
FROM incidents i LEFT JOIN candidates c
    ON c.mmsi_1 = least(i.mmsi_1, i.mmsi_2) AND c.mmsi_2 = greatest(i.mmsi_1, i.mmsi_2)
    AND abs({seconds("occurred_at", "event_timestamp")}) <= 600
GROUP BY incident_id, i.mmsi_1, i.mmsi_2"""

INCIDENT_WITNESSES = f"""WITH {_INCIDENTS_CTE}
SELECT incident_id, mmsi, min({distance_between("i", "p")}) AS min_distance, min(timestamp) AS first_seen,
    max(timestamp) AS last_seen
FROM incidents i JOIN pings p
    ON epoch(timestamp) BETWEEN epoch(occurred_at) - 600 AND epoch(occurred_at) + 600
WHERE {distance_between("i", "p")} <= 2 AND mmsi <> mmsi_1 AND mmsi IS DISTINCT FROM mmsi_2
GROUP BY ALL"""
