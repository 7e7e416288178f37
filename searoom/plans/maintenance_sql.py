"""Reference SQL for the table maintenance queries."""

from searoom.plans.stages_sql import DEDUP_ORDER, PING_COLUMNS, analysis, utc_date

MERGE_LATE_PINGS = f"""
SELECT {PING_COLUMNS}, received_at, {utc_date("timestamp")} AS utc_date FROM pings
QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp
    ORDER BY received_at DESC, {DEDUP_ORDER}) = 1"""

VESSEL_REGISTER = """
SELECT mmsi,
    last(name ORDER BY reported_at, name) FILTER (name IS NOT NULL) AS name,
    last(ship_type ORDER BY reported_at, ship_type) FILTER (ship_type <> 'Undefined') AS ship_type,
    last(length_m ORDER BY reported_at, length_m) FILTER (length_m > 0) AS length_m,
    last(width_m ORDER BY reported_at, width_m) FILTER (width_m > 0) AS width_m,
    min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM static_reports GROUP BY mmsi"""

ENCOUNTER_CHANGES = f"""
WITH early AS (SELECT * FROM pings WHERE received_at < TIMESTAMPTZ '2021-12-25 00:00:00+00'),
    earlier AS (WITH {analysis("early")}
        SELECT *, struct_pack(mmsi_1, mmsi_2, name_1, name_2) AS key FROM encounters),
    later AS (WITH {analysis()}
        SELECT *, struct_pack(mmsi_1, mmsi_2, name_1, name_2) AS key FROM encounters)
SELECT unnest(coalesce(o.key, n.key)),
    CASE WHEN o.key IS NULL THEN 'insert' WHEN n.key IS NULL THEN 'delete' ELSE 'update' END
        AS change_kind,
    o.n_events AS old_n_events, o.min_distance AS old_min_distance,
    n.n_events AS new_n_events, n.min_distance AS new_min_distance
FROM earlier o FULL JOIN later n ON o.key IS NOT DISTINCT FROM n.key
WHERE o.n_events IS DISTINCT FROM n.n_events OR o.min_distance IS DISTINCT FROM n.min_distance"""
