"""Reference SQL for the feed quality and vessel identity queries."""

from searoom.plans.stages_sql import ANALYSIS_CTES, PING_COLUMNS, seconds, utc_date

UNIQUE_PINGS = f"""{ANALYSIS_CTES}
SELECT {PING_COLUMNS}, cog, heading, n_copies, first_received_at
FROM uniques JOIN (
    SELECT mmsi, timestamp, count(*) AS n_copies, min(received_at) AS first_received_at
    FROM pings GROUP BY ALL) USING (mmsi, timestamp)"""

FEED_QUALITY_BY_DAY = f"""
SELECT {utc_date("timestamp")} AS utc_date, count(*) AS n_pings, count(DISTINCT mmsi) AS n_vessels,
    count(*) - count(DISTINCT (mmsi, timestamp)) AS n_repeats,
    count(*) - count(sog) AS n_null_sog,
    count(*) - count(navigational_status) AS n_null_status,
    count(*) - count(name) AS n_null_name,
    count(*) FILTER ({seconds("timestamp", "received_at")} > 600) AS n_late,
    max({seconds("timestamp", "received_at")}) AS max_delay_seconds
FROM pings GROUP BY ALL"""

VESSEL_NAME_HISTORY = f"""{ANALYSIS_CTES},
    named AS (
        SELECT mmsi, timestamp, upper(rtrim(name, '@ ')) AS tidy,
            row_number() OVER (PARTITION BY mmsi ORDER BY timestamp)
                - row_number() OVER (PARTITION BY mmsi, tidy ORDER BY timestamp) AS run
        FROM uniques WHERE tidy <> '')
SELECT mmsi, tidy AS name, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY mmsi ORDER BY min(timestamp)) AS valid_to,
    count(*) AS n_pings
FROM named GROUP BY mmsi, tidy, run"""

FILL_VESSEL_IDENTITY = f"""{ANALYSIS_CTES},
    known AS (
        SELECT mmsi, timestamp, name AS own_name, nullif(ship_type, 'Undefined') AS own_type
        FROM uniques),
    filled AS (
        SELECT *,
            coalesce(last_value(own_name IGNORE NULLS) OVER earlier,
                last_value(own_name IGNORE NULLS) OVER later) AS name,
            coalesce(last_value(own_type IGNORE NULLS) OVER earlier,
                last_value(own_type IGNORE NULLS) OVER later) AS ship_type
        FROM known
        WINDOW earlier AS (PARTITION BY mmsi ORDER BY timestamp),
            later AS (PARTITION BY mmsi ORDER BY timestamp DESC))
SELECT mmsi, timestamp, name, ship_type, name IS DISTINCT FROM own_name AS name_filled,
    ship_type IS DISTINCT FROM own_type AS type_filled
FROM filled"""

SHARED_ID_DAYS = f"""{ANALYSIS_CTES}
SELECT mmsi, {utc_date("timestamp")} AS utc_date, count(*) AS n_steps,
    count(*) FILTER (step_nm > 1 AND knots > 40) AS n_jumps,
    max(step_nm) FILTER (step_nm > 1 AND knots > 40) AS longest_jump_nm
FROM steps GROUP BY ALL HAVING n_jumps >= 10 AND n_jumps * 4 >= n_steps"""
