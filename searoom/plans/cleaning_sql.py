"""Reference SQL for the cleaning queries."""

from searoom.plans.stages_sql import (
    ANALYSIS_CTES,
    IS_NOT_SERVICE_CRAFT,
    IS_STATIONARY,
    PING_COLUMNS,
    moving,
    without_jumps,
)

CLEAN_TRACKS = f"{ANALYSIS_CTES} SELECT {PING_COLUMNS} FROM clean"

EXCLUDE_SHIP_TYPES = f"SELECT * FROM pings WHERE {IS_NOT_SERVICE_CRAFT}"

EXCLUDE_STATUSES = f"SELECT * FROM pings WHERE NOT {IS_STATIONARY}"

ATTACH_MEDIAN_SPEED = """
SELECT *, quantile_disc(sog, 0.5) OVER (PARTITION BY mmsi) AS median_sog FROM pings"""

MOVING_VESSELS = moving("pings")

MIN_TRACK_LENGTH = "SELECT * FROM pings QUALIFY count(*) OVER (PARTITION BY mmsi) >= 3"

REMOVE_GPS_JUMPS = without_jumps("pings")

CLEANING_FUNNEL = f"""{ANALYSIS_CTES}
SELECT 'loaded' AS stage, count(*) AS n_pings, count(DISTINCT mmsi) AS n_vessels FROM pings
UNION ALL SELECT 'ship_types', count(*), count(DISTINCT mmsi) FROM ordinary
UNION ALL SELECT 'moving', count(*), count(DISTINCT mmsi) FROM moving
UNION ALL SELECT 'denoised', count(*), count(DISTINCT mmsi) FROM clean"""

VESSEL_CLEANING_AUDIT = f"""{ANALYSIS_CTES},
    tallies AS (
        SELECT mmsi, count(*) AS n_loaded,
            (SELECT count(*) FROM ordinary WHERE mmsi = p.mmsi) AS n_after_types,
            (SELECT quantile_disc(sog, 0.5) FROM ordinary WHERE mmsi = p.mmsi) AS median_sog,
            (SELECT count(*) FROM moving WHERE mmsi = p.mmsi) AS n_moving,
            (SELECT count(*) FROM clean WHERE mmsi = p.mmsi) AS n_clean
        FROM pings p GROUP BY mmsi)
SELECT *, CASE
    WHEN n_after_types = 0 THEN 'service_craft'
    WHEN median_sog IS NULL THEN 'no_speed'
    WHEN n_moving = 0 THEN 'stationary'
    WHEN n_moving < 3 THEN 'short_track'
    ELSE 'kept' END AS verdict
FROM tallies"""

VESSEL_PING_COUNT = "SELECT mmsi, count(*) AS n_pings FROM pings GROUP BY mmsi"
