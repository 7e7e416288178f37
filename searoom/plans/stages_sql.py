"""SQL fragments shared by the reference queries."""

from searoom.functions.geo import EARTH_RADIUS_NM
from searoom.operators.receptions import POSITION

DEDUP_ORDER = (
    "latitude, longitude, sog, navigational_status, name, ship_type, cog, heading"
)
TRACK_ORDER = f"timestamp, {DEDUP_ORDER}, received_at"
PING_COLUMNS = (
    "mmsi, timestamp, latitude, longitude, sog, navigational_status, name, ship_type"
)
EVENT_COLUMNS = (
    "mmsi_1, name_1, mmsi_2, name_2, event_timestamp, event_latitude, event_longitude, "
    "pair_distance_nm"
)
IS_NOT_SERVICE_CRAFT = (
    "NOT regexp_matches(lower(coalesce(ship_type, '')), "
    "'tug|towing|sar|port tender|law enforcement')"
)
IS_STATIONARY = "navigational_status IN ('At anchor', 'Moored', 'Aground')"


def distance(lat_1: str, lon_1: str, lat_2: str, lon_2: str) -> str:
    """Build SQL for the great-circle distance in NM between two positions."""
    haversine = (
        f"pow(sin(radians({lat_2} - {lat_1}) / 2), 2) + cos(radians({lat_1})) "
        f"* cos(radians({lat_2})) * pow(sin(radians({lon_2} - {lon_1}) / 2), 2)"
    )
    clamped = f"CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END"
    return f"(asin(sqrt({clamped})) * {2 * EARTH_RADIUS_NM}e0)"


def distance_between(left: str, right: str) -> str:
    """Build SQL for the great-circle distance in NM between two rows or structs."""
    return distance(*[f"{row}.{axis}" for row in (left, right) for axis in POSITION])


def seconds(start: str, end: str) -> str:
    """Build SQL for the whole seconds elapsed from ``start`` to ``end``."""
    return f"CAST(epoch({end}) - epoch({start}) AS BIGINT)"


def utc_date(timestamp: str) -> str:
    """Build SQL for the UTC date of a timestamp, regardless of the connection's time zone."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch({timestamp}) / 86400) AS INTEGER))"


def wrap_longitude(degrees: str) -> str:
    """Build SQL that wraps a sum or difference of two longitudes into [-180, 180]."""
    return (
        f"(CASE WHEN {degrees} > 180 THEN {degrees} - 360 "
        f"WHEN {degrees} < -180 THEN {degrees} + 360 ELSE {degrees} END)"
    )


def grid_index(degrees: str, cell_size: float) -> str:
    """Build SQL for the index of the grid cell containing a coordinate."""
    return f"CAST(floor({degrees} / {cell_size}e0) AS BIGINT)"


def ship_category(ship_type: str) -> str:
    """Build SQL that normalises a ship type for grouping."""
    return f"coalesce(nullif(lower(trim({ship_type}, ' ')), ''), 'undefined')"


def sessions(source: str, partition_keys: str, time: str, max_gap_seconds: int) -> str:
    """Build SQL that sessionises ``source``, incrementing ``session_no`` on gaps over ``max_gap_seconds``."""
    window = f"(PARTITION BY {partition_keys} ORDER BY {time})"
    return f"""
        SELECT *, CAST(sum(CASE WHEN pause <= {max_gap_seconds} THEN 0 ELSE 1 END) OVER {window} AS INTEGER)
            AS session_no
        FROM (SELECT *, {seconds(f"lag({time}) OVER {window}", time)} AS pause FROM {source})"""


def moving(source: str, min_median_sog: float = 0.5, scope: str = "") -> str:
    """Build SQL for the second cleaning stage, which drops slow vessels and stationary pings.

    ``scope`` is either empty or a partition column name followed by a comma.
    """
    return f"""
        SELECT * FROM {source}
        QUALIFY quantile_disc(sog, 0.5) OVER (PARTITION BY {scope} mmsi) >= {min_median_sog}
            AND NOT {IS_STATIONARY}"""


def without_jumps(
    source: str, max_knots: float = 40, min_pings: int = 3, scope: str = ""
) -> str:
    """Build SQL for the third cleaning stage, which drops position jumps and tracks with too few pings."""
    elapsed = seconds("before.timestamp", "p.timestamp")
    return f"""
        SELECT * EXCLUDE (before, n) FROM (
            SELECT *, count(*) OVER (PARTITION BY {scope} mmsi) AS n,
                lag(struct_pack(timestamp, latitude, longitude))
                    OVER (PARTITION BY {scope} mmsi ORDER BY {TRACK_ORDER}) AS before
            FROM {source}) p
        WHERE n >= {min_pings} AND (before IS NULL
            OR {distance_between("before", "p")} / (nullif({elapsed}, 0) / 3600) <= {max_knots})"""


def snapshots(source: str, scope: str = "") -> str:
    """Build SQL that selects the first ping per vessel and minute."""
    return f"""
        SELECT *, CAST(floor(epoch(timestamp) / 60) * 60 AS BIGINT) AS time_bucket,
            {grid_index("latitude", 0.004)} AS lat_cell,
            {grid_index("longitude", 0.004)} AS lon_cell
        FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {scope} mmsi, time_bucket ORDER BY timestamp) = 1"""


def minute_pairs(source: str, join_keys: str = "time_bucket") -> str:
    """Build SQL that self-joins snapshots on ``join_keys`` into vessel pairs ``a`` and ``b``."""
    return f"""
        SELECT {join_keys}, a, b, a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, a.name AS name_1, b.name AS name_2,
            {distance_between("a", "b")} AS pair_distance_nm,
            to_timestamp(floor((epoch(a.timestamp) + epoch(b.timestamp)) / 2)) AS event_timestamp,
            (a.latitude + b.latitude) / 2 AS event_latitude,
            (a.longitude + b.longitude) / 2 AS event_longitude,
            abs(a.latitude - b.latitude) <= 2e-3 AND abs(a.longitude - b.longitude) <= 2e-3
                AS in_box
        FROM {source} a JOIN {source} b USING ({join_keys}) WHERE a.mmsi < b.mmsi"""


def episodes(source: str) -> str:
    """Build SQL that aggregates each pair's proximity events into episodes."""
    return f"""
        SELECT mmsi_1, mmsi_2, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
            count(*) AS n_events, min(pair_distance_nm) AS min_distance,
            first(event_timestamp ORDER BY pair_distance_nm, event_timestamp) AS closest_at
        FROM ({sessions(source, "mmsi_1, mmsi_2", "event_timestamp", 600)})
        GROUP BY mmsi_1, mmsi_2, session_no"""


def inside_geofences(source: str) -> str:
    """Build SQL that joins each row of ``source`` to every geofence containing it."""
    distance_from_centre = distance(
        "center_latitude", "center_longitude", "latitude", "longitude"
    )
    return f"""
        SELECT geofence_id, kind, p.*, {distance_from_centre} AS distance_from_center_nm
        FROM {source} p JOIN geofences ON {distance_from_centre} <= radius_nm"""


def analysis(
    source: str = "pings",
    min_median_sog: float = 0.5,
    max_knots: float = 40,
    scope: str = "",
) -> str:
    """Build the CTEs for every pipeline stage from raw pings to the primary event."""
    return f"""
    ordinary AS (SELECT * FROM {source} WHERE {IS_NOT_SERVICE_CRAFT}),
    moving AS ({moving("ordinary", min_median_sog, scope)}),
    clean AS ({without_jumps("moving", max_knots, scope=scope)}),
    snapshots AS ({snapshots("clean", scope)}),
    cell_pairs AS ({minute_pairs("snapshots", f"{scope} time_bucket, lat_cell, lon_cell")}),
    candidates AS (SELECT * FROM cell_pairs WHERE in_box AND pair_distance_nm BETWEEN 0.01 AND 0.1),
    encounters AS (
        SELECT {scope} mmsi_1, mmsi_2, name_1, name_2, count(*) AS n_events,
            min(pair_distance_nm) AS min_distance
        FROM candidates GROUP BY ALL),
    best AS (
        SELECT * FROM encounters
        QUALIFY row_number() OVER (PARTITION BY {scope} 1
            ORDER BY min_distance, n_events DESC, mmsi_1, mmsi_2, name_1, name_2) = 1),
    pair_events AS (
        SELECT * FROM candidates
        QUALIFY row_number() OVER (PARTITION BY {scope} mmsi_1, mmsi_2
            ORDER BY pair_distance_nm, event_timestamp) = 1),
    primary_event AS (SELECT * FROM pair_events SEMI JOIN best USING ({scope} mmsi_1, mmsi_2))"""


def join_event_pings(
    events: str, pings: str = "clean", at: str = "event_timestamp"
) -> str:
    """Build SQL that joins events ``e`` to their vessels' pings ``p`` within ten minutes."""
    return f"""(SELECT *, unnest(list_distinct([mmsi_1, mmsi_2])) AS vessel FROM {events}) e
        JOIN {pings} p ON p.mmsi = vessel AND abs({seconds(f"e.{at}", "p.timestamp")}) <= 600"""


ANALYSIS_CTES = f"""WITH {analysis()},
    minute_pairs AS ({minute_pairs("snapshots")}),
    complete AS (
        SELECT * REPLACE (
            {wrap_longitude(f"a.longitude + {wrap_longitude('b.longitude - a.longitude')} / 2")}
                AS event_longitude)
        FROM minute_pairs WHERE pair_distance_nm BETWEEN 0.01 AND 0.1),
    episodes AS ({episodes("candidates")}),
    passes AS (
        SELECT a.mmsi AS mmsi_1, b.mmsi AS mmsi_2, count(*) AS n_matches,
            unnest(min(struct_pack(min_distance := {distance_between("a", "b")},
                timestamp_1 := a.timestamp, timestamp_2 := b.timestamp)))
        FROM (SELECT *, floor(epoch(timestamp) / 60) + unnest([-1, 0, 1]) AS near FROM clean) a
        JOIN clean b ON near = floor(epoch(b.timestamp) / 60)
        WHERE a.mmsi < b.mmsi AND abs({seconds("a.timestamp", "b.timestamp")}) < 60
            AND {distance_between("a", "b")} <= 0.1
        GROUP BY a.mmsi, b.mmsi),
    uniques AS (
        SELECT * FROM pings
        QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp ORDER BY {DEDUP_ORDER}) = 1),
    steps AS (
        SELECT *, {distance_between("before", "p")} AS step_nm,
            {seconds("before.timestamp", "p.timestamp")} AS elapsed,
            step_nm / (elapsed / 3600) AS knots
        FROM (SELECT *, lag(u) OVER (PARTITION BY mmsi ORDER BY timestamp) AS before
            FROM uniques u) p
        WHERE before IS NOT NULL)
"""
