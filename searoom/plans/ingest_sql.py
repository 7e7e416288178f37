"""Reference SQL for the ingestion queries."""

from searoom.plans.stages_sql import distance

DISTANCE_FROM_CENTRE = distance("55.225e0", "14.245e0", "latitude", "longitude")
REPORT_COLUMNS = (
    "timestamp, mmsi, latitude, longitude, sog, navigational_status, name, ship_type"
)


def _split_csv_line(line: str) -> str:
    return f"""list_transform(regexp_extract_all({line} || ',', '((?:"[^"]*"|[^,])*),', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\\1'))"""


def _text_field(name: str) -> str:
    return f"nullif(fields[list_position(column_names, '{name}')], '')"


def _typed_field(name: str, pattern: str, cast_template: str) -> str:
    cast_expr = cast_template.format(_text_field(name))
    return f"CASE WHEN regexp_full_match({_text_field(name)}, '{pattern}') THEN {cast_expr} END AS {name}"


_TIMESTAMP_SPEC = (
    r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d",
    "to_timestamp(epoch(try_strptime({}, '%d/%m/%Y %H:%M:%S')))",
)
_INTEGER_SPEC = (r" *[+-]?\d+ *", "TRY_CAST({} AS BIGINT)")
_DECIMAL_SPEC = (
    r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *",
    "nullif(nullif(TRY_CAST({} AS DOUBLE), 'inf'), '-inf')",
)


def build_parsing_ctes(lines_table: str = "daily_lines") -> str:
    """Build the CTEs for validated ``headers`` and typed ``reports``."""
    return rf"""
    headers AS (
        SELECT file_id, file_name, regexp_replace(file_name, '\.[^.]*$', '') AS source_file,
            file_name GLOB 'aisdk-2021-12-*.csv' AS in_period,
            CASE WHEN header <> '' THEN list_transform({_split_csv_line("header")}, lambda title:
                trim(regexp_replace(replace(lower(title), '#', ''), '[^a-z0-9]+', '_', 'g'), '_'))
                ELSE [] END AS column_names,
            list_filter(
                ['timestamp', 'mmsi', 'latitude', 'longitude', 'sog', 'navigational_status'],
                lambda needed: NOT list_contains(column_names, needed)) AS missing,
            list_unique(column_names) < len(column_names) AS has_collision,
            len(missing) = 0 AND NOT has_collision AS accepted
        FROM daily_files),
    typed AS (
        SELECT line_id, line, file_name, source_file, in_period, accepted,
            {_typed_field("timestamp", *_TIMESTAMP_SPEC)}, {_typed_field("mmsi", *_INTEGER_SPEC)},
            {_typed_field("latitude", *_DECIMAL_SPEC)}, {_typed_field("longitude", *_DECIMAL_SPEC)},
            {_typed_field("sog", *_DECIMAL_SPEC)}, {_text_field("navigational_status")} AS navigational_status,
            {_text_field("name")} AS name, {_text_field("ship_type")} AS ship_type,
            {_typed_field("cog", *_DECIMAL_SPEC)}, {_typed_field("heading", *_INTEGER_SPEC)}
        FROM (SELECT *, {_split_csv_line("line")} AS fields FROM {lines_table} WHERE regexp_matches(line, '\S'))
        JOIN headers USING (file_id)),
    reports AS (
        SELECT *, CASE
            WHEN NOT accepted THEN 'bad_header'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN mmsi IS NULL THEN 'bad_mmsi'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_position'
            WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END AS reason,
            CASE WHEN reason IS NULL THEN {DISTANCE_FROM_CENTRE} END AS distance_from_center_nm
        FROM typed)
    """


CSV_HEADER_CHECK = f"""WITH {build_parsing_ctes()}
SELECT file_name, column_names, missing, has_collision, accepted FROM headers"""

INGEST_COUNTS = f"""WITH {build_parsing_ctes()}
SELECT source_file, count(line_id) AS rows_read, count(distance_from_center_nm) AS rows_before,
    count(*) FILTER (distance_from_center_nm <= 50) AS rows_after
FROM headers h LEFT JOIN reports USING (file_name, source_file)
WHERE h.accepted AND h.in_period GROUP BY ALL"""

INGEST_QUARANTINE = f"""WITH {build_parsing_ctes()}
SELECT line_id, file_name, reason, line FROM reports WHERE reason IS NOT NULL"""

COMPLETE_REPORTS = f"""WITH {build_parsing_ctes()}
SELECT line_id, {REPORT_COLUMNS} FROM reports WHERE reason IS NULL OR reason = 'out_of_range'"""

VALID_REPORTS = f"""WITH {build_parsing_ctes()}
SELECT line_id, {REPORT_COLUMNS} FROM reports WHERE reason IS NULL"""

GEOFENCE_BOX = """
SELECT * FROM pings
WHERE abs(latitude - 55.225) <= 50 / 60
    AND abs(longitude - 14.245) <= 50 / 60 / cos(radians(55.225))"""

GEOFENCE_RADIUS = f"""
SELECT *, {DISTANCE_FROM_CENTRE} AS distance_from_center_nm FROM pings WHERE distance_from_center_nm <= 50"""
