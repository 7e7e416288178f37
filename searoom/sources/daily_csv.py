"""Readers for daily CSV files of position reports with varying column order and spelling.

Reports can be read from a folder of files or from a table of their raw lines.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    broadcast,
    col,
    explode,
    get,
    greatest,
    like,
    lit,
    regexp_replace,
    replace,
    size,
    url_decode,
)

from searoom.functions import fields
from searoom.functions.fields import column_names, unquote_field, split_fields
from searoom.sources import files
from searoom.sources.stored import create_local_df

# Report columns, and parsers for the non-string ones.
REQUIRED_COLUMNS = (
    "timestamp",
    "mmsi",
    "latitude",
    "longitude",
    "sog",
    "navigational_status",
)
REPORT_COLUMNS = (*REQUIRED_COLUMNS, "name", "ship_type")
DIRECTION_COLUMNS = ("cog", "heading")
PARSERS = {
    "timestamp": fields.parse_time,
    "mmsi": fields.parse_integer,
    "latitude": fields.parse_decimal,
    "longitude": fields.parse_decimal,
    "sog": fields.parse_decimal,
    "cog": fields.parse_course,
    "heading": fields.parse_heading,
}

# A file's layout holds the zero-based field index of each column, or -1 if it is absent.
POSITION_COLUMNS = {
    name: f"{name}_position" for name in (*REPORT_COLUMNS, *DIRECTION_COLUMNS)
}
LAYOUT_SCHEMA = (
    "read_as string, file_name string, header binary, accepted boolean, "
    + ", ".join(f"{position} int" for position in POSITION_COLUMNS.values())
)

# Use Spark's CSV reader only to skip the header: this separator never occurs in text.
RAW_LINE_CSV_OPTIONS = {"header": True, "sep": "\uffff\ufffe", "quote": ""}
HEADER_READER_THREADS = 16


@dataclass(frozen=True)
class DailyFile:
    """An input file with its parsed header and rejection reason (``problem``), if any."""

    entry: files.FileEntry
    source_file: str
    header: bytes | None
    column_names: tuple[str, ...]
    problem: str | None


def source_name(file_name: Column | str) -> Column:
    """Strip the last extension from a file name to get its ``source_file`` partition value."""
    return regexp_replace(file_name, r"(?<=.)\.[^.]*\z", "")


def name_matches(file_name: Column | str, pattern: str) -> Column:
    """Match a file name against a case-sensitive pattern with ``*`` and ``?`` wildcards."""
    glob_to_like = str.maketrans(
        {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    )
    return like(file_name, lit(pattern.translate(glob_to_like)))


def check_headers(headers_df: DataFrame) -> DataFrame:
    """Add ``column_names``, ``missing``, ``has_collision`` and ``accepted`` for each ``header``."""
    names = col("column_names")
    return (
        headers_df.withColumn("column_names", column_names(col("header")))
        .withColumn("missing", array_except(lit(list(REQUIRED_COLUMNS)), names))
        .withColumn("has_collision", size(array_distinct(names)) < size(names))
        .withColumn("accepted", (size("missing") == 0) & ~col("has_collision"))
    )


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[files.FileEntry]:
    """List a folder's files matching a glob pattern. Raise ``FileNotFoundError`` if none match."""
    matches = [
        entry for entry in files.list_entries(spark, folder, pattern) if entry.is_file
    ]
    if not matches:
        raise FileNotFoundError(f"No file in {folder} matches {pattern}")
    return matches


def _format_header_error(missing: Sequence[str], has_collision: bool) -> str | None:
    errors = [f"missing columns: {', '.join(missing)}"] if missing else []
    if has_collision:
        errors.append("two titles give the same column name")
    return "; ".join(errors) or None


def inspect_files(
    spark: SparkSession, entries: Sequence[files.FileEntry]
) -> list[DailyFile]:
    """Validate each file's header, reading only its first line."""
    reader, read_errors = files.FileReader(spark), {}

    def read_header(entry: files.FileEntry) -> bytes | None:
        try:
            return reader.first_line(entry.path) if entry.size else None
        except (Py4JJavaError, PySparkException) as error:
            read_errors[entry] = (
                f"cannot be opened: {getattr(error, 'java_exception', error)}"
            )
            return None

    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        headers = list(pool.map(read_header, entries))
    rows = [
        {
            "place": index,
            "file_name": entry.name,
            "header": (line or b"").decode(errors="replace"),
        }
        for index, (entry, line) in enumerate(zip(entries, headers))
    ]
    headers_df = create_local_df(
        spark, rows, "place int, file_name string, header string"
    )
    checked_df = check_headers(headers_df).withColumn(
        "source_file", source_name("file_name")
    )
    return [
        DailyFile(
            entries[row.place],
            row.source_file,
            headers[row.place],
            tuple(row.column_names),
            read_errors.get(
                entries[row.place], _format_header_error(row.missing, row.has_collision)
            ),
        )
        for row in checked_df.collect()
    ]


def _scan_lines_with_layout(
    spark: SparkSession, reader: DataFrameReader, daily_files: Sequence[DailyFile]
) -> DataFrame:
    """Read each ``line`` joined to its file's layout, in a single scan even if headers differ."""
    paths = []
    for file in daily_files:
        path, options = files.resolve_readable_path(spark, file.entry)
        paths.append(path)
        reader = reader.options(**options)
    layouts = [
        {
            "read_as": path.rpartition("/")[2],
            "file_name": file.entry.name,
            "header": file.header,
            "accepted": not file.problem,
            **{
                position: (
                    file.column_names.index(name) if name in file.column_names else -1
                )
                for name, position in POSITION_COLUMNS.items()
            },
        }
        for file, path in zip(daily_files, paths)
    ]
    file_name = col("_metadata.file_name")
    if any(quote(path, safe=":/") != path for path in paths):
        # Spark percent-encodes special characters in file names, but leaves "+" unencoded.
        file_name = url_decode(replace(file_name, lit("+"), lit("%2B")))
    raw_lines = reader.schema("line string").load(
        [files.escape_glob(path) for path in paths]
    )
    lines = raw_lines.select(file_name.alias("read_as"), "line")
    return lines.join(
        broadcast(create_local_df(spark, layouts, LAYOUT_SCHEMA)), "read_as", "left"
    )


def is_blank() -> Column:
    """Return whether ``line`` is empty or contains only whitespace."""
    return ~col("line").rlike(r"\S")


def _parse_columns(
    lines: DataFrame, passthrough: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse each ``line`` using its layout columns, with no limit on length or field count."""
    n_fields = greatest(*[POSITION_COLUMNS[c] for c in columns]) + 1
    # Using a generator evaluates the split once per line and stops it being inlined into filters.
    split = lines.withColumn(
        "fields", explode(array(split_fields(col("line"), n_fields)))
    )
    raw = split.select(
        *passthrough, *[get("fields", POSITION_COLUMNS[c]).alias(c) for c in columns]
    )
    unquoted = raw.withColumns({c: unquote_field(col(c)) for c in columns})
    return unquoted.withColumns(
        {c: PARSERS[c](col(c)) for c in columns if c in PARSERS}
    )


def read_reports(spark: SparkSession, daily_files: Sequence[DailyFile]) -> DataFrame:
    """Parse each non-blank line of the accepted files into a typed report with its ``file_name``.

    Large files are split across tasks as usual.
    """
    accepted = [file for file in daily_files if not file.problem]
    lines = _scan_lines_with_layout(
        spark, spark.read.format("csv").options(**RAW_LINE_CSV_OPTIONS), accepted
    )
    return _parse_columns(lines.filter(~is_blank()), ["file_name"], REPORT_COLUMNS)


def read_all_lines(
    spark: SparkSession, daily_files: Sequence[DailyFile], columns: Sequence[str]
) -> DataFrame:
    """Parse every line into typed columns, keeping ``file_name``, ``line`` and ``accepted``.

    Includes headers, blank lines and lines from rejected files. ``like_header`` flags the header
    and any later line identical to it, since a text scan cannot tell them apart.
    """
    nonempty_files = [file for file in daily_files if file.header is not None]
    lines = _scan_lines_with_layout(spark, spark.read.format("text"), nonempty_files)
    flagged = lines.withColumn(
        "like_header", col("line").cast("binary") == col("header")
    )
    return _parse_columns(
        flagged, ["file_name", "line", "accepted", "like_header"], columns
    )


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Run ``read_reports`` on all files in a folder that match a glob pattern."""
    return read_reports(spark, inspect_files(spark, find_files(spark, folder, pattern)))


def parse_lines(lines: DataFrame, checked_headers: DataFrame) -> DataFrame:
    """Parse a table of raw lines using each file's header from a ``check_headers`` result.

    Returns ``line_id``, ``file_name``, ``line``, ``accepted`` and the report columns. Blank
    lines and lines from unknown files are dropped.
    """
    positions = [
        (array_position("column_names", name) - 1)
        .cast("int")
        .alias(POSITION_COLUMNS[name])
        for name in REPORT_COLUMNS
    ]
    layouts = checked_headers.select("file_id", "file_name", "accepted", *positions)
    joined = lines.filter(~is_blank()).join(layouts, "file_id")
    return _parse_columns(
        joined, ["line_id", "file_name", "line", "accepted"], REPORT_COLUMNS
    )
