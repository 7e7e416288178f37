"""Parse CSV text into column names and typed values. Invalid values become null.

Each parser validates the format first, because Spark's casts accept values that are not valid in
a report, such as ``NaN`` or ``12d``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    try_to_timestamp,
    when,
)

# Value formats in the daily files. Timestamps are UTC and day-first.
TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z"
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# Matches one CSV field, up to the next comma outside double quotes.
FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp, returning null for an invalid date or time."""
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit(TIME_FORMAT + "X"))
    return when(text.rlike(TIME_PATTERN), timestamp)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double."""
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def _valid_bearing_or_null(degrees: Column) -> Column:
    return when((degrees >= 0) & (degrees < 360), degrees)


def parse_course(text: Column) -> Column:
    """Parse a course in [0, 360) degrees. AIS sends 360 for *not available*."""
    return _valid_bearing_or_null(parse_decimal(text))


def parse_heading(text: Column) -> Column:
    """Parse a heading in whole degrees. AIS sends 511 for *not available*."""
    return _valid_bearing_or_null(parse_integer(text)).cast("int")


def split_fields(line: Column, n_fields: Column) -> Column:
    """Split out at least the first ``n_fields`` fields of a CSV line, preserving quotes."""
    quote_aware = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return when(line.contains('"'), quote_aware).otherwise(
        split(line, ",", n_fields + 1)
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return (
        when(field.isin("", '"', '""'), None).when(is_quoted, unquoted).otherwise(field)
    )


def column_name(title: Column) -> Column:
    """Snake-case a title: ``# Timestamp`` -> ``timestamp``, ``Ship type`` -> ``ship_type``."""
    words = regexp_extract_all(replace(lower(title), lit("#")), lit("[a-z0-9]+"), 0)
    return array_join(words, "_")


def parse_header(header: Column) -> Column:
    """Split a header line into unquoted titles. A null or empty header gives an empty array."""
    terminated = when(header != "", concat(header, lit(","))).otherwise("")
    titles = regexp_extract_all(terminated, lit(FIELD_PATTERN))
    return transform(titles, lambda title: btrim(title, lit('"')))


def column_names(header: Column) -> Column:
    """Parse a header line and normalise each title with ``column_name``."""
    return transform(parse_header(header), column_name)
