"""Normalise AIS free-text fields and format map labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    isnull,
    lit,
    lower,
    nullif,
    rtrim,
    trim,
    upper,
    when,
)

from searoom.functions.clock import format_utc
from searoom.settings import UNDEFINED_SHIP_TYPE

# Plain-text label templates. A missing name or speed is shown as UNKNOWN.
UNKNOWN = "unknown"
VESSEL_LABEL = "%s (%d)"
PING_LABEL = "Vessel: %s\nTime: %s\nLat/Lon: (%.6f, %.6f)\nSOG: %s kn"
EVENT_LABEL = (
    "Collision/proximity time: %s\nVessel 1: %s\nVessel 2: %s\nDistance: %.4f nm"
)


def tidy_name(name: Column | str) -> Column:
    """Uppercase a name and strip trailing padding. Return null if the result is empty."""
    return nullif(upper(rtrim(name, lit("@ "))), lit(""))


def known_ship_type(ship_type: Column | str) -> Column:
    """Return the ship type, or null if it is reported as undefined."""
    return nullif(ship_type, lit(UNDEFINED_SHIP_TYPE))


def ship_category(ship_type: Column | str) -> Column:
    """Normalise the ship type for grouping: lowercase, trimmed and never null."""
    normalised = nullif(lower(trim(ship_type)), lit(""))
    return coalesce(normalised, lit(UNDEFINED_SHIP_TYPE.lower()))


def vessel_label(name: Column | str, mmsi: Column | str) -> Column:
    """Format a vessel label as ``name (mmsi)``."""
    return format_string(VESSEL_LABEL, coalesce(name, lit(UNKNOWN)), mmsi)


def ping_label(vessel: Column | str) -> Column:
    """Format a ping label from the given vessel label and the row's time, position and speed."""
    speed = when(isnull("sog"), UNKNOWN).otherwise(format_string("%.2f", "sog"))
    time = format_utc("timestamp")
    return format_string(PING_LABEL, vessel, time, "latitude", "longitude", speed)


def event_label() -> Column:
    """Format an event label with the time, both vessels and their distance."""
    return format_string(
        EVENT_LABEL,
        format_utc("event_timestamp"),
        vessel_label("name_1", "mmsi_1"),
        vessel_label("name_2", "mmsi_2"),
        "pair_distance_nm",
    )
