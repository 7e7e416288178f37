"""Spherical geodesy in degrees, nautical miles (NM) and knots.

A *point* is any struct with ``latitude`` and ``longitude`` fields. A *fix* is a point that also
has a ``timestamp``; fixes sort in track order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    greatest,
    least,
    lit,
    named_struct,
    nanvl,
    pmod,
    radians,
    rint,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from searoom.functions.clock import SECONDS_PER_HOUR, seconds_between

# Mean Earth radius and the corresponding length of one degree of great-circle arc.
EARTH_RADIUS_NM = 3440.06954353
NM_PER_DEGREE = 60.04054
METRES_PER_NM = 1852.0


def point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Build a point struct, by default from the row's latitude and longitude."""
    return named_struct(lit("latitude"), latitude, lit("longitude"), longitude)


def fix() -> Column:
    """Build a fix struct from the row's timestamp and position."""
    return struct("timestamp", "latitude", "longitude")


def is_valid_position(position: Column) -> Column:
    """Check that both coordinates of a point are within their valid ranges."""
    return position.latitude.between(-90, 90) & position.longitude.between(-180, 180)


def distance_nm(start: Column, end: Column) -> Column:
    """Return the great-circle (haversine) distance between points, or null if either is null."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    cos_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    half_angle = asin(
        sqrt(F.pow(sin_half_dlat, 2) + cos_product * F.pow(sin_half_dlon, 2))
    )
    # For antipodal points, floating-point error can push the sine above 1, making asin NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_NM)


def speed_knots(start: Column, end: Column) -> Column:
    """Return the implied speed between two fixes, or null if the elapsed time is zero."""
    hours = seconds_between(start.timestamp, end.timestamp) / SECONDS_PER_HOUR
    return try_divide(distance_nm(start, end), hours)


def wrap_degrees(degrees: Column) -> Column:
    """Wrap an angle to [-180, 180]. Angles already in range are preserved exactly."""
    return degrees - rint(degrees / 360) * 360


def interpolate_point(start: Column, end: Column, fraction: Column | float) -> Column:
    """Interpolate linearly in degrees between two points, along the shorter longitude arc."""
    delta_lon = wrap_degrees(end.longitude - start.longitude)
    return point(
        start.latitude + (end.latitude - start.latitude) * fraction,
        wrap_degrees(start.longitude + delta_lon * fraction),
    )


def north_nm(origin: Column, position: Column) -> Column:
    """Return the northing of a point in a local planar projection centred on ``origin``."""
    return (position.latitude - origin.latitude) * NM_PER_DEGREE


def east_nm(origin: Column, position: Column, true_at: Column | None = None) -> Column:
    """Return the easting of a point in a local planar projection centred on ``origin``.

    ``true_at`` is the latitude of true scale and defaults to the origin's latitude.
    """
    latitude = origin.latitude if true_at is None else true_at
    nm_per_degree = cos(radians(latitude)) * NM_PER_DEGREE
    return wrap_degrees(position.longitude - origin.longitude) * nm_per_degree


def offset_point(origin: Column, east: Column, north: Column) -> Column:
    """Offset ``origin`` by a planar easting and northing, clamping latitude, wrapping longitude."""
    latitude = origin.latitude + north / NM_PER_DEGREE
    longitude = origin.longitude + east / (
        cos(radians(origin.latitude)) * NM_PER_DEGREE
    )
    return point(
        greatest(lit(-90.0), least(lit(90.0), latitude)),
        when(F.abs(longitude) <= 180, longitude).otherwise(
            pmod(longitude + 180, 360) - 180
        ),
    )


def velocity_components(speed: Column, course: Column) -> tuple[Column, Column]:
    """Return the east and north velocity components. ``course`` is clockwise from north."""
    angle = radians(pmod(course, 360))
    return speed * sin(angle), speed * cos(angle)


def cartesian_nm(position: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    The difference between two points on any axis never exceeds their great-circle distance, so a
    grid on these axes needs no special handling for the poles or the antimeridian.
    """
    latitude = radians(position.latitude)
    longitude = radians(position.longitude)
    xy_radius = cos(latitude) * EARTH_RADIUS_NM
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": sin(latitude) * EARTH_RADIUS_NM,
    }


def grid_indexes(
    position: Column, cell_degrees: float, suffix: str = "index"
) -> list[Column]:
    """Return the ``lat_<suffix>`` and ``lon_<suffix>`` indexes of a point's grid cell."""
    return [
        floor(position.latitude / cell_degrees).alias(f"lat_{suffix}"),
        floor(position.longitude / cell_degrees).alias(f"lon_{suffix}"),
    ]


def z_order(position: Column, shift_degrees: Column | float = 0.0) -> Column:
    """Return a point's Z-order (Morton) code, which approximately preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        index = floor(pmod(degrees + shift_degrees, 360) / 360 * (1 << 24))
        # Parsing the binary digits as base 4 moves them to every second bit for interleaving.
        return conv(F.bin(index), 4, 10).cast("long")

    return 2 * spread_bits(position.latitude) + spread_bits(position.longitude)
