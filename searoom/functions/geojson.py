"""Build GeoJSON Features (RFC 7946) as JSON strings, with longitude-first coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)


def _coordinates(position: Column) -> Column:
    return array(position.longitude, position.latitude)


def _build_feature(
    geometry_type: str, coordinates: Column, properties: Column
) -> Column:
    geometry = struct(
        lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        properties.alias("properties"),
    )
    return to_json(feature, {"ignoreNullFields": "false", "timeZone": "UTC"})


def point_feature(position: Column, properties: Column) -> Column:
    """Build a Point feature with the fields of the ``properties`` struct."""
    return _build_feature("Point", _coordinates(position), properties)


def path_feature(positions: Column, properties: Column) -> Column:
    """Build a LineString feature from an array of points, or a Point if there is only one."""
    line = _build_feature("LineString", transform(positions, _coordinates), properties)
    single_point = point_feature(get(positions, 0), properties)
    return when(size(positions) > 1, line).otherwise(single_point)
