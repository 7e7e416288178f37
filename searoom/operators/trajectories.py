"""Extract vessel tracks around events as tables or map features, for one event or millions.

Clean tracks have at most one ping per second, so the time window around an event bounds the size
of every group that is sorted or collected here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from searoom.functions.geo import fix, point
from searoom.functions.geojson import path_feature, point_feature
from searoom.functions.text import event_label, ping_label, vessel_label
from searoom.operators.proximity import PAIR_KEY
from searoom.operators.receptions import PING_CORE
from searoom.operators.timeline import join_time_range
from searoom.settings import TRAJECTORY_SECONDS
from searoom.sources.stored import materialize_first_row

EVENT_KEY = (*PAIR_KEY, "event_timestamp")

# Map colours, set in the ``stroke`` and ``marker-color`` properties that GeoJSON viewers read.
EVENT_COLOUR, FIRST_COLOUR, SECOND_COLOUR = "#d55e00", "#0072b2", "#009e73"


def explode_by_vessel(events: DataFrame) -> DataFrame:
    """Explode each event into one row per distinct, non-null ``mmsi`` in its vessel pair."""
    return events.withColumn(
        "mmsi", explode(array_compact(array_distinct(array(*PAIR_KEY))))
    )


def get_tracks_around_events(
    events: DataFrame,
    pings: DataFrame,
    timestamp_col: str = "event_timestamp",
    window_seconds: int = TRAJECTORY_SECONDS,
) -> DataFrame:
    """Join each event to its vessels' pings within ``window_seconds`` before or after it."""
    return join_time_range(
        explode_by_vessel(events),
        timestamp_col,
        pings,
        ["mmsi"],
        window_seconds,
        window_seconds,
    )


def with_sequence_numbers(
    trajectories: DataFrame, event_key: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Add ``seq``, each ping's row number within its event, ordered by timestamp and MMSI."""
    event_window = Window.partitionBy(*event_key).orderBy("timestamp", "mmsi")
    return trajectories.withColumn("seq", row_number().over(event_window))


def get_event_trajectory(event: DataFrame, pings: DataFrame) -> DataFrame:
    """Return ``get_tracks_around_events`` for a single event, with sequence numbers.

    ``pings`` is filtered to the event's two MMSIs, so predicate pushdown can skip most of a table.
    """
    event = materialize_first_row(event)
    mmsis = list(event.select(*PAIR_KEY).first() or ())
    return with_sequence_numbers(
        get_tracks_around_events(
            broadcast(event), pings.filter(col("mmsi").isin(mmsis))
        )
    )


def ordered_points(of: Column | None = None) -> Column:
    """Collect a group's positions in time order, optionally filtered by the predicate ``of``."""
    fixes = sort_array(collect_list(fix() if of is None else when(of, fix())))
    return transform(fixes, lambda ping: point(ping.latitude, ping.longitude))


def _vessel_label() -> Column:
    """Build the label for the row's vessel, using its name at the time of the event."""
    name = when(col("mmsi") == col("mmsi_1"), col("name_1")).otherwise(col("name_2"))
    return vessel_label(name, "mmsi")


def polylines(trajectories: DataFrame) -> DataFrame:
    """Build one labelled polyline per event and vessel from ``get_tracks_around_events`` output."""
    return (
        trajectories.groupBy(
            *PAIR_KEY, "mmsi", "event_timestamp", _vessel_label().alias("label")
        )
        .agg(F.min("timestamp").alias("started_at"), ordered_points().alias("points"))
        .withColumns(
            {
                "n_points": size("points"),
                "start_latitude": col("points")[0].latitude,
                "start_longitude": col("points")[0].longitude,
            }
        )
    )


def build_polyline_features(lines: DataFrame) -> DataFrame:
    """Convert each row of ``polylines`` output to a GeoJSON ``feature``."""
    properties = struct(*EVENT_KEY, "mmsi", "label", "n_points")
    return lines.select(path_feature(col("points"), properties).alias("feature"))


def build_map_features(events: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Build all map features for each event, one labelled GeoJSON ``feature`` per row.

    ``kind`` is ``track`` and ``start`` for each vessel, ``ping`` for each of its positions, and
    ``event`` for the encounter location. A track uses the timestamp and position of its first ping.
    """
    colour = (
        when(col("kind") == "event", EVENT_COLOUR)
        .when(col("mmsi") == col("mmsi_1"), FIRST_COLOUR)
        .otherwise(SECOND_COLOUR)
    )
    properties = struct(
        "kind",
        "mmsi",
        "timestamp",
        "label",
        colour.alias("stroke"),
        colour.alias("marker-color"),
    )

    def build_markers(df: DataFrame, kind: str, label: Column) -> DataFrame:
        return df.select(
            *EVENT_KEY,
            lit(kind).alias("kind"),
            *PING_CORE,
            lit(1).cast("bigint").alias("n_points"),
            label.cast("string").alias("label"),
        ).withColumn("feature", point_feature(point(), properties))

    lines = polylines(trajectories).withColumnsRenamed(
        {
            "started_at": "timestamp",
            "start_latitude": "latitude",
            "start_longitude": "longitude",
        }
    )
    track_features = (
        lines.withColumn("kind", lit("track"))
        .withColumn("feature", path_feature(col("points"), properties))
        .drop("points")
    )
    event_points = events.select(
        "*",
        col("mmsi_1").alias("mmsi"),
        *[
            col(f"event_{name}").alias(name)
            for name in ("timestamp", "latitude", "longitude")
        ],
    )
    return (
        build_markers(event_points, "event", event_label())
        .unionByName(build_markers(trajectories, "ping", ping_label(_vessel_label())))
        .unionByName(build_markers(lines, "start", lit(None)))
        .unionByName(track_features)
    )
