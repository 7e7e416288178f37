"""Trip simplification using the Douglas-Peucker algorithm.

The algorithm splits a *span* of track at the ping farthest from its chord, then recurses on both
halves. Trip size is unbounded because a vessel such as a ferry may never pause. Spans that are too
large for one task are split by distributed aggregation; the rest are simplified within a task.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hypot,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from searoom.functions.clock import period_index, seconds_between
from searoom.functions.geo import east_nm, fix, north_nm
from searoom.operators.kernels import Columns, map_sorted_groups, take
from searoom.operators.receptions import PING_CORE, POSITION
from searoom.operators.timeline import sessionise_periods
from searoom.settings import SIGNAL_GAP_SECONDS
from searoom.sources.scratch import drop_scratch_tables, materialize

MAX_PINGS_PER_TASK = 1_000_000
TRIP_KEY = ["mmsi", "segment_no"]
SPAN_KEY = [*TRIP_KEY, "origin", "head", "tail", "owns_tail"]
VERTEX_SCHEMA = (
    "mmsi bigint, segment_no int, second bigint, latitude double, longitude double"
)


def _summarise_trips(clean_pings: DataFrame, gap_seconds: int) -> DataFrame:
    agg_exprs = [
        F.min("head").alias("head"),
        F.max("tail").alias("tail"),
        F.sum("n").alias("n"),
    ]
    single_ping_spans = clean_pings.withColumns(
        {"head": fix(), "tail": fix(), "n": lit(1)}
    )
    return (
        sessionise_periods(
            single_ping_spans, ["mmsi"], "timestamp", gap_seconds, *agg_exprs
        )
        .groupBy("mmsi", col("session_no").cast("int").alias("segment_no"))
        .agg(*agg_exprs)
        .withColumns({"origin": col("head"), "owns_tail": lit(True)})
    )


def _project_to_plane(position: Column) -> tuple[Column, Column]:
    return east_nm(col("origin"), position), north_nm(col("origin"), position)


def _get_span_pings(
    spans: DataFrame, clean_pings: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return each span's pings, endpoints included, projected to trip-local ``x`` and ``y``."""
    time_bounds = [col("head.timestamp"), col("tail.timestamp")]
    periods = explode(
        sequence(*[period_index(bound, gap_seconds) for bound in time_bounds])
    )
    return (
        clean_pings.withColumn("stretch", period_index("timestamp", gap_seconds))
        .join(spans.withColumn("stretch", periods), ["mmsi", "stretch"])
        .filter(col("timestamp").between(*time_bounds))
        .withColumns(dict(zip("xy", _project_to_plane(fix()))))
    )


def _split_spans_once(pings: DataFrame, tolerance_nm: float) -> DataFrame:
    """Split each span at its farthest ping, or reduce it to its endpoints if within tolerance.

    In the result, ``n`` is an upper bound on a span's ping count. The split point belongs to the
    second half.
    """
    head = col("head")
    tail = col("tail")
    farthest = col("farthest")
    (head_x, head_y), (tail_x, tail_y) = _project_to_plane(head), _project_to_plane(
        tail
    )
    x, y, dx, dy = map(col, ("x", "y", "dx", "dy"))
    projection = try_divide(x * dx + y * dy, dx * dx + dy * dy)
    fraction = least(lit(1.0), greatest(lit(0.0), projection))
    sort_key = struct(
        hypot(x - fraction * dx, y - fraction * dy).alias("distance"),
        -unix_seconds("timestamp"),
        fix().alias("fix"),
    )

    should_split = farthest.distance > tolerance_nm

    def build_subspan(endpoint: Column, owns_tail: Column) -> Column:
        other_end = when(should_split, farthest.fix).otherwise(endpoint)
        endpoints = [
            least(endpoint, other_end).alias("head"),
            greatest(endpoint, other_end).alias("tail"),
        ]
        return struct(*endpoints, owns_tail.alias("owns_tail"))

    subspans = array(
        build_subspan(head, ~should_split), build_subspan(tail, col("owns_tail"))
    )
    return (
        pings.withColumns(
            {
                "x": x - head_x,
                "y": y - head_y,
                "dx": tail_x - head_x,
                "dy": tail_y - head_y,
            }
        )
        .groupBy(SPAN_KEY)
        .agg(F.max(sort_key).alias("farthest"), count("*").alias("n"))
        .select(*TRIP_KEY, "origin", "n", inline(subspans))
        .withColumn(
            "n", least("n", seconds_between(head.timestamp, tail.timestamp) + 1)
        )
    )


def _split_large_trips(
    trips: DataFrame,
    clean_pings: DataFrame,
    tolerance_nm: float,
    gap_seconds: int,
    task_pings: int,
) -> DataFrame:
    """Split trips until every span fits in a task, reading only the pings of oversized trips."""
    is_oversized = col("n") > task_pings
    spans = trips
    if trips.filter(is_oversized).isEmpty():
        return trips
    pings = _get_span_pings(
        trips.filter(is_oversized), clean_pings, gap_seconds
    ).select(*PING_CORE)
    pings = materialize(pings, "long-trips")
    while not spans.filter(is_oversized).isEmpty():
        subspans = _split_spans_once(
            _get_span_pings(spans.filter(is_oversized), pings, gap_seconds),
            tolerance_nm,
        )
        prev_spans = spans
        spans = materialize(spans.filter(~is_oversized).unionByName(subspans), "spans")
        drop_scratch_tables(prev_spans)
    drop_scratch_tables(pings)
    return spans


def _select_vertices(points: np.ndarray, tolerance_nm: float) -> list[int]:
    """Return the indices of the points to keep. Points are encoded as complex numbers."""
    vertex_indices = {0, len(points) - 1}
    stack = [(0, len(points) - 1)]
    while stack:
        first, last = stack.pop()
        if last - first < 2:
            continue
        offsets = points[first + 1 : last] - points[first]
        chord = points[last] - points[first]
        fractions = (offsets / chord).real.clip(0, 1) if chord else 0
        distances = np.abs(offsets - fractions * chord)
        farthest = int(distances.argmax())
        if distances[farthest] > tolerance_nm:
            split_index = first + 1 + farthest
            vertex_indices.add(split_index)
            stack += [(first, split_index), (split_index, last)]
    return sorted(vertex_indices)


def simplify_trips(
    clean_pings: DataFrame,
    tolerance_nm: float = 0.05,
    gap_seconds: int = SIGNAL_GAP_SECONDS,
    task_pings: int = MAX_PINGS_PER_TASK,
) -> DataFrame:
    """Reduce each trip to the vertices of a polyline within ``tolerance_nm`` of all its pings.

    Trip numbering matches ``segments``. ``clean_pings`` is read several times.
    """

    def simplify_span(span: Columns) -> Columns:
        vertex_indices = _select_vertices(span["x"] + 1j * span["y"], tolerance_nm)
        return take(
            span, vertex_indices if span["owns_tail"][0] else vertex_indices[:-1]
        )

    trips = materialize(_summarise_trips(clean_pings, gap_seconds), "spans")
    spans = _split_large_trips(
        trips, clean_pings, tolerance_nm, gap_seconds, task_pings
    )
    pings = _get_span_pings(spans, clean_pings, gap_seconds).select(
        *TRIP_KEY,
        *[unix_seconds(f"{end}.timestamp").alias(end) for end in ("head", "tail")],
        unix_seconds("timestamp").alias("second"),
        *POSITION,
        *("x", "y", "owns_tail"),
    )
    vertices = map_sorted_groups(
        pings, ["head", "tail", "mmsi"], ["second"], simplify_span, VERTEX_SCHEMA
    )
    timestamp = timestamp_seconds("second").alias("timestamp")
    return vertices.select(*TRIP_KEY, timestamp, *POSITION)
