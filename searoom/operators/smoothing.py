"""Position and velocity estimation from noisy pings using cubic smoothing splines.

A trip's spline minimises the sum of squared residuals plus a multiple of the integral of its
squared acceleration. A ping's influence decays exponentially with each further ping, so long trips
are solved in overlapping chunks that match a whole-trip fit to within rounding error.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from searoom.functions.clock import SECONDS_PER_HOUR, period_index
from searoom.functions.geo import NM_PER_DEGREE, wrap_degrees
from searoom.operators.kernels import Columns, map_sorted_groups, take
from searoom.operators.receptions import POSITION
from searoom.operators.timeline import sessionise_periods
from searoom.settings import SIGNAL_GAP_SECONDS

TRIP_KEY = ["mmsi", "segment_no"]
CURVE_SCHEMA = (
    "mmsi bigint, segment_no int, second bigint, latitude double, longitude double, "
    "latitude_rate double, longitude_rate double, is_alone boolean"
)
# Chunks overlap by enough pings for a ping's influence to decay by a factor of exp(DECAY).
DECAY = 30


def _solve_block_tridiagonal(
    diagonal: np.ndarray, upper: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric block-tridiagonal system by cyclic reduction.

    Eliminating each odd-indexed unknown in terms of its neighbours leaves a system of the same form
    and half the size. ``upper`` couples each unknown to the next, so its last block is zero.
    """
    if len(diagonal) == 1:
        return np.linalg.solve(diagonal, rhs)
    n_odd = len(diagonal) // 2
    n_even = (len(diagonal) + 1) // 2
    left_coupling = upper[: 2 * n_odd : 2]
    right_coupling = upper[1::2]
    inverse = np.linalg.inv(diagonal[1::2])
    left_coeff = inverse @ left_coupling.mT
    right_coeff = inverse @ right_coupling
    constant = inverse @ rhs[1::2]

    diagonal = diagonal[::2].copy()
    upper = np.zeros_like(upper[::2])
    rhs = rhs[::2].copy()
    diagonal[:n_odd] -= left_coupling @ left_coeff
    diagonal[1:] -= (right_coupling.mT @ right_coeff)[: n_even - 1]
    upper[:n_odd] = -left_coupling @ right_coeff
    rhs[:n_odd] -= left_coupling @ constant
    rhs[1:] -= (right_coupling.mT @ constant)[: n_even - 1]

    solution = np.zeros((n_even + n_odd + 1, *rhs.shape[1:]))
    solution[: 2 * n_even : 2] = _solve_block_tridiagonal(diagonal, upper, rhs)
    left = solution[: 2 * n_odd : 2]
    right = solution[2::2]
    solution[1 : 2 * n_odd : 2] = constant - left_coeff @ left - right_coeff @ right
    return solution[:-1]


def fit_smoothing_spline(
    seconds: np.ndarray, values: np.ndarray, stiffness: float
) -> np.ndarray:
    """Fit a spline to each column of ``values`` and return its value and slope at each time.

    The penalty equals the bending energy of an elastic beam, so the system uses beam elements.
    """
    dt = np.diff(seconds).astype(float)
    shear = 12 * stiffness / dt**3
    coupling = 6 * stiffness / dt**2
    bending = 2 * stiffness / dt
    diagonal, upper = np.zeros((2, len(seconds), 2, 2))
    diagonal[:, 0, 0], diagonal[:, 1, 1] = 1, len(seconds) == 1
    diagonal[:-1] += np.transpose(
        [[shear, coupling], [coupling, 2 * bending]], (2, 0, 1)
    )
    diagonal[1:] += np.transpose(
        [[shear, -coupling], [-coupling, 2 * bending]], (2, 0, 1)
    )
    upper[:-1] = np.transpose([[-shear, coupling], [-coupling, bending]], (2, 0, 1))
    return _solve_block_tridiagonal(
        diagonal, upper, np.stack([values, np.zeros_like(values)], axis=1)
    )


def _smooth_chunk(pings: Columns, stiffness: float) -> Columns:
    track = np.column_stack(
        [pings["latitude"], np.unwrap(pings["longitude"], period=360)]
    )
    curve = fit_smoothing_spline(pings["second"], track - track[0], stiffness)
    smoothed = pings | {"is_alone": np.full(len(track), len(track) == 1)}
    for index, axis in enumerate(POSITION):
        smoothed[axis] = curve[:, 0, index] + track[0, index]
        smoothed[f"{axis}_rate"] = curve[:, 1, index]
    return take(smoothed, pings["chunk"] == pings["own_chunk"])


def _build_overlapping_chunks(
    clean_pings: DataFrame, gap_seconds: int, chunk_pings: int, overlap: int
) -> DataFrame:
    """Map each trip period to every ``chunk`` that needs it; only ``own_chunk`` outputs it."""
    period_counts = sessionise_periods(
        clean_pings, ["mmsi"], "timestamp", gap_seconds, count("*").alias("n")
    )
    end = col("end")
    start = col("end") - col("n")
    # A chunk owns the periods that start in it, so it may overrun by up to one period's length.
    first_chunk = floor(greatest(start - overlap - gap_seconds, lit(0)) / chunk_pings)
    return period_counts.withColumn(
        "end",
        F.sum("n").over(Window.partitionBy("mmsi", "session_no").orderBy("stretch")),
    ).select(
        "mmsi",
        "stretch",
        col("session_no").cast("int").alias("segment_no"),
        floor(start / chunk_pings).alias("own_chunk"),
        explode(sequence(first_chunk, floor((end + overlap) / chunk_pings))).alias(
            "chunk"
        ),
    )


def smooth_trips(
    clean_pings: DataFrame,
    stiffness: float = 1000.0,
    gap_seconds: int = SIGNAL_GAP_SECONDS,
    chunk_pings: int = 100_000,
) -> DataFrame:
    """Fit a spline to each trip and return the smoothed position and velocity at each ping.

    Trip numbering matches ``segments``. A single-ping trip keeps its position and has a null
    velocity. ``stiffness`` is in cubic seconds. ``clean_pings`` is read twice.
    """
    # Size the overlap for the worst case: influence decays most slowly at one ping per second.
    overlap = math.ceil(DECAY * math.sqrt(2) * max(stiffness, 1) ** 0.25)
    pings = (
        clean_pings.withColumn("stretch", period_index("timestamp", gap_seconds))
        .join(
            _build_overlapping_chunks(clean_pings, gap_seconds, chunk_pings, overlap),
            ["mmsi", "stretch"],
        )
        .select(
            *TRIP_KEY,
            "chunk",
            "own_chunk",
            unix_seconds("timestamp").alias("second"),
            *POSITION,
        )
    )
    kernel = partial(_smooth_chunk, stiffness=stiffness)
    curves = map_sorted_groups(
        pings, [*TRIP_KEY, "chunk"], ["second"], kernel, CURVE_SCHEMA
    )
    latitude = greatest(lit(-90.0), least(lit(90.0), "latitude"))
    rate_to_knots = when(~col("is_alone"), NM_PER_DEGREE * SECONDS_PER_HOUR)
    return curves.select(
        "mmsi",
        timestamp_seconds("second").alias("timestamp"),
        "segment_no",
        latitude.alias("latitude"),
        wrap_degrees(col("longitude")).alias("longitude"),
        (col("latitude_rate") * rate_to_knots).alias("north_knots"),
        (col("longitude_rate") * rate_to_knots * cos(radians(latitude))).alias(
            "east_knots"
        ),
    )
