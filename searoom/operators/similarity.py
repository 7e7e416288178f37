"""Vessel path similarity using the discrete Frechet distance (Eiter and Mannila, 1994)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, pandas_udf, size, struct
from pyspark.sql.types import DoubleType

from searoom.functions.geo_numpy import distances_nm
from searoom.operators.trajectories import EVENT_KEY, ordered_points


def _frechet_distance(path_a: np.ndarray, path_b: np.ndarray) -> float:
    """Compute the discrete Frechet distance by dynamic programming over anti-diagonals."""
    distances = np.fliplr(distances_nm(path_a[:, None], path_b[None]))
    # Entry i + 1 of a diagonal is the lowest cost of a coupling ending there at point i of path_a.
    prev_diagonal, diagonal = np.full((2, len(path_a) + 1), np.inf)
    prev_diagonal[0] = 0.0
    for offset in range(len(path_b) - 1, -len(path_a), -1):
        pair_distances = distances.diagonal(offset)
        start = max(0, -offset)
        prev_rows = slice(start, start + len(pair_distances))
        rows = slice(start + 1, start + 1 + len(pair_distances))
        min_prev_cost = np.minimum(
            np.minimum(diagonal[prev_rows], diagonal[rows]), prev_diagonal[prev_rows]
        )
        prev_diagonal = diagonal
        diagonal = np.full_like(diagonal, np.inf)
        diagonal[rows] = np.maximum(pair_distances, min_prev_cost)
    return diagonal[-1]


@pandas_udf(DoubleType())
def _frechet_nm(paths: pd.DataFrame) -> pd.Series:
    distances = [
        _frechet_distance(np.column_stack(coords[:2]), np.column_stack(coords[2:]))
        for coords in paths.itertuples(index=False)
    ]
    return pd.Series(distances, dtype=float)


def compute_path_similarity(trajectories: DataFrame) -> DataFrame:
    """Return both paths' point counts and ``frechet_nm`` per ``get_tracks_around_events`` event."""
    path_cols = [
        ordered_points(of=col("mmsi") == col(f"mmsi_{side}")).alias(f"path_{side}")
        for side in (1, 2)
    ]
    coord_cols = [
        col(f"path_{side}.{axis}").alias(f"{axis}_{side}")
        for side in (1, 2)
        for axis in ("latitude", "longitude")
    ]
    return (
        trajectories.groupBy(*EVENT_KEY)
        .agg(*path_cols)
        .withColumns({"n_points_1": size("path_1"), "n_points_2": size("path_2")})
        .where(least("n_points_1", "n_points_2") > 0)
        .withColumn("frechet_nm", _frechet_nm(struct(*coord_cols)))
        .drop("path_1", "path_2")
    )
