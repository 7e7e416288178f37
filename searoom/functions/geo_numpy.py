"""NumPy great-circle distance for UDFs that process a track sequentially within a task."""

import numpy as np

from searoom.functions.clock import SECONDS_PER_HOUR
from searoom.functions.geo import EARTH_RADIUS_NM

# The UDFs store each fix along the last array axis, starting with these three values.
LATITUDE, LONGITUDE, SECOND = range(3)
FIX_COLUMNS = ["latitude", "longitude", "second"]


def distances_nm(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the haversine distances between two arrays of points, with NumPy broadcasting."""
    sin_y = np.sin(np.radians(ends[..., LATITUDE] - starts[..., LATITUDE]) / 2)
    sin_x = np.sin(np.radians(ends[..., LONGITUDE] - starts[..., LONGITUDE]) / 2)
    cos_prod = np.cos(np.radians(starts[..., LATITUDE])) * np.cos(
        np.radians(ends[..., LATITUDE])
    )
    return np.arcsin(np.sqrt(np.minimum(sin_y**2 + cos_prod * sin_x**2, 1))) * (
        2 * EARTH_RADIUS_NM
    )


def is_reachable(starts: np.ndarray, ends: np.ndarray, max_knots: float) -> np.ndarray:
    """Check that each end is later than its start and reachable at no more than ``max_knots``."""
    hours = (ends[..., SECOND] - starts[..., SECOND]) / SECONDS_PER_HOUR
    return (hours > 0) & (distances_nm(starts, ends) <= max_knots * hours)
