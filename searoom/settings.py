"""Validated, immutable thresholds for the analysis."""

from dataclasses import dataclass

# Glob pattern for the daily files in the default study period.
DAILY_FILE_PATTERN = "aisdk-2021-12-*.csv"

# Duration of each track shown before and after an event.
TRAJECTORY_SECONDS = 600

# Intervals between a vessel's pings longer than this count as signal gaps.
SIGNAL_GAP_SECONDS = 1800

# A gap longer than this between a pair's proximity events starts a new episode.
EPISODE_GAP_SECONDS = 600

# Reports delayed by more than this count as late arrivals.
MAX_DELAY_SECONDS = 600

# Grid cell size for traffic maps.
GRID_CELL_DEGREES = 0.1

# Placeholder sent by a transmitter with no ship type configured.
UNDEFINED_SHIP_TYPE = "Undefined"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Circle:
    """A circular sea area. The default lies west of Bornholm, in the Baltic Sea."""

    latitude: float = 55.225
    longitude: float = 14.245
    radius_nm: float = 50.0

    def __post_init__(self) -> None:
        _require(-90 <= self.latitude <= 90, "latitude must lie in [-90, 90]")
        _require(-180 <= self.longitude <= 180, "longitude must lie in [-180, 180]")
        _require(self.radius_nm >= 0, "radius_nm must not be negative")


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering out unreliable pings, service craft and stationary vessels."""

    # Service craft that routinely come alongside others; matched as case-insensitive substrings.
    service_types: tuple[str, ...] = (
        "Tug",
        "Towing",
        "SAR",
        "Port tender",
        "Law enforcement",
    )
    # Navigational statuses that indicate a stationary vessel; matched exactly.
    stationary_statuses: tuple[str, ...] = ("At anchor", "Moored", "Aground")
    min_median_sog: float = 0.5
    max_speed_knots: float = 40.0
    min_pings: int = 3

    def __post_init__(self) -> None:
        _require(self.max_speed_knots > 0, "max_speed_knots must be positive")
        _require(self.min_pings >= 0, "min_pings must not be negative")


@dataclass(frozen=True)
class ProximityRules:
    """Distance thresholds and search grid settings for vessel proximity detection."""

    bucket_seconds: int = 60
    cell_degrees: float = 0.004
    box_degrees: float = 0.002
    min_distance_nm: float = 0.01
    max_distance_nm: float = 0.1

    def __post_init__(self) -> None:
        _require(
            self.bucket_seconds > 0 and 3600 % self.bucket_seconds == 0,
            "bucket_seconds must divide an hour",
        )
        _require(self.cell_degrees > 0, "cell_degrees must be positive")
        _require(self.box_degrees >= 0, "box_degrees must not be negative")
        _require(
            0 <= self.min_distance_nm < self.max_distance_nm,
            "min_distance_nm must lie in [0, max_distance_nm)",
        )
