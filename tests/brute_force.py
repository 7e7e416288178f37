"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import combinations

import numpy as np

from searoom.functions.geo import EARTH_RADIUS_NM, NM_PER_DEGREE


def group_records(records: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def distance_nm(one: dict, other: dict) -> float:
    """Compute great-circle distance from chord length, independently of the haversine formula."""

    def to_unit_vector(position: dict) -> tuple:
        lat = math.radians(position["latitude"])
        lon = math.radians(position["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(to_unit_vector(one), to_unit_vector(other))
    return 2 * EARTH_RADIUS_NM * math.asin(min(chord / 2, 1))


def can_sail(one: dict, other: dict, knots: float = 40) -> bool:
    hours = (other["timestamp"] - one["timestamp"]).total_seconds() / 3600
    return hours > 0 and distance_nm(one, other) / hours <= knots


def project_to_plane(origin: dict, position: dict) -> tuple[float, float]:
    delta_lon = math.remainder(position["longitude"] - origin["longitude"], 360)
    delta_lat = position["latitude"] - origin["latitude"]
    return (
        delta_lon * NM_PER_DEGREE * math.cos(math.radians(origin["latitude"])),
        delta_lat * NM_PER_DEGREE,
    )


def repaired(track: list[dict]) -> list[dict]:
    valid_pings, n_skipped = [], 0
    for ping in track:
        if not valid_pings or can_sail(valid_pings[-1], ping):
            valid_pings.append({**ping, "n_skipped": n_skipped})
            n_skipped = 0
        else:
            n_skipped += 1
    return valid_pings


def simplify_trip(trip: list[dict], tolerance_nm: float = 0.05) -> list[dict]:
    points = [project_to_plane(trip[0], ping) for ping in trip]

    def distance_to_segment(index: int, first: int, last: int) -> float:
        (x, y), (x0, y0), (x1, y1) = points[index], points[first], points[last]
        length_sq = (x1 - x0) ** 2 + (y1 - y0) ** 2
        fraction = length_sq and min(
            max(((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / length_sq, 0), 1
        )
        return math.hypot(x - x0 - fraction * (x1 - x0), y - y0 - fraction * (y1 - y0))

    def douglas_peucker(first: int, last: int) -> set[int]:
        farthest = max(
            range(first, last + 1),
            key=lambda index: distance_to_segment(index, first, last),
        )
        if distance_to_segment(farthest, first, last) <= tolerance_nm:
            return {first, last}
        return douglas_peucker(first, farthest) | douglas_peucker(farthest, last)

    return [trip[index] for index in sorted(douglas_peucker(0, len(trip) - 1))]


def frechet_nm(track_a: list[dict], track_b: list[dict]) -> float:
    distances = defaultdict(lambda: math.inf, {(-1, -1): 0.0})
    for i, ping_a in enumerate(track_a):
        for j, ping_b in enumerate(track_b):
            min_previous = min(
                distances[i - 1, j], distances[i, j - 1], distances[i - 1, j - 1]
            )
            distances[i, j] = max(distance_nm(ping_a, ping_b), min_previous)
    return distances[len(track_a) - 1, len(track_b) - 1]


def build_map_features(pings: list[dict]) -> list[dict]:
    """Build map features from time-ordered pings that also include their event's columns."""

    def format_number(value: float | None, places: int) -> Decimal | str:
        step = Decimal(10) ** -places
        return (
            "unknown"
            if value is None
            else Decimal(str(value)).quantize(step, ROUND_HALF_UP)
        )

    def format_vessel(event: dict, side: int) -> str:
        name = event[f"name_{side}"]
        return f"{'unknown' if name is None else name} ({event[f'mmsi_{side}']})"

    features = []
    for (mmsi_1, _, mmsi), track in group_records(
        pings, "mmsi_1", "mmsi_2", "mmsi"
    ).items():
        first = {**track[0], "n_points": 1}
        vessel_label = format_vessel(first, 1 if mmsi == mmsi_1 else 2)
        features.append({**first, "kind": "start", "label": None})
        features.append(
            {**first, "kind": "track", "label": vessel_label, "n_points": len(track)}
        )
        for ping in track:
            label = (
                f"Vessel: {vessel_label}\nTime: {ping['timestamp']:%F %T}\n"
                f"Lat/Lon: ({format_number(ping['latitude'], 6)}, {format_number(ping['longitude'], 6)})\n"
                f"SOG: {format_number(ping['sog'], 2)} kn"
            )
            features.append({**ping, "kind": "ping", "label": label, "n_points": 1})
        if mmsi == mmsi_1:
            label = (
                f"Collision/proximity time: {first['event_timestamp']:%F %T}\nVessel 1: {vessel_label}\n"
                f"Vessel 2: {format_vessel(first, 2)}\nDistance: {format_number(first['pair_distance_nm'], 4)} nm"
            )
            fix = {
                name: first[f"event_{name}"]
                for name in ("timestamp", "latitude", "longitude")
            }
            features.append({**first, **fix, "kind": "event", "label": label})
    return features


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def convoys(
    clusters_by_minute: dict[int, list[set]], min_minutes: int = 5
) -> set[tuple]:
    """Find all convoys as (members, first minute, last minute) by testing every cluster subset."""

    @cache
    def find_cluster(members: frozenset, minute: int) -> set | None:
        return next(
            (
                cluster
                for cluster in clusters_by_minute.get(minute, [])
                if members <= cluster
            ),
            None,
        )

    results = set()
    for first_minute, clusters in clusters_by_minute.items():
        for cluster in clusters:
            for size in range(3, len(cluster) + 1):
                for members in map(frozenset, combinations(cluster, size)):
                    if find_cluster(members, first_minute - 1):
                        continue
                    last_minute = first_minute
                    common_members = cluster
                    while find_cluster(members, last_minute + 1):
                        last_minute += 1
                        common_members = common_members & find_cluster(
                            members, last_minute
                        )
                    if (
                        common_members == members
                        and last_minute - first_minute + 1 >= min_minutes
                    ):
                        results.add((tuple(sorted(members)), first_minute, last_minute))
    return results


def smooth_trip(trip: list[dict], stiffness: float = 1000.0) -> list[dict]:
    """Fit a smoothing spline by solving one dense system for its second derivatives (Reinsch)."""
    if len(trip) == 1:
        return [{**trip[0], "north_knots": None, "east_knots": None}]
    track = np.array([[row["latitude"], row["longitude"]] for row in trip])
    track[:, 1] = np.unwrap(track[:, 1], period=360)
    dt = np.diff([row["timestamp"].timestamp() for row in trip])[:, None]
    second_diff = np.diff(np.diff(np.eye(len(trip)), axis=0) / dt, axis=0)
    off_diagonal = np.eye(len(trip) - 2, k=1) * dt[1:] / 6
    gram_matrix = (
        np.eye(len(trip) - 2) * (dt[1:] + dt[:-1]) / 3 + off_diagonal + off_diagonal.T
    )
    second_derivs = np.linalg.solve(
        gram_matrix + stiffness * second_diff @ second_diff.T,
        second_diff @ (track - track[0]),
    )
    smoothed = track - stiffness * second_diff.T @ second_derivs
    second_derivs = np.pad(second_derivs, ((1, 1), (0, 0)))
    slopes = (
        np.diff(smoothed, axis=0) / dt
        - dt * (2 * second_derivs[:-1] + second_derivs[1:]) / 6
    )
    knots = (
        np.vstack([slopes, slopes[-1] + dt[-1] * second_derivs[-2] / 2])
        * 60.04054
        * 3600
    )
    latitudes = smoothed[:, 0].clip(-90, 90)
    longitudes = smoothed[:, 1] - 360 * np.rint(smoothed[:, 1] / 360)
    results = zip(
        latitudes, longitudes, knots[:, 0], knots[:, 1] * np.cos(np.radians(latitudes))
    )
    columns = ("latitude", "longitude", "north_knots", "east_knots")
    return [row | dict(zip(columns, result)) for row, result in zip(trip, results)]
