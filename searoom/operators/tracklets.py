"""NumPy kernels that ``untangle`` applies to one partition of an MMSI's rows at a time.

Each fix is assigned to the *tracklet* whose dead reckoning predicts it best, or starts a new one.
Tracklets are then linked, using only their endpoints, into as few feasible tracks as possible.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from searoom.functions.clock import SECONDS_PER_HOUR
from searoom.functions.geo import NM_PER_DEGREE
from searoom.functions.geo_numpy import (
    FIX_COLUMNS,
    LATITUDE,
    SECOND,
    distances_nm,
    is_reachable,
)
from searoom.operators.kernels import Columns, to_matrix, take

# Maximum distance between duplicate receptions of the same report.
ECHO_NM = 0.02

# A prediction's expected error starts at the GPS fix error and grows at one of these rates,
# depending on whether the vessel reported its course and speed.
FIX_ERROR_NM = 0.05
DRIFT_KNOTS = 6.0
BLIND_DRIFT_KNOTS = 20.0

# Gating thresholds for adding a fix to a tracklet: the maximum normalised residual and time gap.
# After a longer gap, an outlier would predict the fix as well as the true track does.
MAX_ERRORS = 3.0
RECKONING_SECONDS = 450

# A position jump that the vessel could cover in this time is not a change of transmitter. The
# fixes after the jump count as outliers until they are reachable again.
GRACE_SECONDS = 300

# Motion columns stored after each ping's fix: velocity in degrees per hour, and the drift rate.
MOTION_COLUMNS = ["latitude_rate", "longitude_rate", "drift_knots"]
POINT, RATES, DRIFT = slice(0, 2), slice(3, 5), 5

PIECES_AT_ONCE = 32
NOTHING = -1


def _map_duplicates_to_originals(fixes: np.ndarray) -> np.ndarray:
    """Map each fix to the index of the same-second original it duplicates, or to its own index."""
    originals = np.arange(len(fixes))
    seconds = fixes[:, SECOND]
    is_near_latitude = np.diff(fixes[:, LATITUDE]) * NM_PER_DEGREE <= ECHO_NM
    for idx in np.flatnonzero((np.diff(seconds) == 0) & is_near_latitude):
        if originals[idx] == idx:
            candidates = np.arange(
                idx + 1, np.searchsorted(seconds, seconds[idx], "right")
            )
            is_near = distances_nm(fixes[idx], fixes[candidates]) <= ECHO_NM
            originals[candidates[is_near & (originals[candidates] == candidates)]] = idx
    return originals


def _compute_normalised_residuals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each dead-reckoning residual divided by its expected error, and that error in NM."""
    hours = np.abs(ends[..., SECOND] - starts[..., SECOND]) / SECONDS_PER_HOUR
    predicted = starts[..., POINT] + starts[..., RATES] * hours[..., None]
    expected_error_nm = FIX_ERROR_NM + starts[..., DRIFT] * hours
    return distances_nm(predicted, ends) / expected_error_nm, expected_error_nm


def _compute_link_costs(
    starts: np.ndarray,
    ends: np.ndarray,
    max_knots: float,
    max_errors: float = MAX_ERRORS,
) -> np.ndarray:
    """Return the cost of linking each start to its end, or infinity if the link is infeasible.

    Cost grows slowly with the residual, so a recent tracklet that turns is preferred to a stale
    one with high uncertainty.
    """
    residuals, expected_error_nm = _compute_normalised_residuals(starts, ends)
    is_recent = ends[..., SECOND] - starts[..., SECOND] <= RECKONING_SECONDS
    is_feasible = (
        is_reachable(starts, ends, max_knots) & is_recent & (residuals <= max_errors)
    )
    return np.where(is_feasible, expected_error_nm * (1 + residuals**2), np.inf)


def _assign_tracklets(fixes: np.ndarray, max_knots: float) -> np.ndarray:
    """Return a tracklet ID for each fix in a region. Both fixes and IDs are ordered by time.

    Consecutive fixes within one expected error of their prediction are first merged into pieces,
    so a single vessel needs very few assignment steps.
    """
    is_continuation = (
        _compute_link_costs(fixes[:-1], fixes[1:], max_knots, max_errors=1) < np.inf
    )
    boundaries = np.flatnonzero(np.concatenate([[True], ~is_continuation, [True]]))
    heads = fixes[boundaries[:-1]]
    tails = fixes[boundaries[1:] - 1]

    tracklet_ids = np.arange(len(heads))
    open_tails = np.empty(0, int)
    for batch in np.array_split(
        np.arange(len(heads)), 1 + len(heads) // PIECES_AT_ONCE
    ):
        is_recent = (
            tails[open_tails, SECOND] >= heads[batch[0], SECOND] - RECKONING_SECONDS
        )
        open_tails = np.concatenate([open_tails[is_recent], batch])
        costs = _compute_link_costs(tails[open_tails], heads[batch, None], max_knots)
        matched = []
        for piece, piece_costs in zip(batch, costs):
            best = piece_costs.argmin()
            if piece_costs[best] < np.inf:
                tracklet_ids[piece], costs[:, best] = (
                    tracklet_ids[open_tails[best]],
                    np.inf,
                )
                matched.append(best)
        open_tails = np.delete(open_tails, matched)
    return np.repeat(tracklet_ids, np.diff(boundaries))


def find_tracklets(rows: Columns, max_knots: float) -> Columns:
    """Set each fix's ``piece`` to that of its tracklet's first fix; flag duplicates in ``is_echo``.

    Each ``group`` is independent: groups are offset in time so that no link can span two of them.
    """
    fixes = to_matrix(rows, FIX_COLUMNS + MOTION_COLUMNS)
    time_deltas = np.where(
        np.diff(rows["group"]), RECKONING_SECONDS + 1, np.diff(rows["second"])
    )
    fixes[:, SECOND] = np.cumsum(np.append(0, np.nan_to_num(time_deltas)))
    fixes[np.isnan(rows["second"]), SECOND] = np.nan
    unique_idx, inverse_idx = np.unique(
        _map_duplicates_to_originals(fixes), return_inverse=True
    )
    _, first_idx, tracklets = np.unique(
        _assign_tracklets(fixes[unique_idx], max_knots), True, True
    )
    return rows | {
        "piece": rows["piece"][unique_idx[first_idx[tracklets[inverse_idx]]]],
        "is_echo": unique_idx[inverse_idx] != np.arange(len(fixes)),
    }


def match_ends(ends: Columns, max_knots: float) -> Columns:
    """Return the lowest-cost link from each tail and to each head, with their costs."""
    tails = take(ends, ends["is_tail"])
    heads = take(ends, ~ends["is_tail"])
    tail_fixes, head_fixes = (
        to_matrix(side, FIX_COLUMNS + MOTION_COLUMNS) for side in (tails, heads)
    )
    costs = _compute_link_costs(tail_fixes[:, None], head_fixes, max_knots)
    min_outgoing, min_incoming = (
        costs.min(axis, keepdims=True, initial=np.inf) for axis in (1, 0)
    )
    sources, targets = np.nonzero(
        ((costs == min_outgoing) | (costs == min_incoming)) & (costs < np.inf)
    )
    return {
        "source": tails["piece"][sources],
        "target": heads["piece"][targets],
        "cost": costs[sources, targets],
    }


def _compute_link_distances(
    starts: np.ndarray, ends: np.ndarray, max_knots: float
) -> np.ndarray:
    return np.where(
        is_reachable(starts, ends, max_knots), distances_nm(starts, ends), np.inf
    )


def _build_seed_tracks(
    heads: np.ndarray,
    tails: np.ndarray,
    seeds: np.ndarray,
    max_knots: float,
    open_tails: Iterable[int] = (),
) -> list[list[int]]:
    """Append each seed (long) tracklet, in time order, to the nearest feasible track or a new one.

    Ties go to the track whose last tracklet started earliest.
    """
    tracks = [[tracklet] for tracklet in open_tails]
    for tracklet in seeds:
        last_idx = np.array([track[-1] for track in tracks], int)
        distances = _compute_link_distances(
            tails[last_idx], heads[tracklet] + (0, 0, GRACE_SECONDS), max_knots
        )
        distances[~is_reachable(tails[last_idx], tails[tracklet], max_knots)] = np.inf
        if (min_distance := distances.min(initial=np.inf)) < np.inf:
            tracks[
                np.where(distances == min_distance, last_idx, np.inf).argmin()
            ].append(tracklet)
        else:
            tracks.append([tracklet])
    return tracks


def link_founders(ends: Columns, max_knots: float) -> Columns:
    """Link each seed piece to its predecessor, possibly an open tail from an earlier partition."""
    heads = to_matrix(ends, FIX_COLUMNS)
    tails = to_matrix(ends, FIX_COLUMNS, "tail_")
    seeds = np.flatnonzero(~ends["is_offered"])
    open_tails = np.flatnonzero(ends["is_offered"])
    tracks = _build_seed_tracks(heads, tails, seeds, max_knots, open_tails)
    links = np.array([link for track in tracks for link in pairwise(track)], int)
    sources, targets = links.reshape(-1, 2).T
    return {
        "source": ends["rank"][sources],
        "target": ends["rank"][targets],
        "part": ends["part"][targets],
    }


def _find_nearest_gap(entry_nm: np.ndarray, exit_nm: np.ndarray) -> int:
    """Return the nearest gap a piece can enter and exit, or ``NOTHING``. NaN marks an open side."""
    is_feasible = np.fmax(entry_nm, exit_nm) < np.inf
    return (
        np.where(is_feasible, np.fmin(entry_nm, exit_nm), np.inf).argmin()
        if is_feasible.any()
        else NOTHING
    )


def fill_gaps(rows: Columns, max_knots: float) -> Columns:
    """Return the short pieces that fit a track, with their assigned ``gap`` and ``transmitter``.

    An ``is_gap`` row spans from its tail to its head. An open side has an infinite timestamp.
    """
    gaps = take(rows, rows["is_gap"])
    pieces = take(rows, ~rows["is_gap"])
    gap_ends = to_matrix(gaps, FIX_COLUMNS)
    gap_starts = to_matrix(gaps, FIX_COLUMNS, "tail_")
    heads = to_matrix(pieces, FIX_COLUMNS)
    tails = to_matrix(pieces, FIX_COLUMNS, "tail_")
    gap_idx = np.full(len(heads), NOTHING)
    for piece, (head, tail) in enumerate(zip(heads, tails)):
        entry_nm = _compute_link_distances(gap_starts, head, max_knots)
        exit_nm = _compute_link_distances(tail, gap_ends, max_knots)
        entry_nm[np.isinf(gap_starts[:, SECOND])] = exit_nm[
            np.isinf(gap_ends[:, SECOND])
        ] = np.nan
        if (nearest := _find_nearest_gap(entry_nm, exit_nm)) != NOTHING:
            gap_idx[piece], gap_starts[nearest] = nearest, tail
    is_matched = gap_idx != NOTHING
    return take(pieces, is_matched) | {
        name: gaps[name][gap_idx[is_matched]] for name in ("gap", "transmitter")
    }


def _assign_track_numbers(
    heads: np.ndarray, tails: np.ndarray, tracks: list[list[int]], max_knots: float
) -> np.ndarray:
    """Assign remaining tracklets to track gaps. Return 1-based track numbers, or 0 if unmatched."""
    track_numbers = np.zeros(len(heads), int)
    for track_no, track in enumerate(tracks, start=1):
        track_numbers[track] = track_no
    successors = dict(link for track in tracks for link in pairwise(track))
    prev_idx = np.full(len(tracks), NOTHING)
    next_idx = np.array([track[0] for track in tracks])
    for tracklet, track_no in enumerate(track_numbers):
        if track_no:
            prev_idx[track_no - 1], next_idx[track_no - 1] = tracklet, successors.get(
                tracklet, NOTHING
            )
            continue
        entry_nm = _compute_link_distances(tails[prev_idx], heads[tracklet], max_knots)
        exit_nm = _compute_link_distances(tails[tracklet], heads[next_idx], max_knots)
        entry_nm[prev_idx == NOTHING] = exit_nm[next_idx == NOTHING] = np.nan
        if (nearest := _find_nearest_gap(entry_nm, exit_nm)) != NOTHING:
            track_numbers[tracklet], prev_idx[nearest] = nearest + 1, tracklet
    return track_numbers


def find_tracks(ends: Columns, max_knots: float, min_fixes: int) -> Columns:
    """Add each piece's ``transmitter`` (0 for an outlier) and the fix it is linked from."""
    heads = to_matrix(ends, FIX_COLUMNS)
    tails = to_matrix(ends, FIX_COLUMNS, "tail_")
    seeds = np.union1d(np.flatnonzero(ends["size"] >= min_fixes), ends["size"].argmax())
    tracks = _build_seed_tracks(heads, tails, seeds, max_knots)
    prev_fixes = heads - (0, 0, 1)
    for track in tracks:
        prev_fixes[track[1:]] = tails[track[:-1]]
    track_numbers = _assign_track_numbers(heads, tails, tracks, max_knots)
    return ends | {
        "transmitter": track_numbers,
        **{f"from_{name}": values for name, values in zip(FIX_COLUMNS, prev_fixes.T)},
    }
