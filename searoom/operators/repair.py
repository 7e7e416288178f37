"""Remove GPS jumps by checking each ping against the last *kept* ping.

Each decision depends on the previous one, so this needs a sequential scan rather than a window
function. Most tracks are short enough to scan in one task. Longer tracks are split into chunks,
and the following steps keep the result exact:

1. A scan can exit a chunk only at a *dead end*: a fix from which no later fix in that chunk is
   reachable. Dead ends are rare, and are found independently for each chunk.
2. Each chunk is scanned from every candidate *entry*, an earlier dead end that could lead into it.
   Each scan produces a *link* from that entry to its exit.
3. The links are composed block by block in a tree reduction, then resolved top-down from the start
   of the track. This gives each chunk its actual entry.
4. Each chunk is scanned once more, from that entry.

No task holds more than one chunk, or the links of one block of chunks.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from searoom.functions.clock import SECONDS_PER_HOUR
from searoom.functions.geo_numpy import FIX_COLUMNS, is_reachable
from searoom.operators.cleaning import (
    drop_service_craft,
    drop_stationary_pings,
    get_moving_slices,
)
from searoom.operators.kernels import Columns, map_sorted_groups, to_matrix, take
from searoom.operators.ranking import split_hot_keys
from searoom.operators.receptions import POSITION, deduplicate_fixes
from searoom.operators.timeline import SLICE, time_slice
from searoom.settings import CleaningRules
from searoom.sources.scratch import scratch_scope, materialize

CHUNK_PINGS = 250_000
CHUNKS_PER_BLOCK = 4
CHUNK = ["mmsi", "chunk"]
TRACK_ORDER = ["second", *POSITION]

# Schema shared by fixes and entries. ``row_no`` is the index of a fix within its vessel's rows.
# An entry is a fix from an earlier chunk, identified by ``n_copies == 0``.
ROW_SCHEMA = (
    "mmsi bigint, chunk bigint, second bigint, latitude double, longitude double, "
    "row_no bigint, n_copies bigint"
)
LINK_SCHEMA = "mmsi bigint, chunk bigint, row_no bigint, exit_row bigint"

# Sentinel entry for a track's first chunk, far enough in the past that every fix is reachable.
START = {"second": -(2**52), "latitude": 0.0, "longitude": 0.0, "row_no": -1}

# Initial batch size when searching for the next reachable fix. The batch grows after each miss.
LOOKAHEAD = 16
# A slight underestimate of the length of one degree of latitude.
MIN_NM_PER_DEGREE = 60


class _Chunk:
    """A chunk's entries followed by its distinct fixes, in track order."""

    def __init__(self, rows: Columns, max_knots: float) -> None:
        n_copies = rows["n_copies"]
        self.n_entries = np.count_nonzero(n_copies == 0)
        row_numbers = rows["row_no"][self.n_entries] + np.cumsum(n_copies) - n_copies
        self.rows = rows | {
            "row_no": np.where(n_copies == 0, rows["row_no"], row_numbers)
        }
        self._fixes = to_matrix(rows, FIX_COLUMNS)
        self._max_knots = max_knots
        reaches_next = is_reachable(self._fixes[:-1], self._fixes[1:], max_knots)
        self._breaks = np.flatnonzero(~np.append(reaches_next, False))

    def _level_with(self, origin: int, start: int, stop: int) -> np.ndarray:
        """Prefilter ``start:stop`` to the indices reachable from ``origin`` by latitude alone."""
        latitudes = self.rows["latitude"]
        seconds = self.rows["second"]
        degrees_per_second = self._max_knots / SECONDS_PER_HOUR / MIN_NM_PER_DEGREE
        max_delta_degrees = (
            np.abs(seconds[start:stop] - seconds[origin]) * degrees_per_second
        )
        return start + np.flatnonzero(
            np.abs(latitudes[start:stop] - latitudes[origin]) <= max_delta_degrees
        )

    def _first_reached(self, origin: int) -> int | None:
        start = max(origin + 1, self.n_entries)
        lookahead = LOOKAHEAD
        while start < len(self._fixes):
            candidates = self._level_with(origin, start, start + lookahead)
            reachable = is_reachable(
                self._fixes[origin], self._fixes[candidates], self._max_knots
            )
            if reachable.any():
                return candidates[reachable.argmax()]
            start = start + lookahead
            lookahead = lookahead * 8
        return None

    def kept_runs(self, entry: int | None) -> Iterator[tuple[int, int]]:
        """Yield the first and last index of each contiguous run of kept fixes.

        The scan starts from ``entry``, or from the first fix if ``entry`` is ``None``.
        """
        first = 0 if entry is None else self._first_reached(entry)
        while first is not None:
            last = self._breaks[np.searchsorted(self._breaks, first)]
            yield first, last
            first = self._first_reached(last)

    def dead_ends(self) -> np.ndarray:
        """Return the indices of the fixes from which no later fix is reachable.

        Any fix that can reach a later fix can also reach a dead end.
        """
        fixes = self._fixes
        has_successor = np.zeros(len(self._fixes), bool)
        for end in self._breaks[::-1]:
            if not has_successor[end]:
                candidates = self._level_with(end, 0, end)
                candidates = candidates[~has_successor[candidates]]
                has_successor[candidates] = is_reachable(
                    fixes[candidates], fixes[end], self._max_knots
                )
        return self._breaks[~has_successor[self._breaks]]


def _find_dead_ends(chunk: _Chunk) -> Columns:
    return take(chunk.rows, chunk.dead_ends())


def _find_exits(chunk: _Chunk) -> Columns:
    """Return each entry with the ``exit_row`` of its scan, memoizing exits for converging scans."""
    exits, exit_cache = [], {}
    for entry in range(chunk.n_entries):
        visited = [entry]
        for _, last in chunk.kept_runs(entry):
            visited.append(last)
            if last in exit_cache:
                break
        exits.append(exit_cache.get(visited[-1], visited[-1]))
        exit_cache.update(dict.fromkeys(visited, exits[-1]))
    return take(chunk.rows, slice(chunk.n_entries)) | {
        "exit_row": chunk.rows["row_no"][exits]
    }


def _iter_paths(links: Columns, start_indices: np.ndarray) -> Iterator[list[int]]:
    """Yield the path of link indices through a block from each start, skipping incomplete paths."""
    link_lookup = {
        link: index for index, link in enumerate(zip(links["chunk"], links["row_no"]))
    }
    later_chunks = np.unique(links["chunk"])[1:]
    for start in start_indices:
        path = [start]
        for chunk in later_chunks:
            if (link := link_lookup.get((chunk, links["exit_row"][path[-1]]))) is None:
                break
            path.append(link)
        else:
            yield path


def _compose_links(links: Columns) -> Columns:
    """Compose a block's links end to end, so the block can be treated as a single chunk."""
    paths = _iter_paths(links, np.flatnonzero(links["chunk"] == links["chunk"][0]))
    first_indices, last_indices = np.transpose([(path[0], path[-1]) for path in paths])
    block_columns = {
        "chunk": links["block"][first_indices],
        "exit_row": links["exit_row"][last_indices],
    }
    return take(links, first_indices) | block_columns


def _follow_links(links: Columns) -> Columns:
    (path,) = _iter_paths(
        links, np.flatnonzero(links["row_no"] == links["entry_row"])[:1]
    )
    return take(links, path)


def _resolve_chunk_links(links: DataFrame, n_chunks: int) -> DataFrame:
    """Return, for each chunk, the link used by a scan from the start of the track."""
    if n_chunks == 1:
        return links.filter(col("row_no") == START["row_no"])
    block_keys = ["mmsi", "block"]
    links = links.withColumn("block", floor(col("chunk") / CHUNKS_PER_BLOCK))
    block_links = materialize(
        map_sorted_groups(links, block_keys, ["chunk"], _compose_links, LINK_SCHEMA),
        "links",
    )
    resolved_links = _resolve_chunk_links(
        block_links, math.ceil(n_chunks / CHUNKS_PER_BLOCK)
    )
    links_with_entry = links.join(
        resolved_links.drop("exit_row").toDF(*block_keys, "entry_row"), block_keys
    )
    return map_sorted_groups(
        links_with_entry, block_keys, ["chunk"], _follow_links, LINK_SCHEMA
    )


def _select_kept_fixes(chunk: _Chunk) -> Columns:
    entry = 0 if chunk.n_entries else None
    row_numbers = chunk.rows["row_no"]
    is_kept = np.zeros(len(row_numbers), bool)
    for first, last in chunk.kept_runs(entry):
        is_kept[first : last + 1] = True
    prev_row_number = START["row_no"] if entry is None else row_numbers[entry]
    n_skipped = np.diff(row_numbers[is_kept], prepend=prev_row_number) - 1
    return take(chunk.rows, is_kept) | {"n_skipped": n_skipped}


def _apply_per_chunk(
    rows: DataFrame, kernel: Callable[[_Chunk], Columns], more: str, max_knots: float
) -> DataFrame:
    def process_chunk(columns: Columns) -> Columns:
        return kernel(_Chunk(columns, max_knots))

    return map_sorted_groups(rows, CHUNK, TRACK_ORDER, process_chunk, ROW_SCHEMA + more)


def _resolve_chunk_entries(
    split_fixes: DataFrame, chunks: DataFrame, n_chunks: int, max_knots: float
) -> DataFrame:
    """Return the entry of each chunk, for tracks that were split into multiple ``chunks``.

    Each dead end is first tested as an entry to the next chunk. If it reaches no fix there, the
    next iteration tests it against several times as many chunks, so even a very distant outlier
    needs few iterations.
    """
    map_chunks = partial(_apply_per_chunk, max_knots=max_knots)
    chunk = col("chunk")
    entry_columns = ["mmsi", *START]
    start_entries = chunks.filter(chunk == 0).withColumns(
        {name: lit(value) for name, value in START.items()}
    )
    dead_ends = map_chunks(split_fixes, _find_dead_ends, "").select(
        *entry_columns, (chunk + 1).alias("chunk")
    )
    pending = dead_ends.unionByName(start_entries)
    chunk_span = 1
    link_batches = []
    while not (
        pending := materialize(pending.join(chunks, CHUNK, "left_semi"), "waiting")
    ).isEmpty():
        candidates = pending.withColumn(
            "chunk", explode(sequence(chunk, chunk + chunk_span - 1))
        )
        candidates = candidates.join(chunks, CHUNK, "left_semi").withColumn(
            "n_copies", lit(0)
        )
        scan_input = split_fixes.join(
            candidates.select(CHUNK).distinct(), CHUNK, "left_semi"
        ).unionByName(candidates)
        link_batches.append(
            materialize(
                map_chunks(scan_input, _find_exits, ", exit_row bigint"), "links"
            )
        )
        is_unresolved = bool_and(col("exit_row") == col("row_no")).alias("is_stranded")
        entry_status = (
            link_batches[-1]
            .groupBy(entry_columns)
            .agg(is_unresolved, (F.max(chunk) + 1).alias("chunk"))
        )
        pending = entry_status.filter("is_stranded").drop("is_stranded")
        chunk_span = chunk_span * CHUNKS_PER_BLOCK

    links = reduce(DataFrame.union, link_batches)
    resolved_links = _resolve_chunk_links(
        links.select(*CHUNK, "row_no", "exit_row"), n_chunks
    )
    return links.join(resolved_links, [*CHUNK, "row_no"], "left_semi").drop("exit_row")


def _get_eligible_fixes(pings: DataFrame, rules: CleaningRules) -> DataFrame:
    non_service_pings = drop_service_craft(pings, rules)
    return (
        deduplicate_fixes(drop_stationary_pings(non_service_pings, rules))
        .withColumns({SLICE: time_slice(), "second": unix_seconds("timestamp")})
        .join(get_moving_slices(non_service_pings, rules), ["mmsi", SLICE], "left_semi")
        .drop(SLICE, "timestamp")
    )


def repair_jumps(
    pings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    chunk_pings: int = CHUNK_PINGS,
) -> DataFrame:
    """Clean tracks as ``clean_tracks`` does, but measure speed from the last kept ping.

    This drops entire runs of bad positions and keeps the valid ping after a spike. ``n_skipped``
    counts the rows dropped since the previous kept ping. A chunk holds at most ``chunk_pings``
    distinct fixes, even if they all fall within the same second.
    """
    max_knots = rules.max_speed_knots
    with scratch_scope() as materialize_result:
        fixes = materialize(_get_eligible_fixes(pings, rules), "fixes")
        fixes = split_hot_keys(fixes, ["mmsi"], TRACK_ORDER, chunk_pings)
        fixes = fixes.withColumnRenamed("part", "chunk")
        # ``row_no`` initially holds the chunk's starting offset; the kernels number rows from it.
        chunk_window = Window.partitionBy("mmsi").orderBy("chunk")
        n_rows = F.sum("n_copies")
        chunks = fixes.groupBy(CHUNK).agg(
            (F.sum(n_rows).over(chunk_window) - n_rows).alias("row_no"),
            count("*").over(Window.partitionBy("mmsi")).alias("n_chunks"),
        )
        chunks = materialize(chunks.filter("n_chunks > 1"), "chunks")
        fixes = fixes.join(chunks, CHUNK, "left").fillna(0, ["row_no"])
        scan_input = fixes.drop("n_chunks")
        if n_chunks := chunks.agg(F.max("n_chunks")).first()[0]:
            split_fixes = fixes.filter("n_chunks > 1").drop("n_chunks")
            entries = _resolve_chunk_entries(
                split_fixes, chunks.select(CHUNK), n_chunks, max_knots
            )
            scan_input = scan_input.unionByName(entries)
        valid_fixes = _apply_per_chunk(
            scan_input, _select_kept_fixes, ", n_skipped bigint", max_knots
        )
        timestamp = timestamp_seconds("second").alias("timestamp")
        return materialize_result(
            valid_fixes.select("mmsi", timestamp, *POSITION, "n_skipped"), "repaired"
        )
