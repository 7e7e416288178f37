"""Separate the pings of multiple transmitters that share one MMSI.

Position fixes are progressively merged into track segments (the ``piece`` column). To bound the
fixes per MMSI in each task, hot keys are partitioned by time and then by region on a Z-order curve.

1. Group fixes into tracklets by dead reckoning within each time window and region.
2. Link tracklets across partition boundaries where their endpoints are mutual best matches.
3. Chain long segments (*seeds*) into tracks across reporting gaps.
4. Assign short segments to the gaps in those tracks. Unassigned fixes are GPS outliers.

For the last two steps, an MMSI with many segments is partitioned by time, and each partition also
receives the endpoints of the tracks it could extend. Partitions are processed in parallel and
iterated until convergence, which gives the same tracks as a sequential scan of all segments.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    radians,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from searoom.functions.clock import SECONDS_PER_HOUR
from searoom.functions.geo import (
    NM_PER_DEGREE,
    distance_nm,
    point,
    velocity_components,
    z_order,
)
from searoom.functions.geo_numpy import FIX_COLUMNS
from searoom.operators import tracklets
from searoom.operators.graphs import connected_components
from searoom.operators.joins import prepare_skew_join
from searoom.operators.kernels import Columns, MultiGroupKernel, map_sorted_groups
from searoom.operators.ranking import find_hot_keys, split_hot_keys, with_row_numbers
from searoom.operators.receptions import PING_CORE, POSITION
from searoom.operators.timeline import SLICE, SLICE_SECONDS, time_slice
from searoom.operators.tracklets import (
    GRACE_SECONDS,
    MOTION_COLUMNS,
    NOTHING,
    RECKONING_SECONDS,
)
from searoom.settings import CleaningRules
from searoom.sources.scratch import drop_scratch_tables, scratch_scope, materialize

TASK_ROWS = 1000
WINDOW_SECONDS = 600
# Factor by which the partition lookahead of an unmatched track tail grows on each iteration.
OFFER_GROWTH = 8
# Match endpoints on two shifted Z-order curves, with boundaries offset from each other and from
# those of the unshifted curve.
CURVE_SHIFTS = (120.0, 72.0)

FIX_SCHEMA = (
    "mmsi bigint, second bigint, latitude double, longitude double, latitude_rate double, "
    "longitude_rate double, drift_knots double, n_copies bigint, is_crowded boolean, "
    "is_echo boolean, piece bigint"
)
MATCH_SCHEMA = "source bigint, target bigint, cost double"
TRACK_SCHEMA = (
    "mmsi bigint, piece bigint, transmitter int, "
    "from_latitude double, from_longitude double, from_second double"
)
LINK_SCHEMA = "source bigint, target bigint, part bigint"
FILL_SCHEMA = (
    "mmsi bigint, part bigint, piece bigint, gap bigint, transmitter int, "
    "tail_second double, tail_latitude double, tail_longitude double"
)
HEAD = ["second", *POSITION]
TAIL = [f"tail_{name}" for name in HEAD]
END = [*HEAD, *MOTION_COLUMNS]
PART = ["mmsi", "part"]

Kernel = Callable[[Columns], Columns]


def _get_fixes_with_motion(pings: DataFrame, max_knots: float) -> DataFrame:
    """Deduplicate fixes and add a unique ``piece`` ID, ``n_copies`` and the reported motion."""
    east, north = velocity_components(
        when(col("sog") <= max_knots, col("sog")), col("cog")
    )
    nm_per_degree_east = cos(radians("latitude")) * NM_PER_DEGREE
    drift = when(isnull(east), tracklets.BLIND_DRIFT_KNOTS).otherwise(
        tracklets.DRIFT_KNOTS
    )
    return (
        pings.groupBy(*PING_CORE, SLICE)
        .agg(
            count("*").alias("n_copies"),
            F.min("sog").alias("sog"),
            F.min("cog").alias("cog"),
        )
        .select(
            "mmsi",
            monotonically_increasing_id().alias("piece"),
            SLICE,
            unix_seconds("timestamp").alias("second"),
            *POSITION,
            "n_copies",
            zeroifnull(north / NM_PER_DEGREE).alias("latitude_rate"),
            zeroifnull(east / nm_per_degree_east).alias("longitude_rate"),
            drift.alias("drift_knots"),
        )
    )


def _apply_per_region(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str, task_rows: int
) -> DataFrame:
    """Apply a kernel to the rows of each key and spatial region, in time order."""
    sort_columns = ["second", *POSITION]
    shift = col("shift") if "shift" in keys else 0.0
    regions = split_hot_keys(
        df, keys, [z_order(point(), shift), *sort_columns], task_rows
    )
    return map_sorted_groups(regions, [*keys, "part"], sort_columns, kernel, schema)


def _with_window(fixes: DataFrame, task_rows: int) -> DataFrame:
    """Add ``window``: the start of the row's time slice, or of a shorter window for hot keys."""
    if (hot_keys := find_hot_keys(fixes, ["mmsi", SLICE], task_rows)) is None:
        flagged = fixes.withColumn("is_crowded", lit(False))
    else:
        hot_key_flags = hot_keys.withColumn("is_crowded", lit(True))
        flagged = fixes.join(hot_key_flags, ["mmsi", SLICE], "left").fillna(False)
    window_seconds = when(col("is_crowded"), WINDOW_SECONDS).otherwise(SLICE_SECONDS)
    return flagged.withColumn(
        "window", floor(col("second") / window_seconds) * window_seconds
    )


def _build_tracklets(pings: DataFrame, max_knots: float, task_rows: int) -> DataFrame:
    """Return each distinct fix with its tracklet ID in ``piece``.

    Slices that fit in one task need a single shuffle. Only larger slices are materialized and
    partitioned by region.
    """
    kernel = MultiGroupKernel(partial(tracklets.find_tracklets, max_knots=max_knots))
    keys = ["mmsi", SLICE]
    sliced = pings.withColumn(SLICE, time_slice())

    def build_in_single_pass(df: DataFrame) -> DataFrame:
        # Use negative IDs to avoid collisions with segments from the hot slices.
        overrides = {"piece": -1 - col("piece"), "is_crowded": lit(False)}
        fixes = _get_fixes_with_motion(df.repartition(*keys), max_knots).withColumns(
            overrides
        )
        return map_sorted_groups(fixes, keys, HEAD, kernel, FIX_SCHEMA)

    if (hot_keys := find_hot_keys(sliced, keys, task_rows)) is None:
        return build_in_single_pass(sliced)
    regular, skewed = (
        sliced.join(hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    fixes = _with_window(
        materialize(_get_fixes_with_motion(skewed, max_knots), "motions"), task_rows
    )
    regional_tracklets = _apply_per_region(
        fixes, ["mmsi", "window"], kernel, FIX_SCHEMA, task_rows
    )
    return build_in_single_pass(regular).unionByName(regional_tracklets)


def _summarise_pieces(segments: DataFrame) -> DataFrame:
    return segments.groupBy("mmsi", "piece").agg(
        F.min("head").alias("head"),
        F.max("tail").alias("tail"),
        F.sum("size").alias("size"),
        bool_or("is_crowded").alias("is_crowded"),
    )


def _link_boundary_endpoints(
    segments: DataFrame, match: Kernel, task_rows: int
) -> DataFrame | None:
    """Map each hot-slice ``piece`` with a mutual best endpoint match to a ``track``."""
    hot_segments = segments.filter("is_crowded")
    if hot_segments.isEmpty():
        return None

    def explode_to_windows(endpoint: str, lookahead_seconds: int) -> DataFrame:
        second = col(f"{endpoint}.second")
        first = floor(second / WINDOW_SECONDS)
        last = floor((second + lookahead_seconds) / WINDOW_SECONDS)
        window = explode(sequence(first, last)).alias("window")
        is_tail = lit(endpoint == "tail").alias("is_tail")
        return hot_segments.select("mmsi", "piece", is_tail, f"{endpoint}.*", window)

    endpoints = explode_to_windows("tail", RECKONING_SECONDS).union(
        explode_to_windows("head", 0)
    )
    endpoints = endpoints.withColumn("shift", explode(lit(list(CURVE_SHIFTS))))
    matches = _apply_per_region(
        endpoints, ["mmsi", "window", "shift"], match, MATCH_SCHEMA, task_rows
    )

    def is_best_match(key: str) -> Column:
        return F.rank().over(Window.partitionBy(key).orderBy("cost")) == 1

    def is_unique_match(key: str) -> Column:
        return count("*").over(Window.partitionBy(key)) == 1

    mutual_matches = (
        matches.groupBy("source", "target")
        .agg(F.min("cost").alias("cost"))
        .withColumn("is_chosen", is_best_match("source") & is_best_match("target"))
        .filter("is_chosen")
        .withColumn("is_chosen", is_unique_match("target") & is_unique_match("source"))
        .filter("is_chosen")
    )
    return connected_components(materialize(mutual_matches, "links")).toDF(
        "piece", "track"
    )


def _merge_linked_pieces(df: DataFrame, links: DataFrame) -> DataFrame:
    return df.join(links, "piece", "left").withColumn(
        "piece", coalesce("track", "piece")
    )


def _fix_struct(prefix: str = "") -> Column:
    return struct(*[col(prefix + name).cast("double").alias(name) for name in HEAD])


def _flatten_endpoints() -> list[Column]:
    head_columns = [col(f"head.{name}") for name in HEAD]
    return head_columns + [col(f"tail.{name}").alias(f"tail_{name}") for name in HEAD]


def _link_seed_tracklets(
    seeds: DataFrame, max_knots: float, partition_rows: int
) -> DataFrame:
    """Return the ranks of each ``target`` seed and its ``source`` predecessor.

    Each seed's tail is replicated to later partitions, up to ``until``, to find a match. The result
    equals a sequential scan once no tail is matched twice and every unmatched tail has reached all
    later partitions. Partitions converge in time order, which guarantees termination.
    """
    kernel = partial(tracklets.link_founders, max_knots=max_knots)
    part, until = col("part"), col("until")
    local_seeds = materialize(
        split_hot_keys(seeds, ["mmsi"], ["rank"], partition_rows), "founders"
    )
    time_bounds = materialize(
        local_seeds.groupBy(*PART).agg(F.max("second").alias("last_second")), "spans"
    )
    last_partitions = prepare_skew_join(
        time_bounds.groupBy("mmsi").agg(F.max(part).alias("last_part")), "mmsi"
    )
    tails = local_seeds.join(last_partitions, "mmsi").withColumn(
        "until", least(part + 1, "last_part")
    )
    tails = materialize(tails, "tails")
    while True:
        replicated_tails = (
            tails.filter(until > part)
            .withColumn("part", explode(sequence(part + 1, until)))
            .join(time_bounds, PART)
            .filter(col("tail_second") < col("last_second") + GRACE_SECONDS)
            .select(*local_seeds.columns, lit(True).alias("is_offered"))
        )
        kernel_input = local_seeds.withColumn("is_offered", lit(False)).unionByName(
            replicated_tails
        )
        links = materialize(
            map_sorted_groups(kernel_input, PART, ["rank"], kernel, LINK_SCHEMA),
            "links",
        )
        match_stats = links.groupBy(col("source").alias("rank")).agg(
            F.min(part).alias("taker"), count("*").alias("n_takers")
        )
        tail_matches = tails.join(match_stats, "rank", "left")
        if tail_matches.filter(
            coalesce(col("n_takers") > 1, until < col("last_part"))
        ).isEmpty():
            return links
        extended_until = least(part + (until - part) * OFFER_GROWTH, "last_part")
        updated_tails = tail_matches.withColumn(
            "until", coalesce("taker", extended_until)
        ).select(tails.columns)
        previous_tails = tails
        tails = materialize(updated_tails, "tails")
        drop_scratch_tables(previous_tails, links)


def _assign_transmitter_numbers(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``transmitter``, the preceding fix (``origin``), the ``next`` fix and ``next_rank``."""
    rank = col("rank")
    sources = seeds.select(rank.alias("source"), _fix_struct("tail_").alias("origin"))
    targets = seeds.select(
        rank.alias("target"), rank.alias("next_rank"), _fix_struct().alias("next")
    )
    predecessors = links.join(sources, "source").select(
        col("target").alias("rank"), "origin"
    )
    successors = links.join(targets, "target").selectExpr(
        "source AS rank", "next", "next_rank"
    )
    track_starts = seeds.join(predecessors, "rank", "left_anti").select(
        "mmsi", rank.alias("track")
    )
    transmitter_numbers = split_hot_keys(
        materialize(track_starts, "firsts"), ["mmsi"], ["track"], 1
    ).select("track", (col("part") + 1).cast("int").alias("transmitter"))
    return (
        seeds.join(predecessors, "rank", "left")
        .join(successors, "rank", "left")
        .join(connected_components(links).toDF("rank", "track"), "rank", "left")
        .withColumn("track", coalesce("track", rank))
        .join(prepare_skew_join(transmitter_numbers, "track"), "track")
    )


def _find_track_gaps(
    tracks: DataFrame, short: DataFrame, partition_rows: int
) -> DataFrame:
    """Return each track gap (``tail`` to ``head``), once per partition that could fill it."""

    def select_gaps(df: DataFrame, **columns: Column) -> DataFrame:
        return df.withColumns(columns).select("mmsi", "transmitter", *columns)

    def unbounded_endpoint(second: float) -> Column:
        return _fix_struct().withField("second", lit(second))

    rank = col("rank")
    null_rank = lit(None).cast("long")
    track_starts = tracks.filter("origin IS NULL")
    next_fix = coalesce("next", unbounded_endpoint(math.inf))
    gaps_before = select_gaps(
        track_starts,
        gap=-rank - 1,
        tail=unbounded_endpoint(-math.inf),
        head=_fix_struct(),
        low=null_rank,
        high=rank,
    )
    gaps_after = select_gaps(
        tracks,
        gap=rank,
        tail=_fix_struct("tail_"),
        head=next_fix,
        low=rank,
        high=col("next_rank"),
    )
    time_bounds = short.groupBy(*PART).agg(
        F.min("tail_second").alias("first_end"), F.max("second").alias("last_start")
    )
    partition_bounds = time_bounds.groupBy("mmsi").agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    first = greatest(floor(col("low") / partition_rows), "first")
    last = least(floor(col("high") / partition_rows), "last")
    return (
        gaps_before.unionByName(gaps_after)
        .join(prepare_skew_join(partition_bounds, "mmsi"), "mmsi")
        .withColumn("part", explode(when(first <= last, sequence(first, last))))
        .join(time_bounds, PART)
        .filter("tail.second < last_start AND head.second > first_end")
        .select(
            *PART, "gap", "transmitter", "head", "tail", col("tail").alias("opening")
        )
    )


def _assign_short_pieces(
    short: DataFrame, tracks: DataFrame, max_knots: float, partition_rows: int
) -> DataFrame:
    """Assign a ``transmitter`` to each short segment that fits a gap in the seed tracks.

    Within a partition, a gap starts at the last segment that earlier partitions assigned to it in
    the previous iteration. Partitions converge in time order; iteration stops when no gap start
    changes.
    """
    kernel = partial(tracklets.fill_gaps, max_knots=max_knots)
    short = short.withColumn("part", floor(col("rank") / partition_rows))
    segment_rows = short.select(
        *PART, "piece", *HEAD, *TAIL, lit(False).alias("is_gap")
    )
    preceding_window = (
        Window.partitionBy("gap")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = coalesce(F.max("exit").over(preceding_window), "opening")
    gaps = materialize(_find_track_gaps(tracks, short, partition_rows), "gaps")
    sort_columns = ["transmitter", *HEAD]
    while True:
        gap_rows = gaps.select(
            *PART,
            "gap",
            "transmitter",
            *_flatten_endpoints(),
            lit(True).alias("is_gap"),
        )
        kernel_input = segment_rows.unionByName(
            gap_rows, allowMissingColumns=True
        ).fillna(NOTHING)
        assignments = materialize(
            map_sorted_groups(kernel_input, PART, sort_columns, kernel, FILL_SCHEMA),
            "fitted",
        )
        last_fixes = assignments.groupBy("gap", "part").agg(
            F.max(_fix_struct("tail_")).alias("exit")
        )
        gaps_with_start = gaps.join(last_fixes, ["gap", "part"], "left").withColumn(
            "entry", gap_start
        )
        updated_gaps = gaps_with_start.withColumns(
            {"has_moved": expr("tail != entry"), "tail": col("entry")}
        )
        previous_gaps = gaps
        gaps = materialize(updated_gaps.drop("exit", "entry"), "gaps")
        if gaps.filter("has_moved").isEmpty():
            return assignments.select("mmsi", "piece", "transmitter")
        drop_scratch_tables(previous_gaps, assignments)


def _chain_pieces_in_parts(
    endpoints: DataFrame, max_knots: float, min_fixes: int, task_rows: int
) -> DataFrame:
    # Reserve half of each task's rows for track endpoints from other partitions.
    partition_rows = math.ceil(task_rows / 2)
    endpoints = with_row_numbers(endpoints, ["mmsi", *HEAD]).withColumnRenamed(
        "row_number", "rank"
    )
    largest = min_by("rank", struct(-col("size"), "rank")).alias("largest")
    is_seed = (col("size") >= min_fixes) | (col("rank") == col("largest"))
    flagged = endpoints.join(
        prepare_skew_join(endpoints.groupBy("mmsi").agg(largest), "mmsi"), "mmsi"
    )
    flagged = materialize(
        flagged.select(*endpoints.columns, is_seed.alias("is_founder")), "ends"
    )
    seeds = flagged.filter("is_founder")
    short = flagged.filter("NOT is_founder")
    tracks = materialize(
        _assign_transmitter_numbers(
            seeds, _link_seed_tracklets(seeds, max_knots, partition_rows)
        ),
        "tracks",
    )
    return tracks.select("mmsi", "piece", "transmitter", "origin").unionByName(
        _assign_short_pieces(short, tracks, max_knots, partition_rows),
        allowMissingColumns=True,
    )


def _chain_pieces(
    segments: DataFrame, max_knots: float, min_fixes: int, task_rows: int
) -> DataFrame:
    """Return each assigned segment's ``transmitter`` and optional ``origin`` fix.

    When ``origin`` is set, the segment's fixes must be checked for reachability from it.
    """

    def chain_in_single_pass(df: DataFrame) -> DataFrame:
        kernel = partial(
            tracklets.find_tracks, max_knots=max_knots, min_fixes=min_fixes
        )
        assignments = map_sorted_groups(df, ["mmsi"], HEAD, kernel, TRACK_SCHEMA)
        origin = _fix_struct("from_").alias("origin")
        return assignments.filter("transmitter > 0").select(
            "mmsi", "piece", "transmitter", origin
        )

    endpoints = segments.select("mmsi", "piece", "size", *_flatten_endpoints())
    if (hot_keys := find_hot_keys(endpoints, ["mmsi"], task_rows)) is None:
        return chain_in_single_pass(endpoints)
    regular, skewed = (
        endpoints.join(hot_keys, "mmsi", how) for how in ("left_anti", "left_semi")
    )
    return chain_in_single_pass(regular).unionByName(
        _chain_pieces_in_parts(skewed, max_knots, min_fixes, task_rows)
    )


def split_shared_ids(
    pings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    min_fixes: int = 15,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Assign each distinct fix a ``transmitter``, numbered from 1 per MMSI, or null for outliers.

    ``is_echo`` flags near-duplicates: fixes within GPS error of another fix in the same second,
    whose transmitter they inherit. Excluding these, consecutive fixes of a transmitter never exceed
    the speed limit. An additional track requires ``min_fixes`` consecutive fixes that fit no other
    track, so ordinary vessels have only one. ``n_transmitters`` is the track count per MMSI and
    ``n_copies`` is the input row count per fix.
    """
    max_knots = rules.max_speed_knots
    match = partial(tracklets.match_ends, max_knots=max_knots)

    def is_reachable_from(origin: Column) -> Column:
        hours = (col("second") - origin["second"]) / SECONDS_PER_HOUR
        return origin.isNull() | (hours > 0) & (
            distance_nm(origin, point()) <= hours * max_knots
        )

    with scratch_scope() as persist_result:
        fixes = materialize(_build_tracklets(pings, max_knots, task_rows), "tracklets")
        single_fix_columns = {
            "head": struct(*END),
            "tail": struct(*END),
            "size": lit(1),
        }
        segments = materialize(
            _summarise_pieces(
                fixes.filter("NOT is_echo").withColumns(single_fix_columns)
            ),
            "pieces",
        )
        tracklet_mapping = segments.select(
            "mmsi", col("piece").alias("tracklet"), "piece"
        )

        if (links := _link_boundary_endpoints(segments, match, task_rows)) is not None:
            links = materialize(links, "links")
            tracklet_mapping = _merge_linked_pieces(tracklet_mapping, links).drop(
                "track"
            )
            segments = materialize(
                _summarise_pieces(_merge_linked_pieces(segments, links)), "pieces"
            )

        tracks = materialize(
            _chain_pieces(segments, max_knots, min_fixes, task_rows), "tracks"
        )
        transmitter_counts = tracks.groupBy("mmsi").agg(
            F.max("transmitter").alias("n_transmitters")
        )
        labels = (
            tracklet_mapping.join(tracks.drop("mmsi"), "piece", "left")
            .join(prepare_skew_join(transmitter_counts, "mmsi"), "mmsi")
            .select(
                col("tracklet").alias("piece"),
                "transmitter",
                "origin",
                "n_transmitters",
            )
        )
        result = fixes.join(labels, "piece").select(
            "mmsi",
            timestamp_seconds("second").alias("timestamp"),
            *POSITION,
            when(is_reachable_from(col("origin")), col("transmitter")).alias(
                "transmitter"
            ),
            *("n_transmitters", "n_copies", "is_echo"),
        )
        return persist_result(result, "transmitters")
