"""Detect convoys: sets of vessels that stay clustered while others join and leave.

A convoy is maximal in both membership and duration. The convoys of two adjacent periods can be
merged: any convoy that spans the boundary is the intersection of one that ends there and one that
starts there. The merge runs twice, first over the minutes of each multi-hour block, and then over
the blocks, for the few convoys that touch a block boundary.

The work is also sharded by vessel. A convoy belongs to the shard of its lowest MMSI, and a shard
receives only the situations in which one of its vessels could be that member.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    explode,
    floor,
    inline,
    pandas_udf,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from searoom.settings import ProximityRules

BLOCK_MINUTES = 360
SHARDS = 256


class _ConvoyCandidate(NamedTuple):
    """Vessels that were together from minute ``first`` to ``last``, inclusive."""

    first: int
    last: int
    members: frozenset


def _merge_across_boundary(
    ending: list[_ConvoyCandidate], starting: list[_ConvoyCandidate], min_vessels: int
) -> list[_ConvoyCandidate]:
    """Merge the candidates on both sides of a boundary into those of the combined period."""
    starting_by_vessel = defaultdict(list)
    for later in starting:
        for vessel in later.members:
            starting_by_vessel[vessel].append(later)
    spanning = [
        _ConvoyCandidate(earlier.first, later.last, earlier.members & later.members)
        for earlier in ending
        for later in {
            later for vessel in earlier.members for later in starting_by_vessel[vessel]
        }
    ]
    longest = {}
    for first, last, members in (*ending, *starting, *spanning):
        if len(members) >= min_vessels:
            existing = longest.get(members, _ConvoyCandidate(first, last, members))
            longest[members] = _ConvoyCandidate(
                min(first, existing.first), max(last, existing.last), members
            )
    return list(longest.values())


def _merge_periods(
    candidates: Iterable[_ConvoyCandidate], period_minutes: int, min_vessels: int
) -> Iterator[_ConvoyCandidate]:
    """Merge per-period candidates into candidates for the whole time range."""
    active = []
    ordered = sorted(candidates, key=lambda candidate: candidate.first)
    for period, group in groupby(
        ordered, key=lambda candidate: candidate.first // period_minutes
    ):
        boundary, group = period * period_minutes, list(group)
        yield from (candidate for candidate in active if candidate.last < boundary - 1)
        active = _merge_across_boundary(
            [candidate for candidate in active if candidate.last == boundary - 1],
            [candidate for candidate in group if candidate.first == boundary],
            min_vessels,
        )
        active += [candidate for candidate in group if candidate.first > boundary]
    yield from active


def _merge_within_blocks(
    candidates: DataFrame, block: Column, period_minutes: int, min_vessels: int
) -> DataFrame:
    """Apply ``_merge_periods`` to the candidates of each shard and block."""

    @pandas_udf("array<struct<first: bigint, last: bigint, members: array<bigint>>>")
    def merge_udf(firsts: pd.Series, lasts: pd.Series, members: pd.Series) -> pd.Series:
        results = []
        for first, last, vessels in zip(firsts, lasts, members):
            member_sets = [frozenset(ids.tolist()) for ids in vessels]
            block_candidates = map(
                _ConvoyCandidate, first.tolist(), last.tolist(), member_sets
            )
            merged = _merge_periods(block_candidates, period_minutes, min_vessels)
            results.append(
                [(*candidate[:2], sorted(candidate.members)) for candidate in merged]
            )
        return pd.Series(results, dtype=object)

    return (
        candidates.groupBy("shard", block)
        .agg(collect_list(struct(*_ConvoyCandidate._fields)).alias("pieces"))
        .select(
            "shard", inline(merge_udf("pieces.first", "pieces.last", "pieces.members"))
        )
    )


def find_convoys(
    situations: DataFrame,
    min_vessels: int = 3,
    min_minutes: int = 5,
    rules: ProximityRules = ProximityRules(),
    block_minutes: int = BLOCK_MINUTES,
) -> DataFrame:
    """Return convoys of at least ``min_vessels`` lasting at least ``min_minutes`` time buckets."""

    def shard_id(mmsi: Column) -> Column:
        return pmod(xxhash64(mmsi), SHARDS)

    first, last, members = map(col, _ConvoyCandidate._fields)
    possible_min_mmsis = F.slice(members, 1, size(members) - (min_vessels - 1))
    minute = floor(col("time_bucket") / rules.bucket_seconds)
    per_minute = situations.where(size(members) >= min_vessels).select(
        minute.alias("first"),
        minute.alias("last"),
        members,
        explode(array_distinct(transform(possible_min_mmsis, shard_id))).alias("shard"),
    )

    block = floor(first / block_minutes)
    is_interior = (pmod(first, block_minutes) != 0) & (
        pmod(last + 1, block_minutes) != 0
    )
    is_long_enough = last - first + 1 >= min_minutes
    per_block = _merge_within_blocks(per_minute, block, 1, min_vessels).where(
        is_long_enough | ~is_interior
    )
    # Interior candidates are final and keep their block key; the rest are grouped under a null key.
    merged = _merge_within_blocks(
        per_block, when(is_interior, block), block_minutes, min_vessels
    )
    return merged.where(is_long_enough & (col("shard") == shard_id(members[0]))).select(
        array_join(members.cast("array<string>"), ",").alias("members"),
        size(members).alias("n_vessels"),
        (first * rules.bucket_seconds).alias("first_bucket"),
        (last * rules.bucket_seconds).alias("last_bucket"),
    )
