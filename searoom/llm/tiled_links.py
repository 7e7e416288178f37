"""Pairwise comparison within groups of any size, using bounded tiles to avoid materializing pairs.

Each member has a ``group``, ``node``, ``component``, ``part`` and ``weight``. Members of the same
component are never compared. Comparisons within a group's highest-weight part can be skipped, so
a group of many duplicates and a few other members takes time linear in the number of duplicates.
Each tile returns only a spanning forest of the edges it finds.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from searoom.operators.joins import prepare_skew_join
from searoom.operators.kernels import Columns, map_sorted_groups

# Takes a row index and candidate row indices within a tile, and returns the matching candidates.
Comparison = Callable[[int, np.ndarray], np.ndarray]


def group_weights(members: DataFrame) -> DataFrame:
    """Return the highest-weight part, its weight and the remaining weight per multi-part group."""
    part_weights = members.groupBy("group", "part").agg(F.sum("weight").alias("weight"))
    group_stats = part_weights.groupBy("group").agg(
        F.max(struct("weight", "part")).alias("main"), F.sum("weight").alias("total")
    )
    return group_stats.select(
        "group",
        F.col("main.part").alias("main_part"),
        F.col("main.weight").alias("main_weight"),
        (F.col("total") - F.col("main.weight")).alias("other_weight"),
    ).filter(F.col("other_weight") > 0)


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to every tile that pairs its block with another block."""
    n_other, n_main = (
        ceil(F.col(col) / block_weight) for col in ("other_weight", "main_weight")
    )
    is_main = F.col("part") == F.col("main_part")
    node_hash = xxhash64("node")
    block = when(is_main, n_other + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_other)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    return (
        members.join(prepare_skew_join(group_weights(members), "group"), "group")
        .withColumn("partner", explode(array_remove(paired_blocks, block)))
        .select(
            "group",
            least(block, "partner").alias("low"),
            greatest(block, "partner").alias("high"),
            is_main.alias("is_main"),
            "component",
            "node",
        )
    )


def _spanning_forest(tile: Columns, compare: Comparison) -> Columns:
    components = tile["component"]
    tree_ids, edges = np.arange(len(components)), []
    for row in np.flatnonzero(components != components[-1]):
        is_candidate = (components[row:] != components[row]) & (
            tree_ids[row:] != tree_ids[row]
        )
        if not is_candidate.any() or not len(
            matches := compare(row, row + np.flatnonzero(is_candidate))
        ):
            continue
        matched_trees, first_indices = np.unique(tree_ids[matches], return_index=True)
        edges += [(row, neighbour) for neighbour in matches[first_indices]]
        tree_ids[np.isin(tree_ids, matched_trees)] = tree_ids[row]
    sources, targets = tile["node"][np.array(edges, int).reshape(-1, 2).T]
    return {"source": sources, "target": targets}


def link_members(
    members: DataFrame,
    node_data: DataFrame,
    make_comparison: Callable[[Columns], Comparison],
    block_weight: int,
) -> DataFrame:
    """Return edges that connect matching members of different parts.

    ``make_comparison`` builds the comparison function for a tile, and ``node_data`` holds the
    values to compare, one row per ``node``. A tile holds two blocks of about ``block_weight`` each.
    """
    return map_sorted_groups(
        _assign_tiles(members, block_weight).join(node_data, "node"),
        ["group", "low", "high"],
        ["is_main", "component", "node"],
        lambda tile: _spanning_forest(tile, make_comparison(tile)),
        "source long, target long",
    )
