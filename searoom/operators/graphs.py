"""Connected components of graphs of any size and diameter.

A graph is shrunk by randomised contraction (Boegeholz, Brand and Todor, 2020), which takes a
logarithmic number of passes even for one long chain, until each independent block of it is known
to fit in one task. Union-find then labels the blocks in parallel.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pandas_udf,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from searoom.operators.joins import prepare_skew_join
from searoom.sources.scratch import drop_scratch_tables, materialize

MAX_EDGES_PER_TASK = 100_000
EDGE_COLUMNS = ("source", "target")
LABELS_SCHEMA = StructType(
    [StructField(name, ArrayType(LongType())) for name in ("node", "component")]
)


def _union_find(sources: list[int], targets: list[int]) -> tuple[list[int], list[int]]:
    parent = {node: node for node in sources + targets}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, target in zip(sources, targets):
        lower, higher = sorted((find_root(source), find_root(target)))
        parent[higher] = lower
    return list(parent), [find_root(node) for node in parent]


@pandas_udf(LABELS_SCHEMA)
def _union_find_udf(sources: pd.Series, targets: pd.Series) -> pd.DataFrame:
    labels = [
        _union_find(src.tolist(), dst.tolist()) for src, dst in zip(sources, targets)
    ]
    return pd.DataFrame(labels, columns=["node", "component"])


def _label_by_union_find(edges: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    return (
        edges.groupBy(*block_keys)
        .agg(collect_list(struct(*EDGE_COLUMNS)).alias("edges"))
        .select(
            *block_keys, _union_find_udf("edges.source", "edges.target").alias("labels")
        )
        .select(*block_keys, inline(arrays_zip("labels.node", "labels.component")))
    )


def _choose_hubs(edges: DataFrame, block_keys: Sequence[str], seed: int) -> DataFrame:
    """Assign each node a ``hub``: the node with the lowest hash among itself and its neighbours."""
    edge_hub = least(
        *[
            struct(
                xxhash64(endpoint, lit(seed)).alias("ticket"),
                col(endpoint).alias("hub"),
            )
            for endpoint in EDGE_COLUMNS
        ]
    )
    return (
        edges.select(
            *block_keys,
            explode(array(*EDGE_COLUMNS)).alias("node"),
            edge_hub.alias("draw"),
        )
        .groupBy(*block_keys, "node")
        .agg(min_by("draw.hub", "draw.ticket").alias("hub"))
    )


def _contract_edges(
    edges: DataFrame, hubs: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    for endpoint in EDGE_COLUMNS:
        edges = edges.join(
            hubs.withColumnRenamed("node", endpoint), [*block_keys, endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("hub", endpoint)
    ordered = [
        least(*EDGE_COLUMNS).alias("source"),
        greatest(*EDGE_COLUMNS).alias("target"),
    ]
    return (
        edges.where(col("source") != col("target"))
        .select(*block_keys, *ordered)
        .distinct()
    )


def _find_large_blocks(
    edges: DataFrame, block_keys: Sequence[str], task_edges: int
) -> DataFrame:
    return edges.groupBy(*block_keys).count().where(col("count") > task_edges)


def _label_by_contraction(
    edges: DataFrame, block_keys: Sequence[str], task_edges: int
) -> DataFrame:
    hubs_by_pass = []
    while (
        not hubs_by_pass
        or not _find_large_blocks(edges, block_keys, task_edges).isEmpty()
    ):
        hubs_by_pass.append(
            materialize(_choose_hubs(edges, block_keys, seed=len(hubs_by_pass)), "hubs")
        )
        previous_edges = edges
        edges = materialize(
            _contract_edges(edges, hubs_by_pass[-1], block_keys), "edges"
        )
        if len(hubs_by_pass) > 1:
            drop_scratch_tables(previous_edges)

    labels = _label_by_union_find(edges, block_keys)
    for hubs in reversed(hubs_by_pass):
        hub_labels = prepare_skew_join(labels.withColumnRenamed("node", "hub"), "hub")
        joined = hubs.join(hub_labels, [*block_keys, "hub"], "left")
        labels = joined.select(
            *block_keys, "node", coalesce("component", "hub").alias("component")
        )
    labels = materialize(labels.withColumnRenamed("component", "hub"), "labels")
    drop_scratch_tables(edges, *hubs_by_pass)
    min_nodes = labels.groupBy(*block_keys, "hub").agg(F.min("node").alias("component"))
    return labels.join(prepare_skew_join(min_nodes, "hub"), [*block_keys, "hub"]).drop(
        "hub"
    )


def connected_components(
    edges: DataFrame,
    block_keys: Sequence[str] = (),
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Label every ``node`` with its ``component``, the smallest node that it is connected to.

    ``edges`` has the integer columns ``source`` and ``target``, and is read several times. An
    isolated node can be passed as a self-loop. The ``block_keys`` columns, if any, partition the
    edges into separate graphs and are included in the result.
    """
    edges = edges.select(*block_keys, *EDGE_COLUMNS)
    large_blocks = _find_large_blocks(edges, block_keys, task_edges)
    if large_blocks.isEmpty():
        return _label_by_union_find(edges, block_keys)
    if not block_keys:
        return _label_by_contraction(edges, block_keys, task_edges)
    large_block_edges = materialize(
        edges.join(large_blocks, list(block_keys), "left_semi"), "edges"
    )
    small_block_labels = _label_by_union_find(
        edges.join(large_blocks, list(block_keys), "left_anti"), block_keys
    )
    return small_block_labels.unionByName(
        _label_by_contraction(large_block_edges, block_keys, task_edges)
    )
