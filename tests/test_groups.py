import random

import pytest

from searoom.operators.convoys import BLOCK_MINUTES, find_convoys
from searoom.operators.graphs import MAX_EDGES_PER_TASK, connected_components
from searoom.plans import groups, groups_sql
from searoom.sources.stored import create_local_df
from tests import brute_force
from tests.comparison import run_sql
from tests.made_up import rows


@pytest.mark.parametrize("task_edges", [25, MAX_EDGES_PER_TASK])
def test_components_match_brute_force(spark, task_edges):
    rng = random.Random(7)
    graphs = {
        "chain": [(node, node + 1) for node in range(-100, 100)],
        "star": [(500, node) for node in range(150)],
        "sparse": [(rng.randrange(200), rng.randrange(200)) for _ in range(120)],
        "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (2**62, 2**62 + 1)],
    }
    edge_rows = [
        {"graph": graph, "source": source, "target": target}
        for graph, edges in graphs.items()
        for source, target in edges
    ]
    df = create_local_df(spark, edge_rows, "graph string, source bigint, target bigint")
    labels_df = connected_components(df, ["graph"], task_edges).select(
        "graph", "node", "component"
    )
    assert sorted(map(tuple, labels_df.collect())) == sorted(
        (graph, *label)
        for graph, edges in graphs.items()
        for label in brute_force.find_connected_components(edges).items()
    )


def test_graph_exceeding_task_limit_cleans_up_intermediate_results(spark, scratch_dir):
    edges = [(node, node + 1) for node in range(599) if node % 200 != 199]
    labels_df = connected_components(
        spark.createDataFrame(edges, ["source", "target"]), task_edges=25
    )
    labels = dict(labels_df.select("node", "component").collect())
    assert labels == {node: node // 200 * 200 for node in range(600)}
    assert len(list(scratch_dir.iterdir())) == 1


def to_sorted_spans(convoys_df) -> list[tuple]:
    spans = []
    for row in rows(convoys_df):
        members = tuple(map(int, row["members"].split(",")))
        assert row["n_vessels"] == len(members)
        spans.append((members, row["first_bucket"] // 60, row["last_bucket"] // 60))
    return sorted(spans)


def test_convoys_match_brute_force(spark, data_dir):
    situations = run_sql(groups_sql.MULTI_VESSEL_SITUATIONS, data_dir).to_pylist()
    clusters_by_minute = {
        bucket // 60: [set(row["members"]) for row in bucket_rows]
        for (bucket,), bucket_rows in brute_force.group_records(
            situations, "time_bucket"
        ).items()
    }
    expected = sorted(brute_force.convoys(clusters_by_minute))
    assert expected and to_sorted_spans(groups.convoys(spark, data_dir)) == expected


@pytest.mark.parametrize("block_minutes", [1, 7, BLOCK_MINUTES])
def test_convoys_match_brute_force_with_changing_membership(spark, block_minutes):
    rng, clusters_by_minute = random.Random(8), {}
    cluster_ids = dict.fromkeys(range(5, 17), 0)
    for minute in range(-150, 150):
        if rng.random() < 0.5:
            cluster_ids[rng.choice(list(cluster_ids))] = rng.randrange(3)
        if rng.random() < 0.98:
            clusters = [
                {mmsi for mmsi in cluster_ids if cluster_ids[mmsi] == i}
                for i in range(3)
            ]
            clusters_by_minute[minute] = [
                members for members in clusters if len(members) >= 3
            ]
    situations = [
        {"time_bucket": 60 * minute, "members": sorted(members)}
        for minute, clusters in clusters_by_minute.items()
        for members in clusters
    ]
    situations_df = create_local_df(
        spark, situations, "time_bucket bigint, members array<bigint>"
    )
    expected = sorted(brute_force.convoys(clusters_by_minute))
    assert len(expected) > 50
    assert (
        to_sorted_spans(find_convoys(situations_df, block_minutes=block_minutes))
        == expected
    )
