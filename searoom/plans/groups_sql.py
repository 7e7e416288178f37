"""Reference SQL for the queries on connected components of proximity events."""

from searoom.plans.stages_sql import ANALYSIS_CTES, grid_index


def _connected_components_sql(edges: str, partition_prefix: str = "") -> str:
    """Build SQL that labels each ``node`` with the smallest node reachable from it.

    ``edges`` must contain each (``node``, ``other``) edge in both directions.
    """
    return f"""(
        WITH RECURSIVE reach AS (
            SELECT {partition_prefix} node, node AS origin FROM {edges}
            UNION
            SELECT {partition_prefix} other, origin FROM reach JOIN {edges} USING ({partition_prefix} node))
        SELECT {partition_prefix} node, min(origin) AS component FROM reach GROUP BY ALL)"""


_BIDIRECTIONAL_EDGES = (
    "unnest([mmsi_1, mmsi_2]) AS node, unnest([mmsi_2, mmsi_1]) AS other"
)

ENCOUNTER_GROUPS = f"""{ANALYSIS_CTES},
    links AS (SELECT {_BIDIRECTIONAL_EDGES} FROM candidates GROUP BY mmsi_1, mmsi_2 HAVING count(*) >= 5)
SELECT node AS mmsi, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size,
    count(*) AS n_partners
FROM links JOIN {_connected_components_sql("links")} USING (node) GROUP BY node, component"""

MULTI_VESSEL_SITUATIONS = f"""{ANALYSIS_CTES},
    links AS (SELECT time_bucket, pair_distance_nm, {_BIDIRECTIONAL_EDGES} FROM complete)
SELECT time_bucket, component AS first_mmsi, list_sort(list(DISTINCT node)) AS members,
    CAST(count(DISTINCT node) AS INTEGER) AS n_vessels, count(*) // 2 AS n_links,
    min(pair_distance_nm) AS min_distance
FROM links JOIN {_connected_components_sql("links", "time_bucket,")} USING (time_bucket, node)
GROUP BY ALL HAVING n_vessels >= 3"""

ENCOUNTER_HOTSPOTS = f"""{ANALYSIS_CTES},
    placed AS (
        SELECT *, [{grid_index("event_latitude", 0.02)}, {grid_index("event_longitude", 0.02)}]
            AS node
        FROM candidates),
    dense AS (SELECT node FROM placed GROUP BY node HAVING count(DISTINCT (mmsi_1, mmsi_2)) >= 2),
    links AS (
        SELECT one.node, two.node AS other FROM dense one JOIN dense two
            ON abs(one.node[1] - two.node[1]) <= 1 AND abs(one.node[2] - two.node[2]) <= 1)
SELECT component[1] AS lat_index, component[2] AS lon_index, count(DISTINCT node) AS n_squares,
    count(*) AS n_events, count(DISTINCT (mmsi_1, mmsi_2)) AS n_pairs,
    min(pair_distance_nm) AS min_distance
FROM placed JOIN {_connected_components_sql("links")} USING (node) GROUP BY ALL"""
