"""Near-duplicate clustering using MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is compared with a leader, the most central node in its LSH buckets, and with the other
   nodes assigned to that leader. This takes linear work and links almost all near duplicates,
   regardless of cluster size.
3. Buckets that still span several clusters are searched exhaustively by sketch, and the remaining
   candidates are verified on their full shingle sets. No bucket is capped or skipped.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    to_json,
    zip_with,
)

from searoom.llm.batches import map_texts, use_small_batches
from searoom.llm.odd_sketch import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    hamming_distances,
    shingle_sets,
    sketch_texts,
)
from searoom.llm.rows import ROW_KEY, select_id_and_text, row_key, pack_rows
from searoom.llm.tiled_links import Comparison, group_weights, link_members
from searoom.operators.graphs import connected_components
from searoom.operators.joins import broadcast_if_small, prepare_skew_join
from searoom.operators.kernels import Columns
from searoom.sources.scratch import scratch_scope, materialize

SKETCHES_PER_BLOCK = 256
TEXTS_PER_BLOCK = 128
TEXT_BYTES_PER_BLOCK = 1 << 20
# Up to this many members, comparing them is faster than counting shingles to prune the group.
MIN_CROWD = 1024


def _compare_by_sketch(tile: Columns, likeness: SimilarityConfig) -> Comparison:
    sketches = np.stack(tile["sketch"])
    max_distance = likeness.max_odd_bits
    return lambda row, candidates: candidates[
        hamming_distances(sketches[row], sketches[candidates]) <= max_distance
    ]


def _compare_by_sketch_and_shingles(
    tile: Columns, likeness: SimilarityConfig
) -> Comparison:
    filter_by_sketch = _compare_by_sketch(tile, likeness)
    hashed_sets = shingle_sets(
        pa.array(tile["text"], pa.string()), likeness.shingle_words
    )
    sizes = np.array([len(hashes) for hashes in hashed_sets])
    shingles, codes = np.unique(np.concatenate(hashed_sets), return_inverse=True)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_sketch(row, candidates)
        row_mask = np.zeros(len(shingles), bool)
        row_mask[encoded_sets[row]] = True
        overlap = np.array(
            [np.count_nonzero(row_mask[encoded_sets[i]]) for i in candidates], int
        )
        return candidates[
            100 * overlap
            >= likeness.min_percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    return find_matches


def _deduplicate_shingle_sets(doc_sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct shingle set. Ids are stable only once materialized."""
    return (
        doc_sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            first(struct(*ROW_KEY, "bands", "sketch")).alias("any"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "fingerprint",
            "first_id",
            "any.*",
        )
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    return node_buckets.join(
        prepare_skew_join(bucket_sizes, "bucket").hint("shuffle_hash"), "bucket"
    )


def _get_candidate_contents(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the sketch and one text per node in a shared bucket. No other text is needed later."""
    candidates = nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    candidates = materialize(candidates.select("node", *ROW_KEY, "sketch"), "wanted")
    matched_texts = texts.join(
        broadcast_if_small(candidates.drop("sketch")), list(ROW_KEY)
    )
    node_texts = matched_texts.groupBy("node").agg(first("text").alias("text"))
    size = greatest(octet_length("text"), lit(TEXT_BYTES_PER_BLOCK // TEXTS_PER_BLOCK))
    weight = least(size, lit(TEXT_BYTES_PER_BLOCK)).alias("weight")
    return node_texts.join(candidates, "node").select("node", "sketch", "text", weight)


def _group_by_leader(
    buckets: DataFrame, contents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Group each node with the most central of its bucket leaders that has a similar sketch.

    The original of many edited copies appears in all their large buckets, so it becomes the leader.
    """
    centrality = struct(F.sum("count"), "node").alias("standing")
    scored = buckets.join(buckets.groupBy("node").agg(centrality), "node")
    leaders = scored.groupBy("bucket").agg(F.max("standing").alias("standing"))
    sketches = contents.select("node", "sketch")
    xor_bit_counts = zip_with(
        "sketch", "leading", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    assignments = (
        buckets.join(prepare_skew_join(leaders, "bucket"), "bucket")
        .select("node", "standing", col("standing.node").alias("leader"))
        .filter(col("node") != col("leader"))
        .distinct()
        .join(sketches.toDF("leader", "leading"), "leader")
        .join(sketches, "node")
        .filter(
            aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
            <= likeness.max_odd_bits
        )
        .groupBy("node")
        .agg(max_by("leader", "standing").alias("group"))
    )
    leader_and_node = posexplode(array("group", "node")).alias("part", "node")
    return (
        assignments.select("group", leader_and_node)
        .distinct()
        .withColumn("component", col("node"))
    )


def _confirm(
    members: DataFrame, contents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    weighted = materialize(
        members.join(contents.select("node", "weight"), "node"), "members"
    )
    comparison = partial(_compare_by_sketch_and_shingles, likeness=likeness)
    return materialize(
        link_members(weighted, contents, comparison, TEXT_BYTES_PER_BLOCK), "links"
    )


def _prune_large_groups(
    members: DataFrame, contents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop nodes from large groups when they provably cannot match another cluster in the group.

    Large groups form when many different texts quote the same passage. Between clusters, only
    shingles that occur in several clusters can be in the intersection; the rest only add to the
    union. Counting the former gives an upper bound on a text's similarity across the whole group.
    """
    large_groups = group_weights(members).filter(col("other_weight") > MIN_CROWD)
    large_groups = materialize(large_groups.select("group"), "crowded")
    if large_groups.isEmpty():
        return members

    def compute_shingles(texts: pa.Array) -> dict[str, list]:
        return {
            "set": [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, likeness.shingle_words)
            ]
        }

    large_group_members = members.join(large_groups, "group", "left_semi")
    texts = (
        large_group_members.select("node", "component")
        .distinct()
        .join(contents, "node")
    )
    sets = materialize(
        map_texts(texts.drop("sketch"), compute_shingles, "set array<long>"), "crowd"
    )
    size = F.size("set").cast("long").alias("size")
    shingles = sets.select("node", "component", size, explode("set").alias("shingle"))
    is_shared = (F.min("component") < F.max("component")).alias("is_common")
    shared_shingles = prepare_skew_join(
        shingles.groupBy("shingle").agg(is_shared).filter("is_common"), "shingle"
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node", "size")
        .count()
    )
    member_stats = materialize(large_group_members.join(shared_counts, "node"), "crowd")
    min_unshared = member_stats.groupBy("group").agg(
        F.min(col("size") - col("count")).alias("added")
    )
    can_match = 100 * col("count") >= likeness.min_percent * (
        col("size") + col("added")
    )
    with_bounds = member_stats.join(prepare_skew_join(min_unshared, "group"), "group")
    pruned = with_bounds.filter(can_match).select(members.columns)
    return materialize(
        members.join(large_groups, "group", "left_anti").unionByName(pruned), "members"
    )


def _find_unresolved_groups(
    buckets: DataFrame,
    contents: DataFrame,
    edges: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return groups covering all same-bucket pairs with similar sketches but different clusters."""
    clusters = materialize(connected_components(edges), "classes")

    def get_candidate_members(nodes: DataFrame) -> DataFrame:
        component = coalesce("component", "node")
        member_cols = {"component": component, "part": component, "weight": lit(1)}
        members = (
            nodes.select("group", "node")
            .join(clusters, "node", "left")
            .withColumns(member_cols)
        )
        return _prune_large_groups(materialize(members, "members"), contents, likeness)

    members = get_candidate_members(buckets.withColumnRenamed("bucket", "group"))
    comparison = partial(_compare_by_sketch, likeness=likeness)
    candidate_edges = link_members(
        members, contents.select("node", "sketch"), comparison, SKETCHES_PER_BLOCK
    )
    groups = connected_components(materialize(candidate_edges.distinct(), "close"))
    return get_candidate_members(groups.withColumnRenamed("component", "group")).drop(
        "weight"
    )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per document.

    The component id is the smallest ``doc_id`` in the connected component, and ``kept`` marks the
    rows with that id. Every edge is verified on the full shingle sets, and the probability of
    missing a true edge is at most 1 in 100,000.

    Returns one row per input row, based on its own full text; duplicate rows get identical results.
    Null texts and texts with no words never match. A component id is null only if the cluster has
    no non-null id. Other columns are ignored.
    """
    texts = select_id_and_text(docs, *row_key())
    with scratch_scope() as persist_result, use_small_batches(docs.sparkSession):
        doc_sketches = map_texts(
            texts, partial(sketch_texts, likeness=likeness), SKETCH_SCHEMA
        )
        doc_sketches = materialize(doc_sketches, "sketches")
        nodes = materialize(_deduplicate_shingle_sets(doc_sketches), "nodes")
        buckets = materialize(_find_shared_buckets(nodes), "buckets")
        contents = materialize(
            _get_candidate_contents(texts, nodes, buckets), "contents"
        )

        edges = _confirm(
            _group_by_leader(buckets, contents, likeness), contents, likeness
        )
        extra_edges = _confirm(
            _find_unresolved_groups(buckets, contents, edges, likeness),
            contents,
            likeness,
        )
        labelled = nodes.join(connected_components(edges.union(extra_edges)), "node")
        labelled = materialize(
            labelled.select("fingerprint", "first_id", "component"), "labels"
        )

        min_ids = labelled.groupBy("component").agg(
            F.min("first_id").alias("linked_id")
        )
        linked_nodes = labelled.drop("first_id").join(
            prepare_skew_join(min_ids, "component"), "component"
        )
        clusters = nodes.join(linked_nodes, "fingerprint", "left").select(
            "fingerprint", least("first_id", "linked_id").alias("class_id")
        )
        component_id = coalesce("class_id", "doc_id")
        result = doc_sketches.join(
            prepare_skew_join(clusters, "fingerprint"), "fingerprint", "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            *ROW_KEY,
        )
        return persist_result(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from ``cluster_near_duplicates``, with all columns unchanged.

    Among rows with the same id and text, the one whose other columns sort first as JSON is kept.
    Distinct texts that share their cluster's smallest id are all kept.

    Only rows with the same id and text are aggregated. Other texts are not shuffled if the keys of
    the rows to drop are small enough to broadcast, and are shuffled once otherwise.
    """
    join_keys = list(ROW_KEY)
    with scratch_scope() as persist_result:
        key_counts = (
            cluster_near_duplicates(docs, likeness).groupBy(*join_keys, "kept").count()
        )
        duplicates = persist_result(
            key_counts.filter(~col("kept") | (col("count") > 1)), "copies"
        )
    rows = pack_rows(docs)
    unique_rows = rows.join(
        broadcast_if_small(duplicates.select(join_keys)), join_keys, "left_anti"
    )
    duplicate_rows = rows.join(
        broadcast_if_small(duplicates.filter("kept").select(join_keys)),
        join_keys,
        "left_semi",
    )
    tiebreaker = to_json(col("row").withField("text", lit("")))
    deduplicated = (
        prepare_skew_join(duplicate_rows, *join_keys)
        .groupBy(join_keys)
        .agg(min_by("row", tiebreaker).alias("row"))
    )
    return unique_rows.unionByName(deduplicated).select("row.*")
