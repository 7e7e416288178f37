"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of fixed-size blocks of words, split evenly across shards. Apportioning the blocks
gives each source an integer quota in every shard. A source's documents are concatenated in a seeded
order and split into blocks. Shards take consecutive ranges of these blocks, wrapping around when a
source is repeated.

Unpartitioned windows only run over one row per source, never over documents.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from searoom.llm.expressions import WORD
from searoom.llm.rows import (
    ROW_KEY,
    expand_copies,
    select_id_and_text,
    row_key,
    with_offsets,
    pack_rows,
)
from searoom.sources.scratch import scratch_scope, materialize

# Blocks are sized so that the smallest target spans this many, which bounds its rounding error.
MIN_BLOCKS_PER_SOURCE = 1000


@dataclass(frozen=True)
class MixRules:
    """Mix settings: size as a fraction of the corpus, repeat limit, and shard and block layout."""

    share: float = 1.0
    max_repeats: int = 3
    shards: int = 64
    max_block_words: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_repeats, self.shards, self.max_block_words) < 1
        ):
            raise ValueError(
                "The share must not be negative, and all counts must be positive"
            )


class MixPlan(NamedTuple):
    """Block quotas per shard and source, the word ranges that fill them, and per-document totals."""

    quotas: DataFrame
    segments: DataFrame
    documents: DataFrame


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted in code-point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def compute_source_targets(
    sources: DataFrame, weight: Column, rules: MixRules
) -> DataFrame:
    """Add a ``target`` word count per source, proportional to weight and capped by the repeat limit.

    Redistributing the excess from capped sources leaves all others with the same number of words
    per unit of weight (``level``). Sources reach their cap in order of limit / weight, so the final
    level is the maximum over all prefixes of that order.
    """
    weighted = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    limit = when(col("weight") > 0, rules.max_repeats * col("source_size")).otherwise(0)
    ordered_window = Window.orderBy(try_divide(limit, col("weight")), "source")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return (
            F.sum(value).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
            - value
        )

    remaining_words = rules.share * F.sum("source_size").over(
        full_window
    ) - sum_preceding(limit)
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding(col("weight"))
    target = least(
        limit.cast("double"), col("weight") * F.max("level").over(full_window)
    )
    levels = weighted.withColumn("level", try_divide(remaining_words, remaining_weight))
    return levels.withColumn("target", target).drop("level")


def allocate_quotas(targets: DataFrame, num_blocks: int, num_shards: int) -> DataFrame:
    """Return the block range (``first_block``, ``blocks``) for each ``source_key`` and ``shard``.

    A source's k-th block has the quotient ``target / (2k - 1)``, and shards are filled sequentially
    in descending quotient order. Only blocks near a shard boundary are enumerated: with n sources
    and h blocks, a source gets at least its rounded share of h - n/2 and at most that of h + n/2.
    Ties are broken by source key.
    """
    active_sources = targets.filter(col("target") > 0)
    num_sources, total_target = active_sources.agg(count("*"), F.sum("target")).first()
    share = col("target") / (total_target or 1.0)
    margin = num_sources / 2 + 1
    shard_ends = lit(
        [num_blocks * (i + 1) // num_shards for i in range(num_shards)]
    ).cast("array<long>")
    shard_end = col("house")
    block_number = col("seat")
    min_blocks = greatest(floor(share * (shard_end - margin) + 0.5), lit(0))
    max_blocks = floor(share * (shard_end + margin) + 0.5) + 1

    shard_window = Window.partitionBy("shard")
    quotient = col("target") / (2 * block_number - 1)
    rank = row_number().over(shard_window.orderBy(quotient.desc(), "source_key"))
    remaining_blocks = shard_end - F.sum(
        when(block_number == min_blocks + 1, min_blocks)
    ).over(shard_window)
    cumulative_quotas = (
        active_sources.select(
            "source_key", "target", posexplode(shard_ends).alias("shard", "house")
        )
        .withColumn("seat", explode(sequence(min_blocks + 1, max_blocks)))
        .withColumn(
            "won", when(rank <= remaining_blocks, block_number).otherwise(min_blocks)
        )
        .groupBy("shard", "source_key")
        .agg(F.max("won").alias("won"))
    )
    first_block = lag("won", 1, 0).over(
        Window.partitionBy("source_key").orderBy("shard")
    )
    return cumulative_quotas.select(
        "source_key",
        "shard",
        first_block.alias("first_block"),
        (col("won") - first_block).alias("blocks"),
    ).filter(col("blocks") > 0)


def _join_documents_to_quotas(
    doc_offsets: DataFrame, quotas: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    """Left join documents to overlapping quotas; unmatched documents get a null shard.

    Both sides are word ranges within a source. The range join uses bins (``cell``) about one quota
    long as a join key, and counts each overlap only in the bin where it starts.
    """

    def bin_index(position: Column) -> Column:
        return call_function("div", position, col("cell_words"))

    def explode_bins(start: Column, stop: Column) -> Column:
        return explode(sequence(bin_index(start), bin_index(greatest(start, stop - 1))))

    doc_start = (
        col("offset") + col("copy") * col("size") + col("epoch") * col("source_size")
    )
    doc_stop = doc_start + col("size")
    quota_start = col("first_block") * block_words
    quota_stop = quota_start + col("blocks") * block_words
    overlap_start = greatest(doc_start, quota_start)
    overlap_stop = least(doc_stop, quota_stop)

    epochs = explode(sequence(lit(0), lit(max_repeats - 1)))
    binned_docs = doc_offsets.withColumn("epoch", epochs).withColumn(
        "cell", explode_bins(doc_start, doc_stop)
    )
    binned_quotas = quotas.select(
        col("source_key").alias("quota_source"),
        explode_bins(quota_start, quota_stop).alias("quota_cell"),
        "shard",
        "first_block",
        "blocks",
    )
    join_conditions = [
        col("source_key") == col("quota_source"),
        col("cell") == col("quota_cell"),
        (overlap_start < overlap_stop) & (bin_index(overlap_start) >= col("cell")),
    ]
    is_matched = col("shard").isNotNull()
    return binned_docs.join(binned_quotas, join_conditions, "left").withColumns(
        {
            "word_start": when(is_matched, overlap_start - doc_start),
            "words": when(is_matched, overlap_stop - overlap_start),
        }
    )


def plan_mix(docs: DataFrame, weight: Column, rules: MixRules = MixRules()) -> MixPlan:
    """Assign word ranges of documents to the shards of the mix.

    ``weight`` is an expression over ``source`` and ``source_size``; sources with a null or
    non-positive weight are excluded. In ``documents``, ``taken`` is the number of words a document
    contributes, including repeats. Each source's total is within about one block of its target,
    and only the document where its last quota ends is partially included. The result does not
    depend on row order.

    ``documents`` has one row per input row; duplicate rows are separate documents, distinguished by
    ``copy``. A null source is treated as a regular source. Null or empty texts have size 0, texts
    are counted without truncation, ids may be null, and other columns are ignored.
    """
    source = col("source").cast("string")
    source_key = coalesce(concat(lit("+"), source), lit("null")).alias("source_key")
    word_count = regexp_count("text", lit(WORD)).cast("long").alias("size")
    texts = select_id_and_text(docs, source, source_key, *row_key())
    doc_sizes = materialize(
        texts.groupBy(*texts.drop("text").columns, word_count).count(), "sizes"
    )

    total_words = col("size") * col("count")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum(total_words).alias("source_size")
    )
    targets = materialize(compute_source_targets(sources, weight, rules), "targets")
    total_target, min_target = (
        targets.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    block_words = int(
        min(max((min_target or 0) / MIN_BLOCKS_PER_SOURCE, 1), rules.max_block_words)
    )
    num_blocks = round(round(total_target or 0) / block_words)
    targets = targets.withColumn("cell_words", floor(col("target") / rules.shards) + 1)
    quotas = allocate_quotas(targets, num_blocks, rules.shards).join(
        targets, "source_key"
    )

    doc_offsets = expand_copies(
        with_offsets(doc_sizes, "source_key", total_words, rules.seed)
    )
    doc_offsets = doc_offsets.join(targets.drop("source"), "source_key")
    segments = _join_documents_to_quotas(
        doc_offsets, quotas, block_words, rules.max_repeats
    )
    id_cols = ["doc_id", *ROW_KEY, "copy", "source"]
    return MixPlan(
        quotas.select(
            "shard", "source", "blocks", lit(block_words).alias("block_words")
        ),
        segments.dropna(subset="shard").select(
            "shard", *id_cols, "epoch", "word_start", "words"
        ),
        segments.groupBy(*id_cols, "size", "source_size", "target").agg(
            coalesce(F.sum("words"), lit(0)).alias("taken"),
            F.min("shard").alias("first_shard"),
        ),
    )


def mix_documents(
    docs: DataFrame, weight: Column, rules: MixRules = MixRules()
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` selects it, with all columns unchanged.

    Texts are never split: the one partially included document per source is rounded to the nearest
    number of copies. Documents with no words are never selected.
    """
    join_keys = [*ROW_KEY, "source_hash"]
    with scratch_scope() as persist_result:
        planned_docs = plan_mix(docs, weight, rules).documents
        copy_counts = (
            planned_docs.groupBy(*ROW_KEY, xxhash64("source").alias("source_hash"))
            .agg(
                F.round(try_divide(F.sum("taken"), F.sum("size")))
                .cast("int")
                .alias("copies")
            )
            .filter(col("copies") > 0)
        )
        copy_counts = persist_result(copy_counts, "copies")
    rows = pack_rows(docs).withColumn(
        "source_hash", xxhash64(col("row.source").cast("string"))
    )
    selected_rows = rows.join(copy_counts.hint("shuffle_hash"), join_keys)
    return selected_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
