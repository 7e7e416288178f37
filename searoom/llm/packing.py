"""Batch sequences by length bucket to minimise padding within a token budget."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from searoom.llm.rows import expand_copies, row_key, with_offsets
from searoom.sources.scratch import materialize
from searoom.sources.stored import create_local_df

BUCKET_SCHEMA = (
    "length long, bucket int, padded_length long, batch_size long, first_batch long"
)


@dataclass(frozen=True)
class BatchConfig:
    """Maximum sequence length, token budget per batch (including padding), and number of buckets."""

    max_length: int = 2048
    token_budget: int = 32_768
    buckets: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "A batch must have a bucket, and room for the longest sequence"
            )


def optimal_boundaries(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return the upper bounds of at most ``num_buckets`` length buckets that minimise padding.

    Uses dynamic programming: ``cost[k, j]`` is the minimum padded token count for the ``j``
    shortest lengths in ``k`` buckets. Ties go to the smaller bounds.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    num_buckets = min(num_buckets, len(lengths))
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_split = np.zeros_like(cost)
    for end, bound in enumerate(lengths, start=1):
        split_costs = cost[:-1, :end] + bound * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_split[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)

    bounds, end = [], len(lengths)
    for bucket in range(num_buckets, 0, -1):
        bounds.append(lengths[end - 1])
        end = best_split[bucket, end]
    return bounds[::-1]


def _assign_length_buckets(
    histogram: Mapping[int, int], config: BatchConfig
) -> list[dict]:
    rows, lower, first_batch = [], 0, 0
    for bucket, upper in enumerate(optimal_boundaries(histogram, config.buckets)):
        lengths = [length for length in histogram if lower < length <= upper]
        batch_size = config.token_budget // upper
        bucket_fields = dict(
            bucket=bucket,
            padded_length=upper,
            batch_size=batch_size,
            first_batch=first_batch,
        )
        rows += [{"length": length, **bucket_fields} for length in lengths]
        first_batch += (
            sum(histogram[length] for length in lengths) + batch_size - 1
        ) // batch_size
        lower = upper
    return rows


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    """Split documents into sequences. Duplicates are aggregated into one row with a ``count``."""
    n_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    documents = token_counts.groupBy(
        "doc_id", *row_key("n_tokens"), n_tokens.alias("n_tokens")
    ).count()
    starts = sequence(lit(0), greatest(col("n_tokens") - 1, lit(0)), lit(max_length))
    length = least(col("n_tokens") - col("token_start"), lit(max_length))
    return documents.withColumn("token_start", explode(starts)).withColumn(
        "length", length
    )


def assign_batches(
    token_counts: DataFrame, config: BatchConfig = BatchConfig(), seed: int = 0
) -> DataFrame:
    """Split ``doc_id, n_tokens`` rows into sequences and assign each a ``batch_id`` and ``slot``.

    A sequence covers ``length`` tokens starting at ``token_start`` and is padded to its bucket's
    upper bound. Batches are filled in a seeded order; only a bucket's last batch can be partial.

    Long documents are split without dropping tokens. A document with a zero or null token count
    yields one row with length 0 and no batch. Duplicate rows are all packed and distinguished by
    ``copy``. Ids may be null, other columns are ignored, and empty input gives an empty result.
    """
    sequences = materialize(
        _split_into_sequences(token_counts, config.max_length), "sequences"
    )
    histogram = (
        sequences.filter(col("length") > 0).groupBy("length").agg(F.sum("count"))
    )
    # Safe to collect and broadcast: the histogram and lookup table have at most ``max_length`` rows.
    bucket_rows = _assign_length_buckets(dict(histogram.collect()), config)
    buckets = broadcast(
        create_local_df(token_counts.sparkSession, bucket_rows, BUCKET_SCHEMA)
    )
    bucketed = with_offsets(
        sequences.join(buckets, "length"), "bucket", col("count"), seed
    )
    empty_sequences = sequences.filter(col("length") == 0)
    position = col("offset") + col("copy")
    batch_id = col("first_batch") + call_function("div", position, col("batch_size"))
    return expand_copies(
        bucketed.unionByName(empty_sequences, allowMissingColumns=True)
    ).select(
        "doc_id",
        "copy",
        "token_start",
        "length",
        "bucket",
        "padded_length",
        batch_id.alias("batch_id"),
        (position % col("batch_size")).alias("slot"),
    )
