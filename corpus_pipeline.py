"""Build training batches from raw documents: filter, deduplicate, mask secrets, mix and pack.

Each stage consumes the previous stage's output. All but the last preserve the input columns. See
the operators' docstrings for how nulls, empty texts and duplicate rows are handled. Every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from searoom.llm.batches import use_small_batches
from searoom.llm.host_quality import drop_low_quality_documents
from searoom.llm.mixing import mix_documents, round_robin_weights
from searoom.llm.near_duplicates import drop_near_duplicates
from searoom.llm.packing import assign_batches
from searoom.llm.queries import SOURCE_WEIGHTS, load
from searoom.llm.secret_scan import MASK, redact_secrets
from searoom.llm.token_counts import count_tokens, read_vocabulary
from searoom.sources.scratch import drop_scratch_tables, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule or come from a blocked source."""
    return drop_low_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle similarity >= 80%), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for masked texts. No documents are dropped."""
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to give each source its target share of words."""
    return mix_documents(docs, round_robin_weights(*SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence of each document copy to a batch."""
    with use_small_batches(spark):
        return assign_batches(count_tokens(docs, read_vocabulary()))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory.

    Each result is stored as Parquet in the shared scratch directory until the next stage finishes.
    """
    docs, previous_tables = load(spark, sf_dir), []
    for name, stage in STAGES:
        with scratch_scope() as persist:
            docs = persist(stage(spark, docs, sf_dir), name)
        drop_scratch_tables(*previous_tables)
        previous_tables = [docs]
    return docs
