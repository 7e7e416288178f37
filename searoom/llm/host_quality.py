"""Document quality rules and blocking of hosts with high failure rates.

A host's raw failure rate is noisy when it has few documents, so rates are shrunk towards a beta
prior estimated from all hosts (empirical Bayes) before the threshold is applied.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from searoom.llm.expressions import WORD
from searoom.llm.rows import ROW_KEY, select_id_and_text, row_key, pack_rows
from searoom.operators.joins import broadcast_if_small
from searoom.sources.scratch import scratch_scope, materialize

SYMBOL = r"[#*$%&|<>]"

# Bounds on the prior's effective sample size, in documents per host.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum allowed host failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.3
    max_duplicate_line_share: float = 0.5
    min_mean_word_length: float = 2.0
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on a host's failure rate, given by its mean and effective sample size."""

    mean: float
    strength: float


def _filter_adjacent_duplicates(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        sorted_col,
        lambda item, i: (key(item) == key(get(sorted_col, i + 1)))
        | (key(item) == key(get(sorted_col, i - 1))),
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Count the ``words`` covered by a trigram that occurs more than once in the same text.

    Sorting makes equal trigrams adjacent. Each trigram's hash and position are packed into a long
    and sorted first, so only the few trigrams with duplicate hashes are compared as strings.
    """
    words = col("words")

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    starts = when(size(words) > 2, sequence(lit(0), size(words) - 3))
    packed = transform(
        starts, lambda i: shiftleft(F.hash(*get_trigram(i)).cast("long"), 32) + i
    )
    candidates = _filter_adjacent_duplicates(
        "hashes", lambda item: shiftright(item, 32)
    )
    duplicates = _filter_adjacent_duplicates("windows", lambda item: item["text"])
    positions = flatten(
        transform(duplicates, lambda x: sequence(x["start"], x["start"] + 2))
    )
    return (
        df.withColumn("hashes", sort_array(packed))
        .withColumn("windows", sort_array(transform(candidates, unpack_trigram)))
        .withColumn(
            "n_repeat_words", coalesce(array_size(array_distinct(positions)), lit(0))
        )
    )


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the metrics used by the quality rules. No text is shuffled."""
    array_columns = {
        "words": regexp_extract_all("text", lit(WORD), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
    }
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
    }
    return _with_repeated_word_count(texts.withColumns(array_columns)).select(
        *texts.drop("text").columns,
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
    )


def _base_failure_conditions(rules: QualityRules) -> dict[str, Column]:
    word_count = col("n_words")
    return {
        "short": word_count < rules.min_words,
        "repetitive": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * word_count,
    }


def _failed_rules(rules: QualityRules) -> Column:
    word_count = col("n_words")
    char_count = col("word_chars")
    conditions = {
        **_base_failure_conditions(rules),
        "symbols": col("n_symbols") > rules.max_symbols_per_word * word_count,
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
        "word_length": ~char_count.between(
            rules.min_mean_word_length * word_count,
            rules.max_mean_word_length * word_count,
        ),
    }
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def extract_domain(source: Column) -> Column:
    """Return the URL's host, or the value itself if not a URL, lowercased and without ``www.``."""
    host = regexp_extract(
        source, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    domain = lower(coalesce(nullif(host, lit("")), source, lit("")))
    return regexp_replace(domain, r"^www\.", "")


def estimate_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta distribution to ``host_failures / host_documents`` by the method of moments.

    Hosts are weighted equally regardless of size. The sampling variance expected for these host
    sizes is subtracted; the lower the remaining variance, the stronger the prior.
    """
    rate = col("host_failures") / col("host_documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_documents"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, MAX_PRIOR_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))


def evaluate_hosts(host_stats: DataFrame, max_failure_rate: float) -> DataFrame:
    """Add each host's posterior mean failure rate and a flag for whether it is blocked.

    A host is blocked if its rate exceeds the threshold and is more than two posterior standard
    deviations above the prior mean. No hosts are blocked in a uniformly low-quality corpus.
    """
    prior = estimate_prior(host_stats)
    posterior_strength = col("host_documents") + prior.strength
    rate = (col("host_failures") + prior.mean * prior.strength) / posterior_strength
    is_outlier = (
        rate - 2 * sqrt(rate * (1 - rate) / (posterior_strength + 1)) > prior.mean
    )
    return host_stats.withColumns(
        {
            "host_rate": F.round(rate, 9),
            "host_blocked": (rate > max_failure_rate) & is_outlier,
        }
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return each document's metrics, failed rules, host status and ``kept`` flag.

    ``source_col`` names the URL or host column. A document is kept if it passes every rule and its
    host is not blocked. ``base_failed`` flags documents that are too short or too repetitive.

    Returns one row per input row, and duplicates count towards host totals. Null or empty text has
    zero counts and fails as short; long text is never truncated. Documents without a host are
    checked against the document rules only. Ids may be null, and other columns are ignored.
    """
    host = extract_domain(col(source_col).cast("string")).alias("host")
    metrics = materialize(
        _compute_text_metrics(select_id_and_text(docs, host, *row_key())),
        "quality-counts",
    )
    is_short, is_repetitive = _base_failure_conditions(rules).values()
    evaluated_docs = metrics.withColumns(
        {"base_failed": is_short | is_repetitive, "failed_rules": _failed_rules(rules)}
    )
    has_failed = col("failed_rules") != ""
    host_stats = (
        evaluated_docs.filter(col("host") != "")
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(has_failed).alias("host_failures"),
        )
    )
    evaluated_hosts = evaluate_hosts(
        materialize(host_stats, "hosts"), rules.max_host_failure_rate
    )
    # Spark broadcasts the materialized host table if small, and otherwise splits skewed partitions.
    return (
        evaluated_docs.join(evaluated_hosts, "host", "left")
        .fillna(False, ["host_blocked"])
        .withColumn("kept", ~has_failed & ~col("host_blocked"))
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows kept by ``evaluate_documents``, preserving duplicates and all columns."""
    join_keys = [*ROW_KEY, "host_hash"]
    with scratch_scope() as persist:
        rejected = evaluate_documents(docs, rules, source_col).filter(~col("kept"))
        rejected = (
            rejected.withColumn("host_hash", xxhash64("host"))
            .select(*join_keys)
            .distinct()
        )
        rejected = persist(rejected, "rejected")
    host = extract_domain(col("row")[source_col].cast("string"))
    packed_rows = pack_rows(docs).withColumn("host_hash", xxhash64(host))
    return packed_rows.join(
        broadcast_if_small(rejected), join_keys, "left_anti"
    ).select("row.*")
