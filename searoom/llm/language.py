"""Language identification using a byte-level CNN trained on the corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from searoom.llm.batches import map_texts
from searoom.llm.byte_network import (
    IS_LETTER,
    class_probabilities,
    split_into_windows,
    train_network,
)
from searoom.llm.optimiser import Parameters
from searoom.llm.rows import select_id_and_text

UNDETERMINED = "und"
LETTER = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits (documents and characters per document) and training hyperparameters."""

    sample_documents: int = 8000
    excerpt_chars: int = 512
    filters_per_width: int = 16
    steps: int = 500
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: list[str]
    network: Parameters


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample deduplicated excerpts at random offsets, roughly balanced across languages."""
    texts = labelled_docs.select(
        *[col(name).cast("string") for name in ("text", "lang")]
    ).filter(col("lang").isNotNull() & col("text").rlike(LETTER))
    language_counts = texts.groupBy("lang").count().orderBy(desc("count"), "lang")
    language_counts = broadcast(language_counts.limit(config.sample_documents))
    text_hash = pmod(xxhash64("text", lit(config.seed)), 1 << 53)
    # A uniform hash scaled by the language's row count approximates the text's rank within it.
    rank = text_hash / (1 << 53) * col("count")
    offset = text_hash % greatest(length("text") - config.excerpt_chars + 1, lit(1))
    excerpt = substring("text", offset.cast("int") + 1, config.excerpt_chars)
    return (
        texts.join(language_counts, "lang")
        .filter(rank < config.sample_documents)
        .select(rank.alias("rank"), "lang", excerpt.cast("binary").alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(config.sample_documents)
        .toArrow()
    )


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample limited by ``config``.

    Rows with a null language or no letters are skipped, and duplicate texts count once.
    The model depends on the seed, but not on ids, other columns or row order. If there are no
    usable rows, an empty model is returned.
    """
    sample = _sample_excerpts(labelled_docs, config)
    if not sample.num_rows:
        return LanguageModel([], {})
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = split_into_windows(sample["excerpt"].to_pylist())
    network = train_network(
        windows,
        labels[text_indices],
        config.filters_per_width,
        config.steps,
        config.seed,
    )
    return LanguageModel(list(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang_pred`` and ``score`` from each document's text alone, without a shuffle.

    Window probabilities are averaged, weighted by letter count, and the score is the highest
    average. Ties go to the language that sorts first. Text that is null or has no letters gets
    ``und`` with a score of 0, as does all text if the model is empty.
    Returns one row per input row, including duplicates and null ids; other columns are ignored.
    """

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        windows, text_indices = split_into_windows(texts.cast(pa.binary()).to_pylist())
        weights = np.maximum(IS_LETTER[windows].sum(axis=1, keepdims=True), 1e-9)
        offsets = np.searchsorted(text_indices, np.arange(len(texts)))
        scores = np.add.reduceat(
            class_probabilities(model.network, windows) * weights, offsets
        )
        return {
            "language": np.array(model.languages, object)[scores.argmax(axis=1)],
            "share": scores.max(axis=1) / scores.sum(axis=1),
        }

    texts = select_id_and_text(
        docs, col("text").cast("string").rlike(LETTER).alias("has_letter")
    )
    if model.languages:
        predictions = map_texts(texts, predict_batch, "language string, share double")
    else:
        predictions = texts.withColumns(
            {"language": lit(UNDETERMINED), "share": lit(0.0)}
        )
    return predictions.select(
        "doc_id",
        when(col("has_letter"), col("language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("has_letter"), col("share")).otherwise(0.0).alias("score"),
    )
