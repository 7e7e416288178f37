"""Score toxicity by matching hostile clauses with a weighted finite-state grammar.

Training uses labels to add insults to the lexicon, fit the weights of the grammar's marks, and
calibrate the mapping from a text's total matched clause weight to a probability.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from searoom.llm.batches import map_texts
from searoom.llm.clause_grammar import PRIOR_WEIGHTS, Grammar, Kind
from searoom.llm.lexicon import Lexicon, learn_lexicon, tokenise
from searoom.llm.optimiser import Parameters, minimise
from searoom.llm.rows import select_id_and_text
from searoom.sources.scratch import scratch_scope, materialize

# Log-odds features: intercept, log1p(total match weight) and log1p(match weight per 100 tokens).
PRIOR = {
    "marks": np.log(list(PRIOR_WEIGHTS.values())),
    "odds": np.array([-4.0, 2.0, 3.0]),
}
PRIOR_VARIANCE = {"marks": 0.25, "odds": 25.0}
# Added to every token count so one match in a very short text does not give an extreme density.
LENGTH_SMOOTHING = 50
TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a lexicon, grammar and weights. Defaults to the untrained prior."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    grammar: Grammar = field(default_factory=Grammar)
    parameters: Parameters = field(default_factory=PRIOR.copy)

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-pattern clause counts and the token count for each text."""
        tokenised = [tokenise(text) for text in texts.to_pylist()]
        kinds = self.lexicon.classify(set().union(*tokenised))
        hostile = {
            token for token, kind in kinds.items() if kind in (Kind.INSULT, Kind.THREAT)
        }
        counts = np.zeros((len(texts), len(self.grammar.patterns)), np.int64)
        default_kind = Kind.WORD
        for row, tokens in enumerate(tokenised):
            if not hostile.isdisjoint(tokens):
                counts[row] = self.grammar.count_matches(
                    kinds.get(t, default_kind) for t in tokens
                )
        return counts, np.array([len(tokens) for tokens in tokenised])

    def probabilities(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given the output of ``match``."""
        features = self._features(self._pattern_weights(counts).sum(axis=1), lengths)
        return (1 + np.tanh((features * self.parameters["odds"]).sum(axis=1) / 2)) / 2

    def loss_gradients(
        self, counts: np.ndarray, lengths: np.ndarray, targets: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the negative log posterior with respect to the parameters."""
        weights = self._pattern_weights(counts)
        total = weights.sum(axis=1)
        residuals = self.probabilities(counts, lengths) - targets
        _, total_coef, density_coef = self.parameters["odds"]
        slopes = total_coef / (1 + total) + density_coef / (
            (lengths + LENGTH_SMOOTHING) / 100 + total
        )
        nll_gradients = {
            "marks": (residuals * slopes) @ weights @ self._marks_of_patterns(),
            "odds": residuals @ self._features(total, lengths),
        }
        return {
            name: gradient
            + (self.parameters[name] - PRIOR[name]) / PRIOR_VARIANCE[name]
            for name, gradient in nll_gradients.items()
        }

    def _marks_of_patterns(self) -> np.ndarray:
        return np.array(
            [
                [mark in pattern for mark in PRIOR_WEIGHTS]
                for pattern in self.grammar.patterns
            ]
        )

    def _pattern_weights(self, counts: np.ndarray) -> np.ndarray:
        return counts * np.exp(self._marks_of_patterns() @ self.parameters["marks"])

    @staticmethod
    def _features(total: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        density = 100 * total / (lengths + LENGTH_SMOOTHING)
        return np.column_stack(
            [np.ones(len(total)), np.log1p(total), np.log1p(density)]
        )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
    )


def _sampling_bias(doc_labels: DataFrame, class_limits: dict[bool, int]) -> float:
    """Return the shift in toxicity log-odds caused by downsampling each class separately."""
    counts = dict(doc_labels.groupBy("toxic").count().collect())
    rates = {
        label: min(limit / counts.get(label, 1), 1)
        for label, limit in class_limits.items()
    }
    return math.log(rates[True] / rates[False])


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, class_limits: dict[bool, int]
) -> DataFrame:
    toxic_sample, clean_sample = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
        for label, limit in class_limits.items()
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select(xxhash64("text", "toxic").alias("example"), "toxic", "text")
        .distinct()
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_clean: int = 6000
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_toxic`` toxic and ``max_clean`` clean ids.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null labels are ignored, an id is toxic if any
    of its labels is, and texts are deduplicated within each class. If either class has no
    examples, the prior model is returned.

    The intercept is corrected for each class's sampling rate (King and Zeng, 2001), so scores are
    comparable regardless of the number of labels.
    """
    doc_labels = _aggregate_labels(labels)
    class_limits = {True: max_toxic, False: max_clean}
    with scratch_scope():
        examples = materialize(
            _sample_examples(docs, doc_labels, class_limits), "examples"
        )
        model = ToxicityModel(learn_lexicon(examples))

        def match_batch(texts: pa.Array) -> dict:
            counts, lengths = model.match(texts)
            return {"counts": list(counts), "length": lengths}

        matched = map_texts(
            examples, match_batch, "counts array<long>, length long"
        ).toArrow()
    matched = matched.sort_by("example")
    counts, lengths, targets = (
        matched[name].to_numpy() for name in ("counts", "length", "toxic")
    )
    if targets.all() or not targets.any():
        return model
    counts = np.stack(counts).astype(float)

    def compute_gradients(parameters: Parameters) -> Parameters:
        return replace(model, parameters=parameters).loss_gradients(
            counts, lengths, targets
        )

    fitted = minimise(PRIOR, compute_gradients, TRAINING_STEPS, rate=0.2)
    corrected_coefs = fitted["odds"] - [_sampling_bias(doc_labels, class_limits), 0, 0]
    return replace(model, parameters={**fitted, "odds": corrected_coefs})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute each document's ``score`` (0 to 1) and match count without a shuffle.

    The score depends only on the text, which is never truncated. All texts without a match,
    including null and empty ones, get the same score. Returns one row per input row, including
    duplicates and null ids. Other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counts, lengths = model.match(texts)
        return {
            "score": model.probabilities(counts, lengths),
            "n_matches": counts.sum(axis=1),
        }

    return map_texts(
        select_id_and_text(docs), score_batch, "score double, n_matches long"
    )
