"""Classify tokens for the clause grammar and learn additional insult stems from labelled data."""

import math
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    explode,
    least,
    left,
    lit,
    sequence,
    transform,
    when,
)

from searoom.llm.batches import map_texts
from searoom.llm.clause_grammar import Kind
from searoom.sources.scratch import materialize

TOKEN = re.compile(r"\w+(?:'\w+)?|[.!?;\n,:\"“”„«»]")

# Common words and punctuation for each token class in English, French, German and Spanish.
SEED_WORDS = {
    Kind.INSULT: """idiot idiots stupid moron morons loser losers scum trash pathetic worthless
        disgusting clown dumb imbecile jerk bastard crétin abruti connard imbécile dummkopf
        trottel arschloch idiota estúpido imbécil""",
    Kind.THREAT: """kill murder hurt stab shoot strangle punch tuer frapper töten umbringen
        matar matarte""",
    Kind.TARGET: "you you're your yourself him her them tu toi vous dich dir euch tú eres usted",
    Kind.NEGATION: """not no never nobody don't doesn't didn't isn't aren't wasn't won't wouldn't
        can't pas jamais nicht kein keine nie nunca""",
    Kind.REPORT: """said says told wrote called claimed reported quoted dit écrit sagte schrieb
        nannte dijo escribió llamó""",
    Kind.QUOTE: '" “ ” „ « »',
    Kind.PAUSE: ", :",
    Kind.END: ". ! ? ; but mais aber pero",
}
SEEDS = {word: kind for kind, words in SEED_WORDS.items() for word in words.split()}
SEEDS["\n"] = Kind.END

# A stem is a word prefix. A stem with a trailing space matches only that exact word.
MIN_STEM, MAX_STEM = 3, 16
# Minimum ratio of a stem's frequency in toxic texts to clean texts to qualify as an insult.
MIN_RATE_RATIO = 10
MAX_CANDIDATES = 5000


def tokenise(text: str) -> list[str]:
    """Split text into lowercase word and punctuation tokens."""
    return TOKEN.findall(text.lower().replace("’", "'"))


class Lexicon:
    """A token classifier based on the seed words and additional insult stems."""

    def __init__(self, insult_stems: Iterable[str] = ()) -> None:
        self.insult_stems = sorted(insult_stems)
        self._insult = re.compile("|".join(map(re.escape, self.insult_stems)) or "(?!)")

    def classify(self, tokens: set[str]) -> dict[str, Kind]:
        """Map each token to its class, omitting plain words."""
        learned = {
            token: Kind.INSULT for token in tokens if self._insult.match(token + " ")
        }
        return learned | {token: SEEDS[token] for token in tokens & SEEDS.keys()}


def _explode_stems(word_col: str) -> Column:
    padded_word = concat(word_col, lit(" "))
    lengths = sequence(lit(MIN_STEM), least(F.length(padded_word), lit(MAX_STEM)))
    stems = transform(lengths, lambda length: left(padded_word, length))
    return explode(when(F.length(padded_word) >= MIN_STEM, stems)).alias("stem")


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio against the null of equal toxic and clean stem rates."""
    rate = np.clip(n_toxic / (n_toxic + n_clean + 1e-9), base_rate, 1 - 1e-9)
    return n_toxic * np.log(rate / base_rate) + n_clean * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _select_stems(
    occurrences: pa.Table, base_rate: float, min_score: float
) -> list[str]:
    """Take the most telling stem, again and again. A text counts the less, the more is found in it.

    So the other words of a toxic text do not become insults because the text has many near copies.
    """
    stems, first_indices, stem_ids = np.unique(
        occurrences["stem"].to_numpy(), True, True
    )
    _, text_ids = np.unique(occurrences["example"].to_numpy(), return_inverse=True)
    counts = occurrences["count"].to_numpy()
    clean_counts = occurrences["in_clean"].to_numpy()[first_indices]
    is_candidate = np.bincount(stem_ids) > 1
    coverage = np.zeros(len(text_ids))
    selected = []
    while is_candidate.any():
        weighted_counts = np.bincount(stem_ids, counts / (1 + coverage[text_ids]))
        scores = (
            _log_likelihood_ratio(weighted_counts, clean_counts, base_rate)
            * is_candidate
        )
        best = scores.argmax()
        if scores[best] < min_score:
            break
        # Break ties by choosing the longest stem, which gives the fewest false positives.
        best = max(
            np.flatnonzero(scores == scores[best]), key=lambda index: len(stems[index])
        )
        selected.append(stem := stems[best])
        coverage[text_ids[stem_ids == best]] += counts[stem_ids == best]
        is_candidate &= [
            not (stem.startswith(other) or other.startswith(stem)) for other in stems
        ]
    return selected


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn stems that indicate toxicity from a bounded table of ``example, toxic, text``.

    Stems are counted in Spark. Only occurrences of the top ``MAX_CANDIDATES`` are collected.
    """

    def extract_distinct_words(texts: pa.Array) -> dict[str, list]:
        return {"words": [list(set(tokenise(text))) for text in texts.to_pylist()]}

    tokenised = map_texts(examples, extract_distinct_words, "words array<string>")
    words = materialize(
        tokenised.select("example", "toxic", explode("words").alias("word")), "words"
    )
    count_exprs = [
        count_if("toxic").alias("in_toxic"),
        count_if(~words.toxic).alias("in_clean"),
    ]
    total_toxic, total_clean = words.agg(*count_exprs).first()
    if not total_toxic or not total_clean:
        return Lexicon()

    word_stem_counts = (
        words.groupBy("word")
        .agg(*count_exprs)
        .select(_explode_stems("word"), "in_toxic", "in_clean")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("in_toxic", "in_clean")]
    expected_count = (col("in_clean") + 0.5) * total_toxic / total_clean
    excess_count = col("in_toxic") - MIN_RATE_RATIO * expected_count
    candidates = (
        word_stem_counts.groupBy("stem").agg(*sum_exprs).filter(excess_count > 0)
    )
    candidates = candidates.orderBy(excess_count.desc(), "stem").limit(MAX_CANDIDATES)
    occurrences = (
        words.filter("toxic")
        .select("example", _explode_stems("word"))
        .join(broadcast(candidates), "stem")
        .groupBy("stem", "in_clean", "example")
        .count()
        .toArrow()
        .sort_by([("stem", "ascending"), ("example", "ascending")])
    )
    # The score threshold corrects for multiple comparisons, with one test per word in toxic texts.
    return Lexicon(
        _select_stems(
            occurrences,
            total_toxic / (total_toxic + total_clean),
            math.log(total_toxic),
        )
    )
