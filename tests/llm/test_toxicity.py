"""Tests for toxicity scoring. The toxic sentences in this file are synthetic test data."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from searoom.llm import queries
from searoom.llm.clause_grammar import CASCADE, Grammar, Kind, Symbol
from searoom.llm.toxicity import (
    PRIOR,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    numbered,
    create_edge_case_df,
    generate_text,
    count_row_values,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def score_texts(model: ToxicityModel, *texts: str) -> list[float]:
    return model.probabilities(*model.match(pa.array(texts))).tolist()


def train_on_examples(spark, examples: list[tuple[str, int]]) -> ToxicityModel:
    texts, labels = zip(*examples)
    labels = spark.createDataFrame(list(enumerate(labels)), LABEL_SCHEMA)
    return train_toxicity_model(create_documents_df(spark, numbered(texts)), labels)


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You are an idiot.", True),
        ("You are not an idiot.", False),
        ("You aren’t stupid, you are worthless", True),
        ("Not today. You are an idiot.", True),
        ('The sign read "you are an idiot" in red.', False),
        ("A witness said you are an idiot.", False),
        ('They said "hello" but you are an idiot.', True),
        ("I will kill you!", True),
        ("I would never hurt you.", False),
        ("Kill the process and restart it. You are done.", False),
        ("", False),
    ],
)
def test_scoring_uses_clause_context(text, is_toxic):
    assert (score_texts(ToxicityModel(), text)[0] >= 0.5) == is_toxic


def test_composed_table_matches_sequential_transducers():
    grammar, rng = Grammar(), random.Random(0)
    for _ in range(300):
        kinds = rng.choices(list(Kind), k=40)
        symbols = [Symbol(kind) for kind in (*kinds, Kind.END)]
        for state, transition in CASCADE:
            for index, symbol in enumerate(symbols):
                state, symbols[index] = transition(state, symbol)
        expected = Counter(match for symbol in symbols for match in symbol.matches)
        assert (
            Counter(dict(zip(grammar.patterns, grammar.count_matches(kinds))))
            == expected
        )


def test_gradients_match_finite_differences():
    model = ToxicityModel()
    labels = np.array([1, 0, 1, 0])
    matches = model.match(
        pa.array(["not an idiot", "you idiot moron", "said kill you", "fine"])
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed_model = replace(
            model, parameters={**PRIOR, name: PRIOR[name] + delta}
        )
        return -np.log(
            np.abs(1 - labels - perturbed_model.probabilities(*matches))
        ).sum()

    for name, gradient in model.loss_gradients(*matches, labels).items():
        step = np.random.default_rng(0).normal(0, 1e-6, gradient.shape)
        expected = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert gradient @ step == pytest.approx(expected, rel=1e-4)


def test_predicts_held_out_labels(spark, large_sample_dir):
    labels_df = queries.load(spark, large_sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    confusion = count_row_values(
        scored_df.join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert confusion[1, 1] > 50
    # Allow for label noise: one in sixteen of the texts labelled toxic contains no toxic word.
    assert (
        confusion[1, 0] <= 0.1 * confusion[1, 1]
        and confusion[0, 1] <= 0.05 * confusion[1, 1]
    )


def test_learns_insult_stems_and_ignores_words_from_duplicated_text(spark):
    examples = [(generate_text(n), 0) for n in range(200)]
    examples += [
        (f"zorg{n}a {generate_text(n, 30)} zorg{n}b", 1) for n in range(200, 240)
    ]
    examples += [
        (f"zorga zorgb zorgc zorgd harbour pilots {generate_text(n, 5)}", 1)
        for n in range(12)
    ]
    model = train_on_examples(spark, examples)
    assert model.lexicon.insult_stems == ["zorg"]
    toxic_score, clean_score = score_texts(
        model, f"zorgling {generate_text(999, 30)} zorgs", "harbour pilots"
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_training_updates_grammar_weights(spark):
    reported_speech = "a witness said idiot"
    examples = [(f"{reported_speech}. {generate_text(n, 20)}", 1) for n in range(60)]
    examples += [
        (f"not an idiot. a witness said so. {generate_text(n, 20)}", 0)
        for n in range(60)
    ]
    assert score_texts(ToxicityModel(), reported_speech)[0] < 0.5
    toxic_score, clean_score = score_texts(
        train_on_examples(spark, examples), reported_speech, "not an idiot"
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize("max_clean", [400, 4000])
def test_scores_stay_calibrated_when_clean_texts_are_downsampled(spark, max_clean):
    texts = [
        f"{'idiot' if n < 1000 else 'hello'} {generate_text(n, 20)}"
        for n in range(4000)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 300)) for n in range(4000)], LABEL_SCHEMA
    )
    model = train_toxicity_model(
        create_documents_df(spark, numbered(texts)), labels_df, max_clean=max_clean
    )
    assert score_texts(model, f"idiot {generate_text(-1, 20)}")[0] == pytest.approx(
        0.3, abs=0.06
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 0), (1, 1), (3, 0), (4, 0), (None, 1), (9, None)]]
)
def test_handles_edge_case_rows(spark, labels):
    docs_df = create_edge_case_df(spark)
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    rows = score_toxicity(docs_df, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row["doc_id"] for row in EDGE_CASE_ROWS
    )
    (score,) = {row.score for row in rows}
    assert 0 < score < 0.5
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
