import numpy as np
import pytest
from pyspark.sql.functions import lit

from searoom.llm import byte_network, queries
from searoom.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
    numbered,
    create_edge_case_df,
    generate_text,
    count_row_values,
)

SYLLABLES = {
    "aa": "ka lo mi ne su ra",
    "bb": "sch tz öl ung ei pf",
    "cc": "да ни ко ве ру",
}
FAST_TRAINING = TrainingConfig(steps=80)
LABELLED_DOCUMENTS = [
    make_document(doc_id, generate_text(doc_id, 40, syllables), lang=lang)
    for lang, syllables in SYLLABLES.items()
    for doc_id in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, LABELLED_DOCUMENTS), FAST_TRAINING
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.languages(spark, sample_dir).join(
        queries.load(spark, sample_dir), "doc_id"
    )
    held_out = (
        predictions_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert 200 < len(held_out) < 300
    assert np.mean([row.lang == row.lang_pred for row in held_out]) >= 0.98
    assert all(0 <= row.score <= 1 for row in held_out)


def test_gradients_match_finite_differences():
    windows, labels = byte_network.split_into_windows(
        [generate_text(seed, 8).encode() for seed in range(3)]
    )
    trained_network = byte_network.train_network(
        windows, labels, filters_per_width=2, steps=1, seed=0
    )
    # Adding noise to the unused filter weights breaks ties, where max pooling is not differentiable.
    sample_noise = np.random.default_rng(1).normal
    network = {
        name: weights + sample_noise(0, 0.1, weights.shape)
        for name, weights in trained_network.items()
    }

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = byte_network.class_probabilities(
            {**network, name: network[name] + delta}, windows
        )
        return -np.log(probabilities[np.arange(len(labels)), labels]).mean()

    for name, gradient in byte_network.loss_gradients(network, windows, labels).items():
        step = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        expected = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("length", [0, 1, 62, 63, 64, 65, 500])
def test_windows_cover_every_byte_once(length):
    text = generate_text(0, 200).replace("\n", " ").encode()[:length]
    windows, text_indices = byte_network.split_into_windows([b"first", text])
    covered_bytes = windows[text_indices == 1, : byte_network.STRIDE].tobytes()
    assert covered_bytes.rstrip() == (b" " + text).rstrip()


def test_prediction_aggregates_over_full_text(spark, model):
    text = generate_text(1, 1000, SYLLABLES["aa"]) + generate_text(
        2, 5000, SYLLABLES["bb"]
    )
    (row,) = identify_languages(
        create_documents_df(spark, numbered([text])), model
    ).collect()
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.9


def test_training_ignores_ids_duplicates_and_row_order(spark, model):
    shuffled_df = (
        create_documents_df(spark, LABELLED_DOCUMENTS[::-1] * 2)
        .withColumn("doc_id", lit(None))
        .repartition(5)
    )
    retrained_model = train_language_model(shuffled_df, FAST_TRAINING)
    assert all(
        np.array_equal(retrained_model.network[name], model.network[name])
        for name in model.network
    )


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_df(spark)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df, FAST_TRAINING)
    )
    results = count_row_values(predictions_df, "doc_id", "lang_pred", "score")
    assert results.total() == len(EDGE_CASE_ROWS) and results[1, "xx", 1.0] == 2
    assert {
        doc_id for doc_id, *prediction in results if prediction == ["und", 0.0]
    } == {4, 5, 6, 8, None}


def test_handles_empty_inference_and_training_input(spark, model):
    empty_df = create_documents_df(spark, [])
    assert identify_languages(empty_df, model).isEmpty()
    predictions_df = identify_languages(
        create_documents_df(spark, LABELLED_DOCUMENTS), train_language_model(empty_df)
    )
    assert count_row_values(predictions_df, "lang_pred", "score") == {
        ("und", 0.0): len(LABELLED_DOCUMENTS)
    }
