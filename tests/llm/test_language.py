"""Tests for the byte-level GRU and language identification, using two synthetic languages."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import queries
from shelfcast.llm.byte_gru import PADDING_ID, ByteGru
from shelfcast.llm.language import LanguageModel, fit_language_model, filter_by_language
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

# Both languages have the same character frequencies, so only character order distinguishes them.
SYLLABLES = {"forth": ["abc", "dé", "fgh"], "back": ["cba", "éd", "hgf"]}
LABELLED_ROWS = [
    (i, generate_text(60, i, SYLLABLES[lang]), lang)
    for i, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents(spark, LABELLED_ROWS), steps=60)


def make_small_network():
    network = ByteGru.untrained(3, 4, np.random.default_rng(0))
    return ByteGru(*(weights.astype(np.float64) for weights in network))


def test_backpropagation_matches_finite_differences():
    network = make_small_network()
    rng = np.random.default_rng(1)
    input_ids = rng.integers(0, 6, (9, 5))
    labels = rng.integers(0, 3, 5)
    input_ids[6:, 2] = PADDING_ID
    _, gradient = network.gradient(input_ids, labels)
    for name, weights in network._asdict().items():
        for _ in range(4):
            delta = 1e-6 * rng.normal(size=weights.shape)
            loss_plus, loss_minus = (
                network._replace(**{name: weights + sign * delta}).gradient(
                    input_ids, labels
                )[0]
                for sign in (1, -1)
            )
            derivative = (getattr(gradient, name) * delta).sum()
            assert derivative == pytest.approx(
                (loss_plus - loss_minus) / 2, rel=1e-4, abs=1e-14
            )


def test_network_is_bidirectional_and_ignores_padding():
    network = make_small_network()
    baseline, padded, first_changed, last_changed = (
        network.label(np.array(input_ids)[:, None])
        for input_ids in (
            [1, 2, 3],
            [1, 2, 3, PADDING_ID, PADDING_ID],
            [9, 2, 3],
            [1, 2, 9],
        )
    )
    assert np.allclose(baseline.sum(axis=0), 1)
    assert np.allclose(padded[:, :3], baseline) and not padded[:, 3:].any()
    assert not np.allclose(first_changed[:, 1], baseline[:, 1])
    assert not np.allclose(last_changed[:, 1], baseline[:, 1])


def test_probabilities_are_pooled_over_full_text(model):
    text = f"{generate_text(10_000, 1, SYLLABLES['back'])} {generate_text(30_000, 2, SYLLABLES['forth'])}"
    assert model.languages == ("back", "forth")
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        [0.25, 0.75], abs=0.03
    )


def test_filter_keeps_bilingual_text_unless_min_score_is_raised(spark, model):
    halves = [generate_text(200, 1, syllables) for syllables in SYLLABLES.values()]
    docs = make_documents(spark, [halves[0], " ".join(halves)])
    assert filter_by_language(docs, model).count() == 2
    assert_rows(filter_by_language(docs, model, min_score=0.8).select("doc_id"), [(0,)])


def test_fit_is_independent_of_row_order_and_ids(spark, model):
    renumbered = [
        (-doc_id, text, lang) for doc_id, text, lang in reversed(LABELLED_ROWS)
    ]
    refitted = fit_language_model(
        with_conflicting_columns(make_documents(spark, renumbered, 5)), steps=60
    )
    assert all(np.allclose(a, b) for a, b in zip(refitted.network, model.network))


def test_small_sample_includes_rare_languages(spark):
    majority_rows = [(i, generate_text(30, i), "common") for i in range(100, 2100)]
    fitted = fit_language_model(
        make_documents(spark, LABELLED_ROWS[:4] + majority_rows),
        sample_size=12,
        steps=1,
    )
    assert fitted.languages == ("back", "common", "forth")


def test_handles_edge_cases_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, (10, "12 + 30 = 42 😀")])
    )
    predictions = docs.select(
        "doc_id", model.predict(col("text")).alias("guess")
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for doc_id, (lang, score) in predictions:
        if doc_id in (1, 2, 3, 10):
            assert (lang, score) == ("und", 0)
        else:
            assert lang in model.languages and 0.5 <= score <= 1
    assert filter_by_language(docs, model).columns == docs.columns
    assert (
        filter_by_language(docs, model, min_score=0).count() == len(EDGE_CASE_ROWS) - 3
    )

    assert fit_language_model(make_documents(spark, [])) == LanguageModel()
    assert (
        fit_language_model(make_documents(spark, ["no label", (1, "42", "en")]))
        == LanguageModel()
    )
    untrained_predictions = docs.select(
        LanguageModel().predict(col("text")).lang_pred
    ).distinct()
    assert_rows(untrained_predictions, [("und",)])


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(small_dir)}
    predictions = queries.languages(spark, small_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.95
    )
