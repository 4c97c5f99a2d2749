import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronscope.llm import language_id
from patronscope.llm.language_id import (
    KernelSettings,
    Landmarks,
    fit_language_model,
    identify_languages,
)
from patronscope.llm.queries import predicted_languages
from patronscope.llm.tables import read_documents
from tests.llm import made_up
from tests.support import data_dir, rows, table

ALPHABETS = {"low": "abcdefgh", "high": "stuvwxyz", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [
        (n, made_up.random_text(30, n, alphabet), language)
        for n, (language, alphabet) in enumerate(list(ALPHABETS.items()) * 40)
    ]
    return table(
        spark, "doc_id long, text string, lang string", *docs, (None, "no label", None)
    )


def test_identifies_language_of_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    predictions = predicted_languages(spark, input_dir).join(
        read_documents(spark, input_dir), "doc_id"
    )
    predictions = predictions.select(
        "doc_id", "held_out", "lang", "lang_pred", "score"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        > 0.98
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, corpus):
    texts = dict(rows(read_documents(spark, corpus), "doc_id", "text"))
    predictions = dict(rows(predicted_languages(spark, corpus), "doc_id", "lang_pred"))
    assert {doc_id: language == "und" for doc_id, language in predictions.items()} == {
        doc_id: not any(map(str.isalpha, text or "")) for doc_id, text in texts.items()
    }


def test_kernel_matches_normalized_shared_ngram_counts(monkeypatch):
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    monkeypatch.setattr(language_id, "_WINDOW_CHARS", 7)
    landmark_texts = ["", "a", "Banana bread", "ééé 😀"]
    texts = [*landmark_texts, *(made_up.random_text(n, n, "abné") for n in range(70))]
    expected = [
        [
            len(a & b) / (len(a) * len(b)) ** 0.5
            for b in map(extract_ngrams, landmark_texts)
        ]
        for a in map(extract_ngrams, texts)
    ]
    landmarks = Landmarks(landmark_texts, 3)
    coefficients = np.arange(8.0).reshape(4, 2)
    presence, ngrams = landmarks.spectrum.presence(texts)
    np.testing.assert_allclose(landmarks.kernel(texts), expected)
    outputs = presence @ landmarks.fold(coefficients)[ngrams]
    np.testing.assert_allclose(outputs, expected @ coefficients)


def test_fit_matches_full_kernel_ridge_regression_when_all_texts_are_landmarks(
    labelled,
):
    model = fit_language_model(labelled, KernelSettings(ridge=0.01))
    texts, labels = zip(*rows(labelled.dropna(), "text", "lang"), strict=True)
    kernel = Landmarks(texts, 4).kernel(texts)
    targets = np.equal.outer(labels, model.languages)
    expected = kernel @ np.linalg.solve(
        kernel + 0.01 * len(texts) * np.eye(len(texts)), targets
    )
    np.testing.assert_allclose(model.outputs(texts), expected, atol=1e-6)


def test_sampled_model_is_independent_of_partitioning_and_scores_full_texts(
    spark, labelled
):
    settings = KernelSettings(n_landmarks=12, rows_per_language=10)
    model = fit_language_model(labelled, settings)
    refit_model = fit_language_model(labelled.union(labelled).repartition(5), settings)
    np.testing.assert_allclose(model.weights, refit_model.weights)

    texts = [
        "a " * 300_000 + made_up.random_text(50, 0, ALPHABETS["greek"]),
        "中文字符",
    ]
    docs = made_up.make_documents_df(spark, texts).withColumn("score", F.lit(""))
    docs = made_up.with_conflicting_columns(docs)
    long_doc, unseen_language_doc = predictions = (
        identify_languages(docs, model).orderBy("doc_id").collect()
    )
    assert (
        long_doc.lang_pred == "greek"
        and long_doc.score > 0.9
        and unseen_language_doc.score < 0.4
    )
    made_up.assert_conflicting_columns_preserved(predictions)
