"""Language identification using string kernels.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalised so that a text's kernel with itself is 1. Texts are compared with only a few
landmark passages (the Nyström approximation), and a one-vs-rest kernel ridge regression is fitted
for each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronscope.llm.frames import nest_columns, store, unnest_columns, sanitize_utf8
from patronscope.llm.workers import apply_in_chunks, ship_library
from patronscope.sources.scratch import temporary_intermediates
from patronscope.sources.small import collect_at_most, create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MIN_LANDMARKS_PER_LANGUAGE = 4
_TRAINING_TASKS = 8
_BATCH_ROWS = 64
_WINDOW_CHARS = 2**18
_ODD_MULTIPLIER = 0x9E3779B1

# Softmax scale for the regression outputs, which are about 1 for the true language and 0 otherwise.
_SCORE_SCALE = 8.0


@dataclass(frozen=True)
class KernelSettings:
    """Training settings. ``rows_per_language`` caps the sample, whose texts are not truncated.

    Landmarks are passages of ``landmark_chars`` characters drawn from the sample, evenly across
    languages. They bound the model size, and therefore how much data is collected and broadcast.
    """

    longest_ngram: int = 4
    n_landmarks: int = 256
    landmark_chars: int = 1000
    rows_per_language: int = 2000
    ridge: float = 1e-4


def hash_ngrams(text: str, max_n: int) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of all n-grams in the lowercased text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    window_hashes = []
    for start in range(0, len(code_points), _WINDOW_CHARS):
        window = code_points[start : start + _WINDOW_CHARS + max_n - 1]
        hashes_by_length = [np.ones(len(window) + 1, np.uint32)]
        for offset in range(max_n):
            mixed = hashes_by_length[-1][:-1] * _ODD_MULTIPLIER
            hashes_by_length.append((mixed ^ (mixed >> 15)) + window[offset:])
        window_hashes.append(_deduplicate_sorted(np.concatenate(hashes_by_length[1:])))
    return (
        window_hashes[0]
        if len(window_hashes) == 1
        else _deduplicate_sorted(np.concatenate(window_hashes))
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])]


class NgramVocabulary:
    """Vocabulary of landmark n-grams, the only ones a text can share with a landmark."""

    def __init__(self, landmarks: Sequence[str], max_n: int):
        self._longest = max_n
        self.ngrams = _deduplicate_sorted(
            np.concatenate([hash_ngrams(text, max_n) for text in landmarks])
        )

    def locate(self, text: str) -> tuple[np.ndarray, float]:
        """Return the vocabulary indices of the text's n-grams and its normalisation factor."""
        hashes = hash_ngrams(text, self._longest)
        indices = np.searchsorted(self.ngrams, hashes)
        return (
            indices[self.ngrams.take(indices, mode="clip") == hashes],
            len(hashes) ** -0.5,
        )

    def presence(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a normalised text-by-n-gram matrix and the vocabulary indices of its columns."""
        features = [self.locate(text) for text in texts]
        in_use = np.zeros(len(self.ngrams), bool)
        in_use[np.concatenate([indices for indices, _ in features])] = True
        columns = np.cumsum(in_use) - 1
        matrix = np.zeros((len(texts), in_use.sum()))
        for row, (indices, scale) in zip(matrix, features, strict=True):
            row[columns[indices]] = scale
        return matrix, np.flatnonzero(in_use)


class Landmarks:
    """The passages against which the kernel is evaluated."""

    def __init__(self, passages: Sequence[str], max_n: int):
        self.spectrum = NgramVocabulary(passages, max_n)
        self._located = [self.spectrum.locate(passage) for passage in passages]

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix."""
        blocks = []
        for start in range(0, len(texts), _BATCH_ROWS):
            features = [
                self.spectrum.locate(text)
                for text in texts[start : start + _BATCH_ROWS]
            ]
            has_ngram = np.zeros((len(self.spectrum.ngrams), len(features)), bool)
            for column, (indices, _) in enumerate(features):
                has_ngram[indices, column] = True
            overlaps = [
                has_ngram[indices].sum(axis=0) * scale
                for indices, scale in self._located
            ]
            blocks.append(np.multiply(overlaps, [scale for _, scale in features]).T)
        return np.concatenate(blocks)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return n-gram weights such that ``presence @ weights == kernel @ coefficients``."""
        weights = np.zeros((len(self.spectrum.ngrams), coefficients.shape[1]))
        for (indices, scale), landmark_coefs in zip(
            self._located, coefficients, strict=True
        ):
            weights[indices] += scale * landmark_coefs
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest regressions. ``languages`` is empty if there was no training data."""

    languages: tuple[str, ...] = ()
    spectrum: NgramVocabulary | None = None
    weights: np.ndarray | None = None

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        presence, ngram_indices = self.spectrum.presence(texts)
        return presence @ self.weights[ngram_indices]

    def predict(self, column: pa.Array) -> pa.StructArray:
        texts = column.to_pylist()
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        scorable_rows = np.flatnonzero(has_letter) if self.languages else []
        for start in range(0, len(scorable_rows), _BATCH_ROWS):
            rows = scorable_rows[start : start + _BATCH_ROWS]
            odds = np.exp(
                _SCORE_SCALE * self.outputs([texts[row] for row in rows]).round(9)
            )
            label_ids[rows], scores[rows] = odds.argmax(axis=1), odds.max(
                axis=1
            ) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])


def fit_language_model(
    docs: DataFrame,
    settings: KernelSettings = KernelSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter, ignoring duplicate rows.

    The id only feeds the sampling hash, so it may be null or non-unique.
    """
    labelled = docs.select(
        F.xxhash64(id_column, text_column).alias("draw"),
        F.col(label_column).cast("string").alias("language"),
        sanitize_utf8(text_column).alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(
        collect_at_most(
            labelled.groupBy("language").count(), MAX_LANGUAGES, "languages"
        )
    )
    if not counts:
        return LanguageModel()
    languages = tuple(sorted(counts))
    with temporary_intermediates(docs.sparkSession):
        sample = store(
            _sample_per_language(labelled, counts, settings.rows_per_language)
        )
        passages = _sample_landmarks(sample, len(languages), settings)
        landmarks = Landmarks(passages, settings.longest_ngram)
        gram, moments, n_rows = _build_normal_equations(sample, landmarks, languages)
    penalty = settings.ridge * n_rows * landmarks.kernel(passages)
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-12)[0]
    return LanguageModel(languages, landmarks.spectrum, landmarks.fold(coefficients))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to each row, based only on its full text.

    A text that matches no language scores about 1 / n_languages; ties are broken alphabetically.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_in_chunks(
        lambda texts: broadcast_model.value.predict(texts),
        sanitize_utf8(text_column),
        "struct<language: string, score: double>",
    )
    return unnest_columns(
        nest_columns(docs, prediction=prediction),
        lang_pred=F.col("prediction.language"),
        score=F.col("prediction.score"),
    )


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Sample the ``size`` lowest-hash rows per language, shuffling only about twice that many."""
    fractions = {
        language: (2 * size + 100) / count for language, count in counts.items()
    }
    thresholds = [
        (language, fraction * 2**64 - 2**63) for language, fraction in fractions.items()
    ]
    thresholds = create_literal_df(
        labelled.sparkSession, thresholds, "language string, highest_draw double"
    )
    return (
        labelled.join(F.broadcast(thresholds), "language")
        .filter("draw <= highest_draw")
        .select("language", "draw", "text")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("language").orderBy("draw"))
        )
        .filter(F.col("rank") <= size)
    )


def _sample_landmarks(
    sample: DataFrame, n_languages: int, settings: KernelSettings
) -> list[str]:
    n_per_language = max(
        _MIN_LANDMARKS_PER_LANGUAGE, settings.n_landmarks // n_languages
    )
    n_starts = F.greatest(F.length("text") - settings.landmark_chars + 1, F.lit(1))
    start = F.pmod("draw", n_starts).cast("int") + 1
    passages = sample.filter(F.col("rank") <= n_per_language).select(
        F.substring("text", start, settings.landmark_chars)
    )
    return sorted({passage for (passage,) in passages.collect()})


def _build_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return K'K, K'Y and the row count for the sample's kernel matrix K and one-hot labels Y."""
    ship_library(sample.sparkSession)

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = None
        for batch in batches:
            labels = np.equal.outer(batch["language"].to_pylist(), languages)
            augmented = np.hstack([landmarks.kernel(batch["text"].to_pylist()), labels])
            gram = augmented.T @ augmented + (0 if gram is None else gram)
        if gram is not None:
            yield pa.record_batch({"product": pa.array([gram.ravel()])})

    partitioned = sample.repartition(_TRAINING_TASKS, "draw").sortWithinPartitions(
        "draw", "language"
    )
    partial_grams = partitioned.mapInArrow(
        compute_partition_gram, "product array<double>"
    ).toArrow()["product"]
    total = sum(part.values.to_numpy() for part in partial_grams)
    total = total.reshape(round(len(total) ** 0.5), -1)
    split = -len(languages)
    return (
        total[:split, :split],
        total[:split, split:],
        round(total[split:, split:].sum()),
    )
