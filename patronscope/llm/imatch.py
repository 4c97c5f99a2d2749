"""I-Match document fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon holds the terms that are neither common nor rare. A signature is a hash of a text's
sorted distinct lexicon terms, so it ignores word order, repetition, stop words and typos. A
fingerprint adds signatures for random subsets of the lexicon, so an edit leaves some unchanged.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronscope.llm import batches
from patronscope.llm.frames import nest_columns, store, unnest_columns, sanitize_utf8
from patronscope.llm.workers import apply_in_chunks, summary_udf
from patronscope.operators.joins import skew_join

MAX_BROADCAST_TERMS = 5_000_000
TEXT_TO_FINGERPRINT = {"text": "fingerprint"}

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_HASH_ARRAY_TYPE = "array<long>"


@dataclass(frozen=True)
class IdfBand:
    """The inclusive IDF range of lexicon terms, where IDF is ln(documents / document frequency).

    A term must also occur in at least ``min_documents``, to exclude typos in a small corpus.
    """

    lowest: float = 2.0
    highest: float = 12.0
    min_documents: int = 2


@dataclass(frozen=True)
class LexiconSubsets:
    """Random lexicon subsets, where subset k samples each term with probability ``thinning ** k``.

    Subset 0 is the whole lexicon. Sparser subsets tolerate larger edits, so the number of matching
    signatures measures similarity for both short and long texts. A text with fewer than
    ``min_terms`` lexicon terms is prone to false matches, so all its terms are used instead.
    """

    count: int = 32
    thinning: float = 0.8
    min_terms: int = 5
    seed: int = 0

    def signatures(
        self, terms: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
    ) -> pa.Array:
        """Return a hash per text and subset; null if a sampled subset (k > 0) matches no term."""
        too_few_terms = (
            np.diff(batches.lengths_to_offsets(in_lexicon)[offsets]) < self.min_terms
        )
        is_included = in_lexicon | np.repeat(too_few_terms, np.diff(offsets))
        terms, offsets = batches.filter_list_items(
            terms.view(np.uint64), offsets, is_included
        )
        hashes = np.zeros((len(offsets) - 1, self.count), np.uint64)
        is_null = np.zeros(hashes.shape, bool)
        for k in range(self.count):
            multiplier = xxhash.xxh3_64_intdigest(f"{self.seed} {k}".encode()) | 1
            in_subset = (
                terms * np.uint64(multiplier) <= int(self.thinning**k * 2**64) - 1
            )
            subset_terms, subset_offsets = batches.filter_list_items(
                terms, offsets, in_subset
            )
            serialized = batches.from_bytes(
                subset_terms.astype("<u8").view(np.uint8), 8 * subset_offsets
            ).to_pylist()
            hashes[:, k] = [
                xxhash.xxh3_64_intdigest(term_bytes) for term_bytes in serialized
            ]
            is_null[:, k] = (np.diff(subset_offsets) == 0) & (k > 0)
        flat_hashes = pa.array(hashes.view(np.int64).ravel(), mask=is_null.ravel())
        return batches.to_list_array(flat_hashes, np.arange(len(offsets)) * self.count)


class Lexicon:
    """The hashes of the terms in an IDF band, computed over all of ``docs``.

    Terms are lower-cased and split on ASCII whitespace and punctuation. Every row counts as a
    document, including duplicates and nulls. A lexicon larger than ``max_broadcast_terms`` is
    joined instead of broadcast, with the same results.
    """

    def __init__(
        self,
        docs: DataFrame,
        band: IdfBand = IdfBand(),
        text_column: str = "text",
        max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    ):
        idf = F.ln(F.lit(docs.count()) / F.col("n_rows"))
        self.terms = store(
            docs.select(_term_hashes(text_column).alias("terms"))
            .select(F.explode("terms").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("n_rows"))
            .filter(
                idf.between(band.lowest, band.highest)
                & (F.col("n_rows") >= band.min_documents)
            )
        )
        self._shared = None
        if self.terms.count() <= max_broadcast_terms:
            sorted_terms = np.sort(
                self.terms.select("term").toArrow()["term"].to_numpy()
            )
            self._shared = docs.sparkSession.sparkContext.broadcast(sorted_terms)

    def fingerprint(
        self,
        docs: DataFrame,
        columns: Mapping[str, str] = TEXT_TO_FINGERPRINT,
        subsets: LexiconSubsets = LexiconSubsets(),
        id_column: str = "doc_id",
    ) -> DataFrame:
        """Add the fingerprints of whole texts, each an array with one signature per subset.

        ``columns`` maps text columns to output column names. Identical texts get the same
        fingerprint, as do all texts without terms, including null. The id is only used to salt
        identical texts across tasks, so it may be null or duplicated.
        """
        if (lexicon := self._shared) is None:
            for text_column, output_column in columns.items():
                docs = self._fingerprint_by_join(
                    docs, subsets, id_column, text_column, output_column
                )
            return docs

        def compute_signatures(texts: pa.Array) -> pa.Array:
            terms, offsets = _compute_term_sets(texts)
            return subsets.signatures(
                terms, offsets, _isin_sorted(terms, lexicon.value)
            )

        fingerprint_udf = summary_udf(compute_signatures, _HASH_ARRAY_TYPE)
        return docs.withColumns(
            {
                output: fingerprint_udf(sanitize_utf8(text))
                for text, output in columns.items()
            }
        )

    def _fingerprint_by_join(
        self,
        docs: DataFrame,
        subsets: LexiconSubsets,
        id_column: str,
        text_column: str,
        output_column: str,
    ) -> DataFrame:
        def compute_signatures(terms_and_matches: pa.ListArray) -> pa.Array:
            terms, offsets = batches.flatten_lists(
                pc.list_element(terms_and_matches, 0)
            )
            matched_terms, _ = batches.flatten_lists(
                pc.list_element(terms_and_matches, 1)
            )
            return subsets.signatures(
                terms, offsets, _isin_sorted(terms, np.sort(matched_terms))
            )

        join_keys = {"id": F.xxhash64(id_column), "content": F.xxhash64(text_column)}
        nested = store(nest_columns(docs, **join_keys, terms=_term_hashes(text_column)))
        postings = nested.select(*join_keys, F.explode("terms").alias("term"))
        matched_terms = (
            skew_join(postings, self.terms.select("term"), self.terms, spread_by="id")
            .groupBy(*join_keys)
            .agg(F.collect_set("term").alias("known"))
        )
        fingerprint = apply_in_chunks(
            compute_signatures, F.array("terms", "known"), _HASH_ARRAY_TYPE, size=1000
        )
        return unnest_columns(
            nested.join(matched_terms, list(join_keys), "left"),
            **{output_column: fingerprint},
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures over the subsets where either text has a term."""
    matching = F.zip_with(left, right, lambda a, b: F.when(a == b, a))
    either_present = F.zip_with(left, right, lambda a, b: F.coalesce(a, b))
    return F.array_size(F.array_compact(matching)) / F.array_size(
        F.array_compact(either_present)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the signatures as colon-separated hex, leaving those of empty subsets blank."""
    hex_signatures = F.transform(
        fingerprint, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.lower(F.array_join(hex_signatures, ":", ""))


def _term_hashes(text_column: str) -> Column:
    def hash_terms(texts: pa.Array) -> pa.Array:
        return batches.to_list_array(*_compute_term_sets(texts))

    return apply_in_chunks(hash_terms, sanitize_utf8(text_column), _HASH_ARRAY_TYPE)


def _compute_term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = batches.hash_words(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)
    return batches.sort_and_deduplicate_lists(hashes.view(np.int64), offsets)


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )
