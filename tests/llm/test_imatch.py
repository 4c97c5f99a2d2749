import math
import re
import string
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from patronscope.llm.imatch import Lexicon, format_fingerprint, fingerprint_similarity
from patronscope.llm.tables import read_documents
from tests.llm import made_up
from tests.support import rows, table


def extract_terms(text: str | None) -> set[str]:
    term_pattern = rf"[^\s{re.escape(string.punctuation)}]+"
    return set(re.findall(term_pattern, (text or "").lower(), re.ASCII))


def test_first_signature_hashes_sorted_terms_in_idf_range(spark, corpus):
    docs = read_documents(spark, corpus)
    terms_by_doc = {
        doc_id: extract_terms(text) for doc_id, text in rows(docs, "doc_id", "text")
    }
    doc_freqs = Counter(term for terms in terms_by_doc.values() for term in terms)
    lexicon_terms = {
        term
        for term, n in doc_freqs.items()
        if n > 1 and 2 <= math.log(len(terms_by_doc) / n) <= 12
    }

    def compute_signature(terms: set[str]) -> int:
        selected_terms = (
            terms & lexicon_terms if len(terms & lexicon_terms) >= 5 else terms
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(term.encode()) for term in selected_terms],
            np.uint64,
        )
        return int.from_bytes(
            xxhash.xxh3_64_digest(np.sort(hashes.view("<i8"))), signed=True
        )

    actual = Lexicon(docs).fingerprint(docs).select("doc_id", F.col("fingerprint")[0])
    assert dict(rows(actual)) == {
        doc_id: compute_signature(terms) for doc_id, terms in terms_by_doc.items()
    }


def test_similarity_decreases_with_edit_size(spark, small_dir):
    corpus = read_documents(spark, small_dir)
    lexicon = Lexicon(corpus)
    docs = corpus.filter("n_chars > 1000")
    unrelated_text = F.lit(docs.first().text)

    def mean_similarity(edited_text) -> float:
        fingerprints = lexicon.fingerprint(
            docs.withColumn("edited", edited_text), {"text": "a", "edited": "b"}
        )
        return fingerprints.agg(
            F.avg(fingerprint_similarity(F.col("a"), F.col("b")))
        ).first()[0]

    reordered = F.expr(
        "upper(array_join(reverse(split(replace(text, 'ß', 'ẞ'), ' ')), ' '))"
    )
    assert mean_similarity(reordered) == 1
    # A typo changes the fingerprint only for the rare text with too few lexicon terms.
    assert mean_similarity(F.expr("text || ' zzq'")) > 0.99
    truncation_scores = [
        mean_similarity(F.expr(f"left(text, int(n_chars * {x}))")) for x in (0.97, 0.5)
    ]
    assert (
        1
        > truncation_scores[0]
        > 0.5
        > truncation_scores[1]
        > 0.1
        > mean_similarity(unrelated_text)
    )


def test_joined_lexicon_matches_broadcast_lexicon_on_edge_cases(spark, small_dir):
    edge_cases = table(
        spark,
        "doc_id long, text string",
        (1, "a b"),
        (1, "a b"),
        (None, None),
        (None, ""),
    )
    docs = read_documents(spark, small_dir).select("doc_id", "text").union(edge_cases)
    docs = made_up.with_conflicting_columns(docs)
    joined = Lexicon(docs, max_broadcast_terms=0).fingerprint(docs)
    assert (
        rows(joined) == rows(Lexicon(docs).fingerprint(docs))
        and joined.count() == docs.count()
    )
    made_up.assert_conflicting_columns_preserved(joined.collect())


def test_similarity_ignores_subsets_empty_in_both_fingerprints(spark):
    pair = table(
        spark, "a array<long>, b array<long>", ([-1, 2, None, None], [-1, 3, 4, None])
    )
    actual = pair.select(
        fingerprint_similarity(F.col("a"), F.col("b")), format_fingerprint(F.col("a"))
    )
    assert rows(actual) == [(1 / 3, "ffffffffffffffff:0000000000000002::")]
