import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronscope.llm import packing_plan
from patronscope.llm.bpe import token_ids
from patronscope.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from patronscope.llm.queries import packed_pieces
from patronscope.llm.tables import read_documents
from tests.llm import made_up
from tests.support import physical_plan, rows, table


def assert_contiguous_packing(packed_df, capacity: int) -> int:
    """Assert that pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_documents_are_split_remainder_first_and_packed_near_optimally(
    spark, corpus, tokenizer
):
    expected = []
    for doc_id, text in rows(read_documents(spark, corpus), "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        for piece_index, stop in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(stop - 1024, 0)
            expected.append(
                (doc_id, piece_index, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    packed_df = packed_pieces(spark, corpus)
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 1024)
    assert assert_contiguous_packing(packed_df, 1024) <= math.ceil(1.01 * min_sequences)


@settings(deadline=None, max_examples=15)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=20))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    histogram = np.array([0, *counts])
    assigned_counts = np.zeros(len(counts) + 1, np.int64)
    for pieces, repeats in packing_plan.plan_layouts(histogram):
        assert 0 < sum(pieces.elements()) <= len(counts) and repeats > 0
        for length, n_pieces in pieces.items():
            assigned_counts[length] += n_pieces * repeats
    assert np.array_equal(assigned_counts, histogram)


def test_fit_repeats_satisfies_least_squares_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(0).integers(1, 1000, 24)])
    patterns = packing_plan.enumerate_patterns(histogram)
    repeats = packing_plan.fit_repeats(patterns, histogram)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=25) for pattern in patterns]
    )
    gradient = pattern_matrix @ (np.arange(25) * (repeats @ pattern_matrix - histogram))
    assert len(patterns) == round((24 + 3) ** 2 / 12) and repeats.min() >= 0
    assert gradient.min() > -1e-3 and abs(gradient[repeats > 0]).max() < 1e-3


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([40, 30, 30] * 6000, minlength=101)
    assert (
        sum(layout.repeats for layout in packing_plan.plan_layouts(histogram)) == 6000
    )
    assert (
        sum(layout.repeats for layout in packing_plan.best_fit_decreasing(histogram))
        == 7000
    )


def test_sequences_preserve_token_ids_with_duplicate_and_null_rows(spark):
    docs = [
        (1, [5, 6, 7, 8]),
        (1, [5, 6, 7, 8]),
        (None, [9]),
        (2, None),
        (3, []),
        (4, [3, 3, 3]),
    ]
    docs = table(spark, "doc_id long, ids array<int>", *docs)
    pieces_df = split_into_pieces(docs, F.col("ids"), capacity=4, end_id=0)
    packed_df = pack_pieces(made_up.with_conflicting_columns(pieces_df), capacity=4)
    made_up.assert_conflicting_columns_preserved(packed_df.collect())
    assert assert_contiguous_packing(packed_df, 4) == 5
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids
    with pytest.raises(ValueError, match="1 to 3 tokens"):
        pack_pieces(pieces_df, capacity=3)


def test_long_sequences_are_planned_in_multi_token_units(spark):
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", "array_repeat(1, int(id * 37)) AS ids"
    )
    packed_df = pack_pieces(split_into_pieces(docs_df, F.col("ids"), 8191), 8191)
    assert (
        assert_contiguous_packing(packed_df, 8191)
        <= 1.02 * (37 * 299 * 150 + 300) / 8191
    )


def test_tokenization_and_splitting_share_one_arrow_eval_node(spark):
    pieces_df = split_into_pieces(
        made_up.make_documents_df(spark, ["Hi"]), token_ids("text")
    )
    assert physical_plan(pieces_df).count("ArrowEvalPython") == 1
