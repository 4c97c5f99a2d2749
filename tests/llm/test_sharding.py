import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronscope.llm.queries import N_SHARDS, shuffled_shards
from patronscope.llm.sharding import FeistelPermutation, assign_shards, write_shards
from patronscope.llm.tables import read_documents
from tests.llm import made_up
from tests.support import rows, table


@given(st.integers(0, 3000), st.integers(-(2**63), 2**63))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.position_of(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.row_at(positions), indices)


def test_permutation_is_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(10_000) + 10**12
    first, second = (
        FeistelPermutation(10**13, seed).position_of(indices) for seed in (0, 1)
    )
    assert abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        FeistelPermutation(5, 0).position_of(np.array([5]))


def test_manifest_matches_permuted_row_numbers(spark, corpus, many_partitions):
    docs = rows(read_documents(spark, corpus), "doc_id", "text")
    positions = (
        FeistelPermutation(len(docs), 0).position_of(np.arange(len(docs))).tolist()
    )
    expected = [
        (
            doc_id,
            len(content) + 1,
            zlib.crc32(content),
            "rows",
            pos % N_SHARDS,
            pos // N_SHARDS,
            None,
        )
        for (doc_id, text), pos in zip(docs, positions, strict=True)
        for content in [(text or "").encode()]
    ]
    assert rows(shuffled_shards(spark, corpus)) == expected


def test_slots_for_ties_and_duplicates_are_independent_of_partitioning(spark):
    edge_cases = [
        (None, "a"),
        (None, None),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (1, None),
        (2, "c"),
    ]
    df = made_up.with_conflicting_columns(
        table(spark, "doc_id long, text string", *edge_cases)
    )
    assigned_df = assign_shards(df, 3)
    repartitioned_df = assign_shards(df.repartition(5, "text"), 3)
    positions = [slot * 3 + shard for shard, slot in rows(assigned_df, "shard", "slot")]
    assert sorted(positions) == list(range(7))
    assert rows(assigned_df) == rows(repartitioned_df)
    made_up.assert_conflicting_columns_preserved(assigned_df.collect())


def test_shard_is_written_in_slot_order(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards(spark.range(1001), 2, id_column="id"), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(501))
