"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

A row's shard and slot are determined by its row number, the row count and a seed. The permutation
is invertible, so a reader can map any slot back to its row without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.llm.batches import mix64
from patronscope.llm.frames import nest_columns, unnest_columns
from patronscope.llm.numbering import add_row_numbers
from patronscope.llm.workers import ship_library

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of 0 to ``size`` - 1.

    The network's domain is the smallest power of four that is at least ``size``. Out-of-range
    results are permuted again until in range (cycle walking), on average fewer than four times.
    """

    size: int
    seed: int

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._round_keys())

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions back to row numbers. A slot's position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = mix64(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
        return mix64(seeds + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _walk(self, inputs: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(inputs).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = self._network(values[pending_indices], round_keys)
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return (right << half_bits) | left


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` by assigning shuffled positions to shards round-robin.

    Shard sizes differ by at most one row, and slots are consecutive from 0. Rows are numbered by
    id, nulls first, and then by a hash of the whole row, so the result doesn't depend on the order
    or partitioning of the input. Duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    ship_library(docs.sparkSession)
    nested = nest_columns(docs, id=F.col(id_column))
    nested = nested.withColumn("content", F.xxhash64(F.col("row").cast("string")))
    numbered, n_rows = add_row_numbers(nested, ["id", "content"])
    permutation = FeistelPermutation(n_rows, seed)

    @F.arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    return unnest_columns(
        numbered.withColumn("position", permute_row_numbers("row_number")),
        shard=(F.col("position") % n_shards).cast("int"),
        slot=F.call_function("div", F.col("position"), F.lit(n_shards)),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with file names that sort in slot order.

    Each task writes a range of slots, so a shard may be far larger than one task could write.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
