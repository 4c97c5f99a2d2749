"""Pack tokenized documents into training sequences, splitting only those that are too long."""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronscope.llm import batches
from patronscope.llm.frames import (
    nest_columns,
    store,
    materialize_with_cleanup,
    unnest_columns,
)
from patronscope.llm.numbering import add_row_numbers
from patronscope.llm.packing_plan import plan_layouts
from patronscope.llm.workers import apply_in_chunks
from patronscope.sources.small import create_literal_df

SEQUENCE_TOKENS = 1024
END_OF_TEXT_ID = 2

# Longer sequences are planned in units of several tokens, which bounds the size of the plan.
_MAX_UNITS = 1024
_PIECE_SCHEMA = (
    "struct<piece: int, start: long, length: long, ids_crc32: long, ids: array<int>>"
)
_RUN_SCHEMA = (
    "units long, first_row long, end_row long, first_sequence long, per_sequence long"
)


def split_into_pieces(
    docs: DataFrame,
    ids: Column,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT_ID,
    id_column: str = "doc_id",
) -> DataFrame:
    """Append ``end_id`` to each row's token ``ids`` and split them into pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length``, ``ids`` and
    their checksum ``ids_crc32``. Only a document's first piece can be shorter than ``capacity``.
    Each row is a separate document regardless of its id. Null or empty ``ids`` yield only ``end_id``.
    """
    pieces = apply_in_chunks(
        partial(_split_token_lists, capacity, end_id), ids, f"array<{_PIECE_SCHEMA}>"
    )
    split_docs = docs.select(F.col(id_column).alias("doc_id"), pieces.alias("pieces"))
    return split_docs.select("doc_id", F.inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack the output of ``split_into_pieces``, adding ``sequence_id`` and ``offset``.

    Only the length histogram is collected. It is used to plan how many pieces of each length share
    a sequence, and pieces are then assigned in order of length, document id and piece index.
    Sequences are numbered from 0 and have no gaps. Duplicate rows each get their own position.
    """
    keyed_pieces = store(nest_columns(pieces, key=F.monotonically_increasing_id()))
    sizes = keyed_pieces.select(
        "key", "row.doc_id", "row.piece", "row.length", "row.ids_crc32"
    )
    assignments = materialize_with_cleanup(
        pieces.sparkSession, partial(_assign_to_sequences, sizes, capacity)
    )
    return unnest_columns(
        keyed_pieces.join(assignments, "key"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_token_lists(
    capacity: int, end_id: int, id_lists: pa.ListArray
) -> pa.ListArray:
    ids, doc_offsets = batches.flatten_lists(id_lists)
    ids, doc_lengths = (
        np.insert(ids.astype("<i4"), doc_offsets[1:], end_id),
        np.diff(doc_offsets) + 1,
    )
    n_pieces = -(-doc_lengths // capacity)
    piece_offsets = batches.lengths_to_offsets(n_pieces)
    piece_index = np.arange(piece_offsets[-1]) - np.repeat(piece_offsets[:-1], n_pieces)
    stop = (
        np.repeat(doc_lengths - (n_pieces - 1) * capacity, n_pieces)
        + piece_index * capacity
    )
    start = np.maximum(stop - capacity, 0)
    token_offsets = batches.lengths_to_offsets(stop - start)
    columns = {
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": stop - start,
        "ids_crc32": [
            zlib.crc32(piece_ids) for piece_ids in np.split(ids, token_offsets[1:-1])
        ],
        "ids": batches.to_list_array(ids, token_offsets),
    }
    return batches.to_list_array(
        pa.record_batch(columns).to_struct_array(), piece_offsets
    )


def _assign_to_sequences(sizes: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` for each ``key``."""
    tokens_per_unit = math.ceil(capacity / _MAX_UNITS)
    n_units = capacity // tokens_per_unit
    sizes = sizes.withColumn(
        "units", F.least(F.ceil(F.col("length") / tokens_per_unit), F.lit(n_units))
    )
    histogram = np.zeros(n_units + 1, np.int64)
    length_check = F.bool_and(F.col("length").between(1, capacity))
    for units, count, all_valid in (
        sizes.groupBy("units").agg(F.count("*"), length_check).collect()
    ):
        if not all_valid:
            raise ValueError(f"Pieces must have 1 to {capacity} tokens")
        histogram[units] = count

    runs = F.broadcast(
        create_literal_df(sizes.sparkSession, _iter_plan_runs(histogram), _RUN_SCHEMA)
    )
    ranked, _ = add_row_numbers(sizes, ["units", "doc_id", "piece", "ids_crc32", "key"])
    sequence_in_run = F.call_function(
        "div", F.col("row_number") - F.col("first_row"), F.col("per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("row_number"))
    return (
        ranked.join(runs, "units")
        .filter("row_number >= first_row AND row_number < end_row")
        .withColumn("sequence_id", F.col("first_sequence") + sequence_in_run)
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .select("key", "sequence_id", "offset")
    )


def _iter_plan_runs(histogram: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield the plan as runs, each mapping ranked pieces of one length to consecutive sequences."""
    next_row = batches.lengths_to_offsets(histogram).tolist()
    next_sequence = 0
    for pieces, repeats in plan_layouts(histogram):
        for units, per_sequence in pieces.items():
            yield units, next_row[units], next_row[
                units
            ] + repeats * per_sequence, next_sequence, per_sequence
            next_row[units] += repeats * per_sequence
        next_sequence += repeats
