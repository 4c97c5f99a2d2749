"""NumPy views of Arrow batches, for the work that operators do inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Working arrays are some tens of times the size of their text, so batches are cut to this size.
CHUNK_BYTES = 2**20


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of rows of a string or list array with about ``size`` bytes or items; none is cut."""
    offsets, start = value_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def value_offsets(values: pa.Array) -> np.ndarray:
    """Where each value of a string, binary or list array starts in its buffer, and the end."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    width = np.int64 if is_large or pa.types.is_large_list(values.type) else np.int32
    offsets = np.frombuffer(values.buffers()[1], width, values.offset + len(values) + 1)
    return offsets[values.offset :].astype(np.int64)


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and the bounds of each text in them. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = value_offsets(filled)
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binary values between consecutive ``bounds`` of ``data``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All items of ``lists`` in a row, and the bounds of each list in them. Null is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0 and the running total of ``lengths``."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def filter_list_items(
    values: np.ndarray, bounds: np.ndarray, keep: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ``values`` that ``keep`` marks, and their lists' new bounds."""
    kept = np.flatnonzero(keep)
    return values[kept], np.searchsorted(kept, bounds)


def sort_and_deduplicate_lists(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each list's distinct values in ascending order. ``values`` is sorted in place."""
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return filter_list_items(values, bounds, is_first[:-1])


def hash_words(texts: pa.Array, folding: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in a row, and the bounds of each text in them.

    Texts are translated by the byte table ``folding`` and then split at ASCII white space.
    """
    words, bounds = [], [0]
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        words += text.translate(folding).split()
        bounds.append(len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return hashes, np.array(bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
