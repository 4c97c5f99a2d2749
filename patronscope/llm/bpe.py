"""Byte-level BPE encoding and decoding of text columns, using a tokenizer file's vocabulary."""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from patronscope.llm import batches
from patronscope.llm.bpe_merges import MergeRules
from patronscope.llm.bpe_words import find_word_offsets
from patronscope.llm.frames import sanitize_utf8
from patronscope.llm.workers import apply_in_chunks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger chunks contain more repeated words. The cache limit is in bytes of words per worker.
_CHUNK_SIZE = 3 * 2**20
_MAX_CACHE_BYTES = 4 * 2**20

# Tokenizer options that must be disabled for plain byte-level BPE.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def token_ids(text_column: str, tokenizer_path: str | None = None) -> Column:
    """Encode each text as token ids without truncation; null or empty text gives an empty array.

    No special tokens are added, but any that appear literally in the text map to their ids. The
    tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``, is read on the driver.
    """
    return _apply_codec(
        Codec.encode, sanitize_utf8(text_column), "array<int>", tokenizer_path
    )


def decoded_text(ids_column: str, tokenizer_path: str | None = None) -> Column:
    """Decode each row's token ids to text, including special tokens.

    Null and unknown ids are skipped, a null list gives '', and invalid UTF-8 becomes U+FFFD.
    """
    return _apply_codec(Codec.decode, F.col(ids_column), "string", tokenizer_path)


def round_trip(text_column: str, tokenizer_path: str | None = None) -> Column:
    """Encode and decode each text in one worker, returning a struct of ``ids`` and ``decoded``."""
    result_type = "struct<ids: array<int>, decoded: string>"
    return _apply_codec(
        Codec.round_trip, sanitize_utf8(text_column), result_type, tokenizer_path
    )


def _apply_codec(
    method: Callable, values: Column, result_type: str, path: str | None
) -> Column:
    codec = _broadcast_codec(
        SparkSession.active().sparkContext, path or _default_tokenizer_path()
    )
    return apply_in_chunks(
        lambda chunk: method(codec.value, chunk), values, result_type, _CHUNK_SIZE
    )


class Codec:
    """Encodes and decodes Arrow arrays using a byte-level BPE ``tokenizer.json`` config."""

    def __init__(self, description: dict):
        _check_supported(description)
        model = description["model"]
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        added_tokens = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        vocab = {
            to_bytes(token): id_
            for token, id_ in model["vocab"].items()
            if token not in added_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.rules = MergeRules(
            vocab, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )

        special_tokens = {token.encode(): id_ for token, id_ in added_tokens.items()}
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        id_to_bytes = {
            id_: token_bytes
            for token_bytes, id_ in (*vocab.items(), *special_tokens.items())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )
        self._words = pa.array(list(special_tokens), pa.large_binary())
        self._word_ids = pa.array(
            [[id_] for id_ in special_tokens.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = batches.flatten_strings(texts)
        word_offsets = find_word_offsets(data, text_offsets, self._special)
        ids, id_offsets = batches.flatten_lists(
            self._encode_words(batches.from_bytes(data, word_offsets))
        )
        return batches.to_list_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each distinct word once and cache the first ones seen, which tend to be common."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self.rules.encode(
            *batches.flatten_strings(dict_array.dictionary[n_cached:])
        )
        ids = pa.concat_arrays([self._word_ids, batches.to_list_array(*new_ids)])
        cache_slice = next(
            batches.iter_chunk_slices(dict_array.dictionary, _MAX_CACHE_BYTES), slice(0)
        )
        self._words, self._word_ids = (
            dict_array.dictionary[cache_slice],
            ids[cache_slice],
        )
        return ids.take(dict_array.indices[n_cached:])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_offsets = batches.flatten_strings(token_bytes)
        list_offsets = batches.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = batches.from_bytes(data, token_offsets[list_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of the default"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@lru_cache(maxsize=4)
def _broadcast_codec(context: SparkContext, path: str) -> Broadcast:
    """Load and broadcast the codec, which is about the size of the vocabulary (a few megabytes)."""
    return context.broadcast(Codec(json.loads(Path(path).read_bytes())))


def _check_supported(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    added_tokens = description["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or description["normalizer"])
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[option] for token in added_tokens for option in _ADDED_TOKEN_OPTIONS
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[int, int]:
    """Map a tokenizer file's placeholder code points back to bytes.

    Visible Latin-1 bytes are stored as is; the rest are assigned code points in order from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))
