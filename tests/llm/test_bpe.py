import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronscope.llm import batches
from patronscope.llm.bpe import Codec, decoded_text, token_ids
from patronscope.llm.bpe_merges import MergeRules
from patronscope.llm.queries import token_round_trips
from patronscope.llm.tables import read_documents
from tests.llm import made_up
from tests.support import rows, table

EDGE_CASE_FRAGMENTS = [
    *"ab'stdm  \n\t  \x85\x1c1٣é中😀!=",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def codec(tokenizer_path):
    return Codec(json.loads(Path(tokenizer_path).read_bytes()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_query_matches_tokenizers_library(spark, corpus, tokenizer):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, text in rows(read_documents(spark, corpus), "doc_id", "text")
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids]
    ]
    assert rows(token_round_trips(spark, corpus)) == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_tokenizers_library_and_round_trips(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_encodes_very_long_words(codec, tokenizer):
    texts = [
        "a" * 100_001,
        " " * 5000,
        "=" * 7777,
        made_up.random_text(3000, 1).replace(" ", ""),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(t).ids for t in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_decode_matches_tokenizers_library(codec, tokenizer, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("seed", range(20))
def test_falls_back_to_exact_merge_only_when_greedy_encoding_is_wrong(
    seed, monkeypatch
):
    """Unlike learned merges, random merges also produce unreachable tokens."""
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens[:9]), rng.choice(tokens[:9])
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    rules = MergeRules({token: id_ for id_, token in enumerate(vocab)}, merges)

    def apply_merges(parts: list[bytes]) -> list[bytes]:
        pairs = list(zip(parts, parts[1:], strict=False))
        index = next((pairs.index(pair) for pair in merges if pair in pairs), None)
        if index is None:
            return parts
        return apply_merges(
            [*parts[:index], b"".join(pairs[index]), *parts[index + 2 :]]
        )

    def reference_encode(word: bytes) -> list[bytes]:
        return apply_merges([bytes([byte]) for byte in word])

    reachable_tokens = [token for token in tokens if reference_encode(token) == [token]]

    def greedy_encode(word: bytes) -> list[bytes]:
        prefix = max(
            (token for token in reachable_tokens if word.startswith(token)),
            key=len,
            default=None,
        )
        return [prefix, *greedy_encode(word[len(prefix) :])] if prefix else []

    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 12))) for _ in range(200)]
    expected = [reference_encode(word) for word in words]
    fallback_indices = set()
    merge_exactly = rules.merge_exactly

    def spy_merge_exactly(data: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        fallback_indices.update(word_indices.tolist())
        return merge_exactly(data, word_indices)

    monkeypatch.setattr(rules, "merge_exactly", spy_merge_exactly)
    ids = batches.to_list_array(
        *rules.encode(*batches.flatten_strings(pa.array(words)))
    ).to_pylist()
    assert [[vocab[id_] for id_ in encoding] for encoding in ids] == expected
    assert fallback_indices == {
        n for n, word in enumerate(words) if greedy_encode(word) != expected[n]
    }


def test_handles_nulls_duplicate_rows_and_unknown_ids(spark):
    encoded = made_up.make_documents_df(spark, [None, "Hi", "Hi"]).select(
        token_ids("text").alias("ids")
    )
    decoded = encoded.withColumn("text", decoded_text("ids"))
    assert rows(decoded) == [([], ""), *[([17250], "Hi")] * 2]
    invalid_ids = table(spark, "ids array<int>", (None,), ([None, -1, 17250, 10**6],))
    assert rows(invalid_ids.select(decoded_text("ids"))) == [("",), ("Hi",)]


def test_rejects_unsupported_tokenizer(tokenizer_path):
    config = json.loads(Path(tokenizer_path).read_bytes())
    with pytest.raises(ValueError, match="byte-level"):
        Codec(config | {"normalizer": {"type": "Lowercase"}})
