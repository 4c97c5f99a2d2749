"""Vectorised pre-tokenization for byte-level BPE: split a batch of texts into words.

Words are runs of letters, digits or other symbols, each with at most one leading space, and
English contractions. A run of whitespace is also a word, but excludes its last character when
more text follows.
"""

import re
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _MARK, _SPACE = range(4)

# Contraction suffixes that are split into a separate word after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, special_pattern: re.Pattern | None
) -> np.ndarray:
    """Return the word offsets in UTF-8 ``data``. Each ``special_pattern`` match is one word."""
    special_spans = [
        match.span()
        for start, stop in zip(
            text_offsets[:-1].tolist(), text_offsets[1:].tolist(), strict=True
        )
        for match in (
            special_pattern.finditer(data.data, start, stop) if special_pattern else ()
        )
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.int64)] = True

    char_classes = _classify_bytes(data)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    _attach_spaces_to_next_word(
        data, char_classes == _SPACE, is_boundary, is_word_start
    )
    _split_contractions(data, is_boundary, is_word_start)
    for start, stop in special_spans:
        is_word_start[start + 1 : stop] = False
    return np.flatnonzero(is_word_start)


def _attach_spaces_to_next_word(
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_boundary: np.ndarray,
    is_word_start: np.ndarray,
) -> None:
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_space = data[run_ends] == ord(" ")
    space_indices = run_ends[is_space]
    other_indices = run_ends[~is_space]
    while (is_continuation_byte := data[other_indices] >> 6 == 0b10).any():
        other_indices -= is_continuation_byte
    is_word_start[space_indices + 1] = False
    is_word_start[space_indices] = is_word_start[other_indices] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    char_classes = np.frombuffer(
        bytearray(data.data).translate(ascii_classes), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_points = np.unique(code_points)
    class_lookup = np.zeros(unique_points.max(initial=0) + 1, np.uint8)
    class_lookup[unique_points] = [
        _classify_code_point(point) for point in unique_points.tolist()
    ]
    char_classes[non_ascii] = class_lookup[code_points][
        np.cumsum(data[non_ascii] >> 6 == 0b11) - 1
    ]
    return char_classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Return the character class of a code point.

    Delegates to ``tokenizers``, which defines the file format, so that the Unicode versions match.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_MARK, "!")):
        if len(pre_tokenize(example + chr(code_point))) == 1:
            return char_class
    return _SPACE
