"""Batch pre-tokenization of UTF-8 text for byte-level BPE.

A splitter returns a flat array of all pre-tokens, plus offsets into it: the start of each text and the end of the last.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, normalizers

from quoteloom.llm.tasks import lengths_to_offsets, unflatten_binary, flatten_binary

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contractions and character classes in `SPLIT_PATTERN`. Any other character is a symbol (`_SIGN`).
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SIGN, _LETTER, _DIGIT, _BLANK = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _BLANK: r"\s"}

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str) -> Splitter:
    """Return a splitter that extracts the matches of `pattern`.

    `SPLIT_PATTERN` is vectorized over the whole batch using the Unicode tables of the `tokenizers` library, which
    match tiktoken's. Other patterns are applied per text with the `regex` module, whose Unicode tables may be newer.
    """
    if pattern == SPLIT_PATTERN:
        return _split_by_class
    compiled = regex.compile(pattern)
    if compiled.groups:
        raise ValueError("the split pattern may not have capturing groups")
    return partial(_split_by_pattern, compiled)


def _split_by_pattern(
    pattern: regex.Pattern, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    matches_by_text = [
        pa.array(pattern.findall(text.as_py().decode()), pa.large_binary())
        for text in texts
    ]
    return pa.chunked_array(
        matches_by_text, pa.large_binary()
    ).combine_chunks(), lengths_to_offsets(
        [len(matches) for matches in matches_by_text]
    )


def _split_by_class(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split wherever the character class changes, with special handling for whitespace and contractions."""
    data, text_offsets = flatten_binary(texts)
    classes = _classify_bytes(data)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]

    # Split the last character off each non-trailing whitespace run. If it is a space, attach it to the next pre-token.
    is_start[text_offsets] = False
    last_whitespace = np.flatnonzero(is_start[1:] & (classes == _BLANK))
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = is_start[text_offsets] = True

    # A contraction forms a single pre-token if its apostrophe is at a pre-token boundary.
    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for offset, byte in enumerate(contraction):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    token_offsets = np.flatnonzero(is_start)
    return unflatten_binary(data, token_offsets), np.searchsorted(
        token_offsets, text_offsets
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = _classify_code_points(np.arange(0x80))[data & 0x7F]
    is_multibyte = data >= 0x80
    code_points = _to_code_points(data[is_multibyte].tobytes().decode())
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    classes[is_multibyte] = np.repeat(
        _classify_code_points(unique_points)[inverse],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. The input must be sorted in ascending order."""
    characters = "".join(map(chr, code_points))
    classes = np.full(len(code_points), _SIGN, np.uint8)
    for class_id, class_pattern in _CHAR_CLASS_PATTERNS.items():
        matched_chars = normalizers.Replace(
            Regex(f"[^{class_pattern}]+"), ""
        ).normalize_str(characters)
        classes[np.searchsorted(code_points, _to_code_points(matched_chars))] = class_id
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
