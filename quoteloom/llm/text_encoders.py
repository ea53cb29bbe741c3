"""Encode batches of texts as token ids using the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quoteloom.llm.piece_memo import ID_LIST_TYPE, PreTokenCache
from quoteloom.llm.tasks import unflatten_binary, flatten_binary, get_list_offsets

# The library holds about 100 bytes per token in each call, so keep batches small.
_TEXTS_PER_CALL = 64
_PROBE_TEXT = (
    "It's  ONE Trial,\tof 12 Wörds.\r\n Quotes,like these... (and THOSE). End".encode()
)


class TextEncoder:
    """Encodes full texts with the tokenizer in the JSON `definition`, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        # Each task has one core, so the library's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each UTF-8 text."""
        return pa.array(_encode_each(self.tokenizer, texts.to_pylist()), ID_LIST_TYPE)


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` many times faster by tokenizing each distinct word only once.

    The tokenizer must be case-insensitive, drop whitespace, and never emit a token that spans whitespace or joins
    a letter to a full stop or comma. This is validated on a sample text, and a mismatch raises `ValueError`.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = PreTokenCache(partial(_encode_each, self.tokenizer))
        self._reserved = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        sample = pa.array([_PROBE_TEXT])
        if not self._by_words(sample).equals(super().encode(sample)):
            raise ValueError(
                "this tokenizer gives other ids for words taken one by one"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each UTF-8 text.

        Added tokens have their own matching rules, so texts containing them fall back to full-text encoding.
        """
        fallback = np.zeros(len(texts), bool)
        for token in self._reserved:
            fallback |= pc.match_substring(texts, token, ignore_case=True).to_numpy(
                zero_copy_only=False
            )
        ids = pa.concat_arrays(
            [
                self._by_words(texts.filter(~fallback)),
                super().encode(texts.filter(fallback)),
            ]
        )
        return (
            ids.take(np.argsort(np.argsort(fallback, kind="stable")))
            if fallback.any()
            else ids
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids = self._words.ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            get_list_offsets(ids)[text_offsets], ids.flatten()
        )


def _encode_each(tokenizer: Tokenizer, texts: list[bytes]) -> Iterator[list[int]]:
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = [text.decode() for text in texts[start : start + _TEXTS_PER_CALL]]
        yield from (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's start offset in it, plus the final end offset.

    To improve the cache hit rate, ASCII letters are lowercased, and a full stop or comma after one starts a new
    word. An uppercase letter is preserved if a combining mark may follow, since it could compose differently in
    lowercase.
    """
    data, text_offsets = flatten_binary(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_upper[:-1] &= data[1:] < 0xCC
    data = data + is_upper * np.uint8(32)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.concatenate([[True], is_space])
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pc.ascii_rtrim_whitespace(
        unflatten_binary(data, word_offsets).view(pa.large_string())
    )
    return words.view(pa.large_binary()), np.searchsorted(word_offsets, text_offsets)
