"""Tests for byte-level BPE and token files, using tiktoken and tokenizers as the reference for token IDs."""

import hashlib
import zlib
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count
from tokenizers import Tokenizer

from quoteloom.llm import queries
from quoteloom.llm.byte_bpe import ByteBpe, Codec, merge_bytes, read_ranks
from quoteloom.llm.perfect_hash import find_displacements, lookup_slots
from quoteloom.llm.piece_memo import PreTokenCache
from quoteloom.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from quoteloom.llm.tables import resolve_tokenizer_path
from quoteloom.llm.text_encoders import WordEncoder
from quoteloom.llm.token_files import read_token_files, write_token_files
from quoteloom.sources.files import read_text
from tests.builders import collect_rows, session_settings, collect_column
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    make_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aAsJΣ1 \t\n.,'!é̌ \x1c",
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
    "<|EndOfText|>",
]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return read_ranks(spark, resolve_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks, find_displacements(list(ranks)), SPLIT_PATTERN)


@pytest.fixture(scope="module")
def word_encoder(spark):
    return WordEncoder(read_text(spark, resolve_tokenizer_path(queries.WORD_TOKENIZER)))


def encode_whole_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 2, 3, 50, 50_256])
def test_hash_is_minimal_and_perfect(ranks, size):
    keys = list(ranks)[-size:]
    assert sorted(lookup_slots(keys, find_displacements(keys))) == list(range(size))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ba": 2, b"aa": 3, b"ab": 4, b"aab": 5}
    assert merge_bytes(b"aaa", ranks) == [3, 0]
    assert merge_bytes(b"aba", ranks) == [0, 2]
    assert merge_bytes(b"aabb", ranks) == [5, 1]


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ranks = {**{bytes([byte]): byte for byte in range(256)}, b"abc": 300}
    custom_codec = Codec(ranks, find_displacements(list(ranks)), SPLIT_PATTERN)
    assert custom_codec.encode(pa.array([b"abc", b"abcd"])).to_pylist() == [
        [300],
        [97, 98, 99, 100],
    ]


def test_cache_eviction_does_not_change_token_ids():
    cache = PreTokenCache(
        lambda pre_tokens: [list(pre_token) for pre_token in pre_tokens], max_bytes=200
    )
    for seed in range(20):
        pre_tokens = list(set(prose(seed, 15).encode().split()))
        assert cache.ids_of(pa.array(pre_tokens, pa.large_binary())).to_pylist() == [
            list(pre_token) for pre_token in pre_tokens
        ]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_codec_matches_tiktoken_and_round_trips(codec, library, texts):
    actual = codec.round_trip(pa.array([text.encode() for text in texts])).to_pylist()
    assert actual == [
        {"ids": library.encode_ordinary(text), "decoded": text.encode()}
        for text in texts
    ]


def test_splitter_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'slreé1! \n\u2003", repeat=size)
    ]
    pre_tokens, offsets = make_splitter(SPLIT_PATTERN)(pa.array(texts, pa.binary()))
    pre_tokens = pre_tokens.cast(pa.large_string()).to_pylist()
    assert [pre_tokens[start:end] for start, end in pairwise(offsets)] == [
        *map(regex.compile(SPLIT_PATTERN).findall, texts)
    ]


def test_unicode_character_classes_match_tiktoken():
    """Use a vocabulary where "a", "1" and "!" merge with any following byte, so the IDs reveal pre-token boundaries."""
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    custom_codec = Codec(ranks, find_displacements(tokens), SPLIT_PATTERN)
    reference = tiktoken.Encoding(
        "cuts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    text = "".join(
        f"a{char}\n1{char}\n!{char}\n"
        for char in [*assigned_chars, "\ue000", "\U0010ffff"]
    )
    assert np.array_equal(
        custom_codec.encode(pa.array([text.encode()])).flatten(),
        reference.encode_ordinary(text),
    )


def test_custom_split_pattern(spark, ranks):
    pattern = r"\p{N}{1,3}|\P{N}+"
    texts = ["In 1234567 it's late", ""]
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", ByteBpe(spark, ranks, pattern).encode("text")
    )
    assert collect_column(encoded_df, "ids", "doc_id") == [
        reference.encode_ordinary(text) for text in texts
    ]
    with pytest.raises(ValueError, match="capturing groups"):
        ByteBpe(spark, ranks, "(a)")


def test_encode_and_decode_handle_edge_cases(spark, ranks, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(0, 100_000)]
    bpe = ByteBpe(spark, ranks)
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    actual = collect_rows(
        docs_df.withColumn("ids", bpe.encode("text")).withColumn(
            "back", bpe.decode("ids")
        ),
        "doc_id",
    )
    assert [row["ids"] for row in actual] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row["back"].decode() for row in actual] == [text or "" for text in texts]
    assert docs_df.limit(0).select(bpe.encode("text")).collect() == []

    id_lists = [None, [], [None], [-1], [64, 999_999], [64]]
    edge_case_df = make_df(
        spark, list(enumerate(id_lists)), place=pa.int32(), ids=pa.list_(pa.int32())
    )
    decoded_df = edge_case_df.withColumn("back", bpe.decode("ids"))
    assert collect_column(decoded_df, "back", "place") == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe(spark, {b"a": 0})


def test_byte_bpe_query_matches_tiktoken(spark, small_data_dir, library):
    def compute_digests(doc):
        ids = library.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    actual = queries.byte_bpe_digests(spark, small_data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(compute_digests, read_table_rows(small_data_dir, "documents"))
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(word_encoder, texts):
    actual = word_encoder.encode(
        pa.array([text.encode() for text in texts])
    ).to_pylist()
    assert actual == [encode_whole_text(word_encoder.tokenizer, text) for text in texts]


def test_word_encoder_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="one by one"):
        WordEncoder(read_text(spark, resolve_tokenizer_path("byte_bpe_50k.json")))


@pytest.mark.parametrize(
    ("name", "end_id", "by_words", "width"),
    [(queries.WORD_TOKENIZER, 1, True, 2), ("byte_bpe_50k.json", 70_000, False, 4)],
)
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, name, end_id, by_words, width
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (50, "twice"),
        (50, "twice"),
        (60, prose(0, 50_000)),
        (None, "no id"),
    ]
    tokenizer = Tokenizer.from_str(read_text(spark, resolve_tokenizer_path(name)))
    output_dir = str(tmp_path / "token files")
    expected = [[*encode_whole_text(tokenizer, text), end_id] for _, text in rows]
    with session_settings(spark, MULTI_PARTITION_CONF):
        docs_df = with_conflicting_columns(make_documents_df(spark, rows[::-1]))
        write_token_files(
            docs_df, output_dir, resolve_tokenizer_path(name), end_id, by_words
        )
    # Simulate an orphaned shard file left by a task whose executor was lost.
    Path(output_dir, "shards", "000000-lost.tokens").write_bytes(b"\x07")

    actual = collect_rows(read_token_files(spark, output_dir), "start")
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    expected_starts = np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [row["start"] for row in actual] == expected_starts

    shards = collect_rows(spark.read.parquet(f"{output_dir}/manifest"), "shard")
    assert len(shards) > 1 and {shard["token_bytes"] for shard in shards} == {width}
    shard_tokens = [
        np.memmap(f"{output_dir}/shards/{shard['name']}.tokens", f"<u{width}", "r")
        for shard in shards
    ]
    assert np.array_equal(np.concatenate(shard_tokens), np.concatenate(expected))
    local_offsets = [
        np.memmap(f"{output_dir}/shards/{shard['name']}.offsets", "<u8", "r")
        for shard in shards
    ]
    global_offsets = [
        shard["base"] + offsets[:-1] for shard, offsets in zip(shards, local_offsets)
    ]
    assert np.concatenate(global_offsets).tolist() == expected_starts
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, resolve_tokenizer_path(name), end_id)


def test_token_files_handle_empty_input(spark, work):
    write_token_files(
        make_documents_df(spark, []),
        work,
        resolve_tokenizer_path(queries.WORD_TOKENIZER),
        1,
    )
    assert read_token_files(spark, work).agg(count("*")).first()[0] == 0


def test_token_file_query_matches_reference_tokenizer(
    spark, small_data_dir, word_encoder
):
    expected, start = [], 0
    for doc in sorted(
        read_table_rows(small_data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array(
            [*encode_whole_text(word_encoder.tokenizer, doc["text"]), 1], "<u4"
        )
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_digests(spark, small_data_dir).collect()))
        == expected
    )
