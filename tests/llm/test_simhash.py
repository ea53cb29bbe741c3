"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from quoteloom.llm import queries
from quoteloom.llm.components import build_spanning_forest
from quoteloom.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_simhash_groups,
)
from tests.builders import session_settings, collect_column
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_CONF,
    make_documents_df,
    make_df,
    prose,
    find_connected_components,
    read_table_rows,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def compute_reference_clusters(fingerprints, max_distance=3):
    hashes = np.array(fingerprints, np.uint64)
    return find_connected_components(
        np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    )


def compute_expected_rows(docs):
    fingerprints = [compute_reference_fingerprint(text) for _, text in docs]
    return [
        (doc[0], f"{fingerprint:016x}", docs[root][0])
        for doc, fingerprint, root in zip(
            docs, fingerprints, compute_reference_clusters(fingerprints)
        )
    ]


@pytest.mark.parametrize(("max_distance", "key_blocks"), [(3, 3), (5, 1)])
def test_blocking_matches_brute_force_hamming_clusters(spark, max_distance, key_blocks):
    rng = np.random.default_rng(max_distance)
    centers = rng.integers(1 << 64, size=40, dtype=np.uint64)[
        np.r_[np.arange(400) % 40, np.zeros(200, int)]
    ]
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(6), replace=False))
        for _ in centers
    ]
    fingerprints = np.unique((centers ^ np.array(flip_masks, np.uint64)).view(np.int64))
    with session_settings(spark, MULTI_PARTITION_CONF):
        nodes_df = make_df(spark, fingerprints[:, None].tolist(), node=pa.int64())
        edges = link_similar_fingerprints(
            nodes_df, max_distance, key_blocks, slice_rows=16
        ).toArrow()
    expected = fingerprints[
        compute_reference_clusters(fingerprints.view(np.uint64), max_distance)
    ]
    actual = dict(
        zip(*build_spanning_forest(edges["node"].to_numpy(), edges["other"].to_numpy()))
    )
    assert (
        actual
        == {node: root for node, root in zip(fingerprints, expected) if node != root}
        != {}
    )


def test_edge_cases_match_brute_force(spark):
    long_text = prose(0, 70_000)
    texts = [*EDGE_CASE_TEXTS, "ONE", long_text, f"{long_text} more"]
    rows = [*enumerate(texts), (40, "again"), (40, "again"), (None, "one")]
    actual = find_simhash_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        compute_expected_rows(rows), key=str
    )


def test_keeps_one_document_per_group(spark):
    base_text = prose(1, 3000)
    rows = [
        (doc_id, base_text if doc_id % 2 else f"{base_text} {doc_id}")
        for doc_id in range(5, 105)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (200, prose(2, 50)), (None, prose(3, 50))])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_column(
        deduped_df, "doc_id"
    ) == [None, 5, 200]


def test_empty_input(spark):
    assert find_simhash_groups(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    )
    assert sorted(
        map(tuple, queries.simhash_groups(spark, data_dir).collect())
    ) == compute_expected_rows(docs)
