"""Tests for embedding near-duplicate detection and nearest-neighbour search, checked against brute force."""

from functools import reduce

import numpy as np
import pytest

from quoteloom.llm import queries
from quoteloom.llm.embedding_dedup import find_embedding_groups
from quoteloom.llm.neighbours import find_nearest_neighbours
from quoteloom.llm.product_code import CapFilters, ProductCode
from quoteloom.llm.sign_sketches import (
    has_close_match,
    compute_sign_sketches,
    max_hamming_distance,
)
from quoteloom.llm.stable_hashing import PStableLsh
from quoteloom.llm.vectors import normalize_rows
from tests.builders import collect_rows, session_settings
from tests.llm.helpers import (
    MULTI_PARTITION_CONF,
    make_embeddings_df,
    find_connected_components,
    read_table_rows,
    with_conflicting_columns,
)

NAN, INF = float("nan"), float("inf")
INVALID_EMBEDDINGS = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, -INF]]


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_list_decoding_returns_exactly_the_codewords_above_threshold(blocks):
    code = ProductCode(CapFilters(blocks, words=12, filters_per_vector=4), length=50)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((40, 50)))
    filter_ids, counts = code.decode(unit_vectors)
    for vector, actual in zip(unit_vectors, np.split(filter_ids, np.cumsum(counts))):
        scores = [
            block @ codebook
            for block, codebook in zip(
                np.split(vector @ code.rotation, blocks), code.words
            )
        ]
        assert (
            actual.tolist()
            == np.flatnonzero(reduce(np.add.outer, scores) >= code.threshold).tolist()
        )


def test_filter_collision_rate_is_high_only_for_similar_pairs():
    rng = np.random.default_rng(1)
    code = ProductCode(CapFilters(), 64)
    unit_vectors = normalize_rows(rng.standard_normal((1000, 64)))

    def compute_collision_rate(cosine):
        decoded = [
            code.decode(vectors)
            for vectors in (
                unit_vectors,
                make_vectors_at_cosine(unit_vectors, cosine, rng),
            )
        ]
        filter_lists = [
            np.split(filter_ids, np.cumsum(counts)[:-1])
            for filter_ids, counts in decoded
        ]
        return np.mean(
            [not set(left).isdisjoint(right) for left, right in zip(*filter_lists)]
        )

    assert compute_collision_rate(0.93) > 0.98
    assert compute_collision_rate(0.0) < 0.01


@pytest.mark.parametrize("length", [8, 64, 384])
def test_sketches_accept_all_similar_pairs_with_few_false_positives(length):
    rng = np.random.default_rng(5)
    unit_vectors = normalize_rows(rng.standard_normal((20_000, length)))

    def compute_pass_rate(cosine):
        differing_bits = compute_sign_sketches(unit_vectors, 0) ^ compute_sign_sketches(
            make_vectors_at_cosine(unit_vectors, cosine, rng), 0
        )
        return np.mean(
            np.bitwise_count(differing_bits).sum(axis=1) <= max_hamming_distance(0.93)
        )

    assert compute_pass_rate(0.93) == 1
    assert compute_pass_rate(0.3) < 0.001


def test_has_close_match_agrees_with_brute_force():
    rng = np.random.default_rng(6)
    sketches = compute_sign_sketches(rng.standard_normal((60, 3)), 0)
    sides = rng.integers(2, size=60)
    group_offsets = np.array([0, 1, 3, 20, 60])
    group_ids = np.repeat(np.arange(4), np.diff(group_offsets))
    is_close = np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2) <= 30
    expected = (
        is_close & (group_ids[:, None] == group_ids) & (sides[:, None] != sides)
    ).any(axis=1)
    assert 0 < expected.sum() < 60
    assert np.array_equal(has_close_match(sketches, sides, group_offsets, 30), expected)


def test_embedding_groups_match_brute_force_with_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((12, 64)))
    perturbed = make_vectors_at_cosine(originals, 0.95, rng)
    cluster = make_vectors_at_cosine(np.repeat(originals[:1], 60, axis=0), 0.97, rng)
    parts = [
        originals,
        perturbed,
        make_vectors_at_cosine(perturbed, 0.95, rng),
        make_vectors_at_cosine(originals, 0.925, rng),
        cluster,
        cluster[:3],
        originals,
    ]
    vectors = np.concatenate(parts).astype(np.float32) * 4
    labels = np.r_[
        np.zeros(len(vectors) - len(originals), int), np.ones(len(originals), int)
    ]
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    embeddings_df = make_embeddings_df(
        spark, zip(range(len(vectors)), vectors, labels.tolist())
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        filters = CapFilters(words=256, filters_per_vector=256)
        actual = find_embedding_groups(
            embeddings_df, 0.93, "label", filters=filters, slice_rows=25
        )
        actual = collect_rows(actual, "vec_id")
    assert [row["n_links"] for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in actual] == find_connected_components(
        adjacency
    ).tolist()
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_embedding_groups_handle_edge_case_rows(spark):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2], 0),
        (22, [1, 2], 0),
        (None, [1e30, 2e30], 0),
    ]
    rows += [(23, [1, 2, 0], 0), (24, [-3], 0), (25, [-5], 0)]
    result_df = find_embedding_groups(
        with_conflicting_columns(make_embeddings_df(spark, rows)), 0.93, "label"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21]]
    assert [tuple(row.values()) for row in collect_rows(result_df, "vec_id")] == [
        (None, 2, 22, False),
        *singletons,
        *[(22, 2, 22, True)] * 2,
        (23, 0, 23, True),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_embedding_groups(empty_df, 0.93).count()
        == find_nearest_neighbours(empty_df, empty_df, 3).count()
        == 0
    )


def test_short_probe_sequence_is_prefix_of_full_sequence_and_ordered_by_hit_rate():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((4000, 8))
    limited_lsh, full_lsh = (
        PStableLsh(width=2.0, tables=2, projections=3, probes=probes)
        for probes in (5, 27)
    )
    probe_sequences = full_lsh.probe_sequences(points)
    assert np.array_equal(limited_lsh.probe_sequences(points), probe_sequences[..., :5])
    assert np.array_equal(probe_sequences[..., 0], full_lsh.buckets(points))
    perturbed_buckets = full_lsh.buckets(points + rng.normal(0, 0.2, points.shape))
    hits = (probe_sequences == perturbed_buckets[..., None]).sum(axis=(0, 1))
    assert np.all(np.diff(hits[:5]) < 0)


def test_nearest_neighbours_meet_recall_target_regardless_of_shard_size(spark):
    vectors = np.random.default_rng(4).standard_normal((3000, 32)).astype(np.float32)
    vectors[2000:] = vectors[0]
    embeddings_df = make_embeddings_df(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors))
    )
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    actual = collect_rows(
        find_nearest_neighbours(queries_df, embeddings_df, 10, sample_rows=1000),
        "query_id",
        "rank",
    )
    hits = 0
    for query_id in range(0, 3000, 20):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = [row for row in actual if row["query_id"] == query_id]
        neighbour_ids = [row["vec_id"] for row in neighbours]
        assert [row["rank"] for row in neighbours] == list(range(1, 11))
        assert neighbour_ids == sorted(
            neighbour_ids, key=lambda vec_id: (distances[vec_id], vec_id)
        )
        assert [row["score"] for row in neighbours] == pytest.approx(
            distances[neighbour_ids], abs=1e-12
        )
        hits += len(set(neighbour_ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / len(actual) >= 0.9
    small_shards_df = find_nearest_neighbours(
        queries_df, embeddings_df, 10, sample_rows=1000, values_per_shard=4000
    )
    assert collect_rows(small_shards_df, "query_id", "rank") == actual


def test_nearest_neighbours_handle_edge_case_rows(spark):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_EMBEDDINGS)]
    rows += [
        (10, [1, 1], 0),
        (10, [1, 1], 0),
        (12, [1, 2], None),
        (11, [2, 1], 0),
        (13, [1, 1e30], 0),
    ]
    rows += [(None, [1, 1], 0), (14, [1, 1, 1], 0)]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    actual = collect_rows(
        find_nearest_neighbours(
            embeddings_df.where("vec_id <= 10 OR vec_id = 14"),
            embeddings_df,
            5,
            recall=0.1,
        ),
        "rank",
    )
    assert [tuple(row.values()) for row in actual] == [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (10, 3, 13, pytest.approx(1e30)),
    ]


def test_embedding_queries_meet_recall_target_and_expected_row_counts(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids, vectors)
        if query_id % 100 == 0
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11]
        ]
    }
    actual = {
        (row["query_id"], row["vec_id"])
        for row in collect_rows(queries.nearest_embeddings(spark, data_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert queries.embedding_groups(spark, data_dir).count() == len(rows)
