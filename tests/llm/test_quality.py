"""Tests for the byte-level quality classifier. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm import byte_network, queries
from quoteloom.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    FILTERS,
    HIDDEN_UNITS,
    Network,
)
from quoteloom.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.builders import collect_rows, collect_column
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)


def junk(seed, words):
    return prose(seed, words).upper().replace(" ", "$$ ")


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 120, 121, 1000])
def test_chunks_cover_every_convolution_window(length):
    starts, stops, (num_chunks,) = byte_network.compute_chunk_offsets(
        np.array([0, length])
    )
    windows = {
        offset
        for start, stop in zip(starts, stops)
        for offset in range(start, stop - FILTER_BYTES + 1)
    }
    assert num_chunks == len(starts) >= 1 and windows == set(
        range(length - FILTER_BYTES + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [
        (FILTER_BYTES, 256, FILTERS),
        (FILTERS, HIDDEN_UNITS),
        HIDDEN_UNITS,
        HIDDEN_UNITS,
        1,
    ]
    network = Network(*(rng.normal(0, 0.2, shape) for shape in shapes))
    data = rng.integers(256, size=4 * CHUNK_BYTES, dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])

    def log_loss(weights):
        scores = byte_network.predict_proba(weights, data, np.arange(5) * CHUNK_BYTES)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = byte_network.compute_gradients(network, data.reshape(4, -1).T, labels)
    for name, weights in network._asdict().items():
        delta = rng.normal(0, 1e-7, weights.shape)
        loss_diff = log_loss(network._replace(**{name: weights + delta})) - log_loss(
            network._replace(**{name: weights - delta})
        )
        assert loss_diff / 2 == pytest.approx(
            np.vdot(getattr(gradients, name), delta), rel=1e-4
        )


def test_training_and_scoring_handle_edge_cases(spark):
    texts = [(junk if i % 2 else prose)(i, 80) for i in range(40)]
    labels = [(i, 1 - i % 2) for i in range(40)]
    model = fit_quality_model(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, labels),
        steps=100,
    )

    noisy_df = make_documents_df(
        spark,
        [
            (None, "x"),
            (50, "y"),
            (51, None),
            *reversed(list(enumerate(texts))),
            (0, texts[0]),
        ],
    )
    ignored_labels = [(None, 1), (50, 0), (50, 1), (51, None), (99, 1), labels[3]]
    refit_model = fit_quality_model(
        with_conflicting_columns(noisy_df),
        make_labels_df(spark, ignored_labels + labels),
        steps=100,
    )
    assert all(
        np.array_equal(expected, actual) for expected, actual in zip(model, refit_model)
    )

    low_quality_tail_text = f"{prose(100, 20_000)} {junk(101, 100_000)}"
    unseen_texts = [
        prose(100, 20_000),
        low_quality_tail_text,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(unseen_texts))
    )
    clean_score, low_quality_score, *edge_scores = collect_column(
        score_quality(docs_df, model), "score", "doc_id"
    )
    assert clean_score > 0.9 and low_quality_score < 0.1
    assert (
        edge_scores[0] == edge_scores[1]
        and edge_scores[: len(EDGE_CASE_TEXTS)] == edge_scores[len(EDGE_CASE_TEXTS) :]
        and all(0 <= score <= 1 for score in edge_scores)
    )
    filtered_df = filter_by_quality(docs_df.where("doc_id < 2"), model, 0.3)
    assert filtered_df.columns == docs_df.columns and collect_column(
        filtered_df, "doc_id"
    ) == [0]
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert set(
        collect_column(
            score_quality(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model),
            "score",
        )
    ) == {0.5}


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, data_dir))
    }
    assert len(results_by_id) == len(read_table_rows(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in results_by_id.items()
    )
    held_out = [
        label
        for label in read_table_rows(data_dir, "labels")
        if results_by_id[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predictions = [
            results_by_id[label["doc_id"]]["predicted"]
            for label in held_out
            if label["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
