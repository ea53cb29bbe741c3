"""A byte-level text quality classifier that needs no tokenizer or vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from quoteloom.llm import byte_network
from quoteloom.llm.byte_network import CHUNK_BYTES, Network
from quoteloom.llm.frames import text_bytes
from quoteloom.llm.tasks import (
    lengths_to_offsets,
    unflatten_binary,
    flatten_binary,
    prepare_tasks,
    concat_ranges,
    make_text_udf,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    chunks_per_example: int = 64,
    steps: int = 800,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Network:
    """Train on the documents that `labels` marks 1 (good) or 0 (bad), using their text as the only feature.

    The training set is limited to `max_examples` documents, sampled by id hash, and `chunks_per_example` chunks per
    document, evenly spaced across the full text. That is at most 16 MB with the defaults. The model does not depend
    on row order or partitioning.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate rows count once, and only one
    text is used per id. Null text is treated as empty. Unless both classes are present, the model predicts the
    smoothed fraction of good examples for every text, which is 0.5 if the training set is empty.
    """
    prepare_tasks(docs.sparkSession)
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    labels_df = (
        labels_df.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    texts_df = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_labels_df = labels_df.where(col("label").isin(0, 1)).join(
        texts_df.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels_df = valid_labels_df.orderBy(xxhash64("id", lit(seed)), "id").limit(
        max_examples
    )

    sampled_chunks = _sample_chunks(text_bytes("text"), chunks_per_example).alias(
        "chunks"
    )
    examples_df = texts_df.join(broadcast(sampled_labels_df), "id").select(
        "id", "label", sampled_chunks
    )
    training_set = (
        examples_df.groupBy("id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("id")
    )
    data, offsets = flatten_binary(training_set["chunks"].combine_chunks())
    chunks = data.reshape(-1, CHUNK_BYTES).T
    return byte_network.train(
        chunks,
        np.diff(offsets) // CHUNK_BYTES,
        training_set["label"].to_numpy(),
        steps,
        seed,
    )


def score_quality(
    docs: DataFrame, model: Network, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that a document is good, computed from its full text without a shuffle.

    Null text is scored as empty, and identical texts get identical scores. An existing `score` column is replaced.
    Empty input returns an empty result.
    """
    prepare_tasks(docs.sparkSession)
    return docs.withColumn("score", _score(model, text_column))


def filter_by_quality(
    docs: DataFrame, model: Network, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose `score_quality` score is at least `min_score`."""
    prepare_tasks(docs.sparkSession)
    return docs.where(_score(model, text_column) >= min_score)


def _score(model: Network, text_column: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        # Round off floating-point noise, which depends on a text's position in the batch.
        return pa.array(
            byte_network.predict_proba(model, *flatten_binary(texts)).round(12)
        )

    return make_text_udf(score_batch, "double")(text_bytes(text_column))


def _sample_chunks(text: Column, max_chunks: int) -> Column:
    """Sample up to `max_chunks` evenly spaced chunks from each text and concatenate them."""

    def sample_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(texts)
        starts, stops, counts = byte_network.compute_chunk_offsets(offsets)
        sample_counts = np.minimum(counts, max_chunks)
        local_indices = (
            (concat_ranges(0, sample_counts) + 0.5)
            * np.repeat(counts / sample_counts, sample_counts)
        ).astype(np.int64)
        chunk_indices = (
            np.repeat(lengths_to_offsets(counts)[:-1], sample_counts) + local_indices
        )
        chunks = byte_network.read_chunks(
            data, starts[chunk_indices], stops[chunk_indices]
        )
        return unflatten_binary(
            chunks.T.ravel(), lengths_to_offsets(sample_counts) * CHUNK_BYTES
        ).cast(pa.binary())

    return make_text_udf(sample_batch, "binary")(text)
