"""Synthetic corpora and single-node reference implementations for testing the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Disable partition coalescing and broadcast joins so that range partitioning and joins behave as on a cluster.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  Words",
    "It's 2024,  isn't it?\r\n\r\n  WE'LL see...   ",
    "Größe ÉTÉ İstanbul ΟΔΟΣ J̌ é no break em \x1c\x85 \x00 nul",
    "数据 データ 🙂🙂 ١٢٣",
    "a <|endoftext|> b <|ENDOFTEXT|>.",
    "a" * 5_000,
]

_CONFLICTING_COLUMNS = "row id key node size score digest lost bucket moment copies before base rate vector _range a.b".split()


def prose(seed: int, words: int) -> str:
    """Generate text of random pseudo-words, deterministic for a given seed."""
    rng = Random(seed)
    syllables = (
        "an ber cho da el fin go hal is jun ko lem mi nor op qua ri sto tu ver".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_df(
    spark: SparkSession, rows: Sequence[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame from rows with the given column names and Arrow types."""
    columns = [
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(column_types.values())
    ]
    return spark.createDataFrame(pa.table(columns, list(column_types))).coalesce(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` tuples."""
    return make_df(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(vec_id, embedding, label)` tuples."""
    return make_df(
        spark,
        list(rows),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each set to the literal `mine`."""
    return df.select("*", *(lit("mine").alias(name) for name in _CONFLICTING_COLUMNS))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        ),
        labels,
    ):
        labels = new_labels
    return labels
