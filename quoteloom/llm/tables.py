"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.tasks import prepare_tasks
from quoteloom.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return prepare_tasks(spark).read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the URI of the tokenizer file `name`. A directory without a URI scheme is treated as a local path."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"set the environment variable {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return (
        f"{directory}/{name}"
        if "://" in directory
        else f"file://{os.path.abspath(directory)}/{name}"
    )
