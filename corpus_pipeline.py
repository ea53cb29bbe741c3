"""Pipeline that converts raw documents to token IDs for language model training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its result is written to
Parquet and read back, so losing an executor recomputes at most part of one stage. All but the last stage return the
columns of `documents` and pass through any extra columns, regardless of name. Empty input produces empty output.

Run it as `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quoteloom.llm import line_dedup, mixing, quality, queries, simhash
from quoteloom.llm.tables import read_corpus_table
from quoteloom.session import build_session
from quoteloom.sources.scratch import create_scratch_folder, scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the labels in `sf_dir`.

    Classification depends only on the full text, with null treated as empty. Duplicate rows are all kept or all dropped.
    """
    return quality.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents that become empty.

    `n_chars` is recomputed. Null or empty texts and rows with a null ID pass through unchanged. Rows with the same ID
    are not deduplicated against each other.
    """
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Null and empty texts form one group, duplicate rows are kept once, and null IDs sort last.
    """
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    Upsampled copies keep their `doc_id`. Null is treated as its own source, rows are sampled individually regardless
    of ID, and documents with no words are excluded.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, weights, mixing.word_count("text"), **queries.MIX_SETTINGS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into `ids`, with digests of the token IDs and of their decoded bytes.

    Returns one row per input row. Null text is treated as empty and produces no tokens.
    """
    return queries.byte_bpe_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. A stage's scratch files are deleted once its output is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_path = f"{create_scratch_folder(spark, stage_name)}/docs"
        with scope():
            stage_fn(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write its result."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
