"""Queries that run the operators on a data directory with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from quoteloom.llm import (
    embedding_dedup,
    html_extraction,
    line_dedup,
    mixing,
    neighbours,
    quality,
    simhash,
    token_files,
)
from quoteloom.llm.byte_bpe import ByteBpe, read_ranks
from quoteloom.llm.byte_network import Network
from quoteloom.llm.tables import read_corpus_table, resolve_tokenizer_path
from quoteloom.sources.scratch import create_scratch_folder, materialize

MIN_COSINE = 0.93
NEIGHBOURS = 10
QUERY_EVERY = 100
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = {"total_share": 1.5, "max_repeats": 2.0}
SIMHASH_SETTINGS = {"shingle_words": 3, "max_distance": 3}
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines found in earlier documents from each `text`, and report what was removed."""
    return line_dedup.dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main `text` of each web page, along with its length `n_chars`."""
    pages_df = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near-duplicates with the same label, their smallest id, and a `kept` flag."""
    return embedding_dedup.find_embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE, "label"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector among all vectors, by Euclidean distance."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.where(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's `start`, `n_tokens` and `ids_crc32`."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        docs, output_dir, tokenizer_path, END_OF_DOCUMENT, by_words=True
    )
    return token_files.read_token_files(spark, output_dir, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> Network:
    """Train the quality classifier, holding out 20% of the documents for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, its `predicted` label, and whether it was `held_out` of training."""
    scored_df = quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning `n_tokens` and SHA-256 digests of the token ids and decoded bytes."""
    return byte_bpe_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def byte_bpe_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, the `byte_bpe_digests` columns and the token `ids` for each row of `docs`."""
    spark = docs.sparkSession
    codec = ByteBpe(
        spark, read_ranks(spark, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    )
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of all sources, returning the number of words `taken` from each document and its source's `target`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    plan_df = mixing.plan_mix(
        sizes_df,
        mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        "size",
        **MIX_SETTINGS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash `fingerprint` and the smallest id among its near-duplicates."""
    return simhash.find_simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), **SIMHASH_SETTINGS
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
