"""Line-level deduplication: align document pairs and remove blocks of lines found in an earlier document.

Candidate pairs come from rare lines and from windows of consecutive lines. Each links a document to the earliest
document that contains it, so a line shared by a third of the corpus yields only one pair per document and no
frequency cutoff is needed. Pairs are aligned with patience diff, which only needs the hashes of their common lines
to be shuffled. The full text is shuffled at most once, to join it with the lines to remove.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    exp,
    explode,
    get,
    inline,
    length,
    lit,
    log,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quoteloom.functions.arrow import arrow_function
from quoteloom.llm.alignment import common_blocks, line_windows, nominate_partners
from quoteloom.llm.frames import pack_rows, unpack_rows
from quoteloom.llm.tasks import prepare_tasks
from quoteloom.sources.scratch import prepare_lookup_table, materialize

MIN_BLOCK_CHARS = 30

_TRIM_CHARS = " \t\r\f\v"
_DOCUMENT_KEYS = ["id", "digest", "line_count"]
_WINDOWS_SCHEMA = "array<struct<key long, size int, length int, substantial boolean, starts array<int>>>"
_CANDIDATES_SCHEMA = (
    "array<struct<partner long, place int, line_no int, size int, key long, known int>>"
)
_REMOVALS_SCHEMA = "blocks array<struct<first_line int, last_line int, seen_in long>>, lost array<boolean>"


def dedup_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of `docs`, removing blocks of lines that align with a document with a smaller integer id.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines neither match nor break a
    block, and are only removed from inside one. A block is removed if it has at least `min_block_chars` characters
    or spans the whole document. A shorter block is removed if it occurs in more documents than chance would explain
    for a corpus of this size, so a licence line is removed but "Yes." is kept. The earliest document containing a
    line always keeps every occurrence of it.

    Adds `removed_lines` and `removed_blocks`. Each block has its zero-based `first_line` and `last_line`, and the id
    of the matching document as `seen_in`. Existing columns with these names are replaced; all others pass through.

    Null and empty texts are unchanged. Rows with a null id are unchanged and do not affect other rows. Rows that
    share an id have equal precedence, so duplicate rows get the same result. Empty input returns an empty result.
    """
    return unpack_rows(
        _remove_duplicate_blocks(docs, min_block_chars, id_column, text_column),
        **{text_column: "text"},
        removed_lines=coalesce(
            array_size(F.filter("lost", lambda flag: flag)), lit(0)
        ).cast("long"),
        removed_blocks=coalesce("blocks", array()),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but add no columns and drop documents whose lines are all removed."""
    deduped_df = _remove_duplicate_blocks(docs, min_block_chars, id_column, text_column)
    has_text = col("lost").isNull() | (btrim("text", lit(f"{_TRIM_CHARS}\n")) != "")
    return unpack_rows(deduped_df.where(has_text), **{text_column: "text"})


def _remove_duplicate_blocks(
    docs: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    """Return packed rows with the deduplicated `text`, plus `blocks` and `lost` (null if nothing was removed)."""
    if min_chars < 1:
        raise ValueError("min_block_chars must be at least 1")
    prepare_tasks(docs.sparkSession)
    join_keys = {"id": col(id_column).cast("long"), "digest": xxhash64(text_column)}
    packed_df = pack_rows(docs, **join_keys)
    text = col("row")[text_column]
    removals_df = prepare_lookup_table(
        _find_lines_to_remove(
            _explode_lines(packed_df.select(*join_keys, text.alias("text"))), min_chars
        )
    )
    retained_lines = F.filter(
        split(text, "\n"), lambda _, line_no: ~get("lost", line_no).eqNullSafe(True)
    )
    deduped_text = when(col("lost").isNull(), text).otherwise(
        array_join(retained_lines, "\n")
    )
    return packed_df.join(removals_df, list(join_keys), "left").withColumn(
        "text", deduped_text
    )


def _explode_lines(texts_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line."""

    def to_line_struct(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"),
            length(line).alias("size"),
            xxhash64(line).alias("key"),
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    lines = F.filter(
        transform(trimmed_lines, to_line_struct), lambda line: line["size"] > 0
    )
    hashed_df = materialize(
        texts_df.select("id", "digest", lines.alias("lines"))
    ).withColumn("line_count", F.size("lines"))
    return hashed_df.select(*_DOCUMENT_KEYS, posexplode("lines")).select(
        *_DOCUMENT_KEYS, col("pos").alias("place"), "col.*"
    )


def _find_lines_to_remove(lines_df: DataFrame, min_chars: int) -> DataFrame:
    """Return `id`, `digest`, `blocks` and `lost` for each document that has lines to remove."""
    line_stats_df = lines_df.groupBy("key", "size").agg(
        count("*").alias("uses"), F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_df = materialize(
        lines_df.join(
            prepare_lookup_table(line_stats_df.where("first < last").drop("last")),
            ["key", "size"],
        )
    )

    duplicates_df = _collect_lines_by_document(
        shared_df.where("first < id"),
        "place",
        "line_no",
        "size",
        "key",
        "uses",
        "first",
    )
    total_lines = lines_df.where("id is not null").count()
    duplicates_df = duplicates_df.join(
        _find_duplicate_windows(shared_df, total_lines, min_chars),
        _DOCUMENT_KEYS,
        "left",
    )
    candidates_df = duplicates_df.select(
        *_DOCUMENT_KEYS,
        inline(
            _apply_lines_udf(
                nominate_partners, _CANDIDATES_SCHEMA, min_chars, "windows"
            )
        ),
    )
    positions_df = shared_df.groupBy(col("id").alias("partner"), "key", "size").agg(
        collect_set("place").alias("theirs")
    )
    matches_df = candidates_df.join(
        prepare_lookup_table(positions_df), ["partner", "key", "size"]
    )

    pairs_df = _collect_lines_by_document(
        matches_df, "partner", "place", "line_no", "size", "key", "known", "theirs"
    )
    removals_df = pairs_df.select(
        "id",
        "digest",
        _apply_lines_udf(common_blocks, _REMOVALS_SCHEMA, min_chars).alias("losses"),
    )
    return removals_df.select("id", "digest", "losses.*").where(F.size("lost") > 0)


def _find_duplicate_windows(
    shared_df: DataFrame, total_lines: int, min_chars: int
) -> DataFrame:
    """Return the `windows` to remove per document, each with the earliest document containing it as `partner`."""
    doc_lines_df = _collect_lines_by_document(shared_df, "place", "size", "key").where(
        exists("lines", lambda line: line["size"] < min_chars)
    )
    windows_df = materialize(
        doc_lines_df.select(
            *_DOCUMENT_KEYS,
            inline(_apply_lines_udf(line_windows, _WINDOWS_SCHEMA, min_chars)),
        )
    )
    window_stats_df = windows_df.groupBy("key", "size").agg(
        F.min("id").alias("partner"), count_distinct("id").alias("uses")
    )
    is_frequent = _is_significant_repeat(
        col("uses") - 1, col("size"), total_lines, min_chars
    )
    duplicates_df = windows_df.join(
        prepare_lookup_table(
            window_stats_df.where("uses > 1").withColumn("frequent", is_frequent)
        ),
        ["key", "size"],
    )
    removals_df = duplicates_df.where(
        "partner < id and (substantial or frequent)"
    ).withColumn("start", explode("starts"))
    return removals_df.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list(struct("partner", "start", "length")).alias("windows")
    )


def _is_significant_repeat(
    repeats: Column, size: Column, total_lines: int, min_chars: int
) -> Column:
    """Check whether `repeats` of a `size`-character block are less likely by chance than one `min_chars` match.

    Text has about one bit of entropy per character, so a given block is expected to start at one line in `2 ** size`.
    The surprisal comes from the Chernoff bound on the Poisson tail. A fixed count threshold would not work: every
    stock reply and closing brace would reach it in a large enough corpus.
    """
    log_expected = math.log(max(total_lines, 1)) - size * math.log(2)
    expected = exp(log_expected)
    surprisal = repeats * (log(repeats) - log_expected) - repeats + expected
    return (repeats > expected) & (surprisal >= min_chars * math.log(2))


def _collect_lines_by_document(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's `lines`, sorted by `fields`. Uses a set so duplicate rows do not inflate the array."""
    return lines_df.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct(*fields))).alias("lines")
    )


def _apply_lines_udf(
    function: Callable[..., object],
    result_type: str,
    min_chars: int,
    *extra_columns: str,
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(value.as_py() for value in row), min_chars)
            for row in zip(*columns)
        )
        return pa.array(results, arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in downstream filters.
    return arrow_function(process_batch, result_type).asNondeterministic()(
        "lines", "line_count", *extra_columns
    )
