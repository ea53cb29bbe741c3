"""Transformations for the JSON Lines archive, which retains every valid message regardless of schema.

The archive contains two quote formats. Current quotes use epoch milliseconds. Legacy quotes use a
timezone-naive local timestamp and lack `previous_close`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    is_valid_utf8,
    json_object_keys,
    lit,
    min_by,
    translate,
    try_parse_json,
    unix_millis,
    when,
)

from quoteloom.functions.columns import with_pushdown_barrier
from quoteloom.functions.json_values import variant_kind, variant_string, with_json
from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.times import MARKET_ZONE, from_wall_clock, utc_date
from quoteloom.operators.messages import parse_quotes_strict, message_text
from quoteloom.operators.quotes import timed_quotes
from quoteloom.schemas import NUMBER_FIELDS, QUOTE_COLUMNS
from quoteloom.session import configure_session
from quoteloom.sources.scratch import materialize


def to_archive_lines(messages: DataFrame) -> DataFrame:
    """Convert each message to `line_text`, or null unless it is valid UTF-8 containing exactly one JSON value.

    Valid JSON has line breaks only between tokens, so they can safely be replaced with spaces.
    """
    text = message_text()
    is_valid = is_valid_utf8(text) & col("parsed.json_kind").isNotNull()
    single_line = when(
        text.contains("\n") | text.contains("\r"), translate(text, "\r\n", "  ")
    ).otherwise(text)
    return with_json(messages, "parsed", text, {}).select(
        when(is_valid, single_line).alias("line_text")
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Return each line with its JSON type and, for objects, the distinct field count and symbol."""
    return with_json(lines, "parsed", col("line_text"), {"symbol": "variant"}).select(
        "line_text",
        "parsed.json_kind",
        array_size(array_distinct(json_object_keys("line_text"))).alias("field_count"),
        variant_string(col("parsed.symbol")).alias("symbol"),
    )


def parse_lines(lines: DataFrame, legacy_zone: str = MARKET_ZONE) -> DataFrame:
    """Parse each line as a quote in either `message_format`. `reason` is the rejection reason, or null if valid."""
    parsed = parse_quotes_strict(lines, col("line_text")).withColumns(
        {
            "message_format": when(col("text_time").isNull(), "current").otherwise(
                "legacy"
            ),
            "event_time": coalesce(
                "event_time", from_wall_clock(col("text_time"), legacy_zone)
            ),
        }
    )
    reason = (
        when(col("json_kind").isNull(), "bad_json")
        .when(col("json_kind") != "object", "not_object")
        .when(col("symbol").isNull(), "no_symbol")
        .when(col("event_time").isNull(), "no_time")
    )
    validated = parsed.withColumn("reason", with_pushdown_barrier(reason))
    return validated.select(
        "line_id",
        "line_text",
        "message_format",
        "symbol",
        "event_time",
        *NUMBER_FIELDS,
        "reason",
    )


def filter_valid_quotes(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid quotes from the output of `parse_lines`."""
    return parsed_lines.where(col("reason").isNull()).drop("line_text", "reason")


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines rejected by `parse_lines`, with their text and rejection reason."""
    return parsed_lines.where(col("reason").isNotNull()).select(
        "line_id", "line_text", "reason"
    )


def deduplicate_archived_quotes(archived: DataFrame) -> DataFrame:
    """Keep the first archived quote per symbol and event time, projected to the store's schema."""
    first_values = [min_by(name, "line_id").alias(name) for name in NUMBER_FIELDS]
    deduplicated = archived.groupBy("symbol", "event_time").agg(*first_values)
    return deduplicated.withColumn("timestamp", unix_millis("event_time")).select(
        *QUOTE_COLUMNS
    )


def reconcile(archived: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matched, conflicting, archive-only and store-only event times per symbol and UTC date.

    An event time matches if both sources have the same set of close prices. Legacy quotes are excluded
    because the store never had timestamps for them.
    """

    def tag_source(quotes: DataFrame, is_archive: bool) -> DataFrame:
        flags = [lit(is_archive).alias("archived"), lit(not is_archive).alias("stored")]
        return quotes.select(
            "symbol", "event_time", finite_or_null("close").alias("close"), *flags
        )

    current = archived.where(col("message_format") == "current")
    combined = tag_source(current, True).unionByName(
        tag_source(timed_quotes(stored), False)
    )
    in_archive = col("archived")
    in_store = col("stored")
    is_matched = col("agreed")
    presence = [
        bool_or(in_archive).alias("archived"),
        bool_or(in_store).alias("stored"),
    ]
    by_close = combined.groupBy("symbol", "event_time", "close").agg(*presence)
    by_time = by_close.groupBy("symbol", "event_time").agg(
        *presence, bool_and(in_archive & in_store).alias("agreed")
    )
    return by_time.groupBy("symbol", utc_date("event_time").alias("utc_date")).agg(
        count_if(is_matched).alias("matched"),
        count_if(in_archive & in_store & ~is_matched).alias("conflicting"),
        count_if(~in_store).alias("archive_only"),
        count_if(~in_archive).alias("store_only"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the line count, share of object lines, and first and last line id per top-level key and JSON type."""
    spark = configure_session(lines.sparkSession)
    objects = with_json(lines, "parsed", col("line_text"), {}).where(
        col("parsed.json_kind") == "object"
    )
    documents = objects.select("line_id", try_parse_json("line_text").alias("document"))
    fields = documents.lateralJoin(
        spark.tvf.variant_explode_outer(col("document").outer())
    )
    # Each object yields exactly one row whose `pos` is 0 (or null if empty), so the same pass also counts objects.
    counts = materialize(
        fields.groupBy(
            col("key").alias("field_name"),
            variant_kind(col("value")).alias("json_kind"),
        ).agg(
            count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            count_if(coalesce("pos", lit(0)) == 0).alias("objects_begun"),
        )
    )
    share = col("line_count") / counts.agg(F.sum("objects_begun")).scalar()
    return counts.where(col("field_name").isNotNull()).select(
        "field_name",
        "json_kind",
        "line_count",
        share.alias("line_share"),
        "first_line_id",
        "last_line_id",
    )
