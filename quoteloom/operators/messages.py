"""Encoding, decoding and validation of the wire format: one quote per message, as a UTF-8 JSON object."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    least,
    length,
    struct,
    to_json,
    trim,
    unix_millis,
    when,
)

from quoteloom.functions.json_values import variant_integer, variant_string, with_json
from quoteloom.functions.numbers import finite_or_null
from quoteloom.functions.times import from_epoch_millis, from_wall_clock, add_duration
from quoteloom.schemas import MESSAGE_FIELDS, NUMBER_FIELDS, QUOTE_COLUMNS


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Serialize each quote to a binary `value` with all eight keys. JSON has no NaN, so it is encoded as null."""
    record = struct(
        "symbol",
        "timestamp",
        *(finite_or_null(name).alias(name) for name in NUMBER_FIELDS),
    )
    return quotes.select(
        to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias("value")
    )


def message_text() -> Column:
    """Cast the message `value` to a string."""
    return col("value").cast("string")


def decode_quotes(
    messages: DataFrame,
    keep: Sequence[str] = (),
    numbers: Sequence[str] = NUMBER_FIELDS,
    legacy_zone: str | None = None,
) -> DataFrame:
    """Deserialize each message into a quote row, preceded by the `keep` columns. Supports batch and streaming.

    No rows are dropped: missing or wrongly typed fields become null, and a message that is not a JSON
    object yields a row of nulls. Legacy string timestamps are parsed only if `legacy_zone` is set.
    Spark cannot prune fields from this parse, so pass only the numeric fields you need as `numbers`.
    """
    timestamp_type = "variant" if legacy_zone else "bigint"
    fields = {
        "symbol": "string",
        "timestamp": timestamp_type,
        **dict.fromkeys(numbers, "double"),
    }
    quotes = (
        with_json(messages, "quote", message_text(), fields)
        .select(*keep, "quote.*")
        .drop("json_kind")
    )
    if legacy_zone:
        raw_timestamp = col("timestamp")
        legacy_millis = unix_millis(
            from_wall_clock(variant_string(raw_timestamp), legacy_zone)
        )
        quotes = quotes.withColumn(
            "timestamp", coalesce(variant_integer(raw_timestamp), legacy_millis)
        )
    return quotes.withColumn("event_time", from_epoch_millis("timestamp"))


def decode_closes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode messages like `decode_quotes`, limiting the quote columns to `symbol`, `event_time` and `close`."""
    return decode_quotes(messages, keep, ["close"]).select(
        *keep, "symbol", "event_time", "close"
    )


def drop_future_quotes(
    messages: DataFrame, max_clock_skew: timedelta | None
) -> DataFrame:
    """Drop messages whose event time is more than `max_clock_skew` after their broker time. `None` keeps all.

    The watermark follows the maximum event time seen, so one future-dated quote would make all others late.
    """
    if max_clock_skew is None:
        return messages
    is_future_dated = col("event_time") > add_duration("broker_time", max_clock_skew)
    decoded = decode_quotes(messages, keep=messages.columns, numbers=())
    return decoded.where(col("event_time").isNull() | ~is_future_dated).select(
        *messages.columns
    )


def parse_quotes_strict(df: DataFrame, json_col: Column) -> DataFrame:
    """Parse `json_col` and add `json_kind`, the quote columns and `text_time`.

    This is stricter than `decode_quotes`: the symbol must be a JSON string. A string `timestamp`, as
    used by the legacy format, is returned in `text_time`.
    """
    fields = {**MESSAGE_FIELDS, "symbol": "variant", "timestamp": "variant"}
    parsed = with_json(df, "found", json_col, fields).select(*df.columns, "found.*")
    typed = parsed.withColumns(
        {
            "symbol": variant_string(col("symbol")),
            "timestamp": variant_integer(col("timestamp")),
            "text_time": variant_string(col("timestamp")),
        }
    )
    return typed.withColumn("event_time", from_epoch_millis("timestamp"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add the quote columns and a `verdict` holding each message's first validation error, or 'ok'."""
    close = col("close")
    high = col("high")
    low = col("low")
    validation_status = (
        when(col("value").isNull() | (length("value") == 0), "empty")
        .when(~is_valid_utf8(message_text()), "bad_encoding")
        .when(col("json_kind").isNull(), "bad_json")
        .when(col("json_kind") != "object", "not_object")
        .when(col("symbol").isNull() | (trim("symbol") == ""), "no_symbol")
        .when(col("text_time").isNotNull(), "text_time")
        .when(col("event_time").isNull(), "no_time")
        .when(close.isNull() | high.isNull() | low.isNull(), "no_price")
        .when((least(close, high, low) <= 0) | (high < low), "bad_price")
        .otherwise("ok")
    )
    parsed = parse_quotes_strict(messages, message_text())
    return parsed.select(
        *messages.columns, *QUOTE_COLUMNS, validation_status.alias("verdict")
    )
