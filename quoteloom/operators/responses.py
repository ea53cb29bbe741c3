"""Parse raw vendor API responses into quotes and report on failed requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    json_object_keys,
    unix_millis,
    when,
)

from quoteloom.functions.json_values import with_json
from quoteloom.functions.times import HOUR, period_start
from quoteloom.schemas import MESSAGE_FIELDS

# Maps each numeric quote field to the vendor's JSON key.
VENDOR_KEYS = {
    "open": "o",
    "high": "h",
    "low": "l",
    "close": "c",
    "volume": "v",
    "previous_close": "pc",
}

# Responses with these outcomes yield no quote.
FAILED_OUTCOMES = ("timeout", "rate_limited", "http_error", "bad_body")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into quote message fields and classify its `outcome`.

    The quote timestamp is the poller's fetch time. Missing keys default to 0, while explicit
    nulls and other non-numeric JSON values yield null.
    """
    body = col("body")
    parsed = with_json(
        responses, "answer", body, dict.fromkeys(VENDOR_KEYS.values(), "double")
    )
    numeric_cols = [
        coalesce(col("answer")[key], when(_lacks_key(body, key), 0.0)).alias(name)
        for name, key in VENDOR_KEYS.items()
    ]
    status = col("status")
    outcome = (
        when(status.isNull(), "timeout")
        .when(status == 429, "rate_limited")
        .when(status >= 400, "http_error")
        .when(~col("answer.json_kind").eqNullSafe("object"), "bad_body")
        .when(col("answer")[VENDOR_KEYS["close"]] > 0, "ok")
        .otherwise("no_price")
    )
    return parsed.select(
        "symbol",
        "fetched_at",
        unix_millis("fetched_at").alias("timestamp"),
        *numeric_cols,
        outcome.alias("outcome"),
    )


def filter_accepted_quotes(parsed_responses: DataFrame) -> DataFrame:
    """Return the quotes from successful parsed responses, including those without a valid price."""
    return parsed_responses.where(~col("outcome").isin(*FAILED_OUTCOMES)).select(
        *MESSAGE_FIELDS
    )


def compute_poll_health(responses: DataFrame) -> DataFrame:
    """Count responses and distinct symbols per UTC hour and outcome, with each outcome's share of the hourly total."""
    counts = (
        parse_responses(responses)
        .groupBy(period_start("fetched_at", HOUR).alias("hour_start"), "outcome")
        .agg(
            count("*").alias("response_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
    )
    hour_total = F.sum("response_count").over(Window.partitionBy("hour_start"))
    return counts.withColumn("hour_share", col("response_count") / hour_total)


def _lacks_key(body: Column, key: str) -> Column:
    """Check whether a JSON object lacks a top-level `key`. Only bodies that might contain it are re-parsed."""
    may_contain_key = body.contains(f'"{key}"') | body.contains("\\")
    return ~(may_contain_key & array_contains(json_object_keys(body), key))
