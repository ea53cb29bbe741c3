"""Test publishing vendor responses as messages and decoding them into quotes. The malformed payloads are synthetic."""

import json
import math
from collections import Counter
from datetime import timedelta

import pytest

from quoteloom.jobs.publishing import publish_responses
from quoteloom.operators.messages import decode_quotes, classify_messages
from quoteloom.operators.responses import parse_responses
from quoteloom.plans import ingest
from quoteloom.schemas import MESSAGE_FIELDS, NUMBER_FIELDS, QUOTE_COLUMNS
from quoteloom.sources.tables import read_table
from quoteloom.sources.topics import FolderTopic
from tests.brute_force import json_kind, parse_json
from tests.builders import (
    START,
    at_minute,
    encode_message,
    make_messages_df,
    to_epoch_millis,
    make_quote,
    collect_rows,
    table,
    collect_column,
)


def decode(spark, *payloads, **options):
    return collect_rows(
        decode_quotes(make_messages_df(spark, payloads), ["message_id"], **options),
        "message_id",
    )


def test_publish_distinguishes_missing_keys_from_nulls_and_reports_failures(
    spark, work
):
    responses = [
        (200, '{"c": 3, "x": "s"}'),
        (200, "{}"),
        (399, '{"c": null, "o": "4", "h": 1, "h": 2, "l": 1e999}'),
        (200, "[1]"),
        (200, '{"c": 3} and more'),
        (200, None),
        (429, '{"c": 3}'),
        (400, '{"c": 3}'),
        (None, None),
    ]
    fetched_at = START + timedelta(microseconds=1999)
    response_rows = [
        {"symbol": str(index), "fetched_at": fetched_at, "status": status, "body": body}
        for index, (status, body) in enumerate(responses)
    ]
    topic = FolderTopic(f"{work}/topic")
    report = publish_responses(table(spark, "vendor_responses", response_rows), topic)

    assert report == {
        "published": 3,
        "bad_body": 3,
        "rate_limited": 1,
        "http_error": 1,
        "timeout": 1,
    }
    defaults = {
        "timestamp": to_epoch_millis(START) + 1,
        **dict.fromkeys(NUMBER_FIELDS, 0),
    }
    assert [
        json.loads(value) for value in collect_column(topic.read(spark), "value")
    ] == [
        {"symbol": "0", **defaults, "close": 3},
        {"symbol": "1", **defaults},
        {
            "symbol": "2",
            **defaults,
            "close": None,
            "open": None,
            "high": 2,
            "low": None,
        },
    ]


def test_parse_responses_matches_escaped_keys_and_ignores_nested_keys(spark):
    body = '{"\\u0063": null, "x": {"o": 1}, "note": "h", "l" : "2"}'
    responses_df = table(
        spark,
        "vendor_responses",
        [{"symbol": "X", "fetched_at": START, "status": 200, "body": body}],
    )
    (row,) = collect_rows(parse_responses(responses_df))
    assert [row[name] for name in ("close", "open", "high", "low")] == [
        None,
        0,
        0,
        None,
    ]


def test_republished_messages_preserve_finite_values(spark, odd_data_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    stored_rows = collect_rows(read_table(spark, odd_data_dir, "stored_quotes"))
    expected = Counter(
        tuple((name, nullify_non_finite(row[name])) for name in MESSAGE_FIELDS)
        for row in stored_rows
        if row["symbol"] is not None and row["timestamp"] is not None
    )
    published_rows = collect_rows(ingest.republish_quotes(spark, odd_data_dir))
    assert (
        Counter(tuple(parse_json(row["message"]).items()) for row in published_rows)
        == expected
    )
    assert all(
        parse_json(row.pop("message")).items() >= row.items() for row in published_rows
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_data_dir"])
def test_archive_contains_exactly_the_valid_json_messages(spark, request, folder):
    def count_canonical_json(texts):
        values = [value for value in map(parse_json, texts) if json_kind(value)]
        return Counter(json.dumps(value, sort_keys=True) for value in values)

    folder = request.getfixturevalue(folder)
    payloads = collect_column(read_table(spark, folder, "quote_messages"), "value")
    texts = [
        value.decode()
        for value in payloads
        if value and value.decode(errors="ignore").encode() == value
    ]
    archived_rows = collect_rows(ingest.archive_messages(spark, folder))
    assert count_canonical_json(
        row["line_text"] for row in archived_rows
    ) == count_canonical_json(texts)
    for row in archived_rows:
        value = parse_json(row["line_text"])
        fields = value if isinstance(value, dict) else {}
        symbol = fields["symbol"] if isinstance(fields.get("symbol"), str) else None
        assert row["json_kind"] == json_kind(value) is not None
        assert (row["field_count"], row["symbol"]) == (
            len(value) if value is fields else None,
            symbol,
        )


def test_malformed_message_decodes_to_null_row(spark):
    rows = decode(
        spark, None, b"", b"{oops", b"[1]", b"7", b'[{"symbol": "X"}]', b"\xff\xfe"
    )
    assert len(rows) == 7
    assert {row[name] for row in rows for name in QUOTE_COLUMNS} == {None}


def test_type_mismatch_does_not_affect_other_fields(spark):
    (row,) = decode(
        spark,
        b'{"symbol": {"a": [1]}, "timestamp": "5", "open": "1", "close": 2, "Low": 3}',
    )
    assert (row["symbol"], row["close"]) == ('{"a":[1]}', 2.0)
    assert {row["timestamp"], row["open"], row["low"]} == {None}


def test_invalid_utf8_decodes_to_replacement_character(spark):
    (row,) = decode(spark, b'{"symbol": "CAF\xc9", "close": 1}')
    assert (row["symbol"], row["close"]) == ("CAF\N{REPLACEMENT CHARACTER}", 1.0)


def test_legacy_timestamps_are_parsed_only_when_legacy_zone_is_set(spark):
    legacy = b'{"symbol": "X", "timestamp": "2024-01-02 10:00:00", "close": 1.5}'
    current = encode_message(make_quote("X", at_minute(1), 2.0))
    assert [row["event_time"] for row in decode(spark, legacy, current)] == [
        None,
        at_minute(1),
    ]
    assert [
        row["event_time"] for row in decode(spark, legacy, current, legacy_zone="UTC")
    ] == [START, at_minute(1)]


def test_classify_messages_reports_first_validation_failure(spark):
    def make_payload(**overrides):
        return encode_message({**make_quote("X", START, 2.0), **overrides})

    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b'"\xe9"', "bad_encoding"),
        (b" ", "bad_json"),
        (make_payload() + b" x", "bad_json"),
        (make_payload(volume=math.nan), "bad_json"),
        (b"null", "not_object"),
        (make_payload(symbol="  ", timestamp="now"), "no_symbol"),
        (make_payload(symbol=5), "no_symbol"),
        (make_payload(timestamp="5", close=None), "text_time"),
        (make_payload(timestamp=5.0), "no_time"),
        (make_payload(timestamp=10**17), "no_time"),
        (make_payload(low="1"), "no_price"),
        (make_payload(close=0), "bad_price"),
        (make_payload(high=0.5), "bad_price"),
        (make_payload(symbol="\t", open=None), "ok"),
    ]
    classified_df = classify_messages(
        make_messages_df(spark, [payload for payload, _ in cases])
    )
    assert collect_column(classified_df, "verdict", "message_id") == [
        verdict for _, verdict in cases
    ]
