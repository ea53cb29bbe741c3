"""Tests for point-in-time URL blocklist filtering. All hosts, lists and the password in one URL are fictitious."""

from random import Random

import pyarrow as pa

from quoteloom.llm.url_filter import (
    ACTIONS,
    flag_blocked_urls,
    build_validity_intervals,
)
from tests.builders import at_minute, collect_rows, session_settings, collect_column
from tests.llm.helpers import MULTI_PARTITION_CONF, make_df, with_conflicting_columns

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")


def at_minute_or_none(minute):
    return None if minute is None else at_minute(minute)


def make_blocklist_df(spark, rows):
    entries = [
        (name, pattern, at_minute_or_none(start), action, at_minute_or_none(end))
        for name, pattern, start, action, end in rows
    ]
    return make_df(
        spark,
        entries,
        list_name=TEXT,
        pattern=TEXT,
        dated_at=TIME,
        action=TEXT,
        expires_at=TIME,
    )


def make_captures_df(spark, rows):
    captures = [
        (page_id, url, at_minute_or_none(minute))
        for page_id, (url, minute) in enumerate(rows)
    ]
    return make_df(spark, captures, page_id=pa.int64(), url=TEXT, fetched_at=TIME)


BLOCKLIST_ENTRIES = [
    ("spam", "Bad.example", 10, "block", None),
    ("spam", "https://bad.example/", 10, "block", None),
    ("spam", "bad.example", 10, "remove", None),
    ("spam", "*.bad.example", 20, "remove", None),
    ("spam", "bad.example", 30, "block", 40),
    ("review", "bad.example/docs", 15, "allow", None),
    (None, "old.example", None, "block", None),
    ("spam", "stillborn.example", 10, "block", 5),
    ("spam", None, 0, "block", None),
    ("spam", "vague.example", 0, None, None),
]


def test_builds_validity_intervals_from_entries(spark):
    actual = collect_rows(
        build_validity_intervals(make_blocklist_df(spark, BLOCKLIST_ENTRIES)),
        "list_name",
        "valid_from",
    )
    assert [tuple(row.values()) for row in actual] == [
        ("", "old.example", "block", None, None),
        ("review", "bad.example/docs", "allow", at_minute(15), None),
        ("spam", "bad.example", "block", at_minute(10), at_minute(20)),
        ("spam", "bad.example", "block", at_minute(30), at_minute(40)),
    ]


def test_blocked_flags_match_hand_computed_cases(spark):
    cases = [
        *(
            ("http://bad.example/", minute, minute in (10, 19, 30))
            for minute in (9, 10, 10, 19, 20, 30, 40, None)
        ),
        ("HTTPS://user:secret@WWW.Bad.Example.:8080/x?y#z", 12, True),
        ("bad.example", 12, True),
        ("http://notbad.example/", 12, False),
        ("http://bad.example.org/", 12, False),
        ("http://bad.example@good.example/bad.example", 12, False),
        ("http://bad.example/docs/a", 12, True),
        ("http://bad.example/docs/a", 15, False),
        ("http://bad.example/docsy", 15, True),
        ("http://old.example", -1e6, True),
        ("http://old.example", None, True),
        (f"http://{'a.' * 20_000}old.example{'/b' * 20_000}", 0, True),
        ("http://stillborn.example", 7, False),
        *((url, 12, False) for url in (None, "", "http:///", "not a url")),
    ]
    captures_df = with_conflicting_columns(
        make_captures_df(spark, [case[:2] for case in cases])
    )
    captures_df = captures_df.withColumnRenamed("key", "pattern")
    actual = collect_rows(
        flag_blocked_urls(
            captures_df,
            with_conflicting_columns(make_blocklist_df(spark, BLOCKLIST_ENTRIES)),
        ),
        "page_id",
    )
    assert [row["blocked"] for row in actual] == [blocked for _, _, blocked in cases]
    assert {row["moment"] for row in actual} == {"mine"}
    matched_rule = [actual[14][name] for name in ("list_name", "pattern", "valid_from")]
    assert matched_rule == ["review", "bad.example/docs", at_minute(15)]


def test_skewed_host_with_long_history_matches_brute_force(spark):
    rng = Random(0)
    hosts = ["hot.example"] * 6 + ["a.example", "b.example"]
    choices = ("xy", hosts, range(99), ACTIONS)
    entries = [tuple(map(rng.choice, choices)) for _ in range(90)]
    captures = [(rng.choice(hosts), rng.randrange(-5, 105)) for _ in range(600)]

    def is_blocked(host, minute):
        history = [
            entry for entry in entries if entry[1] == host and entry[2] <= minute
        ]
        sorted_history = sorted(
            history, key=lambda entry: (entry[2], ACTIONS.index(entry[3]))
        )
        return (
            "block" in {name: action for name, _, _, action in sorted_history}.values()
        )

    with session_settings(spark, MULTI_PARTITION_CONF):
        blocklist_df = make_blocklist_df(
            spark, [(*entry, None) for entry in entries]
        ).drop("expires_at")
        actual = collect_column(
            flag_blocked_urls(make_captures_df(spark, captures), blocklist_df),
            "blocked",
            "page_id",
        )
    assert actual == [is_blocked(*capture) for capture in captures]


def test_empty_tables(spark):
    assert (
        flag_blocked_urls(
            make_captures_df(spark, []), make_blocklist_df(spark, BLOCKLIST_ENTRIES)
        ).count()
        == 0
    )
    assert collect_column(
        flag_blocked_urls(
            make_captures_df(spark, [("bad.example", 12)]), make_blocklist_df(spark, [])
        ),
        "blocked",
    ) == [False]
