"""Test time expressions around DST transitions, the Unix epoch and the bounds of the supported date range."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from quoteloom.functions import times
from tests.builders import to_epoch_millis, collect_rows


def evaluate(spark, column):
    return collect_rows(spark.range(1).select(column.alias("value")))[0]["value"]


def make_timestamp_literal(*datetime_parts):
    return timestamp_millis(lit(to_epoch_millis(datetime(*datetime_parts, tzinfo=UTC))))


@pytest.mark.parametrize(
    ("utc", "label"),
    [
        ((2024, 3, 10, 6, 59), "01:59"),
        ((2024, 3, 10, 7, 0), "03:00"),
        ((2024, 11, 3, 5, 30), "01:30"),
        ((2024, 11, 3, 6, 30), "01:30"),
    ],
)
def test_local_time_labels_follow_dst_transitions(spark, utc, label):
    assert (
        evaluate(
            spark,
            times.format_clock_time(times.local_time(make_timestamp_literal(*utc))),
        )
        == label
    )


def test_date_depends_on_time_zone(spark):
    late_evening = make_timestamp_literal(2024, 1, 3, 4, 59)
    assert evaluate(spark, times.local_date(late_evening)) == date(2024, 1, 2)
    assert evaluate(spark, times.utc_date(late_evening)) == date(2024, 1, 3)


def test_period_start_rounds_down_before_epoch(spark):
    pre_epoch_timestamp = make_timestamp_literal(1969, 12, 31, 23, 59, 59)
    start = evaluate(spark, times.period_start(pre_epoch_timestamp, 5 * times.MINUTE))
    assert start == datetime(1969, 12, 31, 23, 55, tzinfo=UTC)
    assert evaluate(spark, times.utc_date(pre_epoch_timestamp)) == date(1969, 12, 31)


@pytest.mark.parametrize(
    ("epoch_millis", "expected"),
    [
        (times.MIN_EPOCH_MILLIS, datetime(1, 1, 1, tzinfo=UTC)),
        (times.MIN_EPOCH_MILLIS - 1, None),
        (
            times.MAX_EPOCH_MILLIS,
            datetime(9999, 12, 31, 23, 59, 59, 999000, tzinfo=UTC),
        ),
        (times.MAX_EPOCH_MILLIS + 1, None),
        (2**63 - 1, None),
    ],
)
def test_from_epoch_millis_returns_null_outside_supported_range(
    spark, epoch_millis, expected
):
    assert (
        evaluate(spark, times.from_epoch_millis(col("id") + epoch_millis)) == expected
    )


@pytest.mark.parametrize(
    ("text", "utc"),
    [
        ("2024-01-02 10:00:00", (2024, 1, 2, 15)),
        ("2024-11-03 01:30:00", (2024, 11, 3, 5, 30)),
        ("2024-03-10 02:30:00", (2024, 3, 10, 7, 30)),
        ("2024-02-29 00:00:00", (2024, 2, 29, 5)),
        ("2023-02-29 00:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("2024-01-02 24:00:00", None),
        ("2024-01-02 10:00:60", None),
        ("2024-01-02T10:00:00", None),
        ("2024-1-2 10:00:00", None),
        ("2024-01-02 10:00:00\n", None),
    ],
)
def test_parses_local_timestamp_strings_strictly(spark, text, utc):
    expected = utc and datetime(*utc, tzinfo=UTC)
    assert (
        evaluate(spark, times.from_wall_clock(lit(text), times.MARKET_ZONE)) == expected
    )
