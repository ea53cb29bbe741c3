"""Test that window calculations give the same results whether or not a series is split into blocks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, spark_partition_id

from quoteloom.operators.chunks import pack_chunks
from quoteloom.operators.numbering import number_rows
from quoteloom.operators.series import Series, get_last_rows
from quoteloom.session import get_parallelism
from tests.brute_force import group_rows
from tests.builders import collect_rows, session_settings, collect_column

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)
    lengths = {"hot": 150, None: 90, "small": 12, "one": 1}
    return [
        {"key": key, "time": time, "value": rng.randrange(1000)}
        for key, length in lengths.items()
        for time in rng.sample(range(1000), length)
    ]


@pytest.fixture(params=["whole", "split"])
def series(request, spark, points):
    if request.param == "split":
        request.getfixturevalue("split_series")
    input_series = Series.of(
        spark.createDataFrame(points, "key string, time long, value long"),
        "key",
        ["time"],
    )
    assert (input_series.long is not None) == (request.param == "split")
    return input_series


def in_order(series):
    return group_rows(collect_rows(series.rows, "time"), "key").values()


def test_row_numbers_totals_and_running_max(series, points):
    result = (
        series.with_position("place", start=1)
        .with_totals({"total": F.sum("value")})
        .with_count("count")
    )
    groups = in_order(result.with_running_max("peak", col("value")))
    assert sum(map(len, groups)) == len(points)
    for rows in groups:
        values = [row["value"] for row in rows]
        assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
        assert {(row["total"], row["count"]) for row in rows} == {
            (sum(values), len(values))
        }
        assert [row["peak"] for row in rows] == list(accumulate(values, max))


def test_lag_and_lead_span_multiple_blocks_and_skip_filtered_rows(series, points):
    def build_lag_lead_columns(window):
        return {
            "back": lag("value", 11).over(window),
            "ahead": lead("value", 7).over(window),
        }

    filtered_series = series.where(
        (col("value") % 3 > 0) & ~col("time").between(300, 600)
    )
    groups = in_order(
        filtered_series.with_neighbours(build_lag_lead_columns, before=11, after=7)
    )
    assert sum(map(len, groups)) == sum(
        row["value"] % 3 > 0 and not 300 <= row["time"] <= 600 for row in points
    )
    for rows in groups:
        values = [row["value"] for row in rows]
        assert [row["back"] for row in rows] == ([None] * 11 + values)[: len(rows)]
        assert [row["ahead"] for row in rows] == (values + [None] * 7)[7:]


def test_tie_breaker_columns_determine_order_and_are_dropped(series):
    rows = series.rows.withColumns({"tied": col("time") > 500, "copy": col("time")})
    numbered_series = Series.of(
        rows, "key", ["tied"], tie_breakers=["time"]
    ).with_position("place")
    assert numbered_series.rows.columns == ["key", "value", "tied", "copy", "place"]
    for rows in group_rows(collect_rows(numbered_series.rows, "copy"), "key").values():
        assert [row["place"] for row in rows] == list(range(len(rows)))


def test_get_last_rows_includes_null_times(spark):
    df = spark.createDataFrame(
        [("a", 3), ("a", None), ("a", 1), ("b", 2)], "key string, time long"
    )
    assert collect_column(get_last_rows(df, "key", ["time"], 2), "time") == [None, 2, 3]


def test_reorder_applies_new_sort_order(series):
    for rows in in_order(series.reorder([desc("value"), "time"]).with_position("rank")):
        rows.sort(key=lambda row: (-row["value"], row["time"]))
        assert [row["rank"] for row in rows] == list(range(len(rows)))


@pytest.mark.usefixtures("split_series")
def test_hot_key_duplicates_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).select(
        lit("hot").alias("key"), (col("id") * 0).alias("time")
    )
    with session_settings(spark, NO_COALESCING_CONF):
        lagged_series = (
            Series.of(duplicates_df, "key", ["time"])
            .with_position("place")
            .with_neighbours(
                lambda window: {"previous": lag("place").over(window)}, before=1
            )
        )
        rows = collect_rows(
            lagged_series.rows.withColumn("task", spark_partition_id()), "place"
        )
    assert [row["previous"] for row in rows] == [None, *range(3999)]
    assert max(map(len, group_rows(rows, "task").values())) < len(rows) / 3


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    values = [None, float("nan"), *map(float, range(200)), *[7.0] * 100]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    with session_settings(spark, NO_COALESCING_CONF):
        numbered_df = number_rows(df, ["value"], "seq", start=1)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_column(numbered_df, "seq") == list(range(1, len(values) + 1))
    assert str(collect_column(numbered_df, "value", "seq")) == str(
        [*sorted(values[2:]), float("nan"), None]
    )


def test_chunks_overlap(spark):
    packed_df = pack_chunks(
        spark.range(14).withColumn("key", lit("a")),
        ["key"],
        "id",
        [],
        size=4,
        overlap=1,
    )
    chunks = collect_column(
        packed_df.withColumn("ids", col("items.id")), "ids", "chunk_no"
    )
    assert chunks == [[0, 1, 2, 3, 4], [4, 5, 6, 7, 8], [8, 9, 10, 11, 12], [12, 13]]


@pytest.mark.usefixtures("split_series")
def test_series_above_row_limit_are_split_even_without_skew(spark, monkeypatch):
    monkeypatch.setattr("quoteloom.operators.series.MAX_WHOLE_ROWS", 16)
    num_keys = 2 * get_parallelism(spark)
    df = spark.range(20 * num_keys).select(
        (col("id") % num_keys).alias("key"), col("id").alias("time")
    )
    series = Series.of(df, "key", ["time"]).with_position("place")
    assert series.short.isEmpty()
    assert collect_column(series.rows, "place", "time") == [
        time // num_keys for time in range(20 * num_keys)
    ]
