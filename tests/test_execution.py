"""Test that physical plans avoid unnecessary shuffles, scans and UDF evaluations."""

import re

import pytest
from pyspark.sql.functions import col, least, lit, timestamp_seconds, when

from quoteloom.operators.quotes import exclude_existing_quotes
from quoteloom.operators.runs import detect_scaler_drift
from quoteloom.plans import features, ingest, market, models
from quoteloom.sources.tables import read_quotes, read_table, table_path
from tests.builders import session_settings

# Disable broadcast joins and lower the AQE size thresholds so a small join behaves like a large one.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}$", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        market.window_average,
        market.price_bars,
        market.minute_grid,
        market.smoothed_indicators,
        features.quote_indicators,
        features.training_sequences,
        features.scaler_leakage,
    ],
)
def test_short_series_use_single_shuffle(spark, small_data_dir, plan_of, query):
    assert count_nodes(plan_of(query(spark, small_data_dir)), "Exchange") == 1


def test_column_pruning_and_predicate_pushdown(spark, small_data_dir, plan_of):
    plan = plan_of(market.price_bars(spark, small_data_dir))
    assert "ReadSchema: struct<symbol:string,close:double,event_time:timestamp>" in plan
    assert "GreaterThan(close,0.0)" in plan


def test_symbol_filter_is_pushed_down(spark, small_data_dir, plan_of):
    assert "In(symbol, [A,B])" in plan_of(
        read_quotes(spark, table_path(small_data_dir, "stored_quotes"), ["A", "B"])
    )


def test_filters_do_not_repeat_json_parsing(spark, small_data_dir, plan_of):
    decoded_df = ingest.decode_quotes(spark, small_data_dir)
    filtered_df = decoded_df.where("close > 0 AND symbol IS NOT NULL")
    assert plan_of(filtered_df).count("from_json") == plan_of(decoded_df).count(
        "from_json"
    )


def test_top_movers_applies_window_group_limit_before_shuffle(
    spark, small_data_dir, plan_of
):
    assert (
        count_nodes(
            plan_of(market.top_movers(spark, small_data_dir)), "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [market.smoothed_indicators, models.score_saved_models, models.multi_step_forecast],
)
def test_python_udf_is_evaluated_once_with_arrow(spark, small_data_dir, plan_of, query):
    plan = plan_of(query(spark, small_data_dir))
    assert (
        count_nodes(plan, "ArrowEvalPython"),
        count_nodes(plan, "BatchEvalPython"),
    ) == (1, 0)


@pytest.mark.usefixtures("split_series")
def test_short_series_scan_excludes_hot_symbols(spark, odd_data_dir, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "Not(In(symbol, [COPY,HOT]))" in plan_of(
            features.quote_indicators(spark, odd_data_dir)
        )


@pytest.mark.usefixtures("split_series")
@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (features.complete_features, 2),
        (features.training_sequences, 3),
        (features.scaler_leakage, 3),
    ],
)
def test_split_series_are_not_rescanned_for_row_numbers_and_counts(
    spark, odd_data_dir, plan_of, query, scans
):
    assert count_nodes(plan_of(query(spark, odd_data_dir)), "Scan parquet ?") == scans


def test_model_weights_are_not_shuffled(spark, small_data_dir, plan_of):
    nodes = plan_of(models.score_saved_models(spark, small_data_dir)).split("\n\n")
    shuffles = [node for node in nodes if re.match(r"\(\d+\) Exchange", node)]
    assert shuffles and not any("layers" in node for node in shuffles)


@pytest.mark.parametrize("job", ["drift", "unseen"])
def test_aqe_splits_skewed_partition_in_join_with_aggregate(
    spark, odd_data_dir, plan_of, job
):
    stored_df = read_table(spark, odd_data_dir, "stored_quotes")
    skewed_df = spark.range(0, 20_000, numPartitions=8).select(
        when(col("id") > 0, "HOT").otherwise("hot").alias("symbol"),
        timestamp_seconds(least("id", lit(1)) * 2_000_000_000).alias("event_time"),
        (col("id") + 1.0).alias("close"),
    )
    with session_settings(spark, LARGE_JOIN_CONF):
        if job == "drift":
            result_df = detect_scaler_drift(
                read_table(spark, odd_data_dir, "training_runs"), skewed_df
            )
        else:
            result_df = exclude_existing_quotes(skewed_df, stored_df)
        result_df.collect()
        assert "skew=true" in plan_of(result_df)
