"""Cluster symbols by price movement so that each cluster can share a network preset."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    when,
)

from quoteloom.operators.market import with_returns
from quoteloom.operators.quotes import build_close_series, filter_priced_quotes
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import cached

CLUSTER_FEATURES = ("typical_move", "stale_share")


def compute_movement_profiles(quotes_df: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the median absolute return and the fraction of zero returns for each symbol.

    The median is exact. It is selected by sorted position, because a median aggregate would collect all of a
    symbol's values in one task.
    """
    returns = with_returns(build_close_series(filter_priced_quotes(quotes_df))).where(
        col("returns").isNotNull()
    )
    ranked_returns = (
        returns.with_columns({"move": F.abs("returns")})
        .reorder(["move"])
        .with_position("place")
    )
    eligible_df = ranked_returns.with_count("return_count").rows.where(
        col("return_count") >= min_returns
    )
    is_median_row = F.abs(2 * col("place") + 1 - col("return_count")) <= 1
    return eligible_df.groupBy("symbol").agg(
        avg(when(is_median_row, col("move"))).alias("typical_move"),
        (count_if(col("move") == 0) / count("*")).alias("stale_share"),
    )


def compute_scaling_stats(profiles_df: DataFrame) -> DataFrame:
    """Return one row with each feature's mean (`centre`) and population standard deviation (`spread`) over symbols."""
    return profiles_df.agg(
        array(*map(avg, CLUSTER_FEATURES)).alias("centre"),
        array(*map(stddev_pop, CLUSTER_FEATURES)).alias("spread"),
    )


def cluster_profiles(
    profiles_df: DataFrame, stats_df: DataFrame, n_clusters: int = 3, n_init: int = 3
) -> DataFrame:
    """Run k-means on features standardised with `stats_df` and add `cluster_no`, 1-based by ascending `typical_move`.

    K-means can converge to a poor local optimum, so the best of `n_init` seeded runs is used.
    """
    means, stddevs = stats_df.first()
    if None in means:
        return profiles_df.withColumn("cluster_no", lit(None).cast("int"))
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(CLUSTER_FEATURES, means, stddevs, strict=True)
    ]
    scaled_df = profiles_df.withColumn("features", array_to_vector(array(*z_scores)))
    fit_fns = [
        partial(KMeans(k=n_clusters, maxIter=100, tol=1e-4, seed=seed).fit, scaled_df)
        for seed in range(n_init)
    ]
    with cached(scaled_df):
        models = run_concurrently(scaled_df.sparkSession, fit_fns)
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        scaled_df
    )
    cluster_means = (
        clustered_df.groupBy("prediction")
        .agg(avg("typical_move"), avg("stale_share"))
        .collect()
    )
    sorted_labels = [
        label for label, *_ in sorted(cluster_means, key=lambda row: row[1:])
    ]
    cluster_no = array_position(lit(sorted_labels), col("prediction")).cast("int")
    return clustered_df.select(*profiles_df.columns, cluster_no.alias("cluster_no"))


def summarise_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the symbol count and feature means for each cluster."""
    return clustered_df.groupBy("cluster_no").agg(
        count("*").alias("symbol_count"),
        *(avg(name).alias(name) for name in CLUSTER_FEATURES),
    )
