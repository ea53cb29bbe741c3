"""Jobs that maintain the reporting tables: the price chart series and the registry of best runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quoteloom.functions.times import MARKET_ZONE
from quoteloom.operators.reports import TOP_SYMBOLS, build_price_series
from quoteloom.operators.runs import (
    select_best_runs,
    compute_holdout_scores,
    unscale_predictions,
)
from quoteloom.sources.scratch import scope
from quoteloom.sources.versioned import VersionedTable, save


@scope()
def write_price_report(
    quotes: DataFrame, path: str, count: int = TOP_SYMBOLS, zone: str = MARKET_ZONE
) -> DataFrame:
    """Write the chart series for the most-quoted symbols to `path` and return the saved table."""
    return save(build_price_series(quotes, count, zone), path)


def promote_runs(
    predictions: DataFrame, runs: DataFrame, registry_path: str
) -> DataFrame:
    """Merge completed runs into the registry of each symbol's best run and return the registry.

    An entry is replaced only by a better run, so merges are idempotent and order-independent.
    """

    def merge_best_runs(existing: DataFrame, candidates: DataFrame) -> DataFrame:
        return select_best_runs(
            existing.unionByName(candidates.join(existing, "run_id", "left_anti"))
        )

    table = VersionedTable(runs.sparkSession, registry_path)
    table.merge(
        compute_holdout_scores(unscale_predictions(predictions, runs)), merge_best_runs
    )
    return table.read()
