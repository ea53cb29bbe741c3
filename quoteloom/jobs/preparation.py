"""Training preparation jobs that write the scaler, fold and skipped-symbol tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from quoteloom.operators.features import (
    build_complete_rows,
    build_feature_series,
    fit_scalers,
    explode_scalers,
)
from quoteloom.operators.quotes import get_distinct_symbols
from quoteloom.operators.samples import compute_fold_periods
from quoteloom.sources.scratch import scope
from quoteloom.sources.versioned import VersionedTable, save

log = logging.getLogger(__name__)


@scope()
def save_per_symbol(rows: DataFrame, path: str, plain: bool = True) -> DataFrame:
    """Upsert `rows` by symbol into the table at `path`, leaving other symbols unchanged, and return the table."""
    table = VersionedTable(rows.sparkSession, path, plain=plain)
    table.upsert(rows, ["symbol"])
    return table.read()


def report_skipped(
    requested_symbols: DataFrame, eligible_symbols: DataFrame, model_dir: str
) -> None:
    """Write the requested symbols that have too few samples to `skipped_symbols`, and log the count."""
    path = f"{model_dir}/skipped_symbols"
    skipped_count = save(
        requested_symbols.select("symbol").join(
            eligible_symbols, "symbol", "left_anti"
        ),
        path,
    ).count()
    if skipped_count:
        log.warning(
            "skipped %d symbols with too few samples; they are listed in %s",
            skipped_count,
            path,
        )


@scope()
def refit_scalers(quotes: DataFrame, model_dir: str) -> DataFrame:
    """Fit a scaler for each symbol in `quotes` and save them to `scalers`, one row per feature."""
    return save_per_symbol(
        explode_scalers(fit_scalers(build_complete_rows(quotes).rows)),
        f"{model_dir}/scalers",
    )


@scope()
def lay_out_folds(quotes: DataFrame, model_dir: str) -> DataFrame:
    """Save the holdout and cross-validation folds to `folds` for every symbol with enough samples."""
    folds = save(
        compute_fold_periods(build_feature_series(quotes)), f"{model_dir}/folds"
    )
    report_skipped(get_distinct_symbols(quotes), folds, model_dir)
    return folds
