"""A stream's quote history, used to look up the neighbours of any incoming quote, however late it is.

Each symbol's most recent quotes are kept as state between batches, which is enough for in-order quotes. Every quote is
also appended to a date-partitioned log, with counts per symbol and date kept as state. A lookup for a late quote
therefore reads only its own date partition and as few adjacent ones as needed, filtered to its symbol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least, lit, when

from quoteloom.operators.quotes import filter_by_symbols
from quoteloom.operators.series import get_last_rows
from quoteloom.operators.spans import quote_partition_date
from quoteloom.sources.scratch import prepare_lookup_table, materialize
from quoteloom.streaming.batches import Batch, BatchStateStore


class QuoteHistory:
    """Quote history stored under `base_path`. The `order` columns must uniquely identify a quote within its symbol.

    Each recorded quote has a `weight`: a lower bound on what it contributes to the look-back of later quotes.
    """

    def __init__(self, base_path: str, order: Sequence[str]):
        self.order = list(order)
        self._log = f"{base_path}/all_quotes"
        self._tails = BatchStateStore(f"{base_path}/recent_quotes")
        self._tally = BatchStateStore(f"{base_path}/quotes_per_date")

    def around(self, batch: Batch, new_quotes: DataFrame, depth: int) -> DataFrame:
        """Return each symbol's recent history, plus quotes totalling `depth` weight on each side of every new quote."""
        template_df = new_quotes.withColumn("weight", lit(0))
        recent_quotes = self._tails.receive(batch, template_df)
        if batch.number == 0:
            return recent_quotes
        daily_totals = self._tally.receive(batch, _compute_daily_totals(template_df))
        min_event_times = prepare_lookup_table(
            new_quotes.groupBy("symbol").agg(F.min("event_time").alias("first_arrival"))
        )
        lookback_weight = F.sum(
            when(col("event_time") < col("first_arrival"), col("weight")).otherwise(0)
        )
        recent_stats = recent_quotes.join(min_event_times, "symbol").groupBy("symbol")
        recent_stats = recent_stats.agg(
            lookback_weight.alias("weight"), count("*").alias("held")
        )
        symbol_totals = daily_totals.groupBy("symbol").agg(
            F.sum("quotes").alias("quotes")
        )
        symbols_to_load = recent_stats.join(symbol_totals, "symbol").where(
            (col("weight") < depth) & (col("held") < col("quotes"))
        )
        symbols_to_load = prepare_lookup_table(symbols_to_load.select("symbol"))
        if symbols_to_load.isEmpty():
            return recent_quotes
        symbol_dates = _find_dates_within_depth(
            filter_by_symbols(daily_totals, symbols_to_load),
            filter_by_symbols(new_quotes, symbols_to_load),
            depth,
        )
        return materialize(
            recent_quotes.unionByName(
                self._logged(batch, symbol_dates, template_df)
            ).distinct()
        )

    def record(self, batch: Batch, new_quotes: DataFrame, depth: int) -> None:
        """Record the batch's weighted quotes. A replay appends them to the log again; they are deduplicated on read."""
        log_rows = new_quotes.withColumns(
            {"batch_no": lit(batch.number), "utc_date": quote_partition_date()}
        )
        log_rows.sortWithinPartitions("utc_date", "symbol").write.parquet(
            self._log, "append", partitionBy="utc_date"
        )
        # Keep twice the depth so that slightly late quotes do not require reading the log.
        recent_quotes = get_last_rows(
            new_quotes.unionByName(self._tails.receive(batch, new_quotes)),
            "symbol",
            self.order,
            2 * depth,
        )
        self._tails.hand_on(batch, recent_quotes)
        daily_totals = (
            _compute_daily_totals(new_quotes)
            .unionByName(self._tally.receive(batch, _compute_daily_totals(new_quotes)))
            .groupBy("symbol", "utc_date")
        )
        self._tally.hand_on(
            batch,
            daily_totals.agg(
                *(F.sum(name).alias(name) for name in ("quotes", "weight"))
            ),
        )

    def _logged(
        self, batch: Batch, symbol_dates: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        dates = [
            date
            for (date,) in symbol_dates.select(col("utc_date").cast("string"))
            .distinct()
            .collect()
        ]
        schema = template_df.withColumns(
            {"batch_no": lit(0), "utc_date": quote_partition_date()}
        ).schema
        reader = batch.spark.read.schema(schema).option("basePath", self._log)
        log_rows = reader.parquet(*(f"{self._log}/utc_date={date}" for date in dates))
        historical_quotes = log_rows.where(col("batch_no") < batch.number)
        return (
            filter_by_symbols(historical_quotes, symbol_dates)
            .join(symbol_dates, symbol_dates.columns, "left_semi")
            .select(*template_df.columns)
        )


def _compute_daily_totals(quotes: DataFrame) -> DataFrame:
    grouped = quotes.groupBy("symbol", quote_partition_date().alias("utc_date"))
    return grouped.agg(count("*").alias("quotes"), F.sum("weight").alias("weight"))


def _find_dates_within_depth(
    daily_totals: DataFrame, new_quotes: DataFrame, depth: int
) -> DataFrame:
    """Return each logged `symbol` and `utc_date` less than `depth` cumulative weight from a date with new quotes."""
    new_quote_dates = new_quotes.select(
        "symbol",
        quote_partition_date().alias("utc_date"),
        lit(True).alias("has_arrivals"),
    ).distinct()
    asc_window = Window.partitionBy("symbol").orderBy("utc_date")
    weight = greatest("weight", lit(0))
    running_totals = daily_totals.join(
        new_quote_dates, ["symbol", "utc_date"], "full"
    ).withColumn("end", F.sum(weight).over(asc_window))
    start = col("end") - weight
    end = col("end")
    has_arrivals = col("has_arrivals")
    desc_window = Window.partitionBy("symbol").orderBy(desc("utc_date"))
    weight_to_next = F.min(when(has_arrivals, start)).over(desc_window) - end
    weight_from_previous = start - F.max(when(has_arrivals, end)).over(asc_window)
    nearby_dates = running_totals.withColumn(
        "between", least(weight_to_next, weight_from_previous)
    ).where(col("between") < depth)
    return prepare_lookup_table(
        nearby_dates.where(col("quotes") > 0).select("symbol", "utc_date")
    )
