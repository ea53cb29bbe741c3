"""Ordered per-key window operations that stay parallel under data skew.

`Window.partitionBy("symbol")` processes all rows of a symbol in one task. That is the cheapest plan for
most symbols but does not scale to hot keys. `Series` first counts the rows per key, then uses a regular
window for short series and delegates long ones to `LongSeries`. Both paths produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lag, row_number, struct

from quoteloom.functions.columns import null_safe_isin
from quoteloom.operators.long_series import LongSeries
from quoteloom.operators.numbering import sort_keys
from quoteloom.session import get_parallelism

# Session config: a series with at most this many rows is never split.
SPLIT_ROWS_KEY = "spark.quoteloom.series.splitRows"
DEFAULT_SPLIT_ROWS = 250_000

# A series above both the configured threshold and this cap is split even if it is below the average rows per task.
MAX_WHOLE_ROWS = 20_000_000

# Use several blocks per task so even a series just over the threshold is well distributed.
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class Series:
    """Rows partitioned into one ordered series per value of the `key` column.

    Operations return a new `Series`; use `rows` to get the result. For short series, any chain of
    operations costs a single shuffle.
    """

    short: DataFrame
    long: LongSeries | None
    key: str
    order: tuple[Column | str, ...]
    tie_breakers: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[Column | str],
        *,
        tie_breakers: Sequence[str] = (),
        distinct: bool = False,
        sizes: Mapping[Hashable, int] | None = None,
    ) -> Series:
        """Partition `df` by `key`. It is read more than once, so materialize or cache it if it is expensive.

        Args:
            order: The sort keys. Column names sort ascending with nulls last.
            tie_breakers: Columns that break any remaining ties and are dropped from the result.
            distinct: Whether to deduplicate rows. If true, `order` must list all non-key columns.
            sizes: Precomputed row counts per key, if available.
        """
        order = (*order, *tie_breakers)
        long_keys, threshold = _find_long_series(df, key, sizes)
        series = cls(df, None, key, order, tuple(tie_breakers))
        if long_keys:
            # Both filters are pushed down, so each branch reads only its own files if the store is sorted by symbol.
            is_long = null_safe_isin(key, long_keys)
            long_df = df.where(is_long).distinct() if distinct else df.where(is_long)
            long = LongSeries.of(
                long_df,
                key,
                order,
                math.ceil(threshold / _BLOCKS_PER_TASK),
                drop=tie_breakers,
            )
            series = replace(series, short=df.where(~is_long), long=long)
        return series._without_short_repeats() if distinct else series

    @property
    def rows(self) -> DataFrame:
        """The rows of all series, in no particular order."""
        short = self.short.drop(*self.tie_breakers)
        return short.unionByName(self.long.rows) if self.long else short

    def with_columns(self, columns: Mapping[str, Column]) -> Series:
        """Add columns that depend only on the current row."""
        return self._transform(lambda df: df.withColumns(dict(columns)))

    def drop(self, *names: str) -> Series:
        """Drop columns, which must not include the partition key or any sort key."""
        return self._transform(lambda df: df.drop(*names))

    def where(self, condition: Column) -> Series:
        """Filter rows by `condition`. Later operations treat the remaining rows as consecutive."""
        return self._advance(
            self.short.where(condition), lambda long: long.where(condition)
        )

    def reorder(self, order: Sequence[Column | str]) -> Series:
        """Change the sort order within each series."""
        return replace(
            self._advance(self.short, lambda long: long.reorder(order)),
            order=tuple(order),
        )

    def with_position(self, name: str, start: int = 0) -> Series:
        """Add the column `name` with the row number within each series, beginning at `start`."""
        position = row_number().over(self._window).cast("long") + (start - 1)
        return self._advance(
            self.short.withColumn(name, position),
            lambda long: long.with_position(name, start),
        )

    def with_count(self, name: str) -> Series:
        """Add the column `name` with the row count of each series."""
        short = self.short.withColumn(
            name, F.count("*").over(Window.partitionBy(self.key))
        )
        return self._advance(short, lambda long: long.with_count(name))

    def with_totals(self, aggregates: Mapping[str, Column]) -> Series:
        """Add aggregates over each entire series as new columns."""
        key_window = Window.partitionBy(self.key)
        short = self.short.withColumns(
            {name: agg.over(key_window) for name, agg in aggregates.items()}
        )
        return self._advance(short, lambda long: long.with_totals(aggregates))

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Add `build_columns(window)`, which may read at most `before` preceding and `after` following rows."""
        short = self.short.withColumns(dict(build_columns(self._window)))
        return self._advance(
            short, lambda long: long.with_neighbours(build_columns, before, after)
        )

    def with_running_max(self, name: str, value: Column) -> Series:
        """Add the running maximum of `value` up to and including the current row, ignoring nulls."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        short = self.short.withColumn(name, F.max(value).over(running_window))
        return self._advance(short, lambda long: long.with_running_max(name, value))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*sort_keys(self.order))

    def _without_short_repeats(self) -> Series:
        """Deduplicate short series by comparing adjacent rows in the window, avoiding the shuffle of a `distinct`."""
        sort_key = struct(*self.order)
        flagged = self.short.withColumn(
            "_is_repeat", sort_key.eqNullSafe(lag(sort_key).over(self._window))
        )
        return replace(self, short=flagged.where(~col("_is_repeat")).drop("_is_repeat"))

    def _transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        return self._advance(func(self.short), lambda long: long.transform(func))

    def _advance(
        self, short: DataFrame, transform_long: Callable[[LongSeries], LongSeries]
    ) -> Series:
        return replace(
            self, short=short, long=transform_long(self.long) if self.long else None
        )


def get_last_rows(
    df: DataFrame, key: str, order: Sequence[str], count: int
) -> DataFrame:
    """Return the last `count` rows of each series. Spark applies the limit both before and after the shuffle."""
    newest_first = Window.partitionBy(key).orderBy(*map(desc_nulls_first, order))
    return (
        df.withColumn("_rank", row_number().over(newest_first))
        .where(col("_rank") <= count)
        .drop("_rank")
    )


def _find_long_series(
    df: DataFrame, key: str, sizes: Mapping[Hashable, int] | None
) -> tuple[list, int]:
    """Return the skewed keys and the split threshold they exceed, which is the clamped average rows per task."""
    split_rows = int(df.sparkSession.conf.get(SPLIT_ROWS_KEY, str(DEFAULT_SPLIT_ROWS)))
    sizes, total_rows = (
        _count_largest_series(df, key, split_rows)
        if sizes is None
        else (sizes, sum(sizes.values()))
    )
    threshold = max(
        split_rows, min(total_rows // get_parallelism(df.sparkSession), MAX_WHOLE_ROWS)
    )
    return [value for value, size in sizes.items() if size > threshold], threshold


def _count_largest_series(
    df: DataFrame, key: str, threshold: int
) -> tuple[dict[Hashable, int], int]:
    """Return the sizes of the largest series above `threshold` rows, and the overall row count (0 if none qualify).

    Fewer series than there are tasks can exceed the average rows per task, so at most one size per task is
    collected, unless all of those exceed `MAX_WHOLE_ROWS`.
    """
    observation = Observation()
    sizes = (
        df.groupBy(key)
        .agg(F.count("*").alias("size"))
        .observe(observation, F.sum("size").alias("rows"))
    )
    num_tasks = get_parallelism(df.sparkSession)
    largest = sizes.where(col("size") > threshold).orderBy(desc("size")).take(num_tasks)
    if len(largest) == num_tasks and largest[-1]["size"] > MAX_WHOLE_ROWS:
        largest = (
            df.groupBy(key)
            .count()
            .where(col("count") > max(threshold, MAX_WHOLE_ROWS))
            .collect()
        )
    return dict(largest), observation.get["rows"] if largest else 0
