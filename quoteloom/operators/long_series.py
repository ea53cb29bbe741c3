"""`Series` operations for skewed keys, whose series are too long for a single task.

Rows are numbered in one distributed sort, contiguously per series, and split by row number into equal-sized
blocks. Window functions then run per block. Because blocks are based on row numbers rather than time, their
size stays bounded even with bursts of quotes or heavily duplicated rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
)

from quoteloom.functions.numbers import integer_divide
from quoteloom.operators.numbering import number_groups, number_slices
from quoteloom.session import get_parallelism


@dataclass(frozen=True)
class LongSeries:
    """Long series stored as globally numbered rows and split into blocks.

    `Series` allows at most one long series, and a few blocks, per session task or per 20 million rows.
    This bounds the size of the per-series and per-block tables broadcast here. Numbering also records each
    series' row ranges in `extents`, so positions and counts need no extra pass.
    """

    numbered: DataFrame
    extents: pa.Table
    key: str
    block_rows: int
    has_gaps: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[Column | str],
        block_rows: int,
        drop: Sequence[str] = (),
    ) -> LongSeries:
        numbered = number_groups(
            df,
            [key],
            order_by,
            "_row_no",
            ranges=get_parallelism(df.sparkSession),
            drop=drop,
        )
        return cls(*numbered, key, block_rows)._cut_into_blocks()

    @property
    def rows(self) -> DataFrame:
        return self.numbered.drop("_row_no", "_block")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> LongSeries:
        return replace(self, numbered=func(self.numbered))

    def where(self, condition: Column) -> LongSeries:
        return replace(self, numbered=self.numbered.where(condition), has_gaps=True)

    def reorder(self, order_by: Sequence[Column | str]) -> LongSeries:
        return LongSeries.of(self.rows, self.key, order_by, self.block_rows)

    def with_position(self, name: str, start: int) -> LongSeries:
        series = self._close_gaps()._with_extent("_first_row_no", "first", "min")
        position = col("_row_no") - col("_first_row_no") + start
        return series.transform(
            lambda df: df.withColumn(name, position).drop("_first_row_no")
        )

    def with_count(self, name: str) -> LongSeries:
        return self._close_gaps()._with_extent(name, "count", "sum")

    def with_totals(self, aggregates: Mapping[str, Column]) -> LongSeries:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self._look_up(
            self.numbered.groupBy(self.key).agg(*agg_exprs), [self.key]
        )

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int,
        after: int,
    ) -> LongSeries:
        """Add window columns, padding each block with the `before` preceding and `after` following rows."""
        series = self._close_gaps()
        row_no = col("_row_no")
        block_ids = sequence(
            self._block_of(greatest(row_no - after, lit(0))),
            self._block_of(row_no + before),
        )
        padded = _repartition_blocks(
            series.numbered.withColumn("_block", explode(block_ids))
        )
        windowed = padded.withColumns(dict(build_columns(self._block_window)))
        return replace(
            series, numbered=windowed.where(col("_block") == self._block_of(row_no))
        )

    def with_running_max(self, name: str, value: Column) -> LongSeries:
        """Add the running maximum of `value`, seeding each block with the maximum of the preceding blocks."""
        preceding_window = (
            Window.partitionBy(self.key)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_maxima = self.numbered.groupBy(self.key, "_block").agg(
            F.max(value).alias("_carried")
        )
        series = self._look_up(
            block_maxima.withColumn(
                "_carried", F.max("_carried").over(preceding_window)
            ),
            [self.key, "_block"],
        )
        running_window = self._block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_max = greatest("_carried", F.max(value).over(running_window))
        return series.transform(
            lambda df: _repartition_blocks(df)
            .withColumn(name, running_max)
            .drop("_carried")
        )

    @property
    def _block_window(self) -> WindowSpec:
        return Window.partitionBy("_block", self.key).orderBy("_row_no")

    def _with_extent(self, name: str, column: str, aggregate: str) -> LongSeries:
        per_series = self.extents.group_by(self.key).aggregate([(column, aggregate)])
        renamed = per_series.rename_columns({f"{column}_{aggregate}": name})
        return self._look_up(
            self.numbered.sparkSession.createDataFrame(renamed), [self.key]
        )

    def _look_up(self, summary: DataFrame, join_keys: Sequence[str]) -> LongSeries:
        aliases = {name: f"_summary_{name}" for name in join_keys}
        join_conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        joined = self.numbered.join(
            broadcast(summary.withColumnsRenamed(aliases)), join_conditions
        )
        return replace(self, numbered=joined.drop(*aliases.values()))

    def _block_of(self, row_no: Column | str) -> Column:
        return integer_divide(row_no, self.block_rows).cast("int")

    def _cut_into_blocks(self) -> LongSeries:
        return self.transform(
            lambda df: df.withColumn("_block", self._block_of("_row_no"))
        )

    def _close_gaps(self) -> LongSeries:
        """Renumber rows after a filter so that row numbers are consecutive again."""
        if not self.has_gaps:
            return self
        index = row_number().over(Window.partitionBy("_block").orderBy("_row_no")) - 1
        numbered, extents = number_slices(
            self.numbered, [self.key], col("_block"), index, "_row_no"
        )
        return replace(
            self, numbered=numbered, extents=extents, has_gaps=False
        )._cut_into_blocks()


def _repartition_blocks(df: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin. Size-based coalescing would merge blocks that compress well."""
    return df.repartitionById(get_parallelism(df.sparkSession), "_block")
