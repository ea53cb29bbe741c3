"""Mix data sources to target weights using systematic sampling (Madow 1949)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from quoteloom.functions.columns import as_column
from quoteloom.llm.frames import pack_rows, text_bytes, unpack_rows
from quoteloom.llm.prefix_sums import with_prefix_sum
from quoteloom.llm.tasks import flatten_binary, prepare_tasks, make_text_udf
from quoteloom.operators.numbering import number_rows
from quoteloom.sources.scratch import materialize

# Expected copy counts use fixed-point arithmetic so that sums are exact regardless of partitioning.
_FIXED_POINT_SCALE = 1 << 24


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return make_text_udf(_count_words, "long")(text_bytes(text))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources_df = number_rows(
        materialize(docs.select(col(source_column).alias("source")).distinct()),
        ["source"],
        "place",
    )
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return sources_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A budget of `total_share` times the total size is split across sources by `weights` (`source`, `weight`). Each
    target is capped at `max_repeats` times the source's size, and the excess is redistributed by weight.

    A document's expected copy count is `target / source_size`. The cumulative sum of these counts within a source,
    shifted by one offset derived from `seed`, gives each document an interval. The document gets one copy per integer
    in that interval, which is its expected count rounded up or down. Documents are sorted by size, so a source
    deviates from its target by at most its largest document, and then by a hash of their id, so runs are
    reproducible. Only the keys are sorted, because sorting full rows would put the longest texts in one partition.

    Null is treated as a regular source. Sources without a positive weight get no copies. Null, zero and negative
    sizes count as 0, and those documents get no copies either. Duplicate rows are sampled individually, and counts
    are only assigned nondeterministically among rows with the same source, size and id. Existing columns with the
    same names as the added ones are replaced. Empty input returns an empty result.
    """
    if total_share < 0 or max_repeats < 0:
        raise ValueError("total_share and max_repeats cannot be negative")
    prepare_tasks(docs.sparkSession)
    packed_df = pack_rows(
        docs,
        id=id_column,
        source=source_column,
        size=greatest(as_column(size).cast("long"), lit(0)),
    )
    packed_df = materialize(
        packed_df.withColumn("row_no", monotonically_increasing_id())
    )
    sampled_df = _sample(packed_df.drop("row"), weights, total_share, max_repeats, seed)
    # Use a sort-merge join: both sides have one row per document, so neither should be broadcast.
    plan_df = packed_df.select("row_no", "row").join(
        sampled_df.hint("merge"), "row_no", "left"
    )
    return unpack_rows(
        plan_df,
        size="size",
        source_size="source_size",
        target="target",
        copies="copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    id_column: str = "doc_id",
    source_column: str = "source",
    **settings: float,
) -> DataFrame:
    """Return each row of `docs`, unchanged, once per copy assigned by `plan_mix`."""
    packed_df = pack_rows(docs, doc_id=id_column, source=source_column, size=size)
    plan_df = plan_mix(packed_df, weights, "size", **settings)
    return unpack_rows(
        plan_df.select(
            "row", explode(array_repeat(lit(True), col("copies").cast("int")))
        )
    )


def _sample(
    df: DataFrame, weights: DataFrame, total_share: float, max_repeats: float, seed: int
) -> DataFrame:
    rate = F.round(
        coalesce(try_divide("target", "source_size"), lit(0)) * _FIXED_POINT_SCALE
    ).cast("long")
    sources_df = _compute_source_targets(
        df, weights, total_share, max_repeats
    ).withColumn("rate", rate)
    sources_df = with_prefix_sum(
        sources_df.withColumn("all", col("rate") * col("filled")),
        ["source"],
        "all",
        "base",
    )
    sources_df = sources_df.select(
        col("source").alias("key"), "source_size", "target", "rate", "base"
    )

    rates_df = df.join(sources_df, col("source").eqNullSafe(col("key")))
    rates_df = rates_df.withColumn(
        "expected", when(col("size") > 0, col("rate")).otherwise(0)
    )
    cumulative_df = with_prefix_sum(
        rates_df,
        ["source", "size", xxhash64("id", lit(seed)), "id"],
        "expected",
        "before",
    )
    start = (
        col("before")
        - col("base")
        + pmod(xxhash64("source", lit(seed)), lit(_FIXED_POINT_SCALE))
    )
    return cumulative_df.withColumn(
        "copies",
        floor((start % _FIXED_POINT_SCALE + col("expected")) / _FIXED_POINT_SCALE),
    )


def _compute_source_targets(
    df: DataFrame, weights: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute `source_size`, `target` and `filled` (the number of documents with a positive size) per `source`."""
    sizes_df = df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count_if(df.size > 0).alias("filled")
    )
    valid_weights_df = weights.where(
        (col("weight") > 0) & (col("weight") < float("inf"))
    )
    max_weights_df = valid_weights_df.groupBy(col("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources_df = materialize(
        sizes_df.join(
            max_weights_df, col("source").eqNullSafe(col("key")), "left"
        ).fillna(0.0, "weight")
    )
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)

    # Water-filling: `level` is the target size per unit of weight. Raise it until no more sources hit their cap.
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", least(weight * level, cap))
        level = next_level


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_binary(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[offsets] = True
    return pa.array(
        np.diff(
            np.searchsorted(
                np.flatnonzero(follows_boundary[:-1] & ~is_whitespace), offsets
            )
        ),
        pa.int64(),
    )
