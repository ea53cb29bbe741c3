"""Exponential moving averages (EMA) and the MACD indicator."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from quoteloom.functions.arrow import arrow_function
from quoteloom.operators.chunks import pack_chunks
from quoteloom.operators.quotes import build_close_series, filter_priced_quotes

# Spans of the fast and slow EMAs of the close, and of the MACD signal line.
FAST, SLOW, SIGNAL = 12, 26, 9

# Each row multiplies the weight of older rows by at most 25/27, which underflows a double after this many rows.
# A chunk with this warm-up therefore produces the same values as the full history would.
EMA_WARM_UP_ROWS = 10_000
CHUNK_ROWS = 100_000

_TREND_FIELDS = (f"ema_{FAST}", f"ema_{SLOW}", "macd", "macd_signal")
_TRENDS_SCHEMA = "array<struct<{}>>".format(
    ", ".join(f"{name} double" for name in _TREND_FIELDS)
)


def compute_smoothed_indicators(
    quotes: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute `ema_12`, `ema_26`, their difference `macd` and its EMA `macd_signal` for every priced quote.

    The recurrence cannot be written as a window function, so it runs in pandas on bounded chunks.
    """
    numbered = (
        build_close_series(filter_priced_quotes(quotes)).with_position("place").rows
    )
    chunks = pack_chunks(
        numbered,
        ["symbol"],
        "place",
        ["event_time", "close"],
        size=chunk_rows,
        overlap=EMA_WARM_UP_ROWS,
    )
    smoothed = chunks.withColumn(
        "trends", arrow_function(_compute_trends, _TRENDS_SCHEMA)("items.close")
    )
    exploded = smoothed.select(
        "symbol", "chunk_no", posexplode(arrays_zip("items", "trends"))
    )
    after_warm_up = exploded.where(
        (col("chunk_no") == 0) | (col("pos") >= EMA_WARM_UP_ROWS)
    )
    seq = (col("col.items.place") + 1).alias("seq")
    return after_warm_up.select(
        "symbol", seq, "col.items.event_time", "col.items.close", "col.trends.*"
    )


def _compute_trends(chunks: pa.Array) -> pa.Array:
    """Compute the trend fields for every close in each chunk.

    pandas uses many times its input size in memory, so whole chunks are batched into about `CHUNK_ROWS` closes at a time.
    """
    offsets = chunks.offsets.to_numpy()
    offsets = offsets - offsets[0]
    fields = np.empty((len(_TREND_FIELDS), offsets[-1]))
    _, batch_starts = np.unique(offsets[:-1] // CHUNK_ROWS, return_index=True)
    for start, end in pairwise([*batch_starts, len(chunks)]):
        fields[:, offsets[start] : offsets[end]] = _compute_trend_fields(
            chunks[start:end]
        )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields), _TREND_FIELDS)
    )


def _compute_trend_fields(chunks: pa.Array) -> list[np.ndarray]:
    chunk_indices = chunks.value_parent_indices().to_numpy()

    def compute_ema(values, span: int):
        return (
            pd.Series(values)
            .groupby(chunk_indices)
            .ewm(span=span, adjust=False)
            .mean()
            .to_numpy()
        )

    closes = chunks.flatten().to_numpy()
    fast_ema = compute_ema(closes, FAST)
    slow_ema = compute_ema(closes, SLOW)
    return [
        fast_ema,
        slow_ema,
        fast_ema - slow_ema,
        compute_ema(fast_ema - slow_ema, SIGNAL),
    ]
