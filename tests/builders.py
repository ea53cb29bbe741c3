"""Test data builders and helpers for collecting results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.sources.topics import FolderTopic

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
START = datetime(2024, 1, 2, 10, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_SCALER_FIELDS = {"data_min": _DOUBLE_LIST_TYPE, "data_max": _DOUBLE_LIST_TYPE}
_LAYER_FIELDS = {"kind": pa.string(), "units": pa.int32(), "activation": pa.string()}

ARROW_TYPES = {
    "stored_quotes": {
        "symbol": pa.string(),
        "timestamp": pa.int64(),
        **dict.fromkeys(schemas.NUMBER_FIELDS, pa.float64()),
        "event_time": _TIMESTAMP_TYPE,
    },
    "quote_messages": {
        "message_id": pa.int64(),
        "topic_partition": pa.int32(),
        "broker_time": _TIMESTAMP_TYPE,
        "value": pa.binary(),
    },
    "archive_lines": {"line_id": pa.int64(), "line_text": pa.string()},
    "vendor_responses": {
        "symbol": pa.string(),
        "fetched_at": _TIMESTAMP_TYPE,
        "status": pa.int32(),
        "body": pa.string(),
    },
    "watchlist": {"symbol": pa.string(), "retrain": pa.bool_()},
    "training_runs": {
        "run_id": pa.int64(),
        "symbol": pa.string(),
        "preset": pa.string(),
        "trained_at": _TIMESTAMP_TYPE,
        **_SCALER_FIELDS,
    },
    "scaled_predictions": {
        "run_id": pa.int64(),
        "fold": pa.int32(),
        "event_time": _TIMESTAMP_TYPE,
        "y_true": pa.float64(),
        "y_pred": pa.float64(),
    },
    "epoch_losses": {
        "run_id": pa.int64(),
        "fold": pa.int32(),
        "epoch_no": pa.int32(),
        "loss": pa.float64(),
        "val_loss": pa.float64(),
    },
    "model_presets": {
        "preset": pa.string(),
        "symbol": pa.string(),
        "is_default": pa.bool_(),
        "learning_rate": pa.float64(),
        "layers": pa.list_(
            pa.struct({**_LAYER_FIELDS, "l2": pa.float64(), "rate": pa.float64()})
        ),
    },
    "saved_models": {
        "model_id": pa.int64(),
        "symbol": pa.string(),
        "kind": pa.string(),
        "preset": pa.string(),
        **_SCALER_FIELDS,
        "layers": pa.list_(
            pa.struct(
                {
                    **_LAYER_FIELDS,
                    **dict.fromkeys(schemas.WEIGHT_FIELDS, _DOUBLE_LIST_TYPE),
                }
            )
        ),
        "sequence_length": pa.int32(),
    },
}

TINY_LAYERS = [
    {"kind": "lstm", "units": 5, "activation": "tanh", "l2": 1e-3, "rate": None},
    {"kind": "batch_norm", "units": None, "activation": None, "l2": None, "rate": None},
    {"kind": "dropout", "units": None, "activation": None, "l2": None, "rate": 0.2},
    {"kind": "lstm", "units": 4, "activation": "sigmoid", "l2": 1e-4, "rate": None},
    {"kind": "lstm", "units": 3, "activation": "relu", "l2": None, "rate": None},
    {"kind": "dense", "units": 1, "activation": "linear", "l2": None, "rate": None},
]


def at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after `START`."""
    return START + timedelta(minutes=minutes)


def to_epoch_millis(timestamp: datetime) -> int:
    """Convert a timestamp to epoch milliseconds."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_quote(
    symbol: str | None, event_time: datetime | None, close: float | None, **overrides
) -> dict:
    """Build a stored quote, using valid defaults for fields that are not overridden."""
    fields = {
        "open": 100.0,
        "high": 1000.0,
        "low": 1.0,
        "close": close,
        "volume": 0.0,
        "previous_close": 100.0,
    }
    return {
        "symbol": symbol,
        "timestamp": event_time and to_epoch_millis(event_time),
        **fields,
        "event_time": event_time,
        **overrides,
    }


def series(symbol: str, closes: Iterable[float | None]) -> list[dict]:
    """Build quotes at one-minute intervals starting at `START`."""
    return [
        make_quote(symbol, at_minute(minute), close)
        for minute, close in enumerate(closes)
    ]


def make_wave_quotes(symbol: str, length: int) -> list[dict]:
    """Build a sine-wave quote series that a model can learn."""
    return series(symbol, (100 + 10 * math.sin(step / 5) for step in range(length)))


def encode_message(quote: Mapping) -> bytes:
    """Serialize a quote as a JSON message payload."""
    return json.dumps({name: quote[name] for name in schemas.MESSAGE_FIELDS}).encode()


def make_random_model(model_id: int, symbol: str, kind: str = "best") -> dict:
    """Build a saved model with the `TINY_LAYERS` architecture and random weights seeded by `model_id`."""
    rng = np.random.default_rng(model_id)
    input_dim = len(schemas.FEATURES)
    layers = []
    for spec in TINY_LAYERS:
        units = spec["units"] or input_dim
        sizes = {
            "lstm": {
                "kernel": input_dim * 4 * units,
                "recurrent": units * 4 * units,
                "bias": 4 * units,
            },
            "batch_norm": dict.fromkeys(
                ("gamma", "beta", "moving_mean", "moving_var"), input_dim
            ),
            "dropout": {},
            "dense": {"kernel": input_dim, "bias": 1},
        }[spec["kind"]]
        weights = {
            name: rng.uniform(0.1 if name == "moving_var" else -0.5, 0.6, size)
            for name, size in sizes.items()
        }
        layers.append(
            {
                **{name: spec[name] for name in _LAYER_FIELDS},
                **{name: list(w) for name, w in weights.items()},
            }
        )
        input_dim = units
    scaler = {
        "data_min": [90.0, -0.1, 0.0, 90.0, 90.0, 2.0],
        "data_max": [110.0, 0.1, 0.1, 110.0, 110.0, 2.0],
    }
    return {
        "model_id": model_id,
        "symbol": symbol,
        "kind": kind,
        "preset": "tiny",
        **scaler,
        "layers": layers,
    }


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of a table in `schemas.TABLES`. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(ARROW_TYPES[table_name]))


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def make_quotes_df(spark: SparkSession, quotes: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame of stored quotes."""
    return table(spark, "stored_quotes", quotes)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    """Build a batch DataFrame of messages with IDs starting at 0."""
    return table(spark, "quote_messages", _make_message_records(payloads, 0))


def make_archive_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a DataFrame of archive lines with IDs starting at 0."""
    return table(
        spark,
        "archive_lines",
        [{"line_id": line_id, "line_text": text} for line_id, text in enumerate(lines)],
    )


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, sorted by `order_by` if given."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by `order_by` (default: the column itself)."""
    return [row[column] for row in collect_rows(df, *(order_by or [column]))]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class FolderTopicProducer:
    """Test producer that writes messages to a `FolderTopic`, one file per `deliver` call."""

    def __init__(
        self, spark: SparkSession, topic_dir: str, files_per_batch: int | None = None
    ):
        os.makedirs(topic_dir)
        self.spark = spark
        self.topic = FolderTopic(topic_dir, files_per_batch)
        self.sent = 0

    def deliver(self, *messages: Mapping | bytes | None) -> None:
        """Publish quotes or raw payloads to the topic."""
        payloads = [
            encode_message(message) if isinstance(message, Mapping) else message
            for message in messages
        ]
        path = f"{self.topic.path}/{self.sent:08d}.parquet"
        pq.write_table(
            make_arrow_table(
                "quote_messages", _make_message_records(payloads, self.sent)
            ),
            path,
        )
        self.sent += len(payloads)
        # Spark's file stream source processes files in modification-time order.
        os.utime(path, (START.timestamp() + self.sent,) * 2)

    def stream(self) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return self.topic.subscribe(self.spark)


def _make_message_records(
    payloads: Iterable[bytes | None], first_id: int
) -> list[dict]:
    return [
        {
            "message_id": message_id,
            "topic_partition": 0,
            "broker_time": START,
            "value": payload,
        }
        for message_id, payload in enumerate(payloads, first_id)
    ]
