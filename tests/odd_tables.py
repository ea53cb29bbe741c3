"""Generate a small dataset with many edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from quoteloom.schemas import NUMBER_FIELDS, QUOTE_COLUMNS
from quoteloom.sources.tables import table_path
from tests.builders import (
    TINY_LAYERS,
    make_arrow_table,
    encode_message,
    make_quote,
    make_random_model,
)

# Shortly before midnight in New York on the night daylight saving time ends.
DST_EVE_START = datetime(2024, 11, 3, 3, tzinfo=UTC)

# Number of quotes per symbol. Several symbols differ only in case, whitespace or Unicode normalization form.
SERIES_LENGTHS = {
    "HOT": 420,
    "hot": 120,
    "HOT ": 70,
    "": 60,
    "CAF\u00c9": 60,
    "CAFE\u0301": 34,
    "\U0001f4c8": 12,
    "ONE": 1,
}

MALFORMED_PAYLOADS = [
    "",
    "{oops",
    '{"symbol": "HOT", "close":',
    "[1]",
    "7",
    "null",
    '"ping"',
    "{}",
    "<html>",
]

EDGE_CASE_JSON_OBJECTS = [
    '{"symbol": "HOT", "timestamp": "2024-11-03 01:30:00", "close": 1.5}',
    '{"symbol": "HOT", "timestamp": "2024-03-10 02:30:00", "close": 2}',
    '{"symbol": "HOT", "timestamp": "2024-02-30 10:00:00", "close": 2}',
    '{"symbol": "HOT", "timestamp": "1730602800000", "close": 2}',
    '{"symbol": "HOT", "timestamp": 1730602800000.5, "close": 2}',
    '{"symbol": "HOT", "timestamp": 999999999999999999, "close": 2}',
    '{"symbol": "OLD", "timestamp": -86400001, "close": 3, "high": 3, "low": 3, "previous_close": 2}',
    '{"symbol": "OLD", "timestamp": -1, "close": 4}',
    '{"symbol": "OLD", "timestamp": -60001, "close": 5}',
    '{"symbol": "OLD", "timestamp": 0, "close": 6}',
    '{"symbol": "OLD", "timestamp": -12219724800000, "close": 7}',
    '{"symbol": "OLD", "timestamp": -62135596800000, "close": 8}',
    '{"symbol": 12, "timestamp": 1730602800000, "close": "3", "Close": 4, "high": [5], "low": true}',
    '{"venue": {"symbol": "X", "close": 1}, "symbol": "  ", "timestamp": 1730602800000, "close": 1e2}',
]


def write_edge_case_tables(data_dir: str) -> None:
    """Write every table of the edge-case dataset to ``data_dir`` as Parquet."""
    rng = random.Random(7)
    stored_quotes = _generate_quotes(
        rng, DST_EVE_START, [None, math.nan, math.inf, 0.0, -1.0]
    )
    stored_quotes += [make_quote("COPY", DST_EVE_START, 5.0)] * 300 + [
        dict.fromkeys(QUOTE_COLUMNS)
    ] * 3
    stored_quotes += [
        make_quote("FLAT", DST_EVE_START + timedelta(minutes=step), 0.1)
        for step in range(90)
    ]
    stored_quotes += [
        make_quote("OLD", datetime(1969, 12, 31, 23, 58, second, tzinfo=UTC), 3.0)
        for second in (1, 30)
    ]
    published_quotes = _generate_quotes(
        rng, DST_EVE_START + timedelta(hours=14), [None, 0.0, -1.0]
    )
    published_quotes += [
        row for row in rng.sample(stored_quotes, 150) if _is_json_compliant(row)
    ]
    payloads = (
        [encode_message(row).decode() for row in published_quotes]
        + MALFORMED_PAYLOADS
        + EDGE_CASE_JSON_OBJECTS
    )
    rng.shuffle(payloads)
    message_values = [text.encode() for text in payloads] + [
        None,
        b"\xff\xfe\x00",
        b'{"symbol": "CAF\xc9", "timestamp": 5}',
    ]
    tables = {
        "stored_quotes": stored_quotes,
        "quote_messages": [
            {
                "message_id": n,
                "topic_partition": n % 3,
                "broker_time": DST_EVE_START + timedelta(seconds=7 * n),
                "value": v,
            }
            for n, v in enumerate(message_values)
        ],
        "archive_lines": [
            {"line_id": line_id, "line_text": text}
            for line_id, text in enumerate(payloads)
        ],
        "vendor_responses": _generate_responses(rng),
        "watchlist": [
            {"symbol": symbol, "retrain": retrain}
            for symbol, retrain in [
                ("hot", True),
                ("hot", False),
                ("ONE", True),
                ("NEVER", True),
                ("OLD", None),
            ]
        ],
        "model_presets": [
            {
                "preset": "tiny",
                "symbol": "hot",
                "is_default": True,
                "learning_rate": 0.01,
                "layers": TINY_LAYERS,
            },
            {
                "preset": "bare",
                "symbol": "",
                "is_default": False,
                "learning_rate": 0.02,
                "layers": TINY_LAYERS[-2:],
            },
        ],
        "saved_models": [
            make_random_model(1, "HOT"),
            make_random_model(2, "HOT", "final"),
            make_random_model(3, "hot"),
        ],
        **_generate_run_logs(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rng.sample(rows, len(rows))),
            table_path(data_dir, name),
        )


def _generate_quotes(
    rng: random.Random, start: datetime, invalid_values: list[float | None]
) -> list[dict]:
    """Generate random-walk quotes with tied timestamps, stale prices, spikes, duplicates and exact five-minute gaps."""
    rows = []
    for symbol, length in SERIES_LENGTHS.items():
        event_time, close = start, 100.0
        for step in range(length):
            event_time += timedelta(
                seconds=rng.choice([0, 1, 30, 60, 60, 60, 62.5, 120, 300, 300.001, 420])
            )
            close += 0 if step % 40 > 30 else rng.choice([-1.25, -0.5, 0, 0.25, 1.5])
            row = make_quote(
                symbol,
                event_time,
                close * (10 if rng.random() < 0.01 else 1),
                high=close + rng.choice([-1, 2]),
            )
            if rng.random() < 0.04:
                row[rng.choice(NUMBER_FIELDS)] = rng.choice(invalid_values)
            if rng.random() < 0.02:
                row[rng.choice(["symbol", "timestamp", "event_time"])] = None
            rows += [row] * rng.choice([1] * 15 + [2])
    return rows


def _is_json_compliant(row: dict) -> bool:
    return all(row[name] is None or math.isfinite(row[name]) for name in NUMBER_FIELDS)


def _generate_responses(rng: random.Random) -> list[dict]:
    bodies = [
        '{"c": 3, "o": 1.5}',
        '{"c": null}',
        '{"c": "3", "pc": 2}',
        '{"C": 3}',
        '{"c": -1, "x": {"v": 9}}',
    ]
    return [
        {
            "symbol": rng.choice(list(SERIES_LENGTHS)),
            "fetched_at": DST_EVE_START
            + timedelta(microseconds=rng.randrange(7_200_000_000)),
            "status": rng.choice([200, 200, 200, 399, 400, 429, 503, None]),
            "body": rng.choice([*bodies * 3, *MALFORMED_PAYLOADS, None]),
        }
        for _ in range(300)
    ]


def _generate_run_logs(rng: random.Random) -> dict[str, list[dict]]:
    """Generate training logs for completed runs 1-5 (including constant and zero-minimum scalers) and crashed run 6."""
    scaler_ranges = [
        ("HOT", 90.0, 110.0),
        ("HOT", 99.0, 101.0),
        ("hot", 0.0, 120.0),
        ("FLAT", 0.1, 0.1),
        ("NEVER", 1.0, 2.0),
    ]
    runs = [
        {
            "run_id": run_id,
            "symbol": symbol,
            "preset": "tiny",
            "trained_at": DST_EVE_START + timedelta(minutes=30),
            "data_min": [data_min] * 6,
            "data_max": [data_max] * 6,
        }
        for run_id, (symbol, data_min, data_max) in enumerate(scaler_ranges, start=1)
    ]
    predictions = [
        {
            "run_id": run_id,
            "fold": fold,
            "event_time": rng.choice(
                [None, *[DST_EVE_START + timedelta(minutes=rng.randrange(-5, 90))] * 20]
            ),
            "y_true": rng.choice([0.0, math.inf, *[rng.random()] * 25]),
            "y_pred": (
                math.nan
                if (run_id, fold) == (2, 1)
                else rng.choice([None, math.nan, *[rng.random()] * 12])
            ),
        }
        for run_id in range(1, 7)
        for fold in range(4)
        for _ in range(80 if run_id == 1 else 15)
    ]
    losses = [
        {
            "run_id": run_id,
            "fold": fold,
            "epoch_no": epoch_no,
            "loss": 1.0,
            "val_loss": rng.choice(choices),
        }
        for run_id, choices in enumerate(
            [[0.5], [None, math.nan], [math.nan, 0.3, 0.4], range(40), range(400)]
        )
        for fold in range(4)
        for epoch_no in rng.sample(range(1, 31), rng.choice([3, 12, 28]))
    ]
    return {
        "training_runs": runs,
        "scaled_predictions": predictions + predictions[:30],
        "epoch_losses": losses + losses[::7],
    }
