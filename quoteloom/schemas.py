"""Column names and table schemas shared by all jobs."""

# Numeric quote fields, in the order used by messages and the store.
NUMBER_FIELDS = ("open", "high", "low", "close", "volume", "previous_close")

# Quote message fields and their data types.
MESSAGE_FIELDS = {
    "symbol": "string",
    "timestamp": "bigint",
    **dict.fromkeys(NUMBER_FIELDS, "double"),
}

QUOTE_COLUMNS = (*MESSAGE_FIELDS, "event_time")

INDICATORS = ("returns", "volatility", "moving_avg_5", "moving_avg_10", "price_diff")

# Input features of every forecasting model, in the order used by feature vectors and scaler arrays.
FEATURES = ("close", *INDICATORS)

QUOTES = (
    ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_FIELDS.items())
    + ", event_time timestamp"
)

MESSAGES = "message_id bigint, topic_partition int, broker_time timestamp, value binary"

ARCHIVE_LINES = "line_id bigint, line_text string"

VENDOR_RESPONSES = "symbol string, fetched_at timestamp, status int, body string"

WATCHLIST = "symbol string, retrain boolean"

WINDOW_AVERAGES = "window_start timestamp, window_end timestamp, symbol string, quote_count bigint, moving_avg double"

SCALER = "data_min array<double>, data_max array<double>"

TRAINING_RUNS = (
    f"run_id bigint, symbol string, preset string, trained_at timestamp, {SCALER}"
)

SCALED_PREDICTIONS = (
    "run_id bigint, fold int, event_time timestamp, y_true double, y_pred double"
)

EPOCH_LOSSES = "run_id bigint, fold int, epoch_no int, loss double, val_loss double"

PRESET_LAYERS = (
    "array<struct<kind string, units int, activation string, l2 double, rate double>>"
)

MODEL_PRESETS = f"preset string, symbol string, is_default boolean, learning_rate double, layers {PRESET_LAYERS}"

# Weight fields of a saved layer. Matrices are flattened in row-major order; unused fields are null.
WEIGHT_FIELDS = (
    "kernel",
    "recurrent",
    "bias",
    "gamma",
    "beta",
    "moving_mean",
    "moving_var",
)

SAVED_LAYERS = "array<struct<kind string, units int, activation string, {}>>".format(
    ", ".join(f"{name} array<double>" for name in WEIGHT_FIELDS)
)

# `sequence_length` is the number of feature rows per model input. It may be omitted for the default length.
SAVED_MODELS = f"model_id bigint, symbol string, kind string, preset string, {SCALER}, layers {SAVED_LAYERS}, sequence_length int"

# Schemas of the tables in a data directory, each stored as NAME.parquet.
TABLES = {
    "stored_quotes": QUOTES,
    "quote_messages": MESSAGES,
    "archive_lines": ARCHIVE_LINES,
    "vendor_responses": VENDOR_RESPONSES,
    "watchlist": WATCHLIST,
    "training_runs": TRAINING_RUNS,
    "scaled_predictions": SCALED_PREDICTIONS,
    "epoch_losses": EPOCH_LOSSES,
    "model_presets": MODEL_PRESETS,
    "saved_models": SAVED_MODELS,
}
