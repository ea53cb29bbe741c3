"""Network architecture presets, their assignment to symbols, and their layer and parameter counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    size,
    struct,
    when,
)

from quoteloom.schemas import FEATURES, MODEL_PRESETS

# The built-in presets: name, the symbol each was tuned for, whether it is the default, learning rate,
# and layers as (kind, units, activation, l2, rate).
BUILT_IN_PRESETS = (
    (
        "wide",
        "AAPL",
        False,
        0.0005,
        [
            ("lstm", 128, "tanh", 1e-3, None),
            ("batch_norm", None, None, None, None),
            ("dropout", None, None, None, 0.2),
            ("lstm", 32, "relu", 1e-3, None),
            ("dense", 1, "linear", None, None),
        ],
    ),
    (
        "compact",
        "MSFT",
        True,
        0.001,
        [
            ("lstm", 32, "tanh", 1e-4, None),
            ("batch_norm", None, None, None, None),
            ("dropout", None, None, None, 0.2),
            ("lstm", 16, "relu", 1e-4, None),
            ("dropout", None, None, None, 0.2),
            ("dense", 1, "linear", None, None),
        ],
    ),
    (
        "deep",
        "GOOGL",
        False,
        0.00075,
        [
            ("lstm", 64, "tanh", 1e-4, None),
            ("batch_norm", None, None, None, None),
            ("dropout", None, None, None, 0.2),
            ("lstm", 32, "sigmoid", 1e-4, None),
            ("lstm", 16, "relu", None, None),
            ("dense", 1, "linear", None, None),
        ],
    ),
)


def get_built_in_presets(spark: SparkSession) -> DataFrame:
    """Return `BUILT_IN_PRESETS` as a DataFrame, for users without custom presets."""
    return spark.createDataFrame(BUILT_IN_PRESETS, MODEL_PRESETS)


def assign_presets(
    symbols: DataFrame, presets: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Add `preset`, `learning_rate` and `layers` from each symbol's preset, falling back to the default.

    `overrides`, with one `symbol` and `preset` per row, take precedence over both.
    """
    preset_struct = struct("preset", "learning_rate", "layers")
    default = presets.where("is_default").select(preset_struct).scalar()
    symbol_presets = presets.select("symbol", preset_struct.alias("own"))
    if overrides is not None:
        override_presets = overrides.join(presets.drop("symbol"), "preset").select(
            "symbol", preset_struct.alias("own")
        )
        symbol_presets = override_presets.union(
            symbol_presets.join(override_presets, "symbol", "left_anti")
        )
    assigned = symbols.join(symbol_presets, "symbol", "left").withColumns(
        {"used_default": col("own").isNull(), "assigned": coalesce("own", default)}
    )
    return assigned.select(*symbols.columns, "used_default", "assigned.*")


def cross_join_presets(symbols: DataFrame, presets: DataFrame) -> DataFrame:
    """Return one row per symbol and candidate preset. Presets are hand-written, so they fit into one array."""
    candidates = presets.agg(
        collect_list(struct("preset", "learning_rate", "layers"))
    ).scalar()
    return symbols.withColumn("candidates", candidates).select(
        *symbols.columns, inline("candidates")
    )


def network_size_columns() -> list[Column]:
    """Return the `layer_count` and `parameter_count` columns, computed from `layers`."""

    def add_layer(acc: Column, layer: Column) -> Column:
        kind = layer["kind"]
        units = layer["units"].cast("long")
        width = acc["width"]
        parameter_count = (
            when(kind == "lstm", 4 * units * (width + units + 1))
            .when(kind == "batch_norm", 4 * width)
            .when(kind == "dense", units * (width + 1))
            .otherwise(0)
        )
        output_width = when(kind.isin("lstm", "dense"), units).otherwise(width)
        return struct(
            output_width.alias("width"), (acc["total"] + parameter_count).alias("total")
        )

    initial = struct(
        lit(len(FEATURES)).cast("long").alias("width"),
        lit(0).cast("long").alias("total"),
    )
    total = aggregate("layers", initial, add_layer)["total"]
    return [size("layers").alias("layer_count"), total.alias("parameter_count")]
