"""Walk-forward replay of nightly training: predict each trading day, then train on it for one epoch.

A network's training steps are sequential, so Spark orders its samples into bounded segments, each of which passes
the weights and Adam state to the next. A segment may hold several low-volume days or part of a high-volume day
without affecting the training steps. Networks train in parallel, and all days are scored together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from quoteloom.forecasting import tasks
from quoteloom.forecasting.scoring import CHUNK_ROWS, get_max_sequence_length
from quoteloom.forecasting.training import (
    PROGRESS_SCHEMA,
    TrainingSettings,
    concat_arrays_in_order,
    get_shuffled_samples,
    repartition_by_fit,
)
from quoteloom.functions.arrow import numpy_call
from quoteloom.functions.numbers import integer_divide
from quoteloom.functions.times import local_date
from quoteloom.operators.chunks import repartition_round_robin, pack_chunks
from quoteloom.schemas import FEATURES, SAVED_LAYERS
from quoteloom.sources.scratch import (
    prepare_lookup_table,
    create_scratch_folder,
    materialize,
)

_DAY_KEYS = ["fit_no", "day_no"]
_SCALER_COLUMNS = ["data_min", "data_max", "sequence_length"]
_TRAINING_RESULT_SCHEMA = f"struct<progress {PROGRESS_SCHEMA}, mornings array<struct<day_no int, layers {SAVED_LAYERS}>>>"

# A segment returns one set of weights per day that starts in it, so low-volume days must also count towards its size.
_DAYS_PER_SEGMENT = 32


def get_trading_days(features: DataFrame, networks: DataFrame) -> DataFrame:
    """Return the 1-based `day_no`, `sample_count` and prior `trained_count` per network and New York date with samples."""
    sequence_lengths = prepare_lookup_table(
        networks.select("fit_no", "symbol", "model_id", "sequence_length")
    )
    sample_no = col("feature_no") - col("sequence_length")
    samples = features.join(sequence_lengths, "symbol").where(sample_no >= 0)
    days = samples.groupBy(
        "fit_no", "symbol", local_date("event_time").alias("trade_date"), "model_id"
    )
    days = days.agg(
        F.count("*").alias("sample_count"),
        F.min(sample_no).cast("long").alias("trained_count"),
    )
    return materialize(
        days.withColumn(
            "day_no",
            row_number().over(Window.partitionBy("fit_no").orderBy("trade_date")),
        )
    )


def build_daily_chunks(
    features: DataFrame, networks: DataFrame, days: DataFrame
) -> DataFrame:
    """Split each day into bounded chunks. A `chunk` holds the feature `values` of `size` samples from offset `start`."""
    max_length = get_max_sequence_length(networks)
    size = max(CHUNK_ROWS, max_length + 1)
    vector = array(*FEATURES).alias("vector")
    packed = pack_chunks(
        features, ["symbol"], "feature_no", [vector], size=size, overlap=max_length
    )

    first = col("trained_count")
    end = col("trained_count") + col("sample_count")
    chunk_start = col("chunk_no") * size
    day_chunks = days.withColumn(
        "chunk_no",
        explode(sequence(integer_divide(first, size), integer_divide(end - 1, size))),
    )
    day_chunks = day_chunks.join(
        networks.select("fit_no", *_SCALER_COLUMNS), "fit_no"
    ).join(packed, ["symbol", "chunk_no"])
    start = greatest(first, chunk_start)
    count = least(end, chunk_start + size) - start
    offset, length = (
        (rows * len(FEATURES)).cast("int")
        for rows in (start - chunk_start, count + col("sequence_length"))
    )
    values = F.slice(flatten("items.vector"), offset + 1, length)
    chunk = struct(start.alias("start"), count.alias("size"), values.alias("values"))
    return repartition_round_robin(
        materialize(day_chunks.withColumn("chunk", chunk).drop("items")),
        "chunk_no",
        _DAY_KEYS,
    )


def compute_start_of_day_weights(
    networks: DataFrame, chunks: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return each network's start-of-day `layers`: its `start_layers` trained on all previous days.

    Each segment's result is checkpointed, so losing an executor costs at most one segment per network.
    """
    spark = networks.sparkSession
    fit_count = networks.count()
    segments = _pieces(chunks, settings)
    hyperparams = {"batch_size": settings.batch_size, "max_epochs": 1, "patience": 1}
    hyperparam_columns = [lit(value).alias(name) for name, value in hyperparams.items()]
    fit = struct(
        "layers",
        "start_layers",
        "learning_rate",
        *_SCALER_COLUMNS,
        _symbol_seed(settings),
        *hyperparam_columns,
    )
    fit_states = networks.select(
        "fit_no", fit.alias("fit"), lit(None).cast(PROGRESS_SCHEMA).alias("progress")
    )

    def copartition(df: DataFrame) -> DataFrame:
        """Repartition by `fit_no`, cast to the partition ID type so the join does not shuffle the segment again."""
        return repartition_by_fit(
            df.withColumn("fit_no", col("fit_no").cast("int")), fit_count
        )

    trained = numpy_call(
        tasks.train_days, _TRAINING_RESULT_SCHEMA, "fit", "progress", "parts"
    ).alias("trained")
    folder = create_scratch_folder(spark, "nights")
    last_segment_no = segments.agg(F.max("piece_no")).first()[0] or 0
    checkpoint_paths = [
        f"{folder}/{segment_no}" for segment_no in range(last_segment_no + 1)
    ]
    for segment_no, path in enumerate(checkpoint_paths):
        inputs = copartition(fit_states).join(
            copartition(segments.where(col("piece_no") == segment_no)).hint("merge"),
            "fit_no",
        )
        results = inputs.select("fit_no", "fit", trained).select(
            "fit_no", "fit", "trained.*"
        )
        results.write.parquet(path)
        fit_states = spark.read.schema(results.schema).parquet(path).drop("mornings")

    # Training runs in single precision, so use the original saved weights for the first day.
    first_day = networks.select(
        "fit_no", lit(1).alias("day_no"), col("start_layers").alias("layers")
    )
    return first_day.unionByName(
        spark.read.parquet(*checkpoint_paths)
        .select("fit_no", inline("mornings"))
        .where("day_no > 1")
    )


def predict_days(
    networks: DataFrame, chunks: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each sample's target `feature_no` and its predictions from the `frozen` and that day's `updated` weights."""

    def predict_prices(layers_column: str) -> Column:
        model = struct(col(layers_column).alias("layers"), *_SCALER_COLUMNS)
        closes = numpy_call(tasks.next_closes, "array<double>", model, "chunk.values")
        return F.slice(closes, 1, col("chunk.size").cast("int"))

    joined = chunks.join(weights, _DAY_KEYS).join(
        networks.select("fit_no", "start_layers"), "fit_no"
    )
    # The joins may skew a whole day or symbol into one partition. Shuffling the weights is far cheaper than inference.
    joined = repartition_round_robin(joined, "chunk_no", _DAY_KEYS)
    scored = joined.withColumns(
        {"frozen": predict_prices("start_layers"), "updated": predict_prices("layers")}
    )
    samples = scored.select("*", posexplode(arrays_zip("frozen", "updated")))
    feature_no = col("chunk.start") + col("pos") + col("sequence_length")
    day_columns = ["symbol", "trade_date", "model_id", "sample_count", "trained_count"]
    return samples.select(*day_columns, feature_no.alias("feature_no"), "col.*")


def _pieces(chunks: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return one segment per `piece_no` and network, with its shuffled samples concatenated by day in `parts`."""
    sample_range = [
        col("trained_count").alias("first_sample"),
        col("sample_count").alias("training_end"),
    ]
    fit_chunks = chunks.withColumn(
        "fit", struct(*_SCALER_COLUMNS, *sample_range, _symbol_seed(settings))
    )
    samples = get_shuffled_samples(
        fit_chunks, col("day_no"), *_DAY_KEYS, "trained_count"
    )

    day_cost = settings.piece_samples // _DAYS_PER_SEGMENT
    batch_start = col("trained_count") + col("turn") - col("turn") % settings.batch_size
    cumulative_cost = batch_start + (col("day_no") - 1).cast("long") * day_cost
    segment_no = integer_divide(
        cumulative_cost, max(settings.piece_samples, settings.batch_size + day_cost)
    )
    parts = (
        samples.withColumn("piece_no", segment_no)
        .repartition("piece_no", "fit_no")
        .groupBy("piece_no", *_DAY_KEYS)
    )
    parts = parts.agg(
        (F.min("turn") == 0).alias("starts_day"),
        concat_arrays_in_order("turn", col("values")).alias("values"),
    )
    sorted_parts = sort_array(collect_list(struct("day_no", "starts_day", "values")))
    return materialize(
        parts.groupBy("piece_no", "fit_no").agg(sorted_parts.alias("parts")),
        partition_by="piece_no",
    )


def _symbol_seed(settings: TrainingSettings) -> Column:
    return xxhash64(lit(settings.seed), "symbol").alias("seed")
