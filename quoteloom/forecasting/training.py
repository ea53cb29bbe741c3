"""Train many networks in parallel.

A fit is one network for one symbol, preset, sequence length and fold. Each fit is a DataFrame row, and fits run
in parallel. Within a fit, Adam steps run sequentially over all samples, in an order determined only by the
seed, the fit and the epoch. A symbol's sample count affects only how those steps are split into tasks:

* If its samples fit in one segment, the whole fit runs in a single task.
* Otherwise Spark shuffles each epoch's samples into segments. Each task trains on one segment and passes the
  weights and optimizer state to the next, and validation runs on all of the symbol's chunks in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quoteloom.forecasting import tasks
from quoteloom.forecasting.presets import network_size_columns
from quoteloom.forecasting.scoring import CHUNK_ROWS, predict_closes
from quoteloom.functions.arrow import numpy_call
from quoteloom.functions.numbers import integer_divide
from quoteloom.operators.chunks import repartition_round_robin, pack_chunks
from quoteloom.operators.metrics import FINAL_PATIENCE, FOLD_PATIENCE, patience_for_fold
from quoteloom.operators.numbering import number_rows
from quoteloom.operators.samples import (
    FOLD_COUNT,
    HOLDOUT_FOLD,
    SEQUENCE_LENGTH,
    sample_count,
)
from quoteloom.schemas import FEATURES, SAVED_LAYERS
from quoteloom.session import get_parallelism
from quoteloom.sources.scratch import create_scratch_folder, scope, materialize

FIT_KEYS = ["symbol", "preset", "sequence_length", "fold"]

_FIT_COLUMNS = [
    *FIT_KEYS,
    "first_sample",
    "train_count",
    "test_count",
    "data_min",
    "data_max",
]
_EPOCH_FIELDS = ("epoch_no", "loss", "val_loss", "mae", "val_mae")
_HISTORY_SCHEMA = "array<struct<epoch_no int, loss double, val_loss double, mae double, val_mae double>>"
_FIT_RESULT_SCHEMA = f"struct<history {_HISTORY_SCHEMA}, best_epoch int, best_layers {SAVED_LAYERS}, final_layers {SAVED_LAYERS}>"
PROGRESS_SCHEMA = """struct<state array<float>, steps_taken bigint, training_sums array<double>, history array<double>,
    best_weights array<float>, is_finished boolean>"""

# Starting a Python task costs about as much as a short fit, so fits share tasks. A few tasks per core balance the
# load, and the per-task limit bounds both memory use and the work recomputed after an executor failure.
_TASKS_PER_CORE = 8
_MAX_FITS_PER_TASK = 32


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. Training is deterministic for the same settings and data.

    By default a fit's test samples also drive early stopping, and scalers are fitted on all rows. Both make test
    errors somewhat optimistic. `validation_share` holds out the latest fraction of the training samples for
    early stopping instead, and `scale_on_training_rows` excludes the test period when fitting scalers.

    `piece_samples` limits how many samples of one fit a task holds. It does not affect the training steps.
    """

    sequence_length: int = SEQUENCE_LENGTH
    fold_count: int = FOLD_COUNT
    max_epochs: int = 30
    batch_size: int = 16
    final_patience: int = FINAL_PATIENCE
    fold_patience: int = FOLD_PATIENCE
    validation_share: float = 0.0
    scale_on_training_rows: bool = False
    piece_samples: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.fold_count) < 1:
            raise ValueError("sequence length and fold count must be at least 1")
        if (
            min(
                self.max_epochs,
                self.batch_size,
                self.final_patience,
                self.fold_patience,
            )
            < 1
        ):
            raise ValueError("epochs, batch size and patience must be at least 1")
        if not 0 <= self.validation_share < 1:
            raise ValueError("validation_share must be at least 0 and below 1")
        if self.piece_samples < self.batch_size:
            raise ValueError("a piece must hold at least one batch")


def plan_fits(networks: DataFrame, folds: Sequence[Column]) -> DataFrame:
    """Return one fit per row of `networks` and fold in `folds`, as defined by `operators.samples`.

    Each row needs a symbol with its `feature_count` and scaler, a `sequence_length`, and a preset with its
    `learning_rate` and `layers`. Optional columns are `start_layers`, saved weights to warm-start from, and
    `first_sample`, the number of samples to skip.
    """
    defaults = {"start_layers": lit(None).cast(SAVED_LAYERS), "first_sample": lit(0)}
    missing_columns = [
        value.alias(name)
        for name, value in defaults.items()
        if name not in networks.columns
    ]
    return networks.select("*", *missing_columns, inline(array(*folds)))


def run_fits(
    fits: DataFrame, features: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Train every fit, adding `history`, `best_epoch`, `best_layers` and, for final fits, `final_layers`.

    The result is materialized so that downstream actions never trigger retraining.
    """
    is_single_task = sample_count(col("sequence_length")) <= settings.piece_samples
    _, weight_count = network_size_columns()
    estimated_cost = (
        weight_count * col("sequence_length") * col("train_count").cast("double")
    ).alias("effort")
    fits = materialize(
        fits.select(
            *_FIT_COLUMNS,
            is_single_task.alias("is_whole"),
            estimated_cost,
            _build_fit_config(settings).alias("fit"),
        )
    )
    # Schedule the most expensive fits first to avoid stragglers.
    fits = number_rows(fits, [desc("is_whole"), desc("effort"), *FIT_KEYS], "fit_no")
    fit_count, single_task_count, max_sequence_length = fits.agg(
        count("*"), count_if("is_whole"), F.max("sequence_length")
    ).first()
    results = _fit_in_one_task(fits.where("is_whole"), features, single_task_count)
    if single_task_count < fit_count:
        segmented_results = _fit_in_segments(
            fits.where("NOT is_whole"),
            features,
            fit_count - single_task_count,
            max_sequence_length,
            settings,
        )
        results = results.unionByName(segmented_results)
    return materialize(results)


def learning_curves(fit_results: DataFrame) -> DataFrame:
    """Return metrics per fit and epoch, in scaled units. `is_best` marks the epoch whose weights were kept."""
    epochs = fit_results.select(*FIT_KEYS, "best_epoch", inline("history"))
    return epochs.select(
        *FIT_KEYS,
        *_EPOCH_FIELDS,
        (col("epoch_no") == col("best_epoch")).alias("is_best"),
    )


def saved_models(fit_results: DataFrame) -> DataFrame:
    """Return the best and final models as `schemas.SAVED_MODELS` rows, given one fit per symbol."""
    model_structs = [
        struct(lit(kind).alias("kind"), col(f"{kind}_layers").alias("layers"))
        for kind in ("best", "final")
    ]
    models = fit_results.select(
        "symbol",
        "preset",
        "data_min",
        "data_max",
        "sequence_length",
        inline(array(*model_structs)),
    )
    model_columns = [
        "symbol",
        "kind",
        "preset",
        "data_min",
        "data_max",
        "layers",
        "sequence_length",
    ]
    return models.select(xxhash64(*model_columns).alias("model_id"), *model_columns)


def predict_test_samples(
    fits: DataFrame, features: DataFrame, layers_column: str = "best_layers"
) -> DataFrame:
    """Return `actual` and `predicted` prices for each fit's test samples, using the weights in `layers_column`."""
    first_row = col("first_sample") + col("train_count")
    sequence_length = col("sequence_length")
    in_test_range = col("feature_no").between(
        first_row, first_row + col("test_count") + sequence_length - 1
    )
    test_features = features.join(
        fits.select(*FIT_KEYS, "first_sample", "train_count", "test_count"), "symbol"
    ).where(in_test_range)
    predictions = predict_closes(
        test_features,
        fits.select(*_FIT_COLUMNS, col(layers_column).alias("layers")),
        FIT_KEYS,
    )
    return predictions.withColumn("sample_no", col("feature_no") - sequence_length)


def _build_fit_config(settings: TrainingSettings) -> Column:
    """Build a struct with all the parameters a task needs to run a fit."""
    train_count = col("train_count")
    validation_start = train_count
    validation_end = train_count + col("test_count")
    if settings.validation_share:
        validation_start = train_count - ceil(train_count * settings.validation_share)
        validation_end = train_count
    return struct(
        "layers",
        "start_layers",
        "learning_rate",
        "data_min",
        "data_max",
        "sequence_length",
        "first_sample",
        greatest(validation_start, lit(1)).alias("training_end"),
        validation_start.alias("validation_start"),
        validation_end.alias("validation_end"),
        lit(settings.max_epochs).alias("max_epochs"),
        lit(settings.batch_size).alias("batch_size"),
        patience_for_fold(settings.final_patience, settings.fold_patience).alias(
            "patience"
        ),
        (col("fold") == HOLDOUT_FOLD).alias("is_saved"),
        xxhash64(lit(settings.seed), "symbol", "preset", "fold").alias("seed"),
    )


def _fit_in_one_task(fits: DataFrame, features: DataFrame, fit_count: int) -> DataFrame:
    features_by_symbol = features.join(fits, "symbol", "left_semi").groupBy("symbol")
    task_inputs = fits.join(
        features_by_symbol.agg(
            concat_arrays_in_order("feature_no", array(*FEATURES)).alias("values")
        ),
        "symbol",
    )
    trained_fits = repartition_by_fit(task_inputs, fit_count).withColumn(
        "outcome", numpy_call(tasks.fit_whole, _FIT_RESULT_SCHEMA, "fit", "values")
    )
    return trained_fits.select(*_FIT_COLUMNS, "outcome.*")


def _fit_in_segments(
    fits: DataFrame,
    features: DataFrame,
    fit_count: int,
    max_sequence_length: int,
    settings: TrainingSettings,
) -> DataFrame:
    """Train in segments, materializing each result so an executor failure loses at most one segment per fit."""
    spark = fits.sparkSession
    chunk_size = max(CHUNK_ROWS, max_sequence_length + 1)
    fit_features = features.join(fits, "symbol", "left_semi")
    vector = array(*FEATURES).alias("vector")
    packed = pack_chunks(
        fit_features,
        ["symbol"],
        "feature_no",
        [vector],
        size=chunk_size,
        overlap=max_sequence_length,
    )
    chunk_fields = {
        "start": col("chunk_no") * chunk_size,
        "size": lit(chunk_size),
        "values": flatten("items.vector"),
    }
    chunk = struct(*(field.alias(name) for name, field in chunk_fields.items()))
    chunks = repartition_round_robin(
        materialize(packed.select("symbol", "chunk_no", chunk.alias("chunk"))),
        "chunk_no",
        ["symbol"],
    )

    active_fits = fits.withColumn("progress", lit(None).cast(PROGRESS_SCHEMA))
    epoch_paths = []
    segment_size = settings.piece_samples // settings.batch_size * settings.batch_size
    while not active_fits.isEmpty():
        epoch_paths.append(f"{create_scratch_folder(spark, 'epoch')}/fits")
        with scope():
            trained_fits = _train_epoch(
                active_fits, chunks, len(epoch_paths), segment_size, fit_count
            )
            _validate_epoch(trained_fits, chunks).write.parquet(epoch_paths[-1])
        active_fits = spark.read.parquet(epoch_paths[-1]).where(
            "NOT progress.is_finished"
        )
    finished_fits = spark.read.parquet(*epoch_paths).where("progress.is_finished")
    fit_result = numpy_call(tasks.outcome_of, _FIT_RESULT_SCHEMA, "fit", "progress")
    return finished_fits.withColumn("outcome", fit_result).select(
        *_FIT_COLUMNS, "outcome.*"
    )


def _train_epoch(
    active_fits: DataFrame,
    chunks: DataFrame,
    epoch_no: int,
    segment_size: int,
    fit_count: int,
) -> DataFrame:
    """Train each fit for one epoch, updating its `progress` one segment at a time."""
    fit_chunks = chunks.join(active_fits.select("symbol", "fit_no", "fit"), "symbol")
    samples = get_shuffled_samples(fit_chunks, lit(epoch_no), "fit_no")
    samples = samples.withColumn(
        "piece_no", integer_divide("turn", segment_size)
    ).repartition("piece_no", "fit_no")
    segments = samples.groupBy("piece_no", "fit_no").agg(
        concat_arrays_in_order("turn", col("values")).alias("values")
    )
    segments = materialize(segments, partition_by="piece_no")

    (last_segment_no,) = active_fits.agg(
        integer_divide(F.max("fit.training_end") - 1, segment_size)
    ).first()
    progress = numpy_call(
        tasks.train_piece, PROGRESS_SCHEMA, "fit", "progress", "values"
    )
    for segment_no in range(last_segment_no + 1):
        segment = (
            segments.where(col("piece_no") == segment_no).drop("piece_no").hint("merge")
        )
        task_inputs = repartition_by_fit(
            active_fits.join(segment, "fit_no", "left"), fit_count
        )
        active_fits = materialize(
            task_inputs.withColumn("progress", progress).drop("values")
        )
    return active_fits


def _validate_epoch(trained_fits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Validate each fit and record the epoch in `progress`. Errors are summed in chunk order for reproducibility."""
    chunk_offset = col("chunk.start") - col("first_sample")
    overlaps_validation = (chunk_offset < col("fit.validation_end")) & (
        chunk_offset + col("chunk.size") > col("fit.validation_start")
    )
    error_sums = numpy_call(
        tasks.measure_chunk, "array<double>", "fit", "progress", "chunk"
    )
    chunk_errors = (
        chunks.join(trained_fits, "symbol")
        .where(overlaps_validation)
        .select("fit_no", "chunk_no", error_sums.alias("sums"))
    )
    fit_errors = chunk_errors.groupBy("fit_no").agg(
        concat_arrays_in_order("chunk_no", col("sums")).alias("sums")
    )
    progress = numpy_call(tasks.end_epoch, PROGRESS_SCHEMA, "fit", "progress", "sums")
    return (
        trained_fits.join(fit_errors, "fit_no")
        .withColumn("progress", progress)
        .drop("sums")
    )


def get_shuffled_samples(
    fit_chunks: DataFrame, epoch_no: Column, *passthrough_columns: str
) -> DataFrame:
    """Explode (`fit`, `chunk`) rows into training samples with `values` and `turn`, their position in the epoch."""

    def build_sample(shuffled_position: Column, offset: Column) -> Column:
        values = F.slice(
            "chunk.values",
            offset * len(FEATURES) + 1,
            (col("fit.sequence_length") + 1) * len(FEATURES),
        )
        return struct(shuffled_position.alias("turn"), values.alias("values"))

    fit_chunks = fit_chunks.withColumn(
        "turns",
        numpy_call(tasks.turns_in_chunk, "array<bigint>", "fit", epoch_no, "chunk"),
    )
    return fit_chunks.select(
        *passthrough_columns, inline(transform("turns", build_sample))
    ).where(col("turn") >= 0)


def concat_arrays_in_order(order_by: str, array_column: Column) -> Column:
    """Return an aggregate that concatenates a group's `array_column` values, ordered by `order_by`."""
    return flatten(
        sort_array(collect_list(struct(order_by, array_column.alias("numbers"))))[
            "numbers"
        ]
    )


def repartition_by_fit(df: DataFrame, fit_count: int) -> DataFrame:
    """Repartition by `fit_no`. Each fit gets its own task until there are enough tasks to keep every core busy."""
    spark = df.sparkSession
    target_task_count = max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism, get_parallelism(spark)
    )
    task_count = max(
        min(fit_count, target_task_count), math.ceil(fit_count / _MAX_FITS_PER_TASK), 1
    )
    return df.repartitionById(task_count, col("fit_no").cast("int"))
