"""Readers for Parquet inputs and tables written by other jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, unix_millis

from quoteloom import schemas
from quoteloom.functions.times import DateRange, from_utc_text
from quoteloom.session import get_parallelism, configure_session
from quoteloom.sources.files import stream_parquet
from quoteloom.sources.versioned import VersionedTable

# Maximum number of copies a single row is exploded into when restoring deduplicated quotes.
COPIES_PER_LOT = 100_000


def read_path(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a versioned table, a Parquet file or directory, or the committed files of a streaming sink."""
    table = VersionedTable(configure_session(spark), path)
    if table.exists():
        return table.read()
    return spark.read.load(path, format="parquet", schema=schema)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.TABLES` from a data directory."""
    path = table_path(data_dir, name)
    return (
        read_quotes(spark, path)
        if name == "stored_quotes"
        else read_path(spark, path, schemas.TABLES[name])
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `schemas.TABLES` from a data directory as a stream, starting from the beginning."""
    return stream_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_quotes(
    spark: SparkSession,
    store: str,
    symbols: Sequence[str] | None = None,
    dates: DateRange | None = None,
) -> DataFrame:
    """Read the quote store, pushing the `symbols` and `dates` filters down to the scan.

    If `symbols` is None or empty, all symbols are read. Duplicates removed by compaction are restored, so
    compaction does not affect results for timestamped quotes. String and timezone-naive event times are
    converted to timestamps.
    """
    quotes = with_typed_times(_read_store(spark, store))
    if symbols:
        quotes = quotes.where(col("symbol").isin(*symbols))
    if dates:
        quotes = quotes.where(dates.holds_time("event_time"))
        quotes = (
            quotes.where(dates.holds_date("utc_date"))
            if "utc_date" in quotes.columns
            else quotes
        )
    if "copies" in quotes.columns:
        quotes = _explode_copies(quotes)
    return quotes.select(*schemas.QUOTE_COLUMNS)


def with_typed_times(stored: DataFrame) -> DataFrame:
    """Convert `event_time` to a timestamp and add any missing quote columns.

    String and timezone-naive values are interpreted as UTC, and unparseable strings become null. A missing
    `timestamp` column is derived from `event_time`; other missing columns are filled with nulls.
    """
    if dict(stored.dtypes)["event_time"] != "timestamp":
        stored = stored.withColumn(
            "event_time", from_utc_text(col("event_time").cast("string"))
        )
    defaults = {
        name: lit(None).cast(dtype) for name, dtype in schemas.MESSAGE_FIELDS.items()
    }
    defaults["timestamp"] = unix_millis("event_time")
    return stored.withColumns(
        {name: value for name, value in defaults.items() if name not in stored.columns}
    )


def _read_store(spark: SparkSession, store: str) -> DataFrame:
    """Read the store with an inferred schema, falling back to `schemas.QUOTES` if it has no files."""
    try:
        return read_path(spark, store)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_path(spark, store, schemas.QUOTES)


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. Large counts are first split into chunks and repartitioned to avoid skew."""
    copies = col("copies")
    chunk_size = lit(COPIES_PER_LOT)
    chunks = df.where(copies > chunk_size).withColumn(
        "start", explode(sequence(lit(0), copies - 1, chunk_size))
    )
    chunks = chunks.withColumn("copies", least(copies - col("start"), chunk_size)).drop(
        "start"
    )
    all_chunks = df.where(copies <= chunk_size).union(
        chunks.repartition(get_parallelism(df.sparkSession))
    )
    return all_chunks.withColumn("copy_no", explode(sequence(lit(1), copies)))
