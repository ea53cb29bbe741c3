"""A tiled self-join on buckets that avoids materializing pairs and splits skewed buckets across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quoteloom.session import get_parallelism
from quoteloom.sources.scratch import prepare_lookup_table

_TILE_KEYS = ("bucket", "low", "high")


def replicate_to_tiles(members: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate `members` (`bucket`, `node`, ...) across tiles so that every pair in a bucket shares a tile.

    Each bucket is hash-partitioned into slices of about `slice_rows` rows, and tile (`low`, `high`) holds those two
    slices. `upper` flags rows from slice `high` when the two differ. Single-row buckets are dropped.
    """
    sizes = members.groupBy("bucket").count().where(col("count") > 1)
    slices = prepare_lookup_table(
        sizes.select(
            "bucket", ceil(col("count") / slice_rows).cast("int").alias("slices")
        )
    )
    slice_id = pmod(xxhash64("node"), col("slices")).cast("int")
    other_id = col("facing")
    replicas = members.join(slices, "bucket").withColumn(
        "facing", explode(sequence(lit(0), col("slices") - 1))
    )
    tile_cols = {
        "low": least(slice_id, other_id),
        "high": greatest(slice_id, other_id),
        "upper": slice_id > other_id,
    }
    return replicas.withColumns(tile_cols).drop("slices", "facing")


def group_by_tile(df: DataFrame, *fields: str, apart: Sequence[str] = ()) -> DataFrame:
    """Group by tile and the `apart` columns, collecting structs of `fields` into `members`.

    Tiles are cheap to shuffle but expensive to compare, so they are repartitioned across all tasks regardless of size.
    """
    partitioned = df.select(*_TILE_KEYS, *apart, *fields).repartition(
        get_parallelism(df.sparkSession), *_TILE_KEYS
    )
    return partitioned.groupBy(*_TILE_KEYS, *apart).agg(
        collect_list(struct(*fields)).alias("members")
    )
