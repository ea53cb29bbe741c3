"""Read and write token ids as flat binary files that a trainer can memory-map.

Each task writes one shard, made up of three headerless little-endian arrays in the `shards` directory:

- `NAME.tokens`: the concatenated token ids of its documents, as unsigned integers of `token_bytes` (2 or 4) bytes.
- `NAME.offsets`: unsigned 64-bit; the start offset of each document in those tokens, plus the final end offset.
- `NAME.docs`: signed 64-bit; the id of each document. Documents with a null id come last and have no entry.

The Parquet table `manifest` has one row per shard: `shard`, `name`, `token_bytes`, `n_docs`, `n_tokens` and `base`,
the sum of `n_tokens` over all earlier shards. A document's global offset is `base` plus its offset in the shard.
Each task attempt writes under a unique name and the manifest is written last, so a lost executor may leave orphaned
files, but readers never open them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from quoteloom.llm.frames import text_bytes
from quoteloom.llm.prefix_sums import with_prefix_sum
from quoteloom.llm.tasks import (
    unflatten_binary,
    get_list_offsets,
    cache_per_worker,
    prepare_tasks,
    release_memory,
)
from quoteloom.llm.text_encoders import TextEncoder, WordEncoder
from quoteloom.session import get_parallelism
from quoteloom.sources import files
from quoteloom.sources.scratch import materialize

_SHARD_SCHEMA = "shard long, name string, token_bytes long, n_docs long, n_tokens long"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_words: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each full text, append `end_id`, and write the tokens in ascending order of integer document id.

    `output_dir` must be new or empty, and on a filesystem that both Spark and PyArrow can access from all executors.
    `by_words` is much faster, but requires a tokenizer compatible with `WordEncoder`.

    A null or empty text yields only `end_id`. Null ids sort last, ties on id are broken by a hash of the text, and
    duplicate rows are preserved. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(output_dir)
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must fit an int and cannot be negative")
    definition = files.read_text(spark, tokenizer_path)
    encoder_cls = WordEncoder if by_words else TextEncoder
    max_token_id = max(end_id, *encoder_cls(definition).tokenizer.get_vocab().values())
    write_shard = partial(
        _write_shard,
        location=_resolve_shard_uri(spark, output_dir),
        encoder=cache_per_worker(spark, encoder_cls, definition),
        end_id=end_id,
        token_bytes=2 if max_token_id < 1 << 16 else 4,
    )
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        text_bytes(text_column).alias("text"),
        spark_partition_id().alias("origin"),
    )
    # The source partition id acts as a salt, so heavily duplicated rows can spread across shards.
    sort_keys = [asc_nulls_last("id"), xxhash64("text"), col("origin")]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    shards = materialize(sorted_texts.mapInArrow(write_shard, _SHARD_SCHEMA))
    with_prefix_sum(shards, ["shard"], "n_tokens", "base").write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its global token offset) and its token `ids`.

    `ids` is an array of ints or, if `as_bytes` is set, packed little-endian unsigned 32-bit integers.
    """
    shards = prepare_tasks(spark).read.parquet(f"{input_dir}/manifest")
    partitioned = shards.repartitionById(
        get_parallelism(spark), col("shard").cast("int")
    )
    read_shards = partial(
        _read_shards, location=_resolve_shard_uri(spark, input_dir), as_bytes=as_bytes
    )
    return partitioned.mapInArrow(
        read_shards,
        f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
    )


def _resolve_shard_uri(spark: SparkSession, base_dir: str) -> str:
    """Return the fully qualified URI of the shard directory, so that tasks resolve it the same way as Spark."""
    filesystem, path = files.resolve_hadoop_path(spark, f"{base_dir}/shards")
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    location: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    token_bytes: int,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, shard_dir = fs.FileSystem.from_uri(location)
    filesystem.create_dir(shard_dir)
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid4().hex}"
    n_docs = 0
    n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{shard_dir}/{name}.{suffix}")
            )
            for suffix in ("tokens", "offsets", "docs")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids = encoder().encode(batch["text"])
            ends = get_list_offsets(ids)[1:].astype(np.int64)
            tokens = np.insert(
                ids.flatten().to_numpy().astype(f"<u{token_bytes}"), ends, end_id
            )
            token_file.write(tokens)
            offset_file.write(
                (n_tokens + ends + np.arange(1, len(ends) + 1)).astype("<u8")
            )
            doc_file.write(batch["id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(ends), n_tokens + len(tokens)
            release_memory()
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": name,
                "token_bytes": token_bytes,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
        ]
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], location: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, shard_dir = fs.FileSystem.from_uri(location)
    # Object stores cannot be memory-mapped, but serve the same reads through range requests.
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{shard_dir}/{shard['name']}"
        width = shard["token_bytes"]
        with open_file(f"{stem}.offsets") as offset_file, open_file(
            f"{stem}.docs"
        ) as doc_file:
            offsets = np.frombuffer(offset_file.read(), "<u8").astype(np.int64)
            non_null_ids = pa.array(np.frombuffer(doc_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64())]
        )
        with open_file(f"{stem}.tokens") as token_file:
            start = 0
            while start < len(doc_ids):
                stop = min(
                    np.searchsorted(offsets, offsets[start] + _TOKENS_PER_BATCH),
                    len(doc_ids),
                )
                batch_offsets = offsets[start : stop + 1] - offsets[start]
                tokens = np.frombuffer(
                    token_file.read_buffer(batch_offsets[-1] * width),
                    f"<u{width}",
                    batch_offsets[-1],
                )
                if as_bytes:
                    ids = unflatten_binary(
                        tokens.astype("<u4"), 4 * batch_offsets
                    ).cast(pa.binary())
                else:
                    ids = pa.ListArray.from_arrays(
                        batch_offsets, tokens.astype(np.int32)
                    )
                global_offsets = shard["base"] + offsets[start:stop]
                yield pa.record_batch(
                    {"doc_id": doc_ids[start:stop], "start": global_offsets, "ids": ids}
                )
                start = stop
