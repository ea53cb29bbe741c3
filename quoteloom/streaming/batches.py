"""Idempotent micro-batch writes, so that a batch can be safely replayed after a crash."""

from __future__ import annotations

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quoteloom.sources import files
from quoteloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. `query_id` is stored in the checkpoint, so a replay has the same query ID and number."""

    rows: DataFrame
    number: int
    query_id: str

    @property
    def spark(self) -> SparkSession:
        """The Spark session that runs this batch."""
        return self.rows.sparkSession

    def table(self, path: str, date_column: str | None = None) -> VersionedTable:
        """Return the table at `path`, tagged so that this batch commits to it at most once."""
        return VersionedTable(
            self.spark, path, date_column, tag=f"{self.query_id}/{self.number}"
        )

    def append(self, rows: DataFrame, output_dir: str) -> bool:
        """Append `rows` to a plain Parquet directory as a `batch_no` partition. Return False if it already exists.

        The partition is written to a hidden staging directory and then renamed, so it appears atomically.
        """
        staging_dir = f"{output_dir}/_drafts-{self.query_id}"
        if not files.exists(self.spark, staging_dir) and files.list_names(
            self.spark, output_dir
        ):
            raise FileExistsError(
                f"{output_dir} holds batches that belong to another checkpoint"
            )
        partition_path = _batch_partition_path(output_dir, self.number)
        if files.exists(self.spark, partition_path):
            # Evaluate the batch anyway: a stateful query commits its state only when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return False
        staging_path = f"{staging_dir}/{uuid4().hex}"
        rows.write.parquet(staging_path)
        files.publish(self.spark, staging_path, partition_path)
        return True


@dataclass(frozen=True)
class BatchStateStore:
    """State passed between micro-batches as snapshots in `folder`. A replayed batch reads the same snapshot again.

    Snapshots written by this instance are deleted once no batch can need them.
    """

    folder: str
    _written: dict[int, str] = field(default_factory=dict, init=False)

    def receive(self, batch: Batch, template_df: DataFrame) -> DataFrame:
        """Load the previous batch's state using the schema of `template_df`. The first batch gets no rows."""
        if batch.number == 0:
            return template_df.limit(0)
        return batch.spark.read.schema(template_df.schema).parquet(
            _batch_partition_path(self.folder, batch.number - 1)
        )

    def hand_on(self, batch: Batch, rows: DataFrame) -> None:
        """Save `rows` as the state for the next batch."""
        if batch.append(rows, self.folder):
            self._written[batch.number] = _batch_partition_path(
                self.folder, batch.number
            )
        if expired_path := self._written.pop(batch.number - 2, None):
            fs, hadoop_path = files.resolve_hadoop_path(batch.spark, expired_path)
            fs.delete(hadoop_path, True)


def _batch_partition_path(base_path: str, batch_id: int) -> str:
    return f"{base_path}/batch_no={batch_id}"
