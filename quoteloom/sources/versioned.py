"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are committed. Here every write goes to
a new directory, and a small version file, created last, lists the directories that make up the table. A job that
fails midway therefore leaves the previous version intact. Nothing is deleted, and a table supports only one
writer at a time.

The directories are stored under `_data`, which plain Parquet readers ignore, so they never see superseded rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Container, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from quoteloom.functions.times import OUT_OF_RANGE_PARTITION_DATES, to_partition_date
from quoteloom.sources import files
from quoteloom.sources.scratch import cached, prepare_lookup_table, materialize

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OUT_OF_RANGE_PARTITIONS = {str(day) for day in OUT_OF_RANGE_PARTITION_DATES}


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    folders: list[str]
    tag: str | None


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table stored at `path`.

    With `date_column`, rows are partitioned by `to_partition_date`, and updates rewrite only the affected
    partitions. Each file in a partition is sorted by the `sort_by` columns.

    A `plain` table moves its current directories into `data`, so that any Parquet reader can load it from `path`.
    As with any plain Parquet directory, a read concurrent with an update can then fail or return incomplete data.

    With `tag`, a write records the tag in its version, and is a no-op if the latest version already has
    that tag. Streaming jobs use this to make replaying their last batch idempotent.
    """

    spark: SparkSession
    path: str
    date_column: str | None = None
    tag: str | None = None
    plain: bool = False
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest_name() is not None

    def version(self) -> int:
        """Return the current version number, which is the number of committed writes."""
        return self._current().number

    def dates(self) -> set[str | None]:
        """Return the ISO dates of the table's partitions."""
        return set(map(_parse_partition_date, self._current().folders))

    def read(self, dates: Container[str | None] | None = None) -> DataFrame:
        """Read the latest version, optionally only the partitions for the given ISO dates."""
        version = self._current()
        folders = [
            folder
            for folder in version.folders
            if dates is None or _parse_partition_date(folder) in dates
        ]
        return self._scan(folders, StructType.fromJson(version.schema))

    def into_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the date column, if any, so that a write produces a few evenly sized files."""
        return rows.hint("rebalance", self.date_column) if self.date_column else rows

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        dates: Container[str] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the partitions for the ISO `dates`, and return the written rows.

        `check` validates the written rows before they are visible to readers, and can raise to abort the commit.
        """
        return self._commit(
            rows,
            keep=lambda folder: dates is not None
            and _parse_partition_date(folder) not in dates,
            check=check,
        )

    def replace_dates(self, dates: Collection[str], rows: DataFrame) -> None:
        """Overwrite the partitions for the ISO `dates` with `rows`, which must all fall on those dates."""
        self.replace(self.into_files(rows), dates=dates)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` to the table and return the written rows."""
        return self._commit(rows, keep=lambda folder: True)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions, or the whole table if unpartitioned, with `merge_fn(existing, rows)`."""
        if not self.exists():
            self.replace(self.into_files(merge_fn(rows.limit(0), rows)))
        elif self.date_column is None:
            self.replace(merge_fn(self.read(), rows))
        else:
            with cached(rows):
                date_rows = (
                    rows.select(to_partition_date(self.date_column).cast("string"))
                    .distinct()
                    .collect()
                )
                dates = {date for (date,) in date_rows}
                self.replace_dates(dates, merge_fn(self.read(dates), rows))

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `rows`, replacing all existing rows with the same non-null `keys` and date."""

        def replace_matching_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unmatched = existing.join(
                prepare_lookup_table(updates.select(*keys).distinct()),
                list(keys),
                "left_anti",
            )
            return updates.unionByName(unmatched, allowMissingColumns=True)

        if self.exists():
            self.merge(materialize(rows), replace_matching_rows)
        else:
            self.replace(self.into_files(rows))

    def obsolete_folders(self, keep_versions: int = 3) -> list[str]:
        """List the data directories not referenced by the latest `keep_versions` versions.

        A retention job may delete them, but should skip recently modified ones: in-progress writes are listed too.
        """
        retained_versions = files.list_names(self.spark, self._version_folder)[
            -keep_versions:
        ]
        if not retained_versions:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        referenced = {
            folder.partition("/")[0]
            for name in retained_versions
            for folder in self._load(name).folders
        }
        all_folders = files.list_names(self.spark, self._data_folder)
        return [
            f"{self._data_folder}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def obsolete_versions(self, keep_versions: int = 3) -> list[str]:
        """List all but the latest `keep_versions` version files. Deleting them keeps the latest-version lookup fast."""
        expired_versions = files.list_names(self.spark, self._version_folder)[
            :-keep_versions
        ]
        return [f"{self._version_folder}/{name}" for name in expired_versions]

    @property
    def _version_folder(self) -> str:
        return f"{self.path}/_versions"

    @property
    def _data_folder(self) -> str:
        return f"{self.path}/_data"

    @property
    def _plain_folder(self) -> str:
        return f"{self.path}/data"

    def _latest_name(self) -> str | None:
        return files.find_last_match(self.spark, f"{self._version_folder}/*.json")

    def _latest(self) -> _Version | None:
        name = self._latest_name()
        return self._load(name) if name else None

    def _current(self) -> _Version:
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return version

    def _load(self, name: str) -> _Version:
        return _Version(
            **json.loads(files.read_text(self.spark, f"{self._version_folder}/{name}"))
        )

    def _commit(
        self,
        rows: DataFrame,
        keep: Callable[[str], bool],
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Commit a version containing `rows` and the existing directories that pass `keep`; return the written rows."""
        previous = self._latest() or _Version(number=0, schema={}, folders=[], tag=None)
        if self.tag is not None and self.tag == previous.tag:
            return self._scan([], rows.schema)
        new_folders = self._write(rows)
        if check:
            check(self._scan(new_folders, rows.schema))
        folders = [*filter(keep, previous.folders), *new_folders]
        version = _Version(
            previous.number + 1, rows.schema.jsonValue(), folders, self.tag
        )
        version_file = f"{self._version_folder}/{version.number:012d}.json"
        files.create_text_atomically(
            self.spark, version_file, json.dumps(asdict(version))
        )
        if self.plain:
            self._show(folders)
        return self._scan(new_folders, rows.schema)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"write_id=w{uuid4().hex}"
        path = f"{self._data_folder}/{folder}"
        if self.date_column is None:
            rows.write.parquet(path)
            return [folder]
        row_date = col(self.date_column)
        partition_date = to_partition_date(self.date_column)
        rows = rows.withColumns(
            {
                "stray_date": when(row_date != partition_date, row_date),
                self.date_column: partition_date,
            }
        )
        rows.sortWithinPartitions(self.date_column, *self.sort_by).write.parquet(
            path, partitionBy=self.date_column
        )
        return [f"{folder}/{name}" for name in files.list_names(self.spark, path)]

    def _show(self, folders: Collection[str]) -> None:
        """Expose exactly `folders` to plain Parquet readers, moving stale ones out first to avoid duplicate rows."""
        visible_folders = files.list_names(self.spark, self._plain_folder)
        if self.date_column:
            partitions_by_write = {
                write: files.list_names(self.spark, f"{self._plain_folder}/{write}")
                for write in visible_folders
            }
            visible_folders = [
                f"{write}/{name}"
                for write, names in partitions_by_write.items()
                for name in names
            ]
        for folder in set(visible_folders).difference(folders):
            files.move(
                self.spark,
                f"{self._plain_folder}/{folder}",
                f"{self._data_folder}/{folder}",
            )
        for folder in set(folders).difference(visible_folders):
            files.move(
                self.spark,
                f"{self._data_folder}/{folder}",
                f"{self._plain_folder}/{folder}",
            )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read `folders` from their current locations, restoring the original dates in out-of-range partitions."""
        is_plain = files.exists(self.spark, self._plain_folder)
        folder_groups = defaultdict(list)
        for folder in folders:
            is_visible = is_plain and files.exists(
                self.spark, f"{self._plain_folder}/{folder}"
            )
            column_to_restore = (
                folder.partition("/")[2].partition("=")[0]
                if _parse_partition_date(folder) in _OUT_OF_RANGE_PARTITIONS
                else None
            )
            folder_groups[
                self._plain_folder if is_visible else self._data_folder,
                column_to_restore,
            ].append(folder)
        scans = []
        for (base_path, column_to_restore), group in folder_groups.items():
            reader = self.spark.read.schema(
                StructType([*schema]).add("stray_date", "date")
            ).option("basePath", base_path)
            rows = reader.parquet(*(f"{base_path}/{folder}" for folder in group))
            if column_to_restore:
                rows = rows.withColumn(
                    column_to_restore, coalesce("stray_date", column_to_restore)
                )
            scans.append(rows.select(*schema.names))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.spark.read.schema(schema).parquet()
        )


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the `plain` table at `path` with `rows` and return them as read back from storage."""
    return VersionedTable(rows.sparkSession, path, plain=True).replace(rows)


def _parse_partition_date(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value
