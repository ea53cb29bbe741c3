"""Test versioned tables, scratch storage, topics and readers."""

import os
from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import assert_true, col
from pyspark.sql.streaming import DataStreamReader

from quoteloom.session import run_concurrently
from quoteloom.sources import files, scratch
from quoteloom.sources.archives import read_numbered_lines
from quoteloom.sources.tables import read_path, read_quotes
from quoteloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from quoteloom.sources.versioned import VersionedTable
from tests.builders import (
    START,
    make_messages_df,
    series,
    session_settings,
    make_quotes_df,
    collect_column,
)
from tests.faults import SimulatedCrash, unreadable

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)


def make_entries_df(spark, *rows):
    return spark.createDataFrame(
        [(key, date(2024, 1, day), n) for key, day, n in rows],
        "key string, day date, n int",
    )


class TestVersionedTable:
    def test_replace_append_and_upsert(self, spark, work):
        table = VersionedTable(spark, work)
        assert not table.exists()
        table.replace(make_entries_df(spark, ("x", 1, 0)))
        table.replace(make_entries_df(spark, ("a", 1, 1), ("b", 1, 2)))
        assert collect_column(
            table.append(make_entries_df(spark, ("b", 1, 3))), "n"
        ) == [3]
        assert collect_column(table.read(), "n") == [1, 2, 3]
        table.upsert(make_entries_df(spark, ("b", 1, 4), ("c", 1, 5)), ["key"])
        assert collect_column(read_path(spark, work), "n") == [1, 4, 5]

    def test_upsert_rewrites_only_affected_partitions(self, spark, work):
        table = VersionedTable(spark, work, "day")
        table.upsert(
            make_entries_df(spark, ("a", 1, 1), ("b", 2, 2), ("c", 2, 3)), ["key"]
        )
        first_day_files = table.read({"2024-01-01"}).inputFiles()
        table.upsert(make_entries_df(spark, ("b", 2, 4)), ["key"])
        assert collect_column(table.read(), "n") == [1, 3, 4]
        assert table.read({"2024-01-01"}).inputFiles() == first_day_files

    def test_failed_write_preserves_previous_version(self, spark, work):
        table = VersionedTable(spark, work)
        table.replace(spark.range(3))
        failing_df = spark.range(0, 8, numPartitions=8).where(
            assert_true(col("id") < 7, "made-up fault").isNull()
        )
        with pytest.raises(Exception, match="made-up fault"):
            table.replace(failing_df)
        assert collect_column(table.read(), "id") == [0, 1, 2]

    def test_writes_with_same_tag_are_idempotent(self, spark, work):
        for tag in ("first", "first", "second"):
            VersionedTable(spark, work, tag=tag).append(spark.range(1))
        assert read_path(spark, work).count() == 2

    def test_readers_have_snapshot_isolation(self, spark, work):
        table = VersionedTable(spark, work)
        snapshot_df = table.replace(spark.range(2))
        table.replace(spark.range(5))
        assert snapshot_df.count() == 2

    def test_plain_parquet_reader_returns_current_rows_or_none(self, spark, work):
        for plain in (True, False):
            table = VersionedTable(spark, f"{work}/{plain}", "day", plain=plain)
            table.replace(make_entries_df(spark, ("a", 1, 1), ("b", 2, 2)))
            table.upsert(make_entries_df(spark, ("b", 2, 3)), ["key"])
        assert collect_column(spark.read.parquet(f"{work}/True"), "n") == [1, 3]
        assert spark.read.schema("n int").parquet(f"{work}/False").isEmpty()

    def test_only_unreferenced_folders_are_obsolete(self, spark, work):
        table = VersionedTable(spark, work, "day")
        (replaced_file,) = table.replace(
            make_entries_df(spark, ("x", 1, 0))
        ).inputFiles()
        table.replace(make_entries_df(spark, ("a", 1, 1), ("b", 2, 2)))
        table.upsert(make_entries_df(spark, ("b", 2, 3)), ["key"])
        assert table.obsolete_folders(keep_versions=3) == []
        (obsolete_folder,) = table.obsolete_folders(keep_versions=1)
        assert obsolete_folder in replaced_file
        assert [
            len(table.obsolete_versions(keep_versions)) for keep_versions in (1, 3)
        ] == [2, 0]

    def test_reading_missing_table_raises(self, spark, work):
        with pytest.raises(FileNotFoundError):
            VersionedTable(spark, work).read()


def test_atomic_create_does_not_overwrite_existing_file(spark, work):
    files.create_text_atomically(spark, f"{work}/note", "first")
    with pytest.raises(FileExistsError):
        files.create_text_atomically(spark, f"{work}/note", "second")
    assert files.read_text(spark, f"{work}/note") == "first"


class TestScratch:
    def test_scope_deletes_only_folders_it_created(self, spark, work):
        os.mkdir(f"{work}/foreign")
        with session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with session_settings(
                spark, {scratch.CHECKPOINT_DIR_KEY: work}
            ), scratch.scope():
                staged_df = scratch.materialize(spark.range(3))
                assert all(
                    path.startswith(f"file://{work}/")
                    for path in staged_df.inputFiles()
                )
        assert os.listdir(work) == ["foreign"]

    def test_scope_cleans_up_after_concurrent_actions_fail(self, spark):
        created_folders = []

        def create_folder_and_fail():
            created_folders.append(scratch.create_scratch_folder(spark, "test"))
            raise SimulatedCrash

        with pytest.raises(SimulatedCrash), scratch.scope():
            run_concurrently(spark, [create_folder_and_fail] * 2)
        assert [files.exists(spark, folder) for folder in created_folders] == [
            False,
            False,
        ]

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_shared_checkpoint_dir(self, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
            scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


class TestTopics:
    def test_parses_topic_addresses(self):
        assert open_topic("/data/topic") == FolderTopic("/data/topic")
        topic = open_topic("kafka://one:9092,two:9092/quotes?startingOffsets=latest")
        assert topic.source_options == {
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "subscribe": "quotes",
            "startingOffsets": "latest",
        }
        with pytest.raises(ValueError):
            open_topic("kafka://one:9092")

    def test_kafka_defaults_to_earliest_offsets(self):
        topic = KafkaTopic("one:9092", "quotes")
        assert topic.source_options["startingOffsets"] == "earliest"
        assert topic.sink_options == {
            "kafka.bootstrap.servers": "one:9092",
            "topic": "quotes",
        }

    def test_kafka_reads_and_writes_use_spark_connector(self, spark):
        topic = KafkaTopic("one:9092", "quotes")
        records_df = spark.createDataFrame(
            [(b"key", b"{}", 1, 2, START)], KAFKA_RECORD_SCHEMA
        )
        for reader_cls, read_fn in (
            (DataFrameReader, topic.read),
            (DataStreamReader, topic.subscribe),
        ):
            with patch.object(reader_cls, "load", return_value=records_df) as mock_load:
                assert collect_column(read_fn(spark), "value") == [b"{}"]
            mock_load.assert_called_once_with(format="kafka", **topic.source_options)
        with patch.object(DataFrameWriter, "save") as mock_save:
            topic.publish(records_df)
        mock_save.assert_called_once_with(format="kafka", **topic.sink_options)

    def test_kafka_records_get_unique_ids(self, spark):
        records = [
            (partition, offset, START, b"{}")
            for partition in range(3)
            for offset in range(3)
        ]
        messages_df = from_kafka_records(
            spark.createDataFrame(
                records, "partition int, offset long, timestamp timestamp, value binary"
            )
        )
        assert messages_df.dtypes == make_messages_df(spark, []).dtypes
        assert len(set(collect_column(messages_df, "message_id"))) == len(records)

    def test_folder_topic_assigns_increasing_ids_without_reading_existing_messages(
        self, spark, work
    ):
        topic = FolderTopic(f"{work}/topic")
        topic.publish(make_messages_df(spark, [b"1"] * 3), key="first")
        with unreadable(topic.path, "*.parquet"):
            topic.publish(make_messages_df(spark, [b"2"] * 3))
        assert topic.has_published(spark, "first") and not topic.has_published(
            spark, "second"
        )
        assert (
            collect_column(topic.read(spark), "value", "message_id")
            == [b"1"] * 3 + [b"2"] * 3
        )
        assert len(set(collect_column(topic.read(spark), "message_id"))) == 6


@pytest.mark.parametrize(
    ("symbols", "expected"), [(None, ["A", "B"]), ([], ["A", "B"]), (["B", "C"], ["B"])]
)
def test_read_quotes_applies_optional_symbol_filter(spark, work, symbols, expected):
    make_quotes_df(spark, series("A", [1.0]) + series("B", [2.0])).write.parquet(
        f"{work}/store"
    )
    assert (
        collect_column(read_quotes(spark, f"{work}/store", symbols), "symbol")
        == expected
    )


def test_text_lines_are_numbered_oldest_file_first(spark, tmp_path):
    for age_seconds, (name, text) in enumerate(
        [("a.txt", "3\n4\n5\n"), ("b.txt", "1\n\n2")]
    ):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (START.timestamp() - age_seconds,) * 2)
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_column(numbered_df, "line_text", "line_id") == [
        "1",
        "",
        "2",
        "3",
        "4",
        "5",
    ]
