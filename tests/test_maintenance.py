"""Test that jobs that rewrite or refresh tables are lossless, recover from crashes and are idempotent."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from quoteloom.functions.times import DateRange
from quoteloom.jobs import maintenance
from quoteloom.jobs.refresh import refresh_averages, refresh_indicators
from quoteloom.operators.archive import detect_schema_drift
from quoteloom.operators.averages import WINDOW_DURATION
from quoteloom.operators.indicators import compute_quote_indicators
from quoteloom.operators.quotes import timed_quotes
from quoteloom.operators.spans import DailySpans
from quoteloom.plans import market
from quoteloom.sources import tables
from quoteloom.sources.tables import read_path, read_quotes, read_table, table_path
from tests.builders import (
    make_arrow_table,
    at_minute,
    make_archive_lines_df,
    encode_message,
    make_quote,
    collect_rows,
    series,
    make_quotes_df,
    collect_column,
    make_wave_quotes,
)
from tests.comparison import assert_same_rows
from tests.faults import (
    SimulatedCrash,
    stop_after_commit,
    stop_before_commit,
    unreadable,
)

MINUTES_PER_DAY = 24 * 60


def make_delivered_quotes_df(spark, quotes, first_id=0):
    message_ids = pa.arange(first_id, first_id + len(quotes))
    return spark.createDataFrame(
        make_arrow_table("stored_quotes", quotes).append_column(
            "message_id", message_ids
        )
    )


def test_every_archive_line_is_migrated_or_quarantined(spark, odd_data_dir, work):
    archive_df = read_table(spark, odd_data_dir, "archive_lines")
    migrated_df = maintenance.migrate_archive(
        archive_df, f"{work}/quotes", f"{work}/quarantine"
    )
    quarantine_df = read_path(spark, f"{work}/quarantine")
    assert sorted(
        collect_column(migrated_df, "line_id")
        + collect_column(quarantine_df, "line_id")
    ) == collect_column(archive_df, "line_id")
    assert set(collect_column(quarantine_df, "reason")) == {
        "bad_json",
        "not_object",
        "no_symbol",
        "no_time",
    }
    assert quarantine_df.drop("reason").subtract(archive_df).isEmpty()


def test_legacy_time_zone_is_configurable(spark, work):
    legacy_df = make_archive_lines_df(
        spark, ['{"symbol": "X", "timestamp": "2024-01-02 11:00:00"}']
    )
    migrated_df = maintenance.migrate_archive(
        legacy_df, f"{work}/quotes", f"{work}/quarantine", "Europe/Berlin"
    )
    assert collect_column(migrated_df, "event_time") == [at_minute(0)]


def test_schema_drift_counts_last_value_of_duplicate_key(spark):
    archive_df = make_archive_lines_df(
        spark,
        [
            '{"a": 1, "\\u0061": {"b": 1, "b": 2}}',
            '{"a": null, "": 1e3}',
            "{}",
            "[]",
            '{"a": 1} x',
        ],
    )
    actual = [
        tuple(row.values())
        for row in collect_rows(
            detect_schema_drift(archive_df), "field_name", "json_kind"
        )
    ]
    assert actual == [
        ("", "number", 1, 1 / 3, 1, 1),
        ("a", "null", 1, 1 / 3, 1, 1),
        ("a", "object", 1, 1 / 3, 0, 0),
    ]


def test_backfill_recovers_from_crash_and_is_idempotent(spark, work):
    stored_df = make_quotes_df(
        spark, [make_quote("X", at_minute(0), 1.0)] * 2 + [make_quote(None, None, None)]
    )
    archived_quotes = [
        make_quote("X", at_minute(0), 7.0),
        make_quote("X", at_minute(1), None),
        make_quote("X", at_minute(1), 3.0),
    ]
    archive_df = make_archive_lines_df(
        spark, [encode_message(row).decode() for row in archived_quotes]
    )

    with stop_before_commit(2), pytest.raises(SimulatedCrash):
        maintenance.backfill_store(archive_df, stored_df, work)
    assert_same_rows(read_quotes(spark, work), stored_df)

    assert collect_rows(maintenance.backfill_store(archive_df, stored_df, work)) == [
        archived_quotes[1]
    ]
    assert maintenance.backfill_store(archive_df, stored_df, work).isEmpty()
    assert_same_rows(
        read_quotes(spark, work),
        stored_df.union(make_quotes_df(spark, [archived_quotes[1]])),
    )


def test_backfill_picks_up_newly_stored_quotes(spark, work):
    initial_quotes = [
        make_quote("X", at_minute(-MINUTES_PER_DAY), 0.5),
        make_quote("X", at_minute(0), 1.0),
        make_quote(None, None, None),
    ]
    all_quotes = [
        *initial_quotes,
        make_quote("X", at_minute(1), 2.0),
        make_quote("X", at_minute(MINUTES_PER_DAY), 3.0),
        *initial_quotes[1:],
    ]
    maintenance.backfill_store(
        make_archive_lines_df(spark, []), make_quotes_df(spark, initial_quotes), work
    )
    with unreadable(work, "utc_date=2024-01-01/*.parquet"):
        archive_df = make_archive_lines_df(
            spark, [encode_message(make_quote("X", at_minute(1), 99.0)).decode()]
        )
        assert maintenance.backfill_store(
            archive_df, make_quotes_df(spark, all_quotes), work
        ).isEmpty()
    assert_same_rows(read_quotes(spark, work), make_quotes_df(spark, all_quotes))
    assert spark.read.parquet(work).where("utc_date = '2024-01-02'").count() == 3


def test_string_timestamps_are_parsed_as_utc(spark, work):
    expected_by_text = {
        "2024-01-02 10:00:00": at_minute(0),
        "2024-01-02T10:00:00.000600": at_minute(1e-5),
        "2024-01-02 11:00:00+01:00": at_minute(0),
        "2024-01-02": at_minute(-600),
        "": None,
        "soon": None,
    }
    rows = [("X", float(index), text) for index, text in enumerate(expected_by_text)]
    spark.createDataFrame(
        rows, "symbol string, close double, event_time string"
    ).write.parquet(f"{work}/text")
    assert collect_column(
        read_quotes(spark, f"{work}/text"), "event_time", "close"
    ) == list(expected_by_text.values())
    coerced_df = maintenance.coerce_store(
        read_path(spark, f"{work}/text"), f"{work}/typed"
    )
    assert collect_column(coerced_df, "time_text", "close") == list(expected_by_text)
    assert (
        collect_column(coerced_df, "timestamp", "close")[:2] == [1_704_189_600_000] * 2
    )
    assert_same_rows(
        maintenance.coerce_store(coerced_df, f"{work}/again").drop("time_text"),
        coerced_df.drop("time_text"),
    )


class TestCompaction:
    def test_rerun_adds_no_duplicates_for_parquet_readers_or_queries(self, spark, work):
        stored_df = make_quotes_df(
            spark,
            [make_quote("X", at_minute(0), 10.0)] * 3
            + [make_quote("X", at_minute(1), 50.0)],
        )
        compacted_path = table_path(work, "stored_quotes")
        for _ in range(2):
            maintenance.compact_store(stored_df, compacted_path, f"{work}/quarantine")
        assert (
            spark.read.parquet(compacted_path).count()
            == pq.read_table(compacted_path).num_rows
            == 2
        )
        (average,) = collect_rows(market.window_average(spark, work))
        assert (average["quote_count"], average["moving_avg"]) == (4, 20)

    def test_overwrites_only_partitions_in_date_range(self, spark, work):
        old_quotes = [
            make_quote("X", at_minute(-MINUTES_PER_DAY), 1.0),
            make_quote("X", at_minute(0), 2.0),
            make_quote(None, at_minute(0), 3.0),
            make_quote("X", None, 4.0),
        ]
        new_quotes = [
            make_quote("X", at_minute(-MINUTES_PER_DAY), 5.0),
            make_quote("X", at_minute(1), 6.0),
            make_quote(None, at_minute(1), 7.0),
        ]
        maintenance.compact_store(
            make_quotes_df(spark, old_quotes), f"{work}/store", f"{work}/quarantine"
        )
        with unreadable(f"{work}/store", "utc_date=2024-01-01/*.parquet"):
            date_range = DateRange(date(2024, 1, 2), date(2024, 1, 2))
            compacted_df = maintenance.compact_store(
                make_quotes_df(spark, old_quotes + new_quotes),
                f"{work}/store",
                f"{work}/quarantine",
                date_range,
            )
        assert collect_column(compacted_df, "close") == [1, 2, 6]
        assert collect_column(read_path(spark, f"{work}/quarantine"), "close") == [
            3,
            4,
            7,
        ]

    def test_out_of_range_dates_share_two_partitions_without_data_loss(
        self, spark, work
    ):
        event_times = [
            datetime(year, 6, 1, tzinfo=UTC)
            for year in [*range(1700, 1900), *range(2200, 2400)]
        ]
        stored_df = make_quotes_df(
            spark, [make_quote("X", event_time, 1.0) for event_time in event_times]
        )
        compacted_df = maintenance.compact_store(
            stored_df, f"{work}/store", f"{work}/quarantine"
        )
        assert collect_column(compacted_df, "utc_date") == [
            event_time.date() for event_time in event_times
        ]
        assert (
            len(compacted_df.inputFiles()) == len(DailySpans.of(stored_df).dates) == 2
        )

    def test_writes_one_sorted_file_per_partition_and_reconciles_row_counts(
        self, spark, odd_data_dir, work
    ):
        stored_df = read_table(spark, odd_data_dir, "stored_quotes")
        first_result = maintenance.compact_store(
            stored_df, f"{work}/store", f"{work}/quarantine"
        ).toArrow()
        rerun_df = maintenance.compact_store(
            stored_df, f"{work}/store", f"{work}/quarantine"
        )
        assert_same_rows(rerun_df, first_result)
        assert (
            sum(collect_column(rerun_df, "copies"))
            + read_path(spark, f"{work}/quarantine").count()
            == stored_df.count()
        )
        assert len(rerun_df.inputFiles()) == len(DailySpans.of(rerun_df).dates)
        for path in rerun_df.inputFiles():
            sort_keys = [
                (row["symbol"], row["event_time"])
                for row in pq.read_table(path).to_pylist()
            ]
            assert sort_keys == sorted(sort_keys)

    def test_quotes_round_trip_through_compaction(
        self, spark, odd_data_dir, work, monkeypatch
    ):
        monkeypatch.setattr(tables, "COPIES_PER_LOT", 7)
        stored_df = read_table(spark, odd_data_dir, "stored_quotes")
        maintenance.compact_store(stored_df, f"{work}/store", f"{work}/quarantine")
        assert_same_rows(read_quotes(spark, f"{work}/store"), timed_quotes(stored_df))

    def test_row_count_mismatch_preserves_existing_table(
        self, spark, work, monkeypatch
    ):
        stored_df = make_quotes_df(spark, series("X", [1.0, 2.0]))
        maintenance.compact_store(stored_df, f"{work}/store", f"{work}/quarantine")
        monkeypatch.setattr(
            maintenance, "timed_quotes", lambda quotes_df: quotes_df.limit(1)
        )
        with pytest.raises(maintenance.RowCountMismatchError):
            maintenance.compact_store(stored_df, f"{work}/store", f"{work}/quarantine")
        assert collect_column(read_path(spark, f"{work}/store"), "close") == [1.0, 2.0]


class TestRefreshingAverages:
    STORED = [
        make_quote("X", at_minute(0), 10.0),
        make_quote("X", at_minute(1), None),
        make_quote("X", at_minute(-MINUTES_PER_DAY), 1.0),
    ]
    DELIVERY = [
        *series("X", [99.0, 99.0, 40.0]),
        make_quote("X", at_minute(2), 40.0),
        make_quote("Y", at_minute(0), 5.0),
    ]
    REFRESHED = [(1, 1.0, "kept"), (3, 30.0, "updated"), (1, 5.0, "inserted")]

    def refresh(self, spark, work, batch, first_id=0):
        averages_df = refresh_averages(
            make_quotes_df(spark, self.STORED),
            make_delivered_quotes_df(spark, batch, first_id),
            work,
        )
        return [
            tuple(row.values())[2:]
            for row in collect_rows(averages_df, "symbol", "window_start")
        ]

    def test_batches_accumulate_without_double_counting_replays(self, spark, work):
        assert self.refresh(spark, work, self.DELIVERY) == self.REFRESHED
        assert self.refresh(spark, work, self.DELIVERY) == self.REFRESHED
        replayed_and_new = [*self.DELIVERY[3:], make_quote("X", at_minute(2), 10.0)]
        assert self.refresh(spark, work, replayed_and_new, first_id=3)[1:] == [
            (4, 25.0, "updated"),
            self.REFRESHED[2],
        ]

    @pytest.mark.parametrize("commit", [2, 3])
    def test_crash_before_commit_preserves_existing_table(self, spark, work, commit):
        with stop_before_commit(commit), pytest.raises(SimulatedCrash):
            self.refresh(spark, work, self.DELIVERY)
        assert collect_column(read_path(spark, work), "moving_avg") == [1.0, 10.0]
        assert self.refresh(spark, work, self.DELIVERY) == self.REFRESHED


class TestRefreshingIndicators:
    def test_incremental_refresh_matches_full_recompute_across_batches(
        self, spark, work
    ):
        quotes = (
            make_wave_quotes("X", 40)
            + make_wave_quotes("IDLE", 12)
            + [
                make_quote("X", at_minute(-MINUTES_PER_DAY), 90.0),
                make_quote("X", at_minute(MINUTES_PER_DAY), 95.0),
            ]
        )
        stored_df = make_quotes_df(spark, quotes)
        first_batch = [make_quote("X", at_minute(20.5), 50.0)] * 2 + make_wave_quotes(
            "NEW", 11
        )
        second_batch = [
            make_quote("X", at_minute(2.5), None),
            make_quote("X", at_minute(20.5), 60.0),
            make_quote("NEW", at_minute(11), 1.0),
        ]

        def get_previous_day_files(df):
            return [path for path in df.inputFiles() if "2024-01-01" in path]

        initial_files = get_previous_day_files(
            refresh_indicators(stored_df, make_delivered_quotes_df(spark, []), work)
        )
        both_batches = first_batch + second_batch
        for batch, first_id, delivered_quotes in [
            (first_batch, 0, first_batch),
            (second_batch, len(first_batch), both_batches),
            (first_batch, 0, both_batches),
        ]:
            indicators_df = refresh_indicators(
                stored_df, make_delivered_quotes_df(spark, batch, first_id), work
            )
            assert_same_rows(
                indicators_df.drop("is_new"),
                compute_quote_indicators(
                    make_quotes_df(spark, quotes + delivered_quotes)
                ),
            )
            assert indicators_df.where(col("is_new")).count() == len(delivered_quotes)
        assert get_previous_day_files(indicators_df) == initial_files != []

    def test_in_order_refresh_skips_earlier_partitions_even_after_crash(
        self, spark, work
    ):
        quotes = make_wave_quotes("X", 12)
        new_quotes = [
            make_quote("X", at_minute(12), 80.0),
            make_quote("X", at_minute(MINUTES_PER_DAY), 90.0),
        ]
        with stop_after_commit(3), pytest.raises(SimulatedCrash):
            refresh_indicators(
                make_quotes_df(spark, quotes),
                make_delivered_quotes_df(spark, new_quotes[:1]),
                work,
            )
        refresh_indicators(
            make_quotes_df(spark, quotes),
            make_delivered_quotes_df(spark, new_quotes[:1]),
            work,
        )
        with unreadable(work, "utc_date=2024-01-02/*.parquet"):
            indicators_df = refresh_indicators(
                make_quotes_df(spark, quotes),
                make_delivered_quotes_df(spark, new_quotes[1:], first_id=1),
                work,
            )
        assert_same_rows(
            indicators_df.drop("is_new"),
            compute_quote_indicators(make_quotes_df(spark, quotes + new_quotes)),
        )


class TestDailySpans:
    def test_filters_each_date_to_windows_spanning_first_to_last_quote(self, spark):
        delivered_df = make_quotes_df(
            spark,
            [
                make_quote("X", at_minute(minute), 1.0)
                for minute in (6, 12, -20_000 * MINUTES_PER_DAY)
            ],
        )
        minutes = [-20_000 * MINUTES_PER_DAY, -MINUTES_PER_DAY, 4.99, 5, 14.99, 15]
        stored_df = make_quotes_df(
            spark,
            [make_quote("Y", at_minute(minute), float(minute)) for minute in minutes]
            + [make_quote("Y", None, 0.0)],
        )
        assert collect_column(
            DailySpans.of(delivered_df, WINDOW_DURATION).narrow(stored_df), "close"
        ) == [-20_000 * MINUTES_PER_DAY, 5, 14.99]

    @pytest.mark.parametrize("days", [0, 100])
    def test_handles_zero_or_many_dates(self, spark, days):
        quotes = [
            make_quote("X", at_minute(day * MINUTES_PER_DAY), 1.0)
            for day in range(days + 1)
        ]
        assert (
            DailySpans.of(make_quotes_df(spark, quotes[1:]))
            .narrow(make_quotes_df(spark, quotes))
            .count()
            == days
        )
