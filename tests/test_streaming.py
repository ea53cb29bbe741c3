"""Test streaming jobs across micro-batches, restarts, crashes and late data. Malformed messages are synthetic."""

import json
import os
import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql.functions import dense_rank, timestamp_seconds

from quoteloom.functions.times import DateRange
from quoteloom.operators.archive import describe_lines
from quoteloom.operators.averages import compute_average_coverage
from quoteloom.operators.delivery import replayed_updates
from quoteloom.plans.ingest import normalize_quotes
from quoteloom.plans.ingest_sql import DECODED_QUOTES
from quoteloom.plans.live import stream_frequent_symbols
from quoteloom.schemas import QUOTE_COLUMNS
from quoteloom.sources.archives import read_lines
from quoteloom.sources.tables import read_path, read_quotes, stream_table
from quoteloom.sources.topics import FolderTopic
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming import averages, boards, enrichment, flows, ingest, sessions
from quoteloom.streaming.runner import StreamRunner, await_queries
from tests.builders import (
    FolderTopicProducer,
    at_minute,
    encode_message,
    make_quote,
    make_random_model,
    collect_rows,
    session_settings,
    make_quotes_df,
    table,
    collect_column,
    make_wave_quotes,
)
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stop_after_commit, stop_before_commit, unreadable


class StreamingJobHarness:
    """Test harness that restarts a streaming job from its checkpoint for each set of input messages."""

    def __init__(self, spark, base_dir, start, **options):
        self.spark = spark
        self.start = start
        self.options = options
        self.mailbox = FolderTopicProducer(spark, f"{base_dir}/topic")
        self.output = f"{base_dir}/output"
        self.runner = StreamRunner(f"{base_dir}/checkpoint")

    def run(self, *messages):
        if messages:
            self.mailbox.deliver(*messages)
        await_queries(
            self.start(
                self.mailbox.stream(), self.output, runner=self.runner, **self.options
            )
        )

    def result(self, *messages):
        self.run(*messages)
        return read_path(self.spark, self.output)

    def crash(self, *messages, after_commit=1):
        """Simulate a crash after a table commit but before the batch is committed to the checkpoint."""
        with stop_after_commit(after_commit), pytest.raises(StreamingQueryException):
            self.run(*messages)


class TestKeepingMessages:
    def test_archives_each_valid_json_message_exactly_once(self, spark, work, caplog):
        caplog.set_level("INFO", "quoteloom")
        valid_payloads = [
            b'{\r\n"symbol": 1,\n"symbol": "A\\nB", "x": {"y": []}}',
            b"null",
            b" 7",
            b'"\xe2\x80\xa8"',
            b"[{}]",
        ]
        job = StreamingJobHarness(spark, work, ingest.start_archive)
        job.run(
            *valid_payloads, None, b"", b"{oops", b"1 2", b'"\xe9"', b'"raw\nbreak"'
        )
        job.run()
        job.run(b"null")

        rows = collect_rows(describe_lines(read_lines(spark, job.output)), "json_kind")
        assert [json.loads(row["line_text"]) for row in rows] == [
            json.loads(valid_payloads[i]) for i in (4, 1, 1, 2, 0, 3)
        ]
        assert [row["json_kind"] for row in rows] == [
            "array",
            "null",
            "null",
            "number",
            "object",
            "string",
        ]
        assert {(row["field_count"], row["symbol"]) for row in rows} == {
            (None, None),
            (2, "A\nB"),
        }
        assert "{'archived': 5, 'skipped': 6}" in caplog.text

    def test_store_resumes_from_checkpoint_and_ignores_uncommitted_files(
        self, spark, work
    ):
        job = StreamingJobHarness(spark, work, ingest.start_store)
        assert job.result(make_quote("X", at_minute(0), 1.0), b"{oops").count() == 2
        assert job.result().count() == 2
        assert tuple(read_path(spark, job.output).columns) == QUOTE_COLUMNS
        make_quotes_df(
            spark, [make_quote("STRAY", at_minute(0), 1.0)]
        ).toPandas().to_parquet(f"{job.output}/stray.parquet")
        job.run(make_quote("X", at_minute(0), 1.0))
        assert collect_column(read_quotes(spark, job.output), "symbol") == [
            None,
            "X",
            "X",
        ]

    def test_store_supports_date_partitioning(self, spark, work):
        job = StreamingJobHarness(spark, work, ingest.start_store, by_date=True)
        job.run(
            make_quote("X", at_minute(0), 1.0),
            make_quote("X", at_minute(2000), 2.0),
            b"{oops",
        )
        assert read_quotes(spark, job.output).count() == 3
        assert collect_column(
            read_quotes(
                spark, job.output, dates=DateRange(first=at_minute(2000).date())
            ),
            "close",
        ) == [2]

    def test_validation_is_exactly_once_after_crash_between_sink_writes(
        self, spark, work
    ):
        job = StreamingJobHarness(
            spark, work, ingest.start_validation, quarantine=f"{work}/quarantine"
        )
        job.crash(make_quote("X", at_minute(0), 1.0), b"\xff")
        assert collect_column(
            job.result(make_quote("X", at_minute(1), 2.0)), "message_id"
        ) == [0, 2]
        (quarantined_row,) = collect_rows(read_path(spark, f"{work}/quarantine"))
        assert (
            quarantined_row["message_id"],
            quarantined_row["value"],
            quarantined_row["verdict"],
        ) == (1, b"\xff", "bad_encoding")

    def test_deduplicates_resent_quote_regardless_of_lateness(self, spark, work):
        original_quote = make_quote("X", at_minute(0), 1.0, volume=None)
        job = StreamingJobHarness(spark, work, ingest.start_distinct_store)
        job.run(
            original_quote, original_quote, make_quote("X", at_minute(100_000), 2.0)
        )
        reformatted_payload = (
            encode_message(original_quote).replace(b"1.0", b"1").replace(b" ", b"")
        )
        assert collect_column(
            job.result(
                reformatted_payload, make_quote("X", at_minute(0), 3.0, volume=None)
            ),
            "close",
        ) == [1.0, 2.0, 3.0]


class TestAverages:
    def test_each_batch_emits_updated_windows_until_they_close(self, spark, work):
        producer = FolderTopicProducer(spark, f"{work}/topic", files_per_batch=1)
        for batch in [
            {0.2: 10, 4.9: 20},
            {5: 30, 5.8: 50},
            {5.9: 40},
            {1: 60},
            {7: 80},
            {2: 110},
            {3: 999},
        ]:
            producer.deliver(
                *(
                    make_quote("X", at_minute(minute), close)
                    for minute, close in batch.items()
                )
            )
        flows.process_quotes(
            producer.stream(),
            f"{work}/store",
            f"{work}/feed",
            StreamRunner(f"{work}/checkpoint"),
        )

        feed_df = read_path(spark, f"{work}/feed")
        updates = collect_rows(averages.number_updates(feed_df), "batch_no")
        emitted = [
            (row["window_start"].minute, row["update_no"], row["moving_avg"])
            for row in updates
        ]
        assert emitted == [
            (0, 1, 15),
            (5, 1, 40),
            (5, 2, 40),
            (0, 2, 30),
            (5, 3, 50),
            (0, 3, 50),
        ]
        assert [row["is_latest"] for row in updates] == [False] * 4 + [True] * 2
        coverage_df = compute_average_coverage(
            read_quotes(spark, f"{work}/store"), averages.get_latest_averages(feed_df)
        )
        counts = [
            (row["stored_count"], row["averaged_count"])
            for row in collect_rows(coverage_df, "window_start")
        ]
        assert counts == [(5, 4), (4, 4)]

        minute = dense_rank().over(Window.orderBy("_metadata.file_name"))
        minute_batches_df = producer.topic.read(spark).withColumn(
            "broker_time", timestamp_seconds(60 * minute)
        )
        replayed_df = replayed_updates(minute_batches_df)
        columns = ["window_start", "update_no", "quote_count", "moving_avg"]
        assert_same_rows(
            replayed_df.select(columns),
            averages.number_updates(feed_df).select(columns),
        )

    @pytest.mark.parametrize("state_store", ["HDFSBacked", "RocksDB"])
    def test_recovers_open_window_state_after_crash(self, spark, work, state_store):
        provider = f"org.apache.spark.sql.execution.streaming.state.{state_store}StateStoreProvider"
        job = StreamingJobHarness(spark, work, averages.start_live_average)
        with session_settings(
            spark, {"spark.sql.streaming.stateStore.providerClass": provider}
        ):
            job.crash(make_quote("X", at_minute(0), 10.0))
        assert collect_column(
            job.result(make_quote("X", at_minute(1), 20.0)), "moving_avg", "batch_no"
        ) == [10, 15]

    def test_evicts_closed_windows_from_state_store(self, spark, work):
        producer = FolderTopicProducer(spark, f"{work}/topic")
        producer.deliver(
            *(
                make_quote("X", at_minute(minute), 1.0)
                for minute in (-30_000_000, 0, 5, 12)
            )
        )
        query = averages.start_live_average(
            producer.stream(), f"{work}/feed", StreamRunner(f"{work}/checkpoint")
        )
        await_queries(query)
        assert [
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        ] == [4, 1]

    def test_closed_window_is_written_once_and_never_updated(self, spark, work):
        job = StreamingJobHarness(spark, work, averages.start_closed_windows)
        job.run(
            make_quote("X", at_minute(0), 10.0), make_quote("X", at_minute(5.9), 1.0)
        )
        assert collect_column(
            job.result(
                make_quote("X", at_minute(1), 20.0), make_quote("X", at_minute(6), 1.0)
            ),
            "moving_avg",
        ) == [15]
        assert collect_column(
            job.result(make_quote("X", at_minute(2), 999.0)), "moving_avg"
        ) == [15]

    def test_sliding_window_state_persists_across_restart(self, spark, work):
        job = StreamingJobHarness(spark, work, averages.start_sliding_average)
        job.run(make_quote("X", at_minute(0), 10.0))
        latest_df = averages.get_latest_averages(
            job.result(
                make_quote("X", at_minute(2), 20.0), make_quote("X", at_minute(2), None)
            )
        )
        assert collect_column(latest_df, "moving_avg", "window_start") == [
            10,
            10,
            15,
            15,
            15,
            20,
            20,
        ]

    def test_prints_all_averages_when_no_output_path_is_set(self, spark, work, capsys):
        symbols = [f"A_SYMBOL_WITH_A_VERY_LONG_NAME_{i:02d}" for i in range(30)]
        producer = FolderTopicProducer(spark, f"{work}/topic")
        producer.deliver(
            *(make_quote(symbol, at_minute(0), 10.0) for symbol in symbols)
        )
        await_queries(
            averages.start_live_average(
                producer.stream(), None, StreamRunner(f"{work}/checkpoint")
            )
        )
        printed_rows = [
            line.split("\t")[2:]
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("2024")
        ]
        assert sorted(printed_rows) == [[symbol, "1", "10.0"] for symbol in symbols]


class TestFlows:
    def test_all_consumers_process_responses_exactly_once_across_reruns(
        self, spark, odd_data_dir, work
    ):
        topic = FolderTopic(f"{work}/topic")
        paths = [
            f"{work}/{name}" for name in ("archive", "store", "feed", "checkpoint")
        ]
        for _ in range(2):
            flows.process_responses(
                stream_table(spark, odd_data_dir, "vendor_responses"), topic, *paths
            )
        published_count = topic.read(spark).count()
        assert published_count == normalize_quotes(spark, odd_data_dir).count()
        assert read_lines(spark, f"{work}/archive").count() == published_count > 0
        assert read_quotes(spark, f"{work}/store").count() == published_count
        assert (
            sum(
                collect_column(
                    averages.get_latest_averages(read_path(spark, f"{work}/feed")),
                    "quote_count",
                )
            )
            == published_count
        )

    def test_crash_after_publishing_to_folder_topic_creates_no_duplicates(
        self, spark, odd_data_dir, work
    ):
        responses_df = stream_table(spark, odd_data_dir, "vendor_responses")
        topic = FolderTopic(f"{work}/topic")
        paths = [
            f"{work}/{name}" for name in ("archive", "store", "feed", "checkpoint")
        ]
        with stop_after_commit(1), pytest.raises(StreamingQueryException):
            flows.process_responses(responses_df, topic, *paths)
        flows.process_responses(responses_df, topic, *paths)
        counts = collect_column(
            averages.get_latest_averages(read_path(spark, f"{work}/feed")),
            "quote_count",
        )
        assert sum(counts) == normalize_quotes(spark, odd_data_dir).count()

    @pytest.mark.parametrize(
        ("max_lead", "expected"), [(None, [10, 99]), (timedelta(minutes=5), [15])]
    )
    def test_max_lead_prevents_future_dated_quote_from_advancing_watermark(
        self, spark, work, max_lead, expected
    ):
        producer = FolderTopicProducer(spark, f"{work}/topic")
        runner = StreamRunner(f"{work}/checkpoint")
        for batch in (
            [
                make_quote("X", at_minute(0), 10.0),
                make_quote("Y", at_minute(1e6), 99.0),
            ],
            [make_quote("X", at_minute(1), 20.0), None],
        ):
            producer.deliver(*batch)
            flows.process_quotes(
                producer.stream(),
                f"{work}/store",
                f"{work}/feed",
                runner,
                max_lead=max_lead,
            )
        assert (
            collect_column(
                averages.get_latest_averages(read_path(spark, f"{work}/feed")),
                "moving_avg",
            )
            == expected
        )
        assert read_quotes(spark, f"{work}/store").count() == 4

    def test_sink_failure_stops_all_streaming_queries(self, spark, work):
        producer = FolderTopicProducer(spark, f"{work}/topic")
        producer.deliver(make_quote("X", at_minute(0), 10.0))
        interval_runner = StreamRunner(f"{work}/checkpoint", every=timedelta(seconds=1))
        with stop_before_commit(1), pytest.raises(StreamingQueryException):
            flows.process_quotes(
                producer.stream(), f"{work}/store", f"{work}/feed", interval_runner
            )
        assert not spark.streams.active


class TestBoards:
    def test_older_quote_does_not_overwrite_newer_quote(self, spark, work):
        stored_df = make_quotes_df(
            spark,
            [
                make_quote("A", at_minute(5), 1.0),
                make_quote("B", at_minute(5), 2.0),
                make_quote("C", at_minute(5), 3.0),
            ],
        )
        job = StreamingJobHarness(spark, work, boards.start_board, stored=stored_df)
        job.crash(
            make_quote("A", at_minute(4), 9.0),
            make_quote("B", at_minute(6), 110.0),
            after_commit=2,
        )
        board_df = job.result(
            make_quote("B", at_minute(6), 110.0, previous_close=None),
            make_quote("C", at_minute(9), 0.0),
        )
        rows = collect_rows(boards.with_change_pct(board_df), "symbol")
        assert [row["close"] for row in rows] == [1, 110, 3]
        assert rows[1]["change_pct"] == pytest.approx(10)

    def test_deduplicates_alerts_keeping_earliest_breach(self, spark, work):
        job = StreamingJobHarness(spark, work, boards.start_move_alerts)
        job.run(
            make_quote("X", at_minute(5), 103.0), make_quote("X", at_minute(1), 101.9)
        )
        assert collect_column(
            job.result(
                make_quote("X", at_minute(5), 103.0),
                make_quote("X", at_minute(6), 97.0),
            ),
            "message_id",
        ) == [0, 3]
        assert collect_column(
            job.result(
                make_quote("X", at_minute(4), 104.0),
                make_quote("X", at_minute(7), 90.0),
            ),
            "message_id",
        ) == [3, 4]

    def test_symbol_counters_respect_size_limit_and_error_bound(self, spark, work):
        rng, max_counters = random.Random(5), 20
        symbols = (
            ["HOT"] * 300
            + ["WARM"] * 150
            + [f"S{rng.randrange(200)}" for _ in range(750)]
        )
        rng.shuffle(symbols)
        quotes = [make_quote(symbol, None, None) for symbol in symbols]
        job = StreamingJobHarness(
            spark, work, boards.start_symbol_counters, counters=max_counters
        )
        job.run(*quotes[:400], make_quote(None, at_minute(0), 1.0))
        job.crash(*quotes[400:800])
        summary_df = job.result(*quotes[800:])

        exact_counts = Counter(symbols)
        assert summary_df.count() == max_counters
        for row in collect_rows(summary_df):
            assert row["total_count"] == len(symbols)
            assert (
                0
                <= exact_counts[row["symbol"]] - row["count_estimate"]
                <= len(symbols) / max_counters
            )
        assert collect_column(
            boards.get_frequent_symbols(summary_df, share=0.125, counters=max_counters),
            "symbol",
        ) == ["HOT", "WARM"]

    def test_finds_frequent_symbols_in_realistic_data(self, spark, data_dir):
        decoded_symbols = (
            run_sql(data_dir, DECODED_QUOTES)["symbol"].drop_null().to_pylist()
        )
        shares = {
            symbol: count / len(decoded_symbols)
            for symbol, count in Counter(decoded_symbols).items()
        }
        actual_by_symbol = {
            row["symbol"]: row
            for row in collect_rows(stream_frequent_symbols(spark, data_dir))
        }
        assert actual_by_symbol.keys() >= {
            symbol for symbol, share in shares.items() if share >= 0.005
        }
        for symbol, row in actual_by_symbol.items():
            assert (
                row["total_count"] == len(decoded_symbols) and shares[symbol] >= 0.0045
            )
            assert row["count_estimate"] / len(decoded_symbols) == pytest.approx(
                shares[symbol], abs=0.0005
            )


def test_late_quote_merges_sessions_across_midnight(spark, work):
    def collect_sessions(segments_df):
        rows = collect_rows(sessions.build_polling_sessions(segments_df), "first_time")
        return [
            (row["first_time"], row["last_time"], row["quote_count"], row["mean_close"])
            for row in rows
        ]

    start_time = at_minute(834)
    gap_time = at_minute(839)
    end_time = at_minute(844)
    separate_session_time = at_minute(3000)
    job = StreamingJobHarness(spark, work, sessions.start_polling_spells)
    job.crash(
        make_quote("X", start_time, 1.0),
        make_quote("X", end_time, 3.0),
        make_quote("X", separate_session_time, None),
    )
    assert len(collect_sessions(job.result())) == 3
    assert collect_sessions(job.result(make_quote("X", gap_time, None))) == [
        (start_time, end_time, 3, 2),
        (separate_session_time, separate_session_time, 1, None),
    ]


class TestEnrichment:
    QUOTES = sorted(
        make_wave_quotes("A", 80) + make_wave_quotes("B", 12),
        key=lambda row: row["event_time"],
    )
    QUOTES[50:55] = [{**row, "volume": None} for row in QUOTES[50:55]]

    @pytest.fixture(params=["indicators", "forecasts"])
    def new_job(self, request, spark, work):
        if request.param == "indicators":
            return lambda name, **options: StreamingJobHarness(
                spark, f"{work}/{name}", enrichment.start_indicators, **options
            )
        models_df = table(
            spark,
            "saved_models",
            [make_random_model(1, "A"), make_random_model(2, "B", "final")],
        )
        start = partial(enrichment.start_forecasts, models=models_df)
        return lambda name, **options: StreamingJobHarness(
            spark, f"{work}/{name}", start, **options
        )

    def test_history_persists_across_restarts_and_crashes(self, new_job):
        job = new_job("interrupted")
        job.run(*self.QUOTES[:7])
        job.crash(*self.QUOTES[7:45], after_commit=1)
        job.run()
        job.crash(*self.QUOTES[45:53], after_commit=2)
        result_df = job.result(*self.QUOTES[53:])
        assert result_df.count() > 40
        assert_same_rows(
            result_df.drop("batch_no"),
            new_job("at_once").result(*self.QUOTES).drop("batch_no"),
        )

    def test_late_quotes_use_correct_lookback_with_partition_pruning(
        self, new_job, work
    ):
        quotes = [
            make_quote("A", at_minute(72 * i - 600), row["close"])
            for i, row in enumerate(make_wave_quotes("A", 200))
        ]
        late_quotes = [quotes[101], quotes[198]]
        job = new_job("late")
        job.run(*(row for row in quotes[:-1] if row not in late_quotes))
        with unreadable(f"{work}/late/checkpoint", "utc_date=2024-01-0[23]/*.parquet"):
            result_df = job.result(quotes[-1], *late_quotes)
        single_batch_df = new_job("at_once").result(*quotes)
        assert result_df.count() == single_batch_df.count()
        sequence_columns = ["batch_no", "message_id", "feature_no"]
        latest_batch_df = result_df.where("batch_no = 1").drop(*sequence_columns)
        assert_same_rows(
            latest_batch_df,
            single_batch_df.join(latest_batch_df, "event_time", "left_semi").select(
                latest_batch_df.columns
            ),
        )

    def test_revise_recomputes_rows_following_late_quote(self, spark, work):
        job = StreamingJobHarness(spark, work, enrichment.start_indicators, revise=True)
        job.run(*(make_quote("X", at_minute(minute), 10.0) for minute in range(12)))
        result_df = job.result(
            make_quote("X", at_minute(10.5), 60.0), make_quote("X", at_minute(12), 10.0)
        ).where("batch_no = 1")
        actual = [
            (row["reason"], row["price_diff"], row["moving_avg_5"])
            for row in collect_rows(result_df, "event_time")
        ]
        assert actual == [("late", 50, 20), ("revised", -50, 20), ("in_order", 0, 20)]

    @pytest.mark.parametrize("late", [3, 35])
    def test_late_quote_loses_no_forecasts_and_next_batch_uses_new_model(
        self, spark, work, late
    ):
        quotes = make_wave_quotes("A", 40)
        registry = VersionedTable(spark, f"{work}/models")
        job = StreamingJobHarness(
            spark, work, enrichment.start_forecasts, models=registry.path
        )
        registry.replace(table(spark, "saved_models", [make_random_model(1, "A")]))
        job.run(*quotes[:late], *quotes[late + 1 :])
        registry.replace(table(spark, "saved_models", [make_random_model(2, "A")]))
        result_df = job.result(quotes[late])
        assert collect_column(result_df, "event_time") == [
            at_minute(minute) for minute in range(28, 40)
        ]
        assert collect_column(result_df, "feature_no") == list(range(19, 31))
        assert collect_column(result_df, "model_id") == [1] * 11 + [2]

    def test_resent_quote_produces_new_forecast(self, spark, work):
        job = StreamingJobHarness(
            spark,
            work,
            enrichment.start_forecasts,
            models=table(spark, "saved_models", [make_random_model(1, "A")]),
        )
        quotes = make_wave_quotes("A", 29)
        job.run(*quotes)
        assert collect_column(job.result(quotes[-1]), "feature_no") == [19, 20]

    def test_running_job_deletes_obsolete_history_snapshots(self, spark, work):
        producer = FolderTopicProducer(spark, f"{work}/topic", files_per_batch=1)
        for minute in range(4):
            producer.deliver(make_quote("X", at_minute(minute), 2.0**minute))
        await_queries(
            enrichment.start_indicators(
                producer.stream(), f"{work}/out", StreamRunner(f"{work}/checkpoint")
            )
        )
        assert collect_column(read_path(spark, f"{work}/out"), "price_diff") == [
            None,
            1,
            2,
            4,
        ]
        retained_batches = {
            name
            for name in os.listdir(f"{work}/checkpoint/recent_quotes")
            if name.startswith("batch_no")
        }
        assert retained_batches == {"batch_no=2", "batch_no=3"}


class TestBatchFolders:
    def test_external_parquet_reader_sees_only_committed_batches(self, spark, work):
        job = StreamingJobHarness(spark, work, averages.start_live_average)
        job.run(make_quote("X", at_minute(0), 10.0))
        with stop_before_commit(1), pytest.raises(StreamingQueryException):
            job.run(make_quote("X", at_minute(1), 20.0))
        assert pq.read_table(job.output)["moving_avg"].to_pylist() == [10]
        job.run()
        assert pq.read_table(job.output)["moving_avg"].to_pylist() == [10, 15]

    def test_different_checkpoint_is_rejected_instead_of_treated_as_replay(
        self, spark, work
    ):
        job = StreamingJobHarness(spark, work, averages.start_live_average)
        job.run(make_quote("X", at_minute(0), 10.0))
        job.runner = StreamRunner(f"{work}/other")
        with pytest.raises(StreamingQueryException, match="another checkpoint"):
            job.run()
