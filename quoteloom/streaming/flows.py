"""End-to-end streaming pipelines: the topic's publisher and its concurrent consumers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.jobs.publishing import publish_responses
from quoteloom.operators.averages import WATERMARK_DELAY, WINDOW_DURATION
from quoteloom.operators.messages import drop_future_quotes
from quoteloom.sources.topics import Topic
from quoteloom.streaming.averages import start_live_average
from quoteloom.streaming.batches import Batch
from quoteloom.streaming.ingest import start_archive, start_store
from quoteloom.streaming.runner import StreamRunner, await_queries


def start_publishing(
    responses: DataFrame, topic: Topic, runner: StreamRunner
) -> StreamingQuery:
    """Publish a stream of vendor responses as they arrive. A restart skips those already published.

    Delivery is exactly-once for a file-based topic and at-least-once for Kafka, where a crash between publishing
    a batch and recording it causes the batch to be resent.
    """

    def publish_batch(batch: Batch) -> None:
        idempotency_key = f"{batch.query_id}-{batch.number}"
        if not topic.has_published(batch.spark, idempotency_key):
            publish_responses(batch.rows, topic, idempotency_key)

    return runner.start_batches(responses, publish_batch)


def process_quotes(
    messages: DataFrame,
    store: str,
    feed: str | None,
    runner: StreamRunner,
    archive: str | None = None,
    window_duration: timedelta = WINDOW_DURATION,
    watermark_delay: timedelta = WATERMARK_DELAY,
    max_lead: timedelta | None = None,
    by_date: bool = False,
) -> None:
    """Run the quote store, live average and optional archive queries until all finish or one fails.

    Only the averages use a watermark, so quotes they drop as late are still stored. So are quotes they
    ignore because the event time is more than `max_lead` after the arrival time.
    """
    filtered_messages = drop_future_quotes(messages, max_lead)
    queries = []
    try:
        queries.append(
            start_store(messages, store, runner.branch("store"), by_date=by_date)
        )
        queries.append(
            start_live_average(
                filtered_messages,
                feed,
                runner.branch("averages"),
                window_duration,
                watermark_delay,
            )
        )
        if archive:
            queries.append(start_archive(messages, archive, runner.branch("archive")))
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()


def process_responses(
    responses: DataFrame,
    topic: Topic,
    archive: str,
    store: str,
    feed: str | None,
    checkpoint: str,
) -> None:
    """Publish the backlog of a response stream, then update the archive, the quote store and the averages.

    Each of the four queries tracks its own offsets under `checkpoint`, so a rerun processes only new data.
    """
    runner = StreamRunner(checkpoint)
    await_queries(start_publishing(responses, topic, runner.branch("publisher")))
    process_quotes(
        topic.subscribe(responses.sparkSession), store, feed, runner, archive
    )
