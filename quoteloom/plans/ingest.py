"""Ingestion queries for vendor responses, the quote topic, and the consumers that persist its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom.functions.times import MARKET_ZONE
from quoteloom.jobs import publishing
from quoteloom.operators import archive, delivery, messages, responses
from quoteloom.schemas import MESSAGE_FIELDS
from quoteloom.sources.archives import read_lines
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_path, read_quotes, read_table, stream_table
from quoteloom.sources.topics import FolderTopic
from quoteloom.streaming import ingest
from quoteloom.streaming.runner import StreamRunner, await_queries


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful vendor responses into quotes without publishing them.

    This is a dry run of publishing. Keys missing from a response default to 0, and explicit nulls are
    preserved.
    """
    return responses.filter_accepted_quotes(
        responses.parse_responses(read_table(spark, data_dir, "vendor_responses"))
    )


def publish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid vendor responses as JSON messages and return the quotes decoded from the topic.

    This is the pipeline's entry point for quotes. Timeouts, HTTP errors and bodies that are not JSON objects
    are skipped, and their counts are logged.
    """
    topic = FolderTopic(f"{create_scratch_folder(spark, 'publish')}/topic")
    publishing.publish_responses(read_table(spark, data_dir, "vendor_responses"), topic)
    return messages.decode_quotes(topic.read(spark)).select(*MESSAGE_FIELDS)


def republish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored quotes and return each payload with its decoded symbol, timestamp and close.

    A consumer can rebuild lost state from these messages. Quotes missing a symbol or timestamp are
    skipped.
    """
    topic = FolderTopic(f"{create_scratch_folder(spark, 'republish')}/topic")
    publishing.republish_quotes(read_table(spark, data_dir, "stored_quotes"), topic)
    published_df = topic.read(spark).withColumn("message", messages.message_text())
    return messages.decode_quotes(published_df, keep=["message"]).select(
        "symbol", "timestamp", "close", "message"
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor calls per hour by outcome: success or failure reason.

    Spikes in `rate_limited` mean that polling is too frequent. `no_price` marks responses that produced a quote
    without a usable price.
    """
    return responses.compute_poll_health(
        read_table(spark, data_dir, "vendor_responses")
    )


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-decode all messages into quotes, parsing legacy string timestamps as New York time.

    The quote store leaves legacy timestamps null, so use this to inspect a topic that contains both formats.
    """
    messages_df = read_table(spark, data_dir, "quote_messages")
    return messages.decode_quotes(
        messages_df, keep=["message_id"], legacy_zone=MARKET_ZONE
    )


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a JSON Lines archive and return a summary of each line written.

    The archive preserves fields that the store's fixed schema drops. Any single JSON value is valid; malformed
    messages are skipped.
    """
    scratch_dir = create_scratch_folder(spark, "archive")
    runner = StreamRunner(f"{scratch_dir}/checkpoint")
    await_queries(
        ingest.start_archive(
            _read_message_stream(spark, data_dir), f"{scratch_dir}/archive", runner
        )
    )
    return archive.describe_lines(read_lines(spark, f"{scratch_dir}/archive"))


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a quote store, one row per message, and return the store.

    No messages are filtered out: an unparseable field becomes null, and an unparseable message becomes an
    all-null row.
    """
    scratch_dir = create_scratch_folder(spark, "ingest")
    runner = StreamRunner(f"{scratch_dir}/checkpoint")
    await_queries(
        ingest.start_store(
            _read_message_stream(spark, data_dir), f"{scratch_dir}/store", runner
        )
    )
    return read_quotes(spark, f"{scratch_dir}/store")


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed messages, quarantine invalid ones, and return the result for each message.

    `verdict` is `ok` or the first failed check. Quarantined messages keep their raw payload so they can be
    fixed and replayed.
    """
    scratch_dir = create_scratch_folder(spark, "validate")
    accepted_path = f"{scratch_dir}/accepted"
    quarantine_path = f"{scratch_dir}/quarantine"
    runner = StreamRunner(f"{scratch_dir}/checkpoint")
    await_queries(
        ingest.start_validation(
            _read_message_stream(spark, data_dir),
            accepted_path,
            quarantine_path,
            runner,
        )
    )
    accepted_df = read_path(spark, accepted_path).select(
        "message_id", lit("ok").alias("verdict")
    )
    return accepted_df.unionByName(
        read_path(spark, quarantine_path).select("message_id", "verdict")
    )


def stream_dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a deduplicated quote table and return it.

    Delivery is at-least-once, so the same quote can arrive under multiple message IDs. Quotes are deduplicated
    on all decoded fields.
    """
    scratch_dir = create_scratch_folder(spark, "dedup")
    runner = StreamRunner(f"{scratch_dir}/checkpoint")
    await_queries(
        ingest.start_distinct_store(
            _read_message_stream(spark, data_dir), f"{scratch_dir}/store", runner
        )
    )
    return read_quotes(spark, f"{scratch_dir}/store")


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late messages that the live average would drop under each of five watermark delays.

    Use this to tune the watermark: a longer delay drops fewer quotes but keeps windows open longer.
    """
    return delivery.count_late_messages(read_table(spark, data_dir, "quote_messages"))


def replay_average_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the intermediate five-minute averages that a one-minute trigger would have emitted.

    This shows what viewers saw at a given time without rerunning the stream. Late quotes are dropped, as they
    were in the live job.
    """
    return delivery.replayed_updates(read_table(spark, data_dir, "quote_messages"))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics for the delivery lag from the poller to the topic, in seconds.

    Percentiles are approximate; the count and maximum are exact. A negative lag indicates clock skew, with the
    poller's clock running ahead.
    """
    return delivery.compute_delivery_lag(read_table(spark, data_dir, "quote_messages"))


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "quote_messages")
