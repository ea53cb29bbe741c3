"""Publish quotes to a topic. Unlike the other jobs, these are not idempotent: every run appends again."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from quoteloom.operators.messages import encode_quotes
from quoteloom.operators.responses import (
    FAILED_OUTCOMES,
    filter_accepted_quotes,
    parse_responses,
)
from quoteloom.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_responses(
    responses: DataFrame, topic: Topic, key: str | None = None
) -> dict[str, int]:
    """Publish one message per valid vendor response. Returns the `published` count and a count per failure type."""
    outcome = col("outcome")
    observation = Observation()
    parsed_responses = parse_responses(responses).observe(
        observation,
        count_if(~outcome.isin(*FAILED_OUTCOMES)).alias("published"),
        *(count_if(outcome == failure).alias(failure) for failure in FAILED_OUTCOMES),
    )
    topic.publish(encode_quotes(filter_accepted_quotes(parsed_responses)), key)
    log.info("vendor responses: %s", observation.get)
    return observation.get


def republish_quotes(quotes: DataFrame, topic: Topic) -> None:
    """Replay stored quotes that have a symbol and a timestamp, so that consumers can rebuild their state."""
    topic.publish(
        encode_quotes(
            quotes.where(col("symbol").isNotNull() & col("timestamp").isNotNull())
        )
    )
