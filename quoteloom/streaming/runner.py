"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quoteloom.functions.times import format_interval
from quoteloom.sources import scratch
from quoteloom.streaming.batches import Batch

log = logging.getLogger(__name__)

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamRunner:
    """The checkpoint location and trigger used to start a streaming query.

    With `every`, the query triggers at that interval until stopped. Otherwise, it processes available data and stops.
    """

    checkpoint: str
    every: timedelta | None = None

    def branch(self, name: str) -> StreamRunner:
        """Return a runner with its own checkpoint subdirectory, so that each query tracks its own offsets."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query that writes to a built-in Spark sink."""
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": format_interval(self.every)}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self,
        stream: DataFrame,
        batch_handler: Callable[[Batch], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `batch_handler`."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch.scope():
                batch_handler(Batch(batch_df, batch_id, query_id))

        return self.start(stream.writeStream.outputMode(mode).foreachBatch(run_batch))


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging their observed metrics. If one fails, stop the rest and raise."""
    last_logged_batches = dict.fromkeys(queries, -1)
    try:
        while last_logged_batches:
            for query, last_batch_id in list(last_logged_batches.items()):
                has_terminated = query.awaitTermination(_POLL_SECONDS)
                last_logged_batches[query] = _log_observations(query, last_batch_id)
                if has_terminated:
                    del last_logged_batches[query]
    finally:
        for query in last_logged_batches:
            query.stop()


def _log_observations(query: StreamingQuery, last_batch_id: int) -> int:
    """Log the observed metrics of the batches after `last_batch_id`, and return the last batch ID logged."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= last_batch_id:
        return last_batch_id
    # Fetching progress reports is slow, so read `recentProgress` only if batches were missed.
    for progress in (
        [last_progress]
        if last_progress.batchId == last_batch_id + 1
        else query.recentProgress
    ):
        if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
            last_batch_id = progress.batchId
            for name, metrics in progress.observedMetrics.items():
                log.info("%s, batch %d: %s", name, last_batch_id, metrics.asDict())
    return last_batch_id
