"""Starting streaming queries: bounded (available-now) runs and continuous micro-batches."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "5 seconds"


def run_available_now(writer: DataStreamWriter, timeout_seconds: float | None = 1800) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop; raise on failure or timeout."""
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_seconds)
    if finished is False and query.isActive:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return query


def start_continuous(writer: DataStreamWriter, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Start a query that runs one micro-batch every ``interval`` until stopped."""
    return writer.trigger(processingTime=interval).start()
