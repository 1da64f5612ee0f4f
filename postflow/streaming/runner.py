"""Starting streaming queries with a checkpoint and waiting for them."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that records its progress in ``checkpoint``.

    ``available_now`` processes everything available when the query starts
    (in as many micro-batches as the source's rate limits make) and stops,
    which suits scheduled catch-up runs; otherwise ``processing_time`` sets a
    continuous micro-batch interval. Restarting with the same checkpoint
    resumes after the last committed batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query until it has processed all available input; raise if it failed."""
    query = start(writer, checkpoint, available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
