"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder.

    ``trigger`` is a keyword dict for ``DataStreamWriter.trigger`` such as
    ``{"processingTime": "1 minute"}``; the default ``{"availableNow": True}``
    processes everything available in bounded batches and stops, which is
    how a scheduled catch-up run or a test drives a stream.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start with an ``availableNow`` trigger (unless told otherwise) and wait until it stops."""
    q = start(writer, checkpoint, trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
