"""Running a streaming query to the end of its input, or until it is stopped."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_stream(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start ``writer`` and wait until its query ends, however long that takes.

    By default it ends once everything available is processed. With ``every``
    (for example ``"10 seconds"``) it keeps taking new input at that interval
    until someone stops it. Raises the query's own error if it failed.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    return query
