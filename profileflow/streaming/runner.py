"""Running a stream into an idempotent batch sink.

Every micro-batch is handed to a sink function together with a batch name
``{query id}-{batch id}``. The query id is stored in the checkpoint, so after a
restart on the same checkpoint a replayed batch gets the same name and the sink
replaces what the failed attempt wrote; a new checkpoint gets a new id, so its
batches never collide with an older run's.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, str], None]


def start_stream(
    stream: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start `stream` into `sink`, checkpointed at `checkpoint`.

    `available_now` processes everything present and stops; otherwise the
    query runs on `processing_time` (or as fast as data comes). `after_write`
    is called with the batch id after the sink has written and before the
    batch is committed, the point where a crash makes Spark replay the batch.
    """
    started = threading.Event()
    ids: dict[str, str] = {}

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        started.wait()
        sink(batch, f"{ids['query']}-{batch_id}")
        if after_write is not None:
            after_write(batch_id)

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    ids["query"] = query.id
    started.set()
    return query


def run_available(
    stream: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    query_name: str | None = None,
    after_write: Callable[[int], None] | None = None,
    timeout_seconds: float | None = None,
) -> StreamingQuery:
    """Process everything available to `stream` now, then stop; failures raise."""
    query = start_stream(stream, sink, checkpoint, query_name, True, None, after_write)
    finished = query.awaitTermination(timeout_seconds)
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.id} did not finish within {timeout_seconds} s")
    return query


def observed_metrics(query: StreamingQuery) -> dict[str, dict]:
    """Metrics the last micro-batch observed, by observation name.

    The producer's checks observe per-reason counts (``producer_checks_*``) and
    report them here for every batch of a streaming producer.
    """
    progress = query.lastProgress or {}
    return {name: row.asDict() for name, row in (progress.get("observedMetrics") or {}).items()}
