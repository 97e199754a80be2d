"""Record per-batch metrics for streaming queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from spokeline.runtime import create_small_df
from spokeline.sources.warehouse import LOADS_PER_COMPACTION, Table

_ARRIVALS, _BATCH = "arrivals", "batch"
_FINAL_EVENTS_TIMEOUT_SECONDS = 120


def observe_input_rows(stream: DataFrame) -> DataFrame:
    """Count each batch's input rows as an observed metric, avoiding an extra scan."""
    return stream.observe(_ARRIVALS, F.count("*").alias("rows"))


def log_batch(table: Table, batch_id: int, values: tuple, schema_ddl: str) -> None:
    """Append a metrics row for a batch, skipping already logged batches replayed on restart."""
    table = table.pinned()
    if table.progress(_BATCH) < batch_id:
        metrics_df = create_small_df(
            table.spark, [(batch_id, *values)], f"{_BATCH} long, {schema_ddl}"
        )
        table.append(metrics_df.coalesce(1), {_BATCH: batch_id})
        table.compact(LOADS_PER_COMPACTION)


@contextmanager
def recording_arrivals(query_name: str, table: Table) -> Iterator[None]:
    """Record each batch's `arrived` row count and `watermark` while the block runs the named query.

    Spark emits a progress event shortly after committing each batch, so the context manager waits
    for the final event on exit.
    """
    recorder = _ProgressRecorder(query_name, table)
    table.spark.streams.addListener(recorder)
    try:
        yield
        recorder.wait()
    finally:
        table.spark.streams.removeListener(recorder)


class _ProgressRecorder(StreamingQueryListener):
    def __init__(self, query_name: str, table: Table):
        self._query_name, self._table = query_name, table
        self._running = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name == self._query_name:
            metrics = progress.observedMetrics.get(_ARRIVALS)
            values = metrics["rows"] if metrics else 0, progress.eventTime.get(
                "watermark"
            )
            log_batch(
                self._table, progress.batchId, values, "arrived long, watermark string"
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def wait(self) -> None:
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _FINAL_EVENTS_TIMEOUT_SECONDS
            )
