"""Running a streaming query to completion, or until its input goes idle."""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame


class IdleWatch:
    """Tracks when a ``foreachBatch`` handler last saw data."""

    def __init__(self):
        self.last_data = time.monotonic()
        self.busy = threading.Lock()
        self.batches_with_data = 0

    def saw(self, rows: int) -> None:
        if rows:
            self.last_data = time.monotonic()
            self.batches_with_data += 1


def start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
          watch: IdleWatch | None = None):
    """Start ``stream`` with ``handler(batch_df, batch_id)`` under ``checkpoint``."""
    def wrapped(batch_df, batch_id):
        if watch is None:
            handler(batch_df, batch_id)
            return
        with watch.busy:
            try:
                handler(batch_df, batch_id)
            finally:
                watch.last_data = time.monotonic()

    writer = (stream.writeStream.foreachBatch(wrapped)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (a bounded run or one restart)."""
    query = start(stream, handler, checkpoint, {"availableNow": True})
    query.awaitTermination()


def run_until_idle(stream: DataFrame, handler, checkpoint: str, interval: float = 5.0,
                   idle_triggers: int = 3, startup_timeout: float = 600.0) -> IdleWatch:
    """Process with a processing-time trigger until ``idle_triggers`` intervals pass idle.

    Spark does not call ``foreachBatch`` for triggers without data, so idleness
    is the time since the end of the last batch, and only while no input waits;
    the query is never stopped while a batch is being handled. Before the first data arrives the wait is
    ``startup_timeout`` instead.
    """
    watch = IdleWatch()
    query = start(stream, lambda df, bid: handler(df, bid, watch), checkpoint,
                  {"processingTime": f"{interval} seconds"}, watch)
    started = time.monotonic()
    try:
        while query.isActive:
            query.awaitTermination(interval)
            limit = idle_triggers * interval if watch.batches_with_data else startup_timeout
            with watch.busy:
                waiting = query.status["isDataAvailable"] or query.status["isTriggerActive"]
                idle = time.monotonic() - max(watch.last_data, started)
                if not waiting and idle >= limit:
                    query.stop()
        if query.exception():
            raise query.exception()
    finally:
        if query.isActive:
            query.stop()
    return watch
