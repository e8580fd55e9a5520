"""Running a streaming query over the input available now, with restarts.

Every query has a checkpoint folder (offsets, state, commits).  Starting again
on the same folder resumes after the last committed micro-batch, so a stop at
any point neither loses nor repeats input for idempotent sinks.
"""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def follow(writer: DataStreamWriter, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Start a query that takes in new input ``every`` so often until it is stopped."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


def drain(writer: DataStreamWriter, checkpoint: str, restarts: int = 3,
          restart_wait_s: float = 10.0) -> StreamingQuery:
    """Process everything available, then stop; restart on failure up to ``restarts`` times.

    Restarts reuse ``checkpoint``, so they continue from the last committed
    batch.  A batch may take as long as it needs.
    """
    attempt = 0
    while True:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
            return query
        except Exception:
            if query.isActive:
                query.stop()
            attempt += 1
            if attempt > restarts:
                raise
            time.sleep(restart_wait_s)
