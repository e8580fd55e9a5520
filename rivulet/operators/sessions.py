"""Gap-based sessions that stay balanced when one key holds a large share of the rows.

Spark's ``session_window`` brings every row of a key to one task.  Here each key
is cut into blocks of time.  A row starts a session if the latest time before it
in its key is more than the gap ago, and belongs to the latest start so far;
both are running maxima, carried over from earlier blocks, so no task holds more
than one block of a key however sparse or dense its rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import running


def sessionize(df: DataFrame, keys: list[str], time_col: str, gap_seconds: int, sums: dict[str, Column],
               block_seconds: int = 3600) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` (last time + gap) and sums.

    A session is a maximal run in which each time is at most ``gap_seconds``
    after the one before.  ``sums`` maps output names to per-row values that are
    summed per session (use ``F.lit(1)`` for a row count).  Keys and times must
    not be null.
    """
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    rows = df.select(*keys, F.col(time_col).alias("_ss_time"), *[v.alias(f"_ss_{n}") for n, v in sums.items()])
    # Rows of one moment are always in one session, so they go on as one.
    moments = rows.groupBy(*keys, "_ss_time").agg(*[F.sum(f"_ss_{n}").alias(f"_ss_{n}") for n in sums])
    block = F.floor(F.unix_seconds("_ss_time") / F.lit(block_seconds))
    seen = running(moments, keys, ["_ss_time"], block, {"_ss_before": ("max", F.col("_ss_time"))}, inclusive=False)
    starts = F.col("_ss_before").isNull() | (F.col("_ss_time") > F.col("_ss_before") + gap)
    placed = running(seen, keys, ["_ss_time"], block,
                     {"session_start": ("max", F.when(starts, F.col("_ss_time")))})
    return placed.groupBy(*keys, "session_start").agg(
        (F.max("_ss_time") + gap).alias("session_end"), *[F.sum(f"_ss_{n}").alias(n) for n in sums])
