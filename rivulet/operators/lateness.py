"""Event-time watermarks in arrival order, and the on-time / late / dropped rule.

The watermark a row sees on arrival is the largest event time among rows
that arrived before it, minus a delay.  That is a prefix maximum over the
arrival order of the whole input (or of each input), computed with the
distributed running aggregates in :mod:`rivulet.operators.running`, so no task
ever holds more than one block of arrivals.

With ``wm`` the watermark on arrival, ``end`` the window end in ms and ``L``
the allowed lateness, a row is on time while ``wm < end - 1``, late while
``wm < end - 1 + L`` and dropped afterwards.  Rows seen before any watermark
exists are on time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import running

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def with_watermark_before(df: DataFrame, order: list[str], block: Column, event_ms: Column,
                          delay_ms: int, from_zero: bool, out: str = "wm_ms",
                          keys: list[str] | None = None) -> DataFrame:
    """Add ``out``: the watermark in force just before each row arrives.

    ``from_zero`` starts the largest-seen time at 0 (the watermark is then
    never null); otherwise the first row of each key has a null watermark.
    """
    d = running(df, keys or [], order, block, {"_wm_max": ("max", event_ms)}, inclusive=False)
    seen = F.greatest(F.coalesce(F.col("_wm_max"), F.lit(0)), F.lit(0)) if from_zero else F.col("_wm_max")
    return d.withColumn(out, (seen - F.lit(delay_ms)).cast("bigint")).drop("_wm_max")


def lateness_status(wm_ms: Column, window_end_ms: Column, allowed_ms: int = 0, tick: int = 1) -> Column:
    """'on_time', 'late' or 'dropped' for a row against its window's end.

    ``tick`` is one millisecond in the unit of the arguments (1 for ms, 1000 for µs).
    """
    fire = window_end_ms - F.lit(tick)
    return (F.when(wm_ms.isNull() | (wm_ms < fire), F.lit(ON_TIME))
            .when(wm_ms < fire + F.lit(allowed_ms), F.lit(LATE))
            .otherwise(F.lit(DROPPED)))
