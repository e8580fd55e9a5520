"""Time-window helpers beyond Spark's built-in ``window``: gapped hops and epoch-ms bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start_ms(event_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``event_ms``."""
    return (event_ms - F.pmod(event_ms, F.lit(size_ms))).cast("bigint")


def gapped_hop_start_ms(event_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Start of the hopping window [s, s + size) holding ``event_ms`` when size < slide.

    Windows start every ``slide_ms``; a time in the gap [s + size, s + slide)
    belongs to no window and gives null.  Spark's ``window`` rejects a slide
    larger than the size, so the window is computed directly.
    """
    start = window_start_ms(event_ms, slide_ms)
    return F.when(event_ms - start < F.lit(size_ms), start)


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)
