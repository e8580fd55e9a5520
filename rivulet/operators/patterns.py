"""Event-sequence matching as joins instead of per-key automata.

Events are ordered by ``seq`` within a key.  A match begins with a start event,
ends with a later end event less than a time limit after it, and has one or
more steps in between.  There is no lower limit: an end that arrives later but
bears a much earlier time is still within it.

Two joins find the pairs of start and end.  Near pairs, whose times differ by
less than the limit, meet in buckets of time.  Far pairs, where the end bears a
time long before the start, only exist where a clock is wrong; running maxima
and minima tell which starts and ends have such a partner, and every pair of
those that is in order is a match.  So one event dated a year ahead costs as
much as it has matches, and leaves all other events alone.

Conditions are SQL over the columns of an event.  Steps are numbered within their key.  A pair knows the first and last number
between its events, so it meets just the steps that belong to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import block_of, running

#: Steps per bucket of the join between pairs and steps.
STEPS_PER_BUCKET = 16


def with_steps_passed(events: DataFrame, key: str, start: str, step: str, block_rows: int) -> DataFrame:
    """Add ``passed``, the number of steps of the key up to and including the event, and ``latest_start``, the largest start time so far."""
    return running(events, [key], ["seq"], block_of("seq", block_rows),
                   {"passed": ("sum", F.when(F.expr(step), 1).otherwise(0)), "latest_start": ("max", F.when(F.expr(start), F.col("t")))})


def _named(events: DataFrame, key: str, prefix: str, *more: str) -> DataFrame:
    return events.select(key, *[F.col(name).alias(f"{prefix}_{name}") for name in ("seq", "t", "passed", *more)])


def start_end_pairs(events: DataFrame, key: str, start: str, end: str, within_us: int, block_rows: int,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """All pairs of a start and a later end less than ``within_us`` after it.

    ``events`` comes from :func:`with_steps_passed`.  The result has the key and
    ``seq``, ``t``, ``passed`` and the columns in ``keep`` of both, as ``a_...`` and ``c_...``.
    """
    starts, ends = events.where(start), events.where(end)
    bucket = F.floor(F.col("t") / within_us)
    near = (_named(starts.withColumn("bucket", F.explode(F.sequence(bucket - 1, bucket + 1))), key, "a", "bucket", *keep)
            .withColumnRenamed("a_bucket", "bucket")
            .join(_named(ends.withColumn("bucket", bucket), key, "c", "bucket", *keep).withColumnRenamed("c_bucket", "bucket"),
                  [key, "bucket"]).drop("bucket"))
    apart = F.col("c_t") - F.col("a_t")
    near = near.where((F.col("c_seq") > F.col("a_seq")) & (apart < within_us) & (apart >= -within_us))

    far_ends = ends.where(F.col("latest_start") > F.col("t") + within_us)
    reach = far_ends.groupBy(key).agg(F.min("t").alias("earliest_end"), F.max("seq").alias("last_end"))
    near_miss = (starts.join(reach, key).where((F.col("t") > F.col("earliest_end") + within_us) & (F.col("seq") < F.col("last_end")))
                 .drop("earliest_end", "last_end"))
    both = near_miss.withColumn("is_end", F.lit(False)).unionByName(far_ends.withColumn("is_end", F.lit(True)))
    both = running(both, [key], ["seq"], block_of("seq", block_rows), {"next_ends": ("min", F.when(F.col("is_end"), F.col("t")))},
                   descending=True)
    far_starts = both.where(~F.col("is_end") & (F.col("next_ends") < F.col("t") - within_us))
    far = _named(far_starts, key, "a", *keep).join(_named(far_ends, key, "c", *keep), key)
    return near.unionByName(far.where((F.col("c_seq") > F.col("a_seq")) & (apart < -within_us)))


def with_steps_between(pairs: DataFrame, steps: DataFrame, key: str, columns: dict[str, str], end_is_step: str = "false",
                       steps_each: int = 1) -> DataFrame:
    """Each pair with every step between its start and its end.

    ``steps`` has ``passed``, its own number in the key, and is renamed by
    ``columns``.  ``end_is_step`` tells that a pair's end counts as a step
    itself.  With ``steps_each`` over 1 that many steps from each on must fit.
    """
    first = F.col("a_passed") + 1
    last = F.col("c_passed") - (steps_each - 1) - F.when(F.expr(end_is_step), 1).otherwise(0)
    bucket = lambda number: F.floor(number / STEPS_PER_BUCKET)
    spread = (pairs.withColumns({"_first": first, "_last": last}).where("_first <= _last")
              .withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_first")), bucket(F.col("_last"))))))
    numbered = steps.select(key, *[F.col(name).alias(new) for name, new in columns.items()], F.col("passed").alias("_number"),
                            bucket(F.col("passed")).alias("_bucket"))
    return (spread.join(numbered, [key, "_bucket"]).where(F.col("_number").between(F.col("_first"), F.col("_last")))
            .drop("_first", "_last", "_bucket", "_number"))
