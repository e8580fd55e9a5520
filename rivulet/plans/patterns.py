"""Sequence-pattern jobs over ``pattern_events`` (one event stream per source).

Names compare exactly; ``seq`` orders events within a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.patterns import start_end_pairs, with_steps_between, with_steps_passed
from rivulet.operators.running import block_of, running
from rivulet.session import use_utc
from rivulet.sources.tables import read_table

WITHIN_US = 10_000_000
DEFAULT_BLOCK = 1 << 20


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    e = read_table(spark, data_dir, "pattern_events")
    return e.withColumn("t", F.unix_micros("event_ts"))


IS_START, IS_MIDDLE, IS_END, IS_PRICED = "name = 'start'", "name = 'middle'", "name = 'end'", "price >= 5"


def start_priced_end(e: DataFrame, block_rows: int = DEFAULT_BLOCK, end: str = IS_END,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Every start, any later event priced >= 5, any later end, end - start under 10 s.

    ``keep`` names columns to return for all three events, as ``a_...``, ``b_...`` and ``c_...``.
    """
    e = with_steps_passed(e, "source_id", IS_START, IS_PRICED, block_rows)
    pairs = start_end_pairs(e, "source_id", IS_START, end, WITHIN_US, block_rows, ("price", *keep))
    triples = with_steps_between(pairs, e.where(IS_PRICED), "source_id", {name: f"b_{name}" for name in ("seq", *keep)},
                                 "c_price >= 5")
    return triples.select("source_id", F.col("a_seq").alias("start_seq"), F.col("b_seq").alias("middle_seq"),
                          F.col("c_seq").alias("end_seq"), *[f"{step}_{name}" for name in keep for step in "abc"])


def pattern_start_priced_end(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    return start_priced_end(events(spark, data_dir), block_rows)


def pattern_any_match_counts(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Number of (start, middle, end) combinations in seq order per source, without listing them.

    A middle event adds the starts before it times the ends after it, and the
    ends after it are all ends of the source less those before it, so running
    counts in one direction are enough.
    """
    e = events(spark, data_dir).select("source_id", "seq", "name")
    is_start, is_end = ((F.col("name") == name).cast("bigint") for name in ("start", "end"))
    d = running(e, ["source_id"], ["seq"], block_of("seq", block_rows),
                {"starts": ("sum", F.coalesce(is_start, F.lit(0))), "ends": ("sum", F.coalesce(is_end, F.lit(0)))})
    starts = F.when(F.col("name") == "middle", F.col("starts"))
    per = d.groupBy("source_id").agg(F.coalesce(
        F.sum(is_end) * F.sum(starts) - F.sum(starts * F.col("ends")), F.lit(0)).alias("matches"))
    return per.where(F.col("matches") > 0)


def pattern_next_then_first(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """A start immediately followed by a middle, then the first end after that middle."""
    e = events(spark, data_dir).select("source_id", "seq", "name")
    d = running(e, ["source_id"], ["seq"], block_of("seq", block_rows),
                {"next": ("min", F.struct("seq", "name")), "next_end": ("min", F.when(F.col("name") == "end", F.col("seq")))},
                inclusive=False, descending=True)
    hit = d.where((F.col("name") == "start") & (F.col("next.name") == "middle") & F.col("next_end").isNotNull())
    return hit.select("source_id", F.col("seq").alias("start_seq"), F.col("next.seq").alias("middle_seq"),
                      F.col("next_end").alias("end_seq"))


def pattern_middle_twice(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """A start, a middle, the next middle after it, then any end; end - start under 10 s."""
    e = with_steps_passed(events(spark, data_dir), "source_id", IS_START, IS_MIDDLE, block_rows)
    middles = running(e.where(IS_MIDDLE).select("source_id", "seq", "passed"), ["source_id"], ["seq"],
                      block_of("seq", block_rows), {"next_seq": ("min", F.col("seq"))}, inclusive=False, descending=True)
    pairs = start_end_pairs(e, "source_id", IS_START, IS_END, WITHIN_US, block_rows)
    quads = with_steps_between(pairs, middles, "source_id", {"seq": "m1_seq", "next_seq": "m2_seq"}, steps_each=2)
    return quads.select("source_id", F.col("a_seq").alias("start_seq"), F.col("m1_seq").alias("middle1_seq"),
                        F.col("m2_seq").alias("middle2_seq"), F.col("c_seq").alias("end_seq"))
