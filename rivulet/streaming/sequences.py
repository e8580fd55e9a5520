"""Continuous matching of event sequences: open matches are carried from batch to batch, late events go to an output of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import double_text
from rivulet.operators.running import block_of, running
from rivulet.plans.patterns import DEFAULT_BLOCK, IS_END, IS_PRICED, IS_START, WITHIN_US, start_priced_end
from rivulet.session import read_output, run_folder, use_utc
from rivulet.sources.tables import stream_table
from rivulet.streaming.carry import Carried
from rivulet.streaming.runner import drain
from rivulet.streaming.sinks import write_batch

OPEN = "source_id bigint, seq bigint, t bigint, name string, price double, text string"
MATCHES = "source_id bigint, start_seq bigint, middle_seq bigint, end_seq bigint, match_text string"
LATE = "source_id bigint, seq bigint, t bigint, text string, late_us bigint"


def event_text() -> Column:
    """An event as text; only extended events have a volume."""
    plain = F.concat(F.lit("Event(id="), F.col("id").cast("string"), F.lit(", name="), "name", F.lit(", price="), double_text("price"))
    return F.when(F.col("volume").isNull(), F.concat(plain, F.lit(")"))).otherwise(
        F.concat(F.lit("Sub"), plain, F.lit(", volume="), double_text("volume"), F.lit(")")))


def run_pattern_matches(events: DataFrame, run: str, disorder_seconds: int = 60, block_rows: int = DEFAULT_BLOCK) -> None:
    """Match start -> priced -> end within 10 s on a stream whose ``seq`` rises from batch to batch.

    An event that is over ``disorder_seconds`` behind the latest event of its
    source before it is late: it goes to ``late`` under ``run`` and takes part in no match.
    All others match as in the batch job, wherever batches begin.  Starts and
    priced events are carried on until no event in time can complete them.
    """
    open_events = Carried(f"{run}/open", OPEN)
    clocks = Carried(f"{run}/clocks", "source_id bigint, latest bigint")
    disorder = disorder_seconds * 1_000_000

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("source_id", "seq", F.unix_micros("event_ts").alias("t"), "name", "price", event_text().alias("text"))
        before = clocks.before(spark, batch_id)
        timed = running(rows, ["source_id"], ["seq"], block_of("seq", block_rows), {"earlier": ("max", F.col("t"))}, inclusive=False)
        behind = F.greatest("earlier", "latest") - F.col("t")
        timed = timed.join(before, "source_id", "left").withColumn("late_us", F.coalesce(behind, F.lit(0))).persist()
        write_batch(timed.where(F.col("late_us") > disorder).select("source_id", "seq", "t", "text", "late_us"),
                    f"{run}/late", batch_id)
        clocks.after(before.unionByName(rows.select("source_id", F.col("t").alias("latest"))).groupBy("source_id")
                     .agg(F.max("latest").alias("latest")), batch_id)

        in_time = timed.where(F.col("late_us") <= disorder).select(*open_events.before(spark, batch_id).columns)
        known = (open_events.before(spark, batch_id).withColumn("is_new", F.lit(False))
                 .unionByName(in_time.withColumn("is_new", F.lit(True))))
        found = start_priced_end(known, block_rows, f"is_new AND {IS_END}", ("text",))
        write_batch(found.select("source_id", "start_seq", "middle_seq", "end_seq",
                                 F.concat_ws("\t|\t", "a_text", "b_text", "c_text").alias("match_text")), f"{run}/matches", batch_id)

        age = F.col("latest") - F.col("t")
        waits = (F.expr(IS_START) & (age < disorder + WITHIN_US)) | (F.expr(IS_PRICED) & (age < 2 * disorder + WITHIN_US))
        open_events.after(known.join(clocks.before(spark, batch_id + 1), "source_id").where(waits).drop("latest", "is_new"), batch_id)
        timed.unpersist()

    drain(events.writeStream.foreachBatch(step), f"{run}/checkpoint")


def matches(spark: SparkSession, run: str) -> DataFrame:
    return read_output(spark, f"{run}/matches", f"{MATCHES}, batch_id long").drop("batch_id")


def late_events(spark: SparkSession, run: str) -> DataFrame:
    return read_output(spark, f"{run}/late", f"{LATE}, batch_id long").drop("batch_id")


def pattern_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous start -> priced -> end matching on the event stream, each match as text."""
    use_utc(spark)
    run = run_folder(spark, "pattern_matches_stream")
    run_pattern_matches(stream_table(spark, data_dir, "pattern_events"), run)
    return matches(spark, run)
