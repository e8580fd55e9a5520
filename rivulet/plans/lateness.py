"""Event-time jobs over timed report lines: watermark audit, dropped and late lines.

Arrival order is ``line_no``.  Watermarks come from a distributed prefix
maximum (see :mod:`rivulet.operators.lateness`); window contents and firings
are then ordinary aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.lateness import DROPPED, LATE, ON_TIME, lateness_status, with_watermark_before
from rivulet.operators.records import has_event_time
from rivulet.operators.running import block_of, running
from rivulet.operators.windows import window_start_ms
from rivulet.plans.reports import reports
from rivulet.session import run_folder

DEFAULT_BLOCK = 1 << 20


def timed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid report lines that carry an event time within the years of timestamps."""
    return reports(spark, data_dir).where(has_event_time()).select(
        "line_no", "dt", "province", "adds", "possibles", "event_ms")


def watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 10_000,
                    block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Per line in arrival order: largest event time so far (from 0), the watermark, lateness.

    A line that raises the largest time is never late, so the maximum with the
    line itself tells lateness as well as the one before it.
    """
    r = reports(spark, data_dir).where("event_ms is not null").select("line_no", "event_ms")
    d = running(r, [], ["line_no"], block_of("line_no", block_rows), {"_max": ("max", F.col("event_ms"))})
    max_ms = F.greatest(F.col("_max"), F.lit(0)).cast("bigint")
    return d.select("line_no", "event_ms", max_ms.alias("max_event_ms"),
                    (max_ms - F.lit(delay_ms)).alias("watermark_ms"),
                    (F.col("event_ms") < max_ms - F.lit(delay_ms)).alias("is_late"))


def _classified(spark: SparkSession, data_dir: str, delay_ms: int, size_ms: int, allowed_ms: int,
                from_zero: bool, block_rows: int) -> DataFrame:
    r = timed_reports(spark, data_dir)
    d = with_watermark_before(r, ["line_no"], block_of("line_no", block_rows), F.col("event_ms"),
                              delay_ms, from_zero=from_zero)
    d = d.withColumn("ws", window_start_ms(F.col("event_ms"), size_ms))
    d = d.withColumn("we", F.col("ws") + F.lit(size_ms))
    return d.withColumn("status", lateness_status(F.col("wm_ms"), F.col("we"), allowed_ms))


def window_first_last_bounds(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """3-second windows, 10-second watermark: first and last kept event time and window bounds."""
    d = _classified(spark, data_dir, 10_000, 3_000, 0, True, block_rows).where(F.col("status") == ON_TIME)
    agg = d.groupBy("province", "ws", "we").agg(F.min("event_ms").alias("lo"), F.max("event_ms").alias("hi"))
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    return agg.select("province", F.col("ws").alias("window_start_ms"), F.col("we").alias("window_end_ms"),
                      F.date_format(F.timestamp_millis("lo"), fmt).alias("first_event"),
                      F.date_format(F.timestamp_millis("hi"), fmt).alias("last_event"))


def _window_sums(d: DataFrame) -> DataFrame:
    agg = d.groupBy("province", "ws", "we").agg(F.count(F.lit(1)).alias("lines"),
                                                F.sum("adds").cast("bigint").alias("adds"))
    return agg.select("province", F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis("we").alias("window_end"), "lines", "adds")


def late_drop_windows(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """3-second window sums per province; lines arriving after their window closed are discarded."""
    d = _classified(spark, data_dir, 10_000, 3_000, 0, True, block_rows)
    return _window_sums(d.where(F.col("status") == ON_TIME))


def refire_windows(classified: DataFrame) -> DataFrame:
    """Firing 0 with the on-time lines, then one cumulative firing per accepted late line."""
    on_time = classified.where(F.col("status") == ON_TIME).groupBy("province", "ws", "we").agg(
        F.count(F.lit(1)).alias("n0"), F.sum("adds").cast("bigint").alias("a0"))
    first = on_time.select("province", "ws", "we", F.lit(0).alias("firing"),
                           F.col("n0").alias("lines"), F.col("a0").alias("adds"))
    w = Window.partitionBy("province", "ws").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    late = (classified.where(F.col("status") == LATE)
            .withColumn("firing", F.row_number().over(w))
            .withColumn("la", F.sum(F.col("adds").cast("bigint")).over(w))
            .join(on_time, ["province", "ws", "we"], "left"))
    refired = late.select("province", "ws", "we", F.col("firing").cast("int").alias("firing"),
                          (F.coalesce("n0", F.lit(0)) + F.col("firing")).cast("bigint").alias("lines"),
                          (F.coalesce("a0", F.lit(0)) + F.col("la")).cast("bigint").alias("adds"))
    out = first.withColumn("firing", F.col("firing").cast("int")).unionByName(refired)
    return out.select("province", F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis("we").alias("window_end"), "firing", "lines", "adds")


def late_allowed_refire(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """3-second windows accepting lines up to 2 s late; each late line re-emits its window."""
    return refire_windows(_classified(spark, data_dir, 10_000, 3_000, 2_000, True, block_rows))


def late_data_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      block_rows: int = DEFAULT_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Main output (window firings) and side output (dropped lines), both written.

    The classified lines are written once to a table in the run folder, and
    both outputs are computed from that table, so the watermark pass runs once.
    """
    out_dir = out_dir or run_folder(spark, "late_side_output")
    classified = _classified(spark, data_dir, 10_000, 3_000, 2_000, True, block_rows)
    classified.write.mode("overwrite").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    refire_windows(stored).write.mode("overwrite").parquet(f"{out_dir}/firings")
    dropped = stored.where(F.col("status") == DROPPED).select(
        "line_no", "province", "event_ms", F.col("wm_ms").alias("watermark_ms"))
    dropped.write.mode("overwrite").parquet(f"{out_dir}/dropped")
    return spark.read.parquet(f"{out_dir}/firings"), spark.read.parquet(f"{out_dir}/dropped")


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dropped lines, delivered beside the window firings of :func:`late_allowed_refire`."""
    return late_data_outputs(spark, data_dir)[1]


def watermark_min_of_inputs(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Two interleaved inputs (even and odd line numbers), each with its own watermark.

    The combined watermark before a line is the smaller of the two inputs'
    watermarks; both prefix maxima come out of one distributed pass.
    """
    r = timed_reports(spark, data_dir)
    even = F.col("line_no") % 2 == 0
    d = running(r, [], ["line_no"], block_of("line_no", block_rows), {
        "_a": ("max", F.when(even, F.col("event_ms"))), "_b": ("max", F.when(~even, F.col("event_ms")))},
        inclusive=False)
    seen_a = F.greatest(F.coalesce(F.col("_a"), F.lit(0)), F.lit(0))
    seen_b = F.greatest(F.coalesce(F.col("_b"), F.lit(0)), F.lit(0))
    d = d.withColumn("wm_ms", (F.least(seen_a, seen_b) - F.lit(10_000)).cast("bigint"))
    d = d.withColumn("ws", window_start_ms(F.col("event_ms"), 3_000)).withColumn("we", F.col("ws") + 3_000)
    kept = d.where(lateness_status(F.col("wm_ms"), F.col("we")) == ON_TIME)
    return _window_sums(kept)


# ---- watermarked table and SQL windows (2-second delay, no watermark before the first line) --------

def _watermarked(spark: SparkSession, data_dir: str, block_rows: int) -> DataFrame:
    r = timed_reports(spark, data_dir)
    return with_watermark_before(r, ["line_no"], block_of("line_no", block_rows), F.col("event_ms"),
                                 2_000, from_zero=False)


def table_tumble_count(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Timed reports per date in 2-second event-time windows; late lines dropped."""
    d = _watermarked(spark, data_dir, block_rows)
    d = d.withColumn("ws", window_start_ms(F.col("event_ms"), 2_000)).withColumn("we", F.col("ws") + 2_000)
    kept = d.where(lateness_status(F.col("wm_ms"), F.col("we")) == ON_TIME)
    agg = kept.groupBy("dt", "ws", "we").agg(F.count(F.lit(1)).alias("reports"))
    return agg.select("dt", F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis("we").alias("window_end"), "reports")


def table_slide_count(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Timed reports per date in 10-second windows every 5 seconds; each window drops late lines."""
    d = _watermarked(spark, data_dir, block_rows)
    last = window_start_ms(F.col("event_ms"), 5_000)
    d = d.withColumn("ws", F.explode(F.array(last - F.lit(5_000), last))).withColumn("we", F.col("ws") + 10_000)
    kept = d.where(lateness_status(F.col("wm_ms"), F.col("we")) == ON_TIME)
    agg = kept.groupBy("dt", "ws", "we").agg(F.count(F.lit(1)).alias("reports"))
    return agg.select("dt", F.timestamp_millis("ws").alias("window_start"),
                      F.timestamp_millis("we").alias("window_end"), "reports")


WATERMARKED_VIEW = "watermarked_reports"

SQL_TUMBLE_SUM = """
SELECT province, w.start AS window_start, w.end AS window_end, CAST(sum(adds) AS BIGINT) AS adds
FROM (SELECT province, adds, wm_ms, window(timestamp_millis(event_ms), '2 seconds') AS w
      FROM watermarked_reports)
WHERE wm_ms IS NULL OR wm_ms < unix_millis(w.end) - 1
GROUP BY province, w.start, w.end
"""

SQL_HOP_SUM = """
SELECT province, timestamp_millis(ws) AS window_start, timestamp_millis(ws + 5000) AS window_end,
       CAST(sum(adds) AS BIGINT) AS adds
FROM (SELECT province, adds, wm_ms, floor(event_ms / 10000) * 10000 AS ws, event_ms FROM watermarked_reports)
WHERE event_ms - ws < 5000 AND (wm_ms IS NULL OR wm_ms < ws + 5000 - 1)
GROUP BY province, ws
"""


def sql_tumble_sum(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds per province over 2-second event-time windows, as SQL over a registered view."""
    _watermarked(spark, data_dir, block_rows).createOrReplaceTempView(WATERMARKED_VIEW)
    return spark.sql(SQL_TUMBLE_SUM)


def sql_hop_sum(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK) -> DataFrame:
    """Hopping windows of 5 s every 10 s as SQL; lines in the gaps are ignored."""
    _watermarked(spark, data_dir, block_rows).createOrReplaceTempView(WATERMARKED_VIEW)
    return spark.sql(SQL_HOP_SUM)

