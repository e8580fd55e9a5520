"""Jobs over the user-behaviour topic: decoding, PV/UV, sessions, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.lateness import ON_TIME, lateness_status, with_watermark_before
from rivulet.operators.running import block_of, running
from rivulet.operators.sessions import sessionize
from rivulet.session import run_folder, use_utc
from rivulet.sources.queue import behavior_quarantine as quarantine_of
from rivulet.sources.queue import decoded_behavior
from rivulet.sources.tables import read_table

DECODED_VIEW = "behavior"


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages; JSON decoding is spread over all cores even for a small topic capture."""
    use_utc(spark)
    return decoded_behavior(read_table(spark, data_dir, "behavior_log"))


def decode_behavior_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows, registered as the ``behavior`` view for SQL.

    Failed messages are available from :func:`behavior_quarantine`.
    """
    rows = decoded(spark, data_dir).select(
        "msg_partition", "msg_offset", "user_id", "item_id", "category_id", "behavior", "ts")
    rows.createOrReplaceTempView(DECODED_VIEW)
    return rows


def behavior_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that failed decoding: partition, offset, raw value and reason."""
    use_utc(spark)
    return quarantine_of(read_table(spark, data_dir, "behavior_log"))


def hourly_pv_uv_frame(rows: DataFrame) -> DataFrame:
    """PV (every message) and exact UV (distinct non-null user ids) per UTC hour.

    A single distinct aggregate: Spark first collapses (hour, user) pairs
    map-side, so a hot user costs one row per hour and partition in the shuffle.
    """
    return (rows.groupBy(F.date_format("ts", "yyyy-MM-dd HH:00").alias("dt"))
            .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv")))


def hourly_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: page views and unique visitors per hour."""
    return hourly_pv_uv_frame(decoded(spark, data_dir))


HOURLY_PV_UV_SQL = """
SELECT date_format(ts, 'yyyy-MM-dd HH:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM behavior GROUP BY 1
"""


def hourly_pv_uv_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report written as SQL over the registered ``behavior`` view."""
    decode_behavior_messages(spark, data_dir)
    return spark.sql(HOURLY_PV_UV_SQL)


def hourly_pv_uv_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Hourly PV with a HyperLogLog++ unique-visitor estimate (relative sd ``rsd``)."""
    rows = decoded(spark, data_dir)
    return (rows.groupBy(F.date_format("ts", "yyyy-MM-dd HH:00").alias("dt"))
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.approx_count_distinct("user_id", rsd).alias("uv_approx")))


# The literal lookup of behaviour codes to labels, as defined by the job.
BEHAVIOR_LABELS = [("pv", "page view"), ("cart", "add to cart"), ("fav", "favourite"), ("buy", "purchase")]


def behavior_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per behaviour label through a literal table joined by broadcast."""
    rows = decoded(spark, data_dir)
    labels = spark.createDataFrame(BEHAVIOR_LABELS, "behavior string, label string")
    counted = rows.groupBy("behavior").agg(F.count(F.lit(1)).alias("n"))
    joined = counted.join(F.broadcast(labels), "behavior", "left")
    return (joined.groupBy(F.coalesce("label", F.lit("other")).alias("label"))
            .agg(F.sum("n").alias("messages")))


def dedup_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct payload: its first delivery and the number of copies."""
    log = read_table(spark, data_dir, "behavior_log").where(F.col("value").isNotNull())
    first = F.min(F.struct("msg_ts", "msg_partition", "msg_offset"))
    agg = log.groupBy("value").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("value", F.col("f.msg_partition").alias("msg_partition"),
                      F.col("f.msg_offset").alias("msg_offset"), F.col("f.msg_ts").alias("msg_ts"),
                      "copies")


def top_items_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most viewed items of each category (ties by item id)."""
    rows = decoded(spark, data_dir).where(
        (F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("category_id").isNotNull())
    views = rows.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("category_id").orderBy(F.col("views").desc(), F.col("item_id").asc())
    ranked = views.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category_id", F.col("rank").cast("int").alias("rank"), "item_id", "views")


# ---- sessions, sequences, event-time views --------------------------------------------------------

def behavior_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per-user sessions split after 30 minutes without events (balanced for hot users)."""
    rows = decoded(spark, data_dir).where(F.col("user_id").isNotNull())
    sums = {"events": F.lit(1).cast("bigint"),
            "views": F.when(F.col("behavior") == "pv", 1).otherwise(0).cast("bigint"),
            "purchases": F.when(F.col("behavior") == "buy", 1).otherwise(0).cast("bigint")}
    s = sessionize(rows, ["user_id"], "ts", gap_minutes * 60, sums)
    return s.select("user_id", "session_start", "session_end", "events", "views", "purchases")


HOUR_US = 3_600_000_000


def view_cart_buy_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user and item: view, then add-to-cart, then purchase, all within one hour of the view.

    The topic is decoded once into a narrow table of the three step kinds (in
    the run folder), which the three join inputs read.  Joins run on (user,
    item, hour bucket): a purchase lies in the view's hour bucket or the next,
    and the cart lies between the two.
    """
    out_dir = out_dir or run_folder(spark, "view_cart_buy_sequences")
    steps = decoded(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("behavior").isin("pv", "cart", "buy"))
    steps.select("user_id", "item_id", "behavior", "msg_partition", "msg_offset", "ts").write.mode(
        "overwrite").parquet(f"{out_dir}/steps")
    rows = spark.read.parquet(f"{out_dir}/steps").withColumn("t", F.unix_micros("ts"))
    pv, cart, buy = (_sequence_step(rows, name) for name in ("pv", "cart", "buy"))
    pv2 = pv.withColumn("bucket", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)))
    pv_buy = pv2.join(buy, ["user_id", "item_id", "bucket"]).where(
        (F.col("buy_t") > F.col("pv_t")) & (F.col("buy_t") - F.col("pv_t") < HOUR_US)).drop("bucket")
    pv_buy = pv_buy.withColumn("bucket", F.explode(F.sequence(F.floor(F.col("pv_t") / HOUR_US),
                                                              F.floor(F.col("buy_t") / HOUR_US))))
    full = pv_buy.join(cart, ["user_id", "item_id", "bucket"]).where(
        (F.col("cart_t") > F.col("pv_t")) & (F.col("buy_t") > F.col("cart_t")))
    return full.select("user_id", "item_id", "pv_partition", "pv_offset", "cart_partition", "cart_offset",
                       "buy_partition", "buy_offset", "pv_ts", "buy_ts")


def _sequence_step(rows: DataFrame, name: str) -> DataFrame:
    """Messages of one behaviour with step-prefixed identity columns and their hour bucket."""
    return rows.where(F.col("behavior") == name).select(
        "user_id", "item_id", F.col("msg_partition").alias(f"{name}_partition"),
        F.col("msg_offset").alias(f"{name}_offset"), F.col("ts").alias(f"{name}_ts"),
        F.col("t").alias(f"{name}_t"), F.floor(F.col("t") / HOUR_US).alias("bucket"))


def _arrival_block(span_seconds: int):
    return F.floor(F.unix_micros("msg_ts") / F.lit(span_seconds * 1_000_000)).cast("bigint")


def late_aware_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       delay_ms: int = 2_000, block_seconds: int = 60) -> tuple[DataFrame, DataFrame]:
    """Hourly PV/UV of on-time messages, and the dropped messages, both written to ``out_dir``."""
    out_dir = out_dir or run_folder(spark, "hourly_pv_uv_late_aware")
    rows = decoded(spark, data_dir).withColumn("t", F.unix_micros("ts"))
    d = with_watermark_before(rows, ["msg_ts", "msg_partition", "msg_offset"], _arrival_block(block_seconds),
                              F.col("t"), delay_ms * 1000, from_zero=False, out="wm_us")
    d = d.withColumn("ws", F.floor(F.col("t") / HOUR_US) * HOUR_US).withColumn("we", F.col("ws") + HOUR_US)
    d = d.withColumn("status", lateness_status(F.col("wm_us"), F.col("we"), 0, tick=1000))
    d.write.mode("overwrite").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    kept = stored.where(F.col("status") == ON_TIME).groupBy("ws", "we").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))
    kept.select(F.timestamp_micros("ws").alias("window_start"), F.timestamp_micros("we").alias("window_end"),
                "pv", "uv").write.mode("overwrite").parquet(f"{out_dir}/hourly")
    stored.where(F.col("status") != ON_TIME).select("msg_partition", "msg_offset", "ts").write.mode(
        "overwrite").parquet(f"{out_dir}/late")
    return spark.read.parquet(f"{out_dir}/hourly"), spark.read.parquet(f"{out_dir}/late")


def hourly_pv_uv_late_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time hourly PV/UV with a 2 s disorder bound; late messages go to a side output."""
    return late_aware_outputs(spark, data_dir)[0]


def behavior_watermark_by_partition(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Per queue partition in offset order: the largest event time so far and how far each message trails it."""
    rows = decoded(spark, data_dir).select("msg_partition", "msg_offset", "ts")
    d = running(rows, ["msg_partition"], ["msg_offset"], block_of("msg_offset", block_rows),
                {"max_ts": ("max", F.col("ts"))})
    lag = F.floor((F.unix_micros("max_ts") - F.unix_micros("ts")) / 1000).cast("bigint")
    return d.select("msg_partition", "msg_offset", "ts", "max_ts", lag.alias("lag_ms"))


# ---- data distribution --------------------------------------------------------------------------

def repartition_even(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Round-robin over n partitions, whatever the key skew; rows unchanged."""
    log = read_table(spark, data_dir, "behavior_log")
    return log.repartition(n).withColumn("partition_id", F.spark_partition_id())


def repartition_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Hash partitioning on the producer key: equal keys (and all null keys) share a partition."""
    log = read_table(spark, data_dir, "behavior_log").select("msg_partition", "msg_offset", "msg_key")
    return log.repartition(n, "msg_key").withColumn("partition_id", F.spark_partition_id())


def repartition_by_range(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Range partitions of arrival time, each sorted; ``pos`` is the place inside the partition."""
    log = read_table(spark, data_dir, "behavior_log").select("msg_partition", "msg_offset", "msg_ts")
    order = ["msg_ts", "msg_partition", "msg_offset"]
    ranged = log.repartitionByRange(n, *order).sortWithinPartitions(*order)
    within = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return ranged.select("*", F.spark_partition_id().alias("partition_id"), within.alias("pos"))


def repartition_custom(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Placement by a user-given function: offset modulo n."""
    log = read_table(spark, data_dir, "behavior_log").select("msg_partition", "msg_offset")
    placed = log.repartitionById(n, F.pmod(F.col("msg_offset"), F.lit(n)).cast("int"))
    return placed.withColumn("partition_id", F.spark_partition_id())
