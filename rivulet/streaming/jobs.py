"""The suite's streaming jobs.

Each ``run_*`` function takes a streaming DataFrame of raw input rows, output
and checkpoint folders, runs the query over everything available and
returns; running it again on the same checkpoint picks up only new input.
Each job function of ``(spark, data_dir)`` replays the table of ``data_dir`` as
a file stream, runs the job into a fresh run folder and returns what the sink
holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.records import has_event_time, parse_person_lines, parse_report_lines, parse_temp_lines
from rivulet.operators.tokens import line_tokens
from rivulet.plans.people import PERSON_COLUMNS, labels_in_force
from rivulet.plans.temperature import READING_COLUMNS, route_of
from rivulet.session import read_output, run_folder, use_utc
from rivulet.sources.jdbc import local_database_url, read_table_jdbc
from rivulet.sources.queue import decode_behavior
from rivulet.sources.tables import stream_table
from rivulet.streaming.carry import Carried, last_state, running_totals
from rivulet.streaming.runner import drain
from rivulet.streaming.sinks import (index_documents, jdbc_upsert_sink, kv_entries,
                                     latest_per_key, versioned_sink, write_batch)
from rivulet.streaming.stateful import ROWS_PER_CALL, apply_with_state, pair_average



# ---- queue values ---------------------------------------------------------------------------------

def run_queue_strings(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Land raw queue values with their position; offsets advance only with committed batches."""
    rows = messages.select("msg_partition", "msg_offset", "msg_ts", F.col("value").cast("string").alias("value"))
    drain(rows.writeStream.format("parquet").option("path", out), checkpoint)


def read_queue_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "read_queue_strings")
    run_queue_strings(stream_table(spark, data_dir, "behavior_log"), f"{run}/out", f"{run}/checkpoint")
    return read_output(spark, f"{run}/out", "msg_partition int, msg_offset bigint, msg_ts timestamp, value string")


# ---- hourly PV/UV kept current in a database ------------------------------------------------------

def streaming_pv_uv(decoded: DataFrame) -> DataFrame:
    """Hourly PV and exact UV on a stream, with no watermark (state is kept for every hour).

    Streams have no distinct aggregate: every message contributes (1, 0) and
    the first message of each (hour, user) also contributes (0, 1).
    """
    d = decoded.withColumn("dt", F.date_format("ts", "yyyy-MM-dd HH:00"))
    pv = d.select("dt", F.lit(1).alias("pv"), F.lit(0).alias("uv"))
    uv = (d.where(F.col("user_id").isNotNull()).dropDuplicates(["dt", "user_id"])
          .select("dt", F.lit(0).alias("pv"), F.lit(1).alias("uv")))
    return (pv.unionByName(uv).groupBy("dt")
            .agg(F.sum("pv").cast("bigint").alias("pv"), F.sum("uv").cast("bigint").alias("uv")))


def run_pv_uv_to_db(messages: DataFrame, url: str, table: str, quarantine: str, checkpoint: str) -> None:
    """Decode, quarantine failures, and upsert hourly PV/UV (absolute values) keyed on dt."""
    use_utc(messages.sparkSession)
    coded = decode_behavior(messages)
    good = coded.where(F.col("reason").isNull())
    bad = coded.where(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "value", "reason")
    drain(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine")
    sink = jdbc_upsert_sink(url, table, ["dt"])
    drain(streaming_pv_uv(good).writeStream.outputMode("update").foreachBatch(sink), f"{checkpoint}/report")


def hourly_pv_uv_to_db(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    run = run_folder(spark, "hourly_pv_uv_to_db")
    url = url or local_database_url(spark, "user_report")
    run_pv_uv_to_db(stream_table(spark, data_dir, "behavior_log"), url, "user_report", f"{run}/quarantine",
                    f"{run}/checkpoint")
    return read_table_jdbc(spark, url, "user_report").select("dt", "pv", "uv")


# ---- report totals delivered to external stores ---------------------------------------------------

def streaming_report_totals(lines: DataFrame, quarantine: str, checkpoint: str) -> DataFrame:
    """Parse report lines (quarantining failures) and keep 64-bit totals per (dt, province)."""
    parsed = parse_report_lines(lines)
    bad = parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    drain(bad.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine")
    good = parsed.where(F.col("reason").isNull())
    return good.groupBy("dt", "province").agg(F.sum("adds").cast("bigint").alias("adds"),
                                              F.sum("possibles").cast("bigint").alias("possibles"))


def run_report_totals(lines: DataFrame, sink, run: str) -> None:
    totals = streaming_report_totals(lines, f"{run}/quarantine", f"{run}/checkpoint")
    drain(totals.writeStream.outputMode("update").foreachBatch(sink), f"{run}/checkpoint/totals")


def report_totals_to_db(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Running totals kept current in table ``yq`` by replace-by-key writes."""
    run = run_folder(spark, "report_totals_to_db")
    url = url or local_database_url(spark, "yq")
    sink = jdbc_upsert_sink(url, "yq", ["dt", "province"])
    run_report_totals(stream_table(spark, data_dir, "report_lines"), sink, run)
    return read_table_jdbc(spark, url, "yq").select("dt", "province", "adds", "possibles")


def _store_sink(shape, root: str):
    """foreachBatch function writing the shaped changes of a batch to a file-backed store."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(shape(df), root, batch_id)
    return sink


def report_totals_to_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest totals under key ``dt_province`` in a file-backed key-value store."""
    run = run_folder(spark, "report_totals_to_kv")
    run_report_totals(stream_table(spark, data_dir, "report_lines"), _store_sink(kv_entries, f"{run}/store"), run)
    return latest_per_key(spark, f"{run}/store", ["kv_key"], "kv_key string, kv_value string")


def report_totals_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest totals as JSON documents with id ``dt_province`` in a file-backed index."""
    run = run_folder(spark, "report_totals_to_index")
    run_report_totals(stream_table(spark, data_dir, "report_lines"),
                      _store_sink(index_documents, f"{run}/index"), run)
    return latest_per_key(spark, f"{run}/index", ["doc_id"], "doc_id string, doc string")


# ---- file sinks -----------------------------------------------------------------------------------

def report_rows_to_daily_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid report row landed as Parquet under one folder per report date."""
    run = run_folder(spark, "report_rows_to_daily_parquet")
    parsed = parse_report_lines(stream_table(spark, data_dir, "report_lines"))
    rows = parsed.where(F.col("reason").isNull()).select("dt", "province", "adds", "possibles")
    drain(rows.writeStream.format("parquet").option("path", f"{run}/out").partitionBy("dt"), f"{run}/checkpoint")
    stored = read_output(spark, f"{run}/out", "province string, adds int, possibles int, dt string")
    return stored.select("dt", "province", "adds", "possibles")


def temperature_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings routed to 'normal' and 'abnormal', each route landed in its own output folder."""
    run = run_folder(spark, "temperature_routing")
    parsed = parse_temp_lines(stream_table(spark, data_dir, "temp_lines"))
    routed = parsed.where(F.col("reason").isNull()).select(*READING_COLUMNS, route_of(F.col("temp")).alias("route"))
    drain(routed.writeStream.format("parquet").option("path", f"{run}/routes").partitionBy("route"),
          f"{run}/checkpoint")
    schema = "line_no bigint, uid int, uname string, temp double, event_ms bigint, location string, route string"
    return read_output(spark, f"{run}/routes", schema)


def table_reports_adds_over_ten_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only stream of (line_no, dt, province, adds) for lines whose adds exceed 10."""
    run = run_folder(spark, "table_reports_adds_over_ten")
    parsed = parse_report_lines(stream_table(spark, data_dir, "report_lines")).where(F.col("reason").isNull())
    picked = parsed.select("line_no", "dt", "province", "adds").where(F.col("adds") > 10)
    drain(picked.writeStream.format("parquet").outputMode("append").option("path", f"{run}/out"),
          f"{run}/checkpoint")
    return read_output(spark, f"{run}/out", "line_no bigint, dt string, province string, adds int")


# ---- word counts ----------------------------------------------------------------------------------

def run_word_count(lines: DataFrame, out: str, checkpoint: str, min_length: int = 0) -> None:
    """Running count per word, emitted after every micro-batch (updated words only)."""
    tokens = line_tokens(lines)
    if min_length:
        tokens = tokens.where(F.length("token") > min_length)
    counts = tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    drain(counts.writeStream.outputMode("update").foreachBatch(versioned_sink(out)), checkpoint)


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["word"], "word string, count bigint")


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "word_count_stream")
    run_word_count(stream_table(spark, data_dir, "text_lines"), f"{run}/counts", f"{run}/checkpoint")
    return current_word_counts(spark, f"{run}/counts")


def long_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of words longer than five code points."""
    run = run_folder(spark, "long_word_count_stream")
    run_word_count(stream_table(spark, data_dir, "text_lines"), f"{run}/counts", f"{run}/checkpoint", min_length=5)
    return current_word_counts(spark, f"{run}/counts")


# ---- keyed state ----------------------------------------------------------------------------------

PAIRS = "province string, pair_no bigint, first_line_no bigint, second_line_no bigint, avg_adds bigint"


def run_pair_average(lines: DataFrame, run: str, rows_per_call: int = ROWS_PER_CALL) -> None:
    """Pair averages per province by a user function with state; lines arrive in ``line_no`` order."""
    def step(batch: DataFrame, batch_id: int) -> None:
        rows = parse_report_lines(batch).where(F.col("reason").isNull()).select("province", "line_no", "adds")
        pairs = apply_with_state(rows, "province", "line_no", pair_average, 2, PAIRS, f"{run}/state", batch_id, rows_per_call)
        write_batch(pairs, f"{run}/out", batch_id)

    drain(lines.writeStream.foreachBatch(step), f"{run}/checkpoint")


def pair_averages(spark: SparkSession, run: str) -> DataFrame:
    return read_output(spark, f"{run}/out", f"{PAIRS}, batch_id long").drop("batch_id")


def custom_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair average per province through a user function with keyed state on a stream."""
    run = run_folder(spark, "custom_keyed_state")
    run_pair_average(stream_table(spark, data_dir, "report_lines"), run)
    return pair_averages(spark, run)


def run_running_sums_to_files(lines: DataFrame, run: str) -> None:
    """Append '(province,total)' text records and province,total CSV records per valid line, in ``line_no`` order."""
    totals = Carried(f"{run}/totals", "province string, running_adds bigint")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = parse_report_lines(batch).where(F.col("reason").isNull()).select("province", "line_no", "adds")
        sums, after = running_totals(rows, totals.before(batch.sparkSession, batch_id), ["province"], "line_no",
                                     {"running_adds": "adds"})
        sums = sums.select("province", "running_adds").persist()
        write_batch(sums.select(F.format_string("(%s,%d)", "province", "running_adds").alias("value")), f"{run}/text", batch_id, "text")
        write_batch(sums, f"{run}/csv", batch_id, "csv")
        totals.after(after, batch_id)
        sums.unpersist()

    drain(lines.writeStream.foreachBatch(step), f"{run}/checkpoint")


def running_sums_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running adds per province and line, read back from the CSV files."""
    run = run_folder(spark, "running_sums_to_files")
    run_running_sums_to_files(stream_table(spark, data_dir, "report_lines"), run)
    stored = read_output(spark, f"{run}/csv", "province string, running_adds bigint, batch_id long", "csv")
    return stored.select("province", "running_adds")


# ---- lookup fed by an update stream -----------------------------------------------------------------

PERSON_SCHEMA = "line_no bigint, received_at timestamp, line string"
CODE_SCHEMA = "code int, label string, version bigint, updated_at timestamp"
WAITING_SCHEMA = "line_no bigint, received_at timestamp, uid string, uname string, code int, addr string"
LABELLED_SCHEMA = "line_no bigint, uid string, uname string, gender string, addr string"


def tagged_union(people: DataFrame, updates: DataFrame) -> DataFrame:
    """One stream carrying both inputs, each row tagged with its kind."""
    p = people.select(F.lit("person").alias("kind"), "line_no", "received_at", "line",
                      *[F.lit(None).cast(t).alias(c) for c, t in
                        (("code", "int"), ("label", "string"), ("version", "bigint"), ("updated_at", "timestamp"))])
    u = updates.select(F.lit("code").alias("kind"), *[F.lit(None).cast(t).alias(c) for c, t in
                       (("line_no", "bigint"), ("received_at", "timestamp"), ("line", "string"))],
                       "code", "label", "version", "updated_at")
    return p.unionByName(u)


def run_gender_lookup_stream(people: DataFrame, updates: DataFrame, run: str, longest_wait: str = "1 hour") -> None:
    """Label each person with the code label in force on arrival, once no earlier update can still come.

    A person waits until the update feed has published something later than the
    person's arrival, or until people have arrived for ``longest_wait`` after
    it, since a quiet feed says nothing.  So an update that is delivered late
    still counts, if it is no later than that.  Labels once written are never
    revised.  The updates and the waiting people are carried from batch to
    batch; updates are few, and Spark broadcasts them while they are small.
    """
    lookup = Carried(f"{run}/updates", CODE_SCHEMA)
    waiting = Carried(f"{run}/waiting", WAITING_SCHEMA)
    clock = Carried(f"{run}/clock", "people timestamp, feed timestamp")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        updates_now = batch.where(F.col("kind") == "code").select("code", "label", "version", "updated_at")
        arrived = parse_person_lines(batch.where(F.col("kind") == "person").select("line_no", "received_at", "line"))
        lookup.after(lookup.before(spark, batch_id).unionByName(updates_now), batch_id)
        times = batch.select(F.col("received_at").alias("people"), F.col("updated_at").alias("feed"))
        clock.after(clock.before(spark, batch_id).unionByName(times).agg(F.max("people").alias("people"),
                                                                         F.max("feed").alias("feed")), batch_id)
        now = clock.before(spark, batch_id + 1).first()
        people_now = waiting.before(spark, batch_id).unionByName(
            arrived.where(F.col("reason").isNull()).select("line_no", "received_at", "uid", "uname", "code", "addr"))
        settled = F.coalesce(F.col("received_at") < F.greatest(
            F.lit(now["feed"]), F.lit(now["people"]).cast("timestamp") - F.expr(f"INTERVAL {longest_wait}")), F.lit(False))
        known = lookup.before(spark, batch_id + 1)
        labelled = labels_in_force(people_now.where(settled), known).select(*PERSON_COLUMNS)
        write_batch(labelled, f"{run}/out", batch_id)
        waiting.after(people_now.where(~settled), batch_id)
        batch.unpersist()

    drain(tagged_union(people, updates).writeStream.foreachBatch(step), f"{run}/checkpoint")


def labelled_people(spark: SparkSession, run: str, ended: bool = False) -> DataFrame:
    """The labels written so far; with ``ended``, also those of people who still wait, as no further update comes."""
    out = read_output(spark, f"{run}/out", f"{LABELLED_SCHEMA}, batch_id long").drop("batch_id")
    if not ended:
        return out
    return out.unionByName(labels_in_force(last_state(spark, f"{run}/waiting", WAITING_SCHEMA),
                                           last_state(spark, f"{run}/updates", CODE_SCHEMA)).select(*PERSON_COLUMNS))


def gender_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    run = run_folder(spark, "gender_lookup_stream")
    run_gender_lookup_stream(stream_table(spark, data_dir, "person_lines"), stream_table(spark, data_dir, "gender_codes"), run)
    return labelled_people(spark, run, ended=True)


# ---- native event-time windows ----------------------------------------------------------------------

def run_event_time_counts(lines: DataFrame, out: str, checkpoint: str, size: str = "2 seconds",
                          delay: str = "2 seconds") -> None:
    """Timed reports per date and event-time window with Spark's own watermark.

    Every micro-batch writes the windows that it changed, so windows still open
    when the input ends are there too.  Spark advances the watermark between
    micro-batches and drops rows that arrive for a window whose end it has
    passed by ``delay``.  The exact per-row rule is
    :func:`rivulet.plans.lateness.table_tumble_count`.
    """
    use_utc(lines.sparkSession)
    parsed = parse_report_lines(lines).where(F.col("reason").isNull() & has_event_time())
    timed = parsed.select("dt", F.timestamp_millis("event_ms").alias("t"))
    counts = (timed.withWatermark("t", delay).groupBy("dt", F.window("t", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("reports")))
    rows = counts.select("dt", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "reports")
    drain(rows.writeStream.outputMode("update").foreachBatch(versioned_sink(out)), checkpoint)


def table_tumble_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2-second report-count windows as a native streaming aggregation."""
    run = run_folder(spark, "table_tumble_count_stream")
    run_event_time_counts(stream_table(spark, data_dir, "report_lines"), f"{run}/out", f"{run}/checkpoint")
    schema = "dt string, window_start timestamp, window_end timestamp, reports bigint"
    return latest_per_key(spark, f"{run}/out", ["dt", "window_start"], schema)


def run_two_input_windows(first: DataFrame, second: DataFrame, out: str, checkpoint: str,
                          size: str = "3 seconds", delay: str = "10 seconds") -> None:
    """3-second window sums per province over two report streams, each with its own watermark.

    Spark tracks one watermark per input and, under the default
    ``multipleWatermarkPolicy=min``, closes windows by the slower input.  Every
    micro-batch writes the windows that it changed.
    """
    spark = first.sparkSession
    use_utc(spark)
    if spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy", "min") != "min":
        spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")

    def timed(lines: DataFrame) -> DataFrame:
        parsed = parse_report_lines(lines).where(F.col("reason").isNull() & has_event_time())
        return parsed.select("province", "adds", F.timestamp_millis("event_ms").alias("t")).withWatermark("t", delay)

    both = timed(first).unionByName(timed(second))
    sums = both.groupBy("province", F.window("t", size).alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("adds").cast("bigint")).alias("adds"))
    rows = sums.select("province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "lines", "adds")
    drain(rows.writeStream.outputMode("update").foreachBatch(versioned_sink(out)), checkpoint)


def two_input_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines split into even and odd line numbers as two inputs."""
    run = run_folder(spark, "two_input_windows_stream")
    lines = stream_table(spark, data_dir, "report_lines")
    run_two_input_windows(lines.where(F.col("line_no") % 2 == 0), lines.where(F.col("line_no") % 2 == 1),
                          f"{run}/out", f"{run}/checkpoint")
    schema = "province string, window_start timestamp, window_end timestamp, lines bigint, adds bigint"
    return latest_per_key(spark, f"{run}/out", ["province", "window_start"], schema)
