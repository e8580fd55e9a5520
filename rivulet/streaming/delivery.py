"""Streaming delivery of case reports: a message for every change of a total, an archive of raw lines, job-wide counters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.records import parse_report_lines, rejected
from rivulet.session import read_output, run_folder, use_utc
from rivulet.sources.tables import stream_table
from rivulet.streaming.carry import Carried, running_totals
from rivulet.streaming.runner import drain
from rivulet.streaming.sinks import write_batch

#: An archive file is closed once it holds so many bytes, and at the end of its micro-batch.
ARCHIVE_FILE_BYTES = 128 << 20
MESSAGES = "line_no bigint, dt string, province string, payload string, value binary, timestamp timestamp"
COUNTERS = "adds_total bigint, possibles_total bigint"
REJECTED = "line_no bigint, line string, reason string"


def run_total_changes(lines: DataFrame, run: str, publish: Callable[[DataFrame, int], None] | None = None) -> None:
    """Publish one message per valid report line with the totals of its date and province up to that line.

    Lines must arrive in ``line_no`` order from batch to batch; within a batch
    their order does not matter.  Under ``run`` each batch stores, by its id,
    its messages (``topic``), rejected lines (``quarantine``) and the sums of
    its lines (``counters``), so that a batch run again replaces its own rows.
    ``publish`` delivers the messages elsewhere instead, for instance
    :func:`rivulet.streaming.sinks.kafka_sink`, at least once.
    """
    totals = Carried(f"{run}/totals", "dt string, province string, adds_total bigint, possibles_total bigint")
    publish = publish or (lambda messages, batch_id: write_batch(messages, f"{run}/topic", batch_id))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_report_lines(batch.select("line_no", "line")).persist()
        write_batch(rejected(parsed, "line_no"), f"{run}/quarantine", batch_id)
        rows = parsed.where("reason is null").select("line_no", "dt", "province", "adds", "possibles")
        changes, after = running_totals(rows, totals.before(spark, batch_id), ["dt", "province"], "line_no",
                                        {"adds_total": "adds", "possibles_total": "possibles"})
        # The last stage counts every line once, also if its tasks are tried again.
        seen = Observation()
        changes = changes.observe(seen, F.sum("adds").alias("adds_total"), F.sum("possibles").alias("possibles_total"))
        payload = F.concat_ws("_", "dt", "province", F.col("adds_total").cast("string"),
                              F.col("possibles_total").cast("string"))
        publish(changes.select("line_no", "dt", "province", payload.alias("payload"),
                               F.encode(payload, "UTF-8").alias("value"), F.current_timestamp().alias("timestamp")), batch_id)
        counted = seen.get
        write_batch(spark.createDataFrame([(counted["adds_total"] or 0, counted["possibles_total"] or 0)], COUNTERS),
                    f"{run}/counters", batch_id)
        totals.after(after, batch_id)
        parsed.unpersist()

    drain(lines.writeStream.foreachBatch(step), f"{run}/checkpoint/totals")


def published_messages(spark: SparkSession, run: str) -> DataFrame:
    return read_output(spark, f"{run}/topic", f"{MESSAGES}, batch_id long").drop("batch_id")


def job_counters(spark: SparkSession, run: str) -> DataFrame:
    """Sums of adds and possibles over all lines that the job has delivered so far, over all its restarts."""
    rows = read_output(spark, f"{run}/counters", f"{COUNTERS}, batch_id long")
    return rows.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("adds_total", "possibles_total")])


def with_file_numbers(lines: DataFrame, most_bytes: int = ARCHIVE_FILE_BYTES) -> DataFrame:
    """Add ``file``: which file of its task and ``bucket`` a line goes to, if each is closed at ``most_bytes``."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[str, int] = {}
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("value")), 0).to_numpy().astype(np.int64) + 1
            coded = batch.column("bucket").dictionary_encode()
            codes, files = coded.indices.to_numpy(zero_copy_only=False), np.zeros(batch.num_rows, np.int32)
            for code, bucket in enumerate(coded.dictionary.to_pylist()):
                own = codes == code
                ends = before.get(bucket, 0) + np.cumsum(sizes[own])
                files[own] = (ends - sizes[own]) // most_bytes
                before[bucket] = int(ends[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(files)], ["value", "bucket", "file"])

    return lines.select("value", "bucket").mapInArrow(number, "value string, bucket string, file int")


def archive_writer(lines: DataFrame, out: str, most_bytes: int = ARCHIVE_FILE_BYTES):
    """Writer of all raw lines as text, in one folder per UTC hour of ``received_at`` (``yyyyMMddHH``).

    The files of a micro-batch are closed with it, so with a trigger of ten
    seconds no file stays open longer or waits for further lines.  Spark's log
    of finished files in ``out`` keeps a restart from losing or repeating lines.
    """
    hour = F.coalesce(F.date_format("received_at", "yyyyMMddHH"), F.lit("unknown"))
    rows = with_file_numbers(lines.select(F.col("line").alias("value"), hour.alias("bucket")), most_bytes)
    return rows.writeStream.format("text").option("path", out).partitionBy("bucket", "file")


def archived_lines(spark: SparkSession, out: str) -> DataFrame:
    """``(bucket, line)`` of an archive."""
    schema = "value string, bucket string, file string"
    # Without any line there are no folders that name a bucket.
    found = read_output(spark, out, "value string", "text")
    rows = read_output(spark, out, schema, "text") if "bucket" in found.columns else spark.createDataFrame([], schema)
    return rows.select("bucket", F.col("value").alias("line"))


def report_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all report lines: messages, archive, quarantine and counters; the result is the messages."""
    use_utc(spark)
    run = run_folder(spark, "report_delivery")
    drain(archive_writer(stream_table(spark, data_dir, "report_lines"), f"{run}/archive"), f"{run}/checkpoint/archive")
    run_total_changes(stream_table(spark, data_dir, "report_lines"), run)
    return published_messages(spark, run).select("line_no", "dt", "province", "payload")


def report_totals_to_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every change of a total; the result is the last payload of each date and province."""
    run = run_folder(spark, "report_totals_to_queue")
    run_total_changes(stream_table(spark, data_dir, "report_lines"), run)
    return published_messages(spark, run).groupBy("dt", "province").agg(F.max_by("payload", "line_no").alias("payload"))


def report_lines_hourly_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw report lines and read them back."""
    use_utc(spark)
    run = run_folder(spark, "report_lines_hourly_text")
    drain(archive_writer(stream_table(spark, data_dir, "report_lines"), f"{run}/out"), f"{run}/checkpoint")
    return archived_lines(spark, f"{run}/out")
