"""Report delivery: one message per change, whatever the deliveries and restarts; rolled archive files; job counters."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.plans import reports
from rivulet.session import path_exists
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import delivery, jobs_sql
from rivulet.streaming.carry import Carried, running_totals
from rivulet.streaming.runner import drain, follow
from tests.compare import assert_same


def deliver(source: str, name: str, order: str, parts: range, of: int, folder) -> None:
    """Write slices of a table, in order, as separate files."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by(order)
    for part in parts:
        low, high = table.num_rows * part // of, table.num_rows * (part + 1) // of
        pq.write_table(table.slice(low, high - low), str(folder / f"{name}_{part:03d}.parquet"))
        time.sleep(1.1)


@pytest.mark.parametrize("query,sql", [("report_delivery_stream", jobs_sql.REPORT_DELIVERY_STREAM_SQL),
                                       ("report_totals_to_queue", jobs_sql.REPORT_TOTALS_TO_QUEUE_SQL),
                                       ("report_lines_hourly_text", jobs_sql.REPORT_LINES_HOURLY_TEXT_SQL)])
def test_matches_duckdb(spark, scale_dirs, query, sql):
    for folder in scale_dirs:
        assert_same(getattr(delivery, query)(spark, folder), sql, folder)


def test_every_change_is_published_once_over_batches_a_crash_and_a_restart(spark, small_dir, tmp_path):
    run, feed = f"file://{tmp_path}/run", tmp_path / "feed"
    feed.mkdir()
    stream = lambda: stream_table(spark, str(feed), "report_lines", max_files_per_trigger=1)
    deliver(small_dir, "report_lines", "line_no", range(2), 5, feed)
    delivery.run_total_changes(stream(), run)

    # The next batch is stored but never committed, as if the job died right after it.
    deliver(small_dir, "report_lines", "line_no", range(2, 3), 5, feed)
    delivery.run_total_changes(stream(), run)
    os.remove(tmp_path / "run/checkpoint/totals/commits/2")
    crc = tmp_path / "run/checkpoint/totals/commits/.2.crc"
    if crc.exists():
        os.remove(crc)

    deliver(small_dir, "report_lines", "line_no", range(3, 5), 5, feed)
    delivery.run_total_changes(stream(), run)
    messages = delivery.published_messages(spark, run)
    assert_same(messages.select("line_no", "dt", "province", "payload"), jobs_sql.REPORT_DELIVERY_STREAM_SQL, small_dir)
    assert messages.where("timestamp is null or decode(value, 'UTF-8') != payload").isEmpty()
    assert delivery.job_counters(spark, run).collect() == reports.report_job_counters(spark, small_dir).collect()
    rejected = spark.read.parquet(f"{run}/quarantine").select("line_no", "line", "reason")
    assert sorted(rejected.collect()) == sorted(reports.report_line_quarantine(spark, small_dir).collect())


def test_a_running_archive_closes_its_files_and_survives_a_restart(spark, small_dir, tmp_path):
    feed, out, checkpoint = tmp_path / "feed", f"file://{tmp_path}/archive", f"file://{tmp_path}/checkpoint"
    feed.mkdir()
    writer = lambda: delivery.archive_writer(stream_table(spark, str(feed), "report_lines"), out, most_bytes=2000)
    deliver(small_dir, "report_lines", "line_no", range(2), 3, feed)
    query = follow(writer(), checkpoint, "1 second")
    query.processAllAvailable()
    query.stop()
    deliver(small_dir, "report_lines", "line_no", range(2, 3), 3, feed)
    drain(writer(), checkpoint)
    assert_same(delivery.archived_lines(spark, out), jobs_sql.REPORT_LINES_HOURLY_TEXT_SQL, small_dir)
    longest = read_table(spark, small_dir, "report_lines").agg(F.max(F.octet_length("line"))).first()[0]
    files = [path for path in (tmp_path / "archive").rglob("part-*")]
    assert files and max(path.stat().st_size for path in files) <= 2000 + longest + 1


def test_files_are_numbered_by_the_bytes_before_each_line(spark):
    rows = [("a" * 9, "h1"), ("b" * 9, "h1"), ("c", "h2"), (None, "h1"), ("d" * 30, "h1"), ("e", "h1"), ("f", "h1")]
    lines = spark.createDataFrame(rows, "value string, bucket string").coalesce(1)
    found = [(row["value"] or "")[:1] + str(row["file"]) for row in delivery.with_file_numbers(lines, 20).collect()]
    assert found == ["a0", "b0", "c0", "1", "d1", "e2", "f2"]


def test_busy_keys_are_summed_in_blocks_and_old_states_removed(spark, tmp_path):
    table = Carried(f"file://{tmp_path}/totals", "key string, total long")
    found = []
    for batch in range(4):
        rows = spark.createDataFrame([(10 * batch + n, "busy" if n else "rare", 1) for n in range(10)], "n long, key string, x int")
        per_row, after = running_totals(rows, table.before(spark, batch), ["key"], "n", {"total": "x"})
        found += [(row["n"], row["total"]) for row in per_row.collect()]
        table.after(after, batch)
    assert dict(found) == {n: n // 10 + 1 if n % 10 == 0 else n - n // 10 for n in range(40)}
    assert [path_exists(spark, f"file://{tmp_path}/totals/batch_id={n:012d}") for n in range(4)] == [False, False, True, True]
