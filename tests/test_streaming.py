"""Streaming jobs: final results against DuckDB, and independence from batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from rivulet.plans import reports, reports_sql
from rivulet.sources.tables import stream_table
from rivulet.streaming import jobs, jobs_sql
from tests.compare import assert_same

CASES = [
    ("read_queue_strings", jobs_sql.READ_QUEUE_STRINGS_SQL),
    ("hourly_pv_uv_to_db", jobs_sql.HOURLY_PV_UV_TO_DB_SQL),
    ("report_totals_to_db", jobs_sql.REPORT_TOTALS_TO_DB_SQL),
    ("report_totals_to_kv", jobs_sql.REPORT_TOTALS_TO_KV_SQL),
    ("report_totals_to_index", jobs_sql.REPORT_TOTALS_TO_INDEX_SQL),
    ("report_rows_to_daily_parquet", jobs_sql.REPORT_ROWS_TO_DAILY_PARQUET_SQL),
    ("temperature_routing", jobs_sql.TEMPERATURE_ROUTING_STREAM_SQL),
    ("table_reports_adds_over_ten_stream", jobs_sql.TABLE_REPORTS_ADDS_OVER_TEN_STREAM_SQL),
    ("word_count_stream", jobs_sql.WORD_COUNT_STREAM_SQL),
    ("long_word_count_stream", jobs_sql.LONG_WORD_COUNT_STREAM_SQL),
    ("custom_keyed_state", jobs_sql.CUSTOM_KEYED_STATE_SQL),
    ("running_sums_to_files", jobs_sql.RUNNING_SUMS_TO_FILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(jobs, name)(spark, d), sql, d)


def _deliver(src_dir: str, name: str, order_col: str, parts: int, dest: str, first: int, last: int) -> None:
    """Write slices ``first..last`` of a table, in order, as separate files (input made for the test)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order_col)
    n = table.num_rows
    for k in range(first, last + 1):
        lo, hi = n * k // parts, n * (k + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(dest, f"{name}_{k:03d}.parquet"))
        time.sleep(1.1)


@pytest.mark.parametrize("kind", ["pairs", "words"])
def test_batches_and_restart(spark, small_dir, kind):
    stage = tempfile.mkdtemp(prefix="deliveries-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    table, order = {"pairs": ("report_lines", "line_no"), "words": ("text_lines", "line_id")}[kind]
    parts = 5

    def run_once():
        src = stream_table(spark, stage, table, max_files_per_trigger=1)
        if kind == "pairs":
            jobs.run_pair_average(src, run, rows_per_call=8)
        else:
            jobs.run_word_count(src, f"{run}/out", f"{run}/ckpt")

    _deliver(small_dir, table, order, parts, stage, 0, 2)
    run_once()
    _deliver(small_dir, table, order, parts, stage, 3, parts - 1)
    run_once()
    if kind == "pairs":
        assert_same(jobs.pair_averages(spark, run), reports_sql.PAIR_AVERAGE_STATE_SQL, small_dir)
    else:
        assert_same(jobs.current_word_counts(spark, f"{run}/out"), jobs_sql.WORD_COUNT_STREAM_SQL, small_dir)


def test_running_sums_continue_after_a_restart(spark, small_dir, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    for first, last in ((0, 1), (2, 2)):
        _deliver(small_dir, "report_lines", "line_no", 3, str(feed), first, last)
        jobs.run_running_sums_to_files(stream_table(spark, str(feed), "report_lines", max_files_per_trigger=1), f"{tmp_path}/run")
    found = spark.read.schema("province string, running_adds bigint, batch_id long").csv(f"{tmp_path}/run/csv").drop("batch_id")
    assert_same(found, jobs_sql.RUNNING_SUMS_TO_FILES_SQL, small_dir)


def test_a_busy_key_is_handled_in_blocks(spark, tmp_path):
    """No call of the user function gets more rows of a key than one block has."""
    from rivulet.streaming.stateful import apply_with_state

    rows = spark.range(1000).selectExpr("'busy' AS key", "id")

    def place(state, row, number):
        state.update((state.value or 0) + 1)
        yield number, state.value

    found = apply_with_state(rows, "key", "id", place, 3, "key string, number bigint, seen bigint", f"file://{tmp_path}", 0, 100).collect()
    assert sorted(row["number"] for row in found) == list(range(1, 1000)) and max(row["seen"] for row in found) == 99


def test_batch_pair_average_agrees(spark, small_dir):
    assert reports.pair_average_state(spark, small_dir).count() == jobs.custom_keyed_state(spark, small_dir).count()


def test_native_event_time_windows(spark, small_dir):
    """One micro-batch drops nothing, and windows still open at the end of the input are there."""
    from pyspark.sql import functions as F

    got = jobs.table_tumble_count_stream(spark, small_dir)
    timed = reports.reports(spark, small_dir).where(F.col("event_ms").isNotNull())
    full = (timed.groupBy("dt", (F.floor(F.col("event_ms") / 2000) * 2000).alias("ws")).count()
            .select("dt", F.timestamp_millis("ws").alias("window_start"), F.col("count").alias("reports")))
    mine = got.select("dt", "window_start", "reports")
    assert mine.count() > 0
    assert mine.exceptAll(full).count() == 0 and full.exceptAll(mine).count() == 0


def test_native_two_input_windows(spark, small_dir):
    """One micro-batch drops nothing, and windows still open at the end of the input are there."""
    from pyspark.sql import functions as F

    got = jobs.two_input_windows_stream(spark, small_dir)
    timed = reports.reports(spark, small_dir).where(F.col("event_ms").isNotNull())
    full = (timed.groupBy("province", (F.floor(F.col("event_ms") / 3000) * 3000).alias("ws"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("adds").cast("bigint").alias("adds"))
            .select("province", F.timestamp_millis("ws").alias("window_start"), "lines", "adds"))
    mine = got.select("province", "window_start", "lines", "adds")
    assert mine.count() > 0
    assert mine.exceptAll(full).count() == 0 and full.exceptAll(mine).count() == 0
