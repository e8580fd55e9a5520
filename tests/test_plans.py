"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rivulet.operators.running import running
from rivulet.operators.sessions import sessionize
from rivulet.plans import behavior, lateness, patterns, people, report_windows, reports, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_builtin_jobs_have_no_python_stage(spark, small_dir):
    for df in (behavior.hourly_pv_uv(spark, small_dir), reports.running_report_totals(spark, small_dir),
               words.word_count_changelog(spark, small_dir), reports.province_add_rank(spark, small_dir)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_lookup_is_broadcast(spark, small_dir):
    plan = plan_of(people.gender_lookup_batch(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_running_aggregate_never_partitions_by_key_alone(spark):
    # one key holds every row (made-up skew for the test)
    df = spark.range(0, 5000).select(F.lit("hot").alias("k"), F.col("id").alias("seq"), F.lit(1).alias("v"))
    out = running(df, ["k"], ["seq"], F.floor(F.col("seq") / 500), {"s": ("sum", F.col("v"))})
    plan = plan_of(out)
    windows = re.findall(r"windowspecdefinition\(([^)]*?)(?:, specifiedwindowframe|\))", plan)
    row_windows = [w for w in windows if "seq" in w]
    assert row_windows and all("_rv_blk" in w for w in row_windows), windows
    assert sorted(r.s for r in out.collect()) == list(range(1, 5001))


def scans(df) -> int:
    """Table scans that the finished plan really runs; reused shuffles are listed without their input."""
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    return len(re.findall(r"FileScan", final))


@pytest.mark.parametrize("job", [
    reports.running_report_totals, reports.running_min_max_per_province, reports.report_totals_changelog,
    lateness.watermark_trace, lateness.late_drop_windows, patterns.pattern_any_match_counts,
    patterns.pattern_next_then_first, behavior.behavior_watermark_by_partition,
    report_windows.province_event_sessions], ids=lambda job: job.__name__)
def test_running_jobs_read_their_input_once(spark, small_dir, job):
    assert scans(job(spark, small_dir)) == 1


@pytest.mark.parametrize("step,sessions", [(60, 1), (7200, 3000)])
def test_sessions_split_a_hot_key(spark, step, sessions):
    # made-up activity of one very busy user, dense and sparse
    df = spark.range(0, 3000).select(F.lit("u").alias("user"), F.timestamp_seconds(F.col("id") * step).alias("t"))
    out = sessionize(df, ["user"], "t", 1800, {"n": F.lit(1)})
    windows = re.findall(r"windowspecdefinition\(([^)]*?)(?:, specifiedwindowframe|\))", plan_of(out))
    assert all("_rv_blk" in w for w in windows if "_ss_time" in w)
    rows = out.collect()
    assert len(rows) == sessions and sum(r.n for r in rows) == 3000
