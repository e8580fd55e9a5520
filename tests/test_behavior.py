"""Behaviour-topic jobs against DuckDB SQL and their stated laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.plans import behavior, behavior_sql
from rivulet.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows

CASES = [
    ("decode_behavior_messages", behavior_sql.DECODE_BEHAVIOR_MESSAGES_SQL),
    ("hourly_pv_uv", behavior_sql.HOURLY_PV_UV_SQL),
    ("hourly_pv_uv_sql", behavior_sql.HOURLY_PV_UV_SQL),
    ("behavior_label_counts", behavior_sql.BEHAVIOR_LABEL_COUNTS_SQL),
    ("dedup_resent_messages", behavior_sql.DEDUP_RESENT_MESSAGES_SQL),
    ("top_items_per_category", behavior_sql.TOP_ITEMS_PER_CATEGORY_SQL),
    ("behavior_sessions", behavior_sql.BEHAVIOR_SESSIONS_SQL),
    ("view_cart_buy_sequences", behavior_sql.VIEW_CART_BUY_SEQUENCES_SQL),
    ("hourly_pv_uv_late_aware", behavior_sql.HOURLY_PV_UV_LATE_AWARE_SQL),
    ("behavior_watermark_by_partition", behavior_sql.BEHAVIOR_WATERMARK_BY_PARTITION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(behavior, name)(spark, d), sql, d)


def test_decoded_plus_failed_is_everything(spark, small_dir):
    total = read_table(spark, small_dir, "behavior_log").count()
    ok = behavior.decode_behavior_messages(spark, small_dir).count()
    bad = behavior.behavior_quarantine(spark, small_dir).count()
    assert ok + bad == total and bad > 0


def test_approx_uv_within_bound(spark, mid_dir):
    exact = {r.dt: r for r in behavior.hourly_pv_uv(spark, mid_dir).collect()}
    approx = {r.dt: r for r in behavior.hourly_pv_uv_approx(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for dt, r in exact.items():
        assert approx[dt].pv == r.pv
        assert abs(approx[dt].uv_approx - r.uv) <= max(2, 0.05 * r.uv)


def test_repartition_laws(spark, small_dir):
    n = read_table(spark, small_dir, "behavior_log").count()
    even = behavior.repartition_even(spark, small_dir)
    sizes = [r["count"] for r in even.groupBy("partition_id").count().collect()]
    assert sum(sizes) == n and max(sizes) <= 1.05 * n / 8 + 8
    by_key = behavior.repartition_by_key(spark, small_dir)
    assert by_key.groupBy("msg_key").agg(F.countDistinct("partition_id").alias("p")).where("p > 1").count() == 0
    assert by_key.count() == n
    ranged = behavior.repartition_by_range(spark, small_dir).collect()
    assert len(ranged) == n
    bounds = {}
    for r in ranged:
        lo, hi = bounds.get(r.partition_id, (r.msg_ts, r.msg_ts))
        bounds[r.partition_id] = (min(lo, r.msg_ts), max(hi, r.msg_ts))
    ids = sorted(bounds)
    assert all(bounds[a][1] <= bounds[b][0] for a, b in zip(ids, ids[1:]))
    by_part = {}
    for r in ranged:
        by_part.setdefault(r.partition_id, []).append(r)
    for rows in by_part.values():
        rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(len(rows)))
        keys = [(r.msg_ts, r.msg_partition, r.msg_offset) for r in rows]
        assert keys == sorted(keys)
    custom = behavior.repartition_custom(spark, small_dir)
    assert custom.where(F.col("partition_id") != F.pmod("msg_offset", F.lit(8))).count() == 0
    assert custom.count() == n


def test_late_aware_law(spark, small_dir):
    hourly, late = behavior.late_aware_outputs(spark, small_dir)
    decoded = behavior.decode_behavior_messages(spark, small_dir).count()
    assert hourly.agg(F.sum("pv")).first()[0] + late.count() == decoded


def test_sessions_small_salt(spark, small_dir):
    cols, rows = duckdb_rows(behavior_sql.BEHAVIOR_SESSIONS_SQL, small_dir)
    assert behavior.behavior_sessions(spark, small_dir).count() == len(rows)
