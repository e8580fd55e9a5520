"""Report window jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from rivulet.plans import report_windows, report_windows_sql
from tests.compare import assert_same

CASES = [
    ("province_tumbling_add_sum", report_windows_sql.PROVINCE_TUMBLING_ADD_SUM_SQL),
    ("province_sliding_add_sum", report_windows_sql.PROVINCE_SLIDING_ADD_SUM_SQL),
    ("window_max_add_row", report_windows_sql.WINDOW_MAX_ADD_ROW_SQL),
    ("window_mean_adds", report_windows_sql.WINDOW_MEAN_ADDS_SQL),
    ("window_int_mean_sliding", report_windows_sql.WINDOW_INT_MEAN_SLIDING_SQL),
    ("window_early_fire", report_windows_sql.WINDOW_EARLY_FIRE_SQL),
    ("province_event_sessions", report_windows_sql.PROVINCE_EVENT_SESSIONS_SQL),
    ("province_ingest_sessions", report_windows_sql.PROVINCE_INGEST_SESSIONS_SQL),
    ("custom_mergeable_mean", report_windows_sql.CUSTOM_MERGEABLE_MEAN_SQL),
    ("custom_window_function", report_windows_sql.CUSTOM_WINDOW_FUNCTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(report_windows, name)(spark, d), sql, d)


def test_user_function_gets_each_group_whole(spark):
    rows = spark.range(0, 3000, numPartitions=3).selectExpr("IF(id < 1000, NULL, id % 700) AS k", "-id AS v")
    found = report_windows.apply_to_groups(rows, ["k"], lambda key, group: (int(group["v"].sum()), len(group["v"])),
                                           {"total": "long", "n": "long"})
    wanted = rows.groupBy("k").agg({"v": "sum", "*": "count"}).select("k", "sum(v)", "count(1)")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, wanted.collect())))


@pytest.mark.parametrize("name", ["custom_window_function", "custom_mergeable_mean"])
def test_windows_reach_python_many_at_a_time(spark, small_dir, capsys, name):
    getattr(report_windows, name)(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan
