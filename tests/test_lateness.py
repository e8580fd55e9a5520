"""Watermark and late-data jobs against DuckDB SQL, and the late-data fixture."""

from __future__ import annotations

import pytest

from rivulet.plans import lateness, lateness_sql
from tests.compare import assert_same

CASES = [
    ("watermark_trace", lateness_sql.WATERMARK_TRACE_SQL),
    ("window_first_last_bounds", lateness_sql.WINDOW_FIRST_LAST_BOUNDS_SQL),
    ("late_drop_windows", lateness_sql.LATE_DROP_WINDOWS_SQL),
    ("late_allowed_refire", lateness_sql.LATE_ALLOWED_REFIRE_SQL),
    ("late_side_output", lateness_sql.LATE_SIDE_OUTPUT_SQL),
    ("watermark_min_of_inputs", lateness_sql.WATERMARK_MIN_OF_INPUTS_SQL),
    ("table_tumble_count", lateness_sql.TABLE_TUMBLE_COUNT_SQL),
    ("table_slide_count", lateness_sql.TABLE_SLIDE_COUNT_SQL),
    ("sql_tumble_sum", lateness_sql.SQL_TUMBLE_SUM_SQL),
    ("sql_hop_sum", lateness_sql.SQL_HOP_SUM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(lateness, name)(spark, d), sql, d)


@pytest.mark.parametrize("name", ["late_allowed_refire", "watermark_min_of_inputs", "table_slide_count"])
def test_small_blocks(spark, small_dir, name):
    assert_same(getattr(lateness, name)(spark, small_dir, block_rows=5), dict(CASES)[name], small_dir)
