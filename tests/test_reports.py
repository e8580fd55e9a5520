"""Report-line jobs against independent DuckDB SQL over the raw lines."""

from __future__ import annotations

import pytest

from rivulet.plans import reports, reports_sql
from tests.compare import assert_same

CASES = [
    ("parse_report_lines", reports_sql.PARSE_REPORT_LINES_SQL),
    ("table_alias_reports", reports_sql.TABLE_ALIAS_REPORTS_SQL),
    ("table_reports_adds_over_ten", reports_sql.TABLE_REPORTS_ADDS_OVER_TEN_SQL),
    ("sql_reports_adds_over_ten", reports_sql.SQL_REPORTS_ADDS_OVER_TEN_SQL),
    ("province_add_sums", reports_sql.PROVINCE_ADD_SUMS_SQL),
    ("report_sum_and_min", reports_sql.REPORT_SUM_AND_MIN_SQL),
    ("max_province_add_sum", reports_sql.MAX_PROVINCE_ADD_SUM_SQL),
    ("extreme_report_rows", reports_sql.EXTREME_REPORT_ROWS_SQL),
    ("daily_province_grid", reports_sql.DAILY_PROVINCE_GRID_SQL),
    ("first_report_per_province", reports_sql.FIRST_REPORT_PER_PROVINCE_SQL),
    ("province_add_rank", reports_sql.PROVINCE_ADD_RANK_SQL),
    ("top_adds_per_province", reports_sql.TOP_ADDS_PER_PROVINCE_SQL),
    ("report_job_counters", reports_sql.REPORT_JOB_COUNTERS_SQL),
    ("running_report_totals", reports_sql.RUNNING_REPORT_TOTALS_SQL),
    ("running_sum_per_province", reports_sql.RUNNING_SUM_PER_PROVINCE_SQL),
    ("running_min_max_per_province", reports_sql.RUNNING_MIN_MAX_PER_PROVINCE_SQL),
    ("running_extreme_row_per_province", reports_sql.RUNNING_EXTREME_ROW_PER_PROVINCE_SQL),
    ("pair_average_state", reports_sql.PAIR_AVERAGE_STATE_SQL),
    ("count_window_tumbling", reports_sql.COUNT_WINDOW_TUMBLING_SQL),
    ("count_window_sliding", reports_sql.COUNT_WINDOW_SLIDING_SQL),
    ("report_totals_changelog", reports_sql.REPORT_TOTALS_CHANGELOG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(reports, name)(spark, d), sql, d)


BLOCKED = ["running_report_totals", "running_sum_per_province", "running_min_max_per_province",
           "running_extreme_row_per_province", "pair_average_state", "count_window_tumbling",
           "count_window_sliding", "report_totals_changelog", "province_add_rank"]


@pytest.mark.parametrize("name", BLOCKED)
def test_small_blocks_give_the_same_answer(spark, small_dir, name):
    """Running aggregates split into many blocks must equal the single-window answer."""
    sql = dict(CASES)[name]
    assert_same(getattr(reports, name)(spark, small_dir, block_rows=7), sql, small_dir)
