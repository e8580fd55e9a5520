"""Temperature and people jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from rivulet.plans import people, people_sql, temperature, temperature_sql
from tests.compare import assert_same

CASES = [
    (temperature, "parse_temp_lines", temperature_sql.PARSE_TEMP_LINES_SQL),
    (temperature, "per_partition_parse", temperature_sql.PER_PARTITION_PARSE_SQL),
    (temperature, "routed_readings", temperature_sql.TEMPERATURE_ROUTING_SQL),
    (temperature, "temperature_union", temperature_sql.TEMPERATURE_UNION_SQL),
    (temperature, "temperature_messages", temperature_sql.TEMPERATURE_MESSAGES_SQL),
    (temperature, "abnormal_readings_hourly", temperature_sql.ABNORMAL_READINGS_HOURLY_SQL),
    (people, "gender_lookup_batch", people_sql.GENDER_LOOKUP_BATCH_SQL),
    (people, "gender_lookup_as_of", people_sql.GENDER_LOOKUP_AS_OF_SQL),
    (people, "gender_counts_daily", people_sql.GENDER_COUNTS_DAILY_SQL),
    (people, "gender_lookup_cached_file", people_sql.GENDER_LOOKUP_CACHED_FILE_SQL),
    (people, "custom_map_with_setup", people_sql.CUSTOM_MAP_WITH_SETUP_SQL),
    (people, "person_code_join", people_sql.PERSON_CODE_JOIN_SQL),
    (people, "replicate_rows", people_sql.REPLICATE_ROWS_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, mod, name, sql):
    for d in scale_dirs:
        assert_same(getattr(mod, name)(spark, d), sql, d)


def test_quantiles_rank_within_one_percent(spark, small_dir):
    got = {r.location: r for r in temperature.temperature_quantiles_by_location(spark, small_dir).collect()}
    temps = {}
    for r in temperature.parse_temp_lines(spark, small_dir).collect():
        temps.setdefault(r.location, []).append(r.temp)
    assert set(got) == set(temps)
    for loc, values in temps.items():
        values.sort()
        n = len(values)
        assert got[loc].readings == n
        for q, v in ((0.5, got[loc].p50), (0.95, got[loc].p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (loc, v)
            lo, hi = min(ranks), max(ranks)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (loc, q, v, lo, hi, target)
