"""Pattern jobs against brute-force DuckDB joins, and the small documented example."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.operators.running import DEFAULT_BLOCK_ROWS
from rivulet.plans import patterns, patterns_sql
from tests.compare import assert_same

CASES = [
    ("pattern_start_priced_end", patterns_sql.PATTERN_START_PRICED_END_SQL),
    ("pattern_any_match_counts", patterns_sql.PATTERN_ANY_MATCH_COUNTS_SQL),
    ("pattern_next_then_first", patterns_sql.PATTERN_NEXT_THEN_FIRST_SQL),
    ("pattern_middle_twice", patterns_sql.PATTERN_MIDDLE_TWICE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(patterns, name)(spark, d), sql, d)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_blocks(spark, small_dir, name, sql):
    assert_same(getattr(patterns, name)(spark, small_dir, block_rows=4), sql, small_dir)


def _example(spark, late_end_offset_s=0.0):
    # Made-up events for the test: (id, name, price, volume).
    rows = [(31, "start", 0.5, None), (32, "pause", 2.25, None), (33, "middle", 12.5, None), (34, "scroll", 4.75, None),
            (35, "zoom", 9.75, 40.0), (36, "end", 3.5, None)]
    base = dt.datetime(2026, 11, 1, 0, 0, 0)
    out = []
    for seq, (i, name, price, vol) in enumerate(rows):
        t = base + dt.timedelta(seconds=seq)
        if name == "end":
            t = base + dt.timedelta(seconds=late_end_offset_s)
        out.append((seq, 7, t, i, name, price, vol))
    schema = "seq bigint, source_id bigint, event_ts timestamp, id int, name string, price double, volume double"
    return spark.createDataFrame(out, schema).withColumn("t", F.unix_micros("event_ts"))


def test_documented_example(spark):
    e = _example(spark, late_end_offset_s=5.0)
    ids = {r.seq: r.id for r in e.collect()}
    got = sorted(tuple(ids[s] for s in (r.start_seq, r.middle_seq, r.end_seq))
                 for r in patterns.start_priced_end(e, DEFAULT_BLOCK_ROWS).collect())
    assert got == [(31, 33, 36), (31, 35, 36)]


def test_late_end_event_still_matches(spark):
    """An end event timestamped long before the start (a very late arrival) is inside the limit."""
    e = _example(spark, late_end_offset_s=-3600.0)
    assert patterns.start_priced_end(e, 2).count() == 2
