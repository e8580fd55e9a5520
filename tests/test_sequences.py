"""Sequence patterns with wrong clocks and late events, in one batch and in many, against a plain search."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rivulet.plans import patterns
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming import jobs_sql, sequences
from tests.compare import assert_same

START = dt.datetime(2026, 11, 1)


def made_up_events(seed: int, count: int = 400) -> list[tuple]:
    """Made-up events of three sources, a few seconds apart, some out of order, some with a clock a year or a minute off."""
    rng, rows = random.Random(seed), []
    for seq in range(count):
        wrong = rng.choice([365 * 86400, -365 * 86400, -90, 90]) if rng.random() < 0.02 else rng.choice([0, 0, 0, -8])
        name = rng.choice(["start", "middle", "end", "scroll", "End"])
        rows.append((seq, seq % 7 // 3, START + dt.timedelta(seconds=seq + wrong), seq, name, rng.choice([1.0, 5.0, 7.5]),
                     rng.choice([None, 2.0])))
    return rows


def plain_matches(rows: list[tuple]) -> set[tuple]:
    found = set()
    for a in rows:
        for c in rows:
            if a[4] == "start" and c[4] == "end" and a[1] == c[1] and a[0] < c[0] and (c[2] - a[2]).total_seconds() < 10:
                found |= {(a[0], b[0], c[0]) for b in rows[a[0] + 1:c[0]] if b[1] == a[1] and b[5] >= 5}
    return found


def keys(frame) -> list[tuple]:
    return sorted(tuple(row) for row in frame.select("start_seq", "middle_seq", "end_seq").collect())


@pytest.mark.parametrize("block_rows", [16, 1 << 20])
def test_matches_with_wrong_clocks(spark, block_rows):
    rows = made_up_events(1)
    events = spark.createDataFrame(rows, SCHEMAS["pattern_events"]).withColumn("t", F.unix_micros("event_ts"))
    assert keys(patterns.start_priced_end(events, block_rows)) == sorted(plain_matches(rows))


def test_an_event_a_year_ahead_leaves_other_pairs_alone(spark):
    """The rows that meet in the joins stay in proportion to the matches."""
    rows = [(n, 1, START + dt.timedelta(seconds=5 * n), n, "start" if n % 2 else "end", 9.0, None) for n in range(2000)]
    rows[0] = (0, 1, START + dt.timedelta(days=365), 0, "start", 9.0, None)
    events = patterns.with_steps_passed(
        spark.createDataFrame(rows, SCHEMAS["pattern_events"]).withColumn("t", F.unix_micros("event_ts")),
        "source_id", patterns.IS_START, patterns.IS_PRICED, 1 << 20)
    pairs = patterns.start_end_pairs(events, "source_id", patterns.IS_START, patterns.IS_END, patterns.WITHIN_US, 1 << 20)
    assert pairs.where("a_seq = 0").count() == 999 and pairs.where("a_seq > 0").count() == 999


def test_stream_matches_duckdb(spark, scale_dirs):
    for folder in scale_dirs:
        assert_same(sequences.pattern_matches_stream(spark, folder), jobs_sql.PATTERN_MATCHES_STREAM_SQL, folder)


@pytest.mark.parametrize("cuts", [[400], [1, 90, 91, 260, 400]])
def test_matches_and_late_events_do_not_depend_on_batches(spark, tmp_path, cuts):
    rows, run = made_up_events(2), f"file://{tmp_path}/run"
    latest: dict[int, dt.datetime] = {}
    in_time, late = [], []
    for row in rows:
        (late if (latest.get(row[1], row[2]) - row[2]).total_seconds() > 60 else in_time).append(row)
        latest[row[1]] = max(latest.get(row[1], row[2]), row[2])
    for first, last in zip([0, *cuts], cuts):
        (spark.createDataFrame(rows[first:last], SCHEMAS["pattern_events"]).coalesce(1)
         .write.parquet(f"file://{tmp_path}/feed/{last}"))
        sequences.run_pattern_matches(spark.readStream.schema(SCHEMAS["pattern_events"]).parquet(f"file://{tmp_path}/feed/*"), run)
    by_place = {row[0]: row for row in in_time}
    gone = (-1, -1, START, 0, "", 0.0, None)
    expected = plain_matches([by_place.get(seq, gone) for seq in range(len(rows))])
    assert keys(sequences.matches(spark, run)) == sorted(expected)
    assert sorted(row["seq"] for row in sequences.late_events(spark, run).collect()) == [row[0] for row in late]
    assert late and expected
