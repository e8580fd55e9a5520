"""Sessions and running sums against pure-Python models on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.running import running
from rivulet.operators.sessions import sessionize

EPOCH = dt.datetime(2026, 11, 1)
# generated events: (key, second offset); key "hot" dominates by construction
events = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 200)),
                  min_size=1, max_size=60)


def sessions_model(rows, gap):
    out = []
    for key in sorted({k for k, _ in rows}):
        times = sorted(t for k, t in rows if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev <= gap:
                n += 1
            else:
                out.append((key, start, prev + gap, n))
                start, n = t, 1
            prev = t
        out.append((key, start, prev + gap, n))
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_sessions_match_model(spark, rows):
    df = spark.createDataFrame([(k, i, EPOCH + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(rows)],
                               "k string, id long, t timestamp")
    got = sessionize(df, ["k"], "t", 10, {"n": F.lit(1).cast("bigint")}, block_seconds=7).collect()
    mine = sorted((r.k, int((r.session_start - EPOCH).total_seconds()), int((r.session_end - EPOCH).total_seconds()),
                   r.n) for r in got)
    assert mine == sessions_model(rows, 10)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_running_sums_match_model(spark, rows):
    df = spark.createDataFrame([(k, i, t) for i, (k, t) in enumerate(rows)], "k string, seq long, v long")
    got = running(df, ["k"], ["seq"], F.floor(F.col("seq") / 7), {"s": ("sum", F.col("v")),
                                                                  "lo": ("min", F.col("v"))}).collect()
    totals, lows, expected = {}, {}, {}
    for i, (k, t) in enumerate(rows):
        totals[k] = totals.get(k, 0) + t
        lows[k] = min(lows.get(k, t), t)
        expected[i] = (totals[k], lows[k])
    assert {r.seq: (r.s, r.lo) for r in got} == expected
