"""Small hand-built inputs with known answers, including malformed lines.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rivulet.plans import lateness, report_windows, reports, temperature

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
ODD_LINES = ["", "   ", "\t", "2026-11-1 x n/a 1", "2026-11-1  x 1 1", "2026-11-1 x 1", "2026-11-1 x 1 1 12x"]


def write_reports(folder: str, lines: list[str], received: list[dt.datetime] | None = None) -> str:
    """Write report lines (plus malformed ones that must be ignored) as a report_lines table."""
    allx = list(lines) + ODD_LINES
    received = list(received or [T0 + dt.timedelta(seconds=i) for i in range(len(lines))])
    received += [T0] * len(ODD_LINES)
    table = pa.table({"line_no": pa.array(range(1, len(allx) + 1), pa.int64()),
                      "received_at": pa.array(received, pa.timestamp("us", tz="UTC")),
                      "line": pa.array(allx, pa.string())})
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, "report_lines.parquet"))
    return folder


def test_parser_rejects_odd_lines(spark, tmp_path):
    d = write_reports(str(tmp_path), ["2026-11-1 p 1 2 1000", "\t2026-11-1 p -3 0 2000\r", "2026-11-1 p 1 2 3 extra"])
    got = sorted((r.line_no, r.adds, r.event_ms) for r in reports.parse_report_lines(spark, d).collect())
    assert got == [(1, 1, 1000), (2, -3, 2000), (3, 1, 3)]
    assert reports.report_line_quarantine(spark, d).count() == len(ODD_LINES)


def test_late_data_fixture(spark, tmp_path):
    times = [1000, 2000, 12999, 500, 14999, 1500]
    d = write_reports(str(tmp_path), [f"2026-11-1 p 1 0 {t}" for t in times])
    fires = sorted((int(r.window_start.timestamp() * 1000) if r.window_start.tzinfo else
                    int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.firing, r.lines)
                   for r in lateness.late_allowed_refire(spark, d).collect())
    assert fires == [(0, 0, 2), (0, 1, 3), (12000, 0, 2)]
    dropped = [(r.line_no, r.watermark_ms) for r in lateness.late_side_output(spark, d).collect()]
    assert dropped == [(6, 4999)]
    strict = sorted(r.lines for r in lateness.late_drop_windows(spark, d).collect())
    assert strict == [2, 2]
    trace = {r.line_no: (r.max_event_ms, r.watermark_ms, r.is_late) for r in lateness.watermark_trace(spark, d).collect()}
    assert trace[4] == (12999, 2999, True) and trace[1] == (1000, -9000, False)


def test_two_inputs_slowest_decides(spark, tmp_path):
    # even line numbers reach 20000, odd ones only 5000: the combined watermark stays low
    lines = ["2026-11-1 p 1 0 5000", "2026-11-1 p 1 0 20000", "2026-11-1 p 1 0 100"]
    d = write_reports(str(tmp_path), lines)
    got = sorted(r.lines for r in lateness.watermark_min_of_inputs(spark, d).collect())
    assert got == [1, 1, 1]


def test_early_firing(spark, tmp_path):
    twelve = [T0 + dt.timedelta(milliseconds=100 * i) for i in range(12)]
    ten = [T0 + dt.timedelta(seconds=40, milliseconds=100 * i) for i in range(10)]
    d = write_reports(str(tmp_path), ["2026-11-1 p 1 0"] * 22, twelve + ten)
    got = sorted((r.window_start.second, r.kind, r.lines) for r in report_windows.window_early_fire(spark, d).collect())
    assert got == [(0, "early", 5), (0, "early", 10), (0, "final", 12),
                   (40, "early", 5), (40, "early", 10), (40, "final", 10)]


@pytest.mark.parametrize("block_rows", [1 << 20, 2])
def test_count_windows_and_pairs(spark, tmp_path, block_rows):
    d = write_reports(str(tmp_path), ["2026-11-1 p 1 0"] * 7 + ["2026-11-1 q 5 0", "2026-11-1 q 6 0",
                                                                 "2026-11-1 q 10 0"])
    tumbling = sorted((r.province, r.window_no, r.adds) for r in
                      reports.count_window_tumbling(spark, d, block_rows=block_rows).collect())
    assert tumbling == [("p", 1, 3), ("p", 2, 3), ("q", 1, 21)]
    sliding = sorted((r.province, r.line_no, r.lines) for r in
                     reports.count_window_sliding(spark, d, block_rows=block_rows).collect())
    assert sliding == [("p", 2, 2), ("p", 4, 4), ("p", 6, 5), ("q", 9, 2)]
    pairs = sorted((r.province, r.pair_no, r.avg_adds) for r in
                   reports.pair_average_state(spark, d, block_rows=block_rows).collect())
    assert pairs == [("p", 1, 1), ("p", 2, 1), ("p", 3, 1), ("q", 1, 5)]


def test_changelog(spark, tmp_path):
    d = write_reports(str(tmp_path), ["2026-11-1 a 1 0", "2026-11-1 b 1 0", "2026-11-1 a 1 0"])
    got = sorted((r.line_no, r.is_add, r.province, r.adds) for r in reports.report_totals_changelog(spark, d).collect())
    assert got == [(1, True, "a", 1), (2, True, "b", 1), (3, False, "a", 1), (3, True, "a", 2)]


def test_hop_with_gaps_and_sessions(spark, tmp_path):
    pairs = [(0, 1), (4999, 2), (5000, 4), (9999, 8), (10000, 16)]
    d = write_reports(str(tmp_path), [f"2026-11-1 p {v} 0 {t}" for t, v in pairs])
    hops = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.adds)
                  for r in lateness.sql_hop_sum(spark, d).collect())
    assert hops == [(0, 3), (10000, 16)]
    d2 = write_reports(str(tmp_path / "s"), ["2026-11-1 p 1 0 0", "2026-11-1 p 1 0 5000", "2026-11-1 p 1 0 10001"])
    sessions = sorted((int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.lines)
                      for r in report_windows.province_event_sessions(spark, d2).collect())
    assert sessions == [(0, 2), (10001, 1)]


def test_routing_bounds(spark, tmp_path):
    lines = [f"{i} u{i} {t} {1000 + i} gate" for i, t in enumerate(["35.9", "36.0", "37.8", "37.9"])]
    lines += ["", "7 x 36,6 1 gate", "8 y -- 1 gate", " 9 z 36.5 1 gate", "10 w 36.5 1"]
    table = pa.table({"line_no": pa.array(range(len(lines)), pa.int64()),
                      "received_at": pa.array([T0] * len(lines), pa.timestamp("us", tz="UTC")),
                      "line": pa.array(lines, pa.string())})
    pq.write_table(table, str(tmp_path / "temp_lines.parquet"))
    got = sorted((r.line_no, r.route) for r in temperature.routed_readings(spark, str(tmp_path)).collect())
    assert got == [(0, "abnormal"), (1, "normal"), (2, "normal"), (3, "abnormal")]
    msgs = {r.line_no: r.message for r in temperature.temperature_messages(spark, str(tmp_path)).collect()}
    assert msgs[0] == "abnormal traveller id:0 name:u0 temp:35.9" and msgs[1] == "normal traveller id:1 name:u1"
    assert temperature.temperature_union(spark, str(tmp_path)).count() == 6


def _write(folder, name: str, columns: dict) -> None:
    pq.write_table(pa.table(columns), os.path.join(str(folder), f"{name}.parquet"))


def test_hourly_pv_uv_fixture(spark, tmp_path):
    from rivulet.plans import behavior

    # made-up queue messages: two users, a copy, a null user and three undecodable values
    values = ['{"user_id":"u1","ts":"2026-11-01T10:05:00Z"}', '{"user_id":"u1","ts":"2026-11-01T10:20:00.250Z"}',
              '{"user_id":"u2","ts":"2026-11-01T10:59:59"}', '{"user_id":"u1","ts":"2026-11-01T11:00:00Z"}',
              '{"user_id":null,"ts":"2026-11-01T11:30:00Z"}', '{"user_id":"u1","ts":"n/a"}',
              '{"user_id":"u1","ts":"2026-11-0', None]
    n = len(values)
    _write(tmp_path, "behavior_log", {
        "msg_partition": pa.array([0] * n, pa.int32()), "msg_offset": pa.array(range(100, 100 + n), pa.int64()),
        "msg_ts": pa.array([T0] * n, pa.timestamp("us", tz="UTC")), "msg_key": pa.array(["u1"] * n),
        "value": pa.array(values, pa.string())})
    got = sorted((r.dt, r.pv, r.uv) for r in behavior.hourly_pv_uv(spark, str(tmp_path)).collect())
    assert got == [("2026-11-01 10:00", 3, 2), ("2026-11-01 11:00", 2, 1)]
    assert behavior.behavior_quarantine(spark, str(tmp_path)).count() == 3


def test_lookup_defaults(spark, tmp_path):
    from rivulet.plans import people

    # made-up people and codes: code 9 is unknown; code 1 changes label after the first arrival
    lines = ["1 a 1 X", "2 b 2 Y", "3 c 1 Z", "4 d 9 W", "5 e x V", ""]
    arrivals = [T0 + dt.timedelta(hours=h) for h in (0, 1, 5, 6, 7, 8)]
    _write(tmp_path, "person_lines", {"line_no": pa.array(range(len(lines)), pa.int64()),
                                      "received_at": pa.array(arrivals, pa.timestamp("us", tz="UTC")),
                                      "line": pa.array(lines, pa.string())})
    _write(tmp_path, "gender_codes", {
        "code": pa.array([1, 2, 1], pa.int32()), "label": pa.array(["M", " F", "Male"]),
        "version": pa.array([1, 2, 3], pa.int64()),
        "updated_at": pa.array([T0 - dt.timedelta(days=1), T0 - dt.timedelta(days=1), T0 + dt.timedelta(hours=3)],
                               pa.timestamp("us", tz="UTC"))})
    batch = {r.line_no: r.gender for r in people.gender_lookup_batch(spark, str(tmp_path)).collect()}
    assert batch == {0: "Male", 1: " F", 2: "Male", 3: "妖"}
    as_of = {r.line_no: r.gender for r in people.gender_lookup_as_of(spark, str(tmp_path)).collect()}
    assert as_of == {0: "M", 1: " F", 2: "Male", 3: "o"}
    cached = {r.line_no: r.gender for r in people.gender_lookup_cached_file(spark, str(tmp_path)).collect()}
    assert cached == {0: "M", 1: "F", 2: "M", 3: "o"}
