"""Schema-driven parsing of raw socket lines into typed rows, with quarantine.

Each parser returns every input line with its typed fields and a ``reason``
column: null for a valid line, otherwise why it was rejected.  ``valid`` and
``rejected`` split that frame, so valid rows plus quarantined lines always add
up to the input.  Parsing stays in built-in expressions, so Catalyst can push
later filters and prune columns through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.rows import keep_where
from rivulet.functions.text import as_decimal_double, as_int32, as_int64, field, split_spaces


#: First and last millisecond of the years 1 to 9999.
EVENT_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def has_event_time() -> Column:
    """Whether ``event_ms`` is a time that timestamps and windows can be formed from; any 64-bit integer is valid otherwise."""
    return F.coalesce(F.col("event_ms").between(*EVENT_MS_RANGE), F.lit(False))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, or null when all pass."""
    expr = None
    for ok, reason in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def parse_report_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Case reports: ``date province add possible [event_ms]`` separated by single spaces.

    Output adds ``dt, province, adds int, possibles int, event_ms bigint, reason``.
    Fields after the fifth are ignored; with four fields ``event_ms`` is null.
    """
    f = split_spaces(F.col(line_col))
    parsed = lines.withColumn("_f", f).withColumn("_n", F.size("_f"))
    f1, f2, f3, f4, f5 = (field(F.col("_f"), i) for i in range(1, 6))
    has5 = F.col("_n") >= 5
    parsed = parsed.select(
        "*",
        f1.alias("dt"), f2.alias("province"),
        as_int32(f3).alias("adds"), as_int32(f4).alias("possibles"),
        F.when(has5, as_int64(f5)).alias("event_ms"),
        has5.alias("_has5"),
    )
    reason = _first_failure([
        (F.col("_n") >= 4, "fewer than 4 fields"),
        (F.col("dt") != "", "empty date"),
        (F.col("province") != "", "empty province"),
        (F.col("adds").isNotNull(), "add is not a 32-bit integer"),
        (F.col("possibles").isNotNull(), "possible is not a 32-bit integer"),
        (~F.col("_has5") | F.col("event_ms").isNotNull(), "event_ms is not a 64-bit integer"),
    ])
    return parsed.withColumn("reason", reason).drop("_f", "_n", "_has5")


def parse_temp_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Traveller readings: ``uid uname temp event_ms location``.

    Output adds ``uid int, uname, temp double, event_ms bigint, location, reason``.
    Temperatures are taken as given (no unit conversion).
    """
    parsed = lines.withColumn("_f", split_spaces(F.col(line_col))).withColumn("_n", F.size("_f"))
    f1, f2, f3, f4, f5 = (field(F.col("_f"), i) for i in range(1, 6))
    parsed = parsed.select(
        "*",
        as_int32(f1).alias("uid"), f2.alias("uname"), as_decimal_double(f3).alias("temp"),
        as_int64(f4).alias("event_ms"), f5.alias("location"),
    )
    reason = _first_failure([
        (F.col("_n") >= 5, "fewer than 5 fields"),
        (F.col("uid").isNotNull(), "uid is not a 32-bit integer"),
        (F.col("uname") != "", "empty name"),
        (F.col("temp").isNotNull(), "temp is not a decimal number"),
        (F.col("event_ms").isNotNull(), "event_ms is not a 64-bit integer"),
        (F.col("location") != "", "empty location"),
    ])
    return parsed.withColumn("reason", reason).drop("_f", "_n")


def parse_person_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """People: ``uid uname code addr``; uid stays text, code is a 32-bit integer."""
    parsed = lines.withColumn("_f", split_spaces(F.col(line_col))).withColumn("_n", F.size("_f"))
    f1, f2, f3, f4 = (field(F.col("_f"), i) for i in range(1, 5))
    parsed = parsed.select(
        "*", f1.alias("uid"), f2.alias("uname"), as_int32(f3).alias("code"), f4.alias("addr"),
    )
    reason = _first_failure([
        (F.col("_n") >= 4, "fewer than 4 fields"),
        (F.col("uid") != "", "empty uid"),
        (F.col("uname") != "", "empty name"),
        (F.col("code").isNotNull(), "code is not a 32-bit integer"),
    ])
    return parsed.withColumn("reason", reason).drop("_f", "_n")


def valid(parsed: DataFrame) -> DataFrame:
    """Rows that parsed, without the reason column (each line is parsed once)."""
    return keep_where(parsed, F.col("reason").isNull(), [c for c in parsed.columns if c != "reason"])


def rejected(parsed: DataFrame, id_col: str, raw_col: str = "line") -> DataFrame:
    """Quarantine view: identifier, raw text and reason of every rejected line."""
    return parsed.where(F.col("reason").isNotNull()).select(id_col, raw_col, "reason")
