"""Traveller temperature jobs: parsing, routing by body temperature, messages, statistics."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import double_text
from rivulet.operators.records import parse_temp_lines as parse_lines
from rivulet.operators.records import has_event_time, rejected, valid
from rivulet.session import use_utc
from rivulet.sources.tables import read_table

READING_COLUMNS = ["line_no", "uid", "uname", "temp", "event_ms", "location"]
NORMAL_LOW, NORMAL_HIGH = 36.0, 37.8


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with line_no, received_at and the five typed fields."""
    use_utc(spark)
    return valid(parse_lines(read_table(spark, data_dir, "temp_lines")))


def parse_temp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).select(*READING_COLUMNS)


def temp_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rejected(parse_lines(read_table(spark, data_dir, "temp_lines")), "line_no")


def route_of(temp: Column) -> Column:
    """'normal' for 36.0 <= temp <= 37.8, otherwise 'abnormal' (low and Fahrenheit values too)."""
    return F.when(temp.between(NORMAL_LOW, NORMAL_HIGH), F.lit("normal")).otherwise(F.lit("abnormal"))


def routed(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir)
    return r.select(*READING_COLUMNS, route_of(F.col("temp")).alias("route"))


def routed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the routing job: every valid reading with its route."""
    return routed(spark, data_dir)


def temperature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal readings twice and abnormal readings once, duplicates kept."""
    r = routed(spark, data_dir).select("line_no", "uid", "uname", "temp", "route")
    normal = r.where(F.col("route") == "normal")
    abnormal = r.where(F.col("route") == "abnormal")
    return normal.unionByName(normal).unionByName(abnormal)


def message_of(route: Column, uid: Column, uname: Column, temp: Column) -> Column:
    base = F.concat(route, F.lit(" traveller id:"), uid.cast("string"), F.lit(" name:"), uname)
    return F.when(route == "abnormal", F.concat(base, F.lit(" temp:"), double_text(temp))).otherwise(base)


def temperature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both routes as one stream of text messages; only abnormal ones show the temperature."""
    r = routed(spark, data_dir)
    normal = r.where(F.col("route") == "normal")
    abnormal = r.where(F.col("route") == "abnormal")
    return _as_messages(normal).unionByName(_as_messages(abnormal))


def _as_messages(df: DataFrame) -> DataFrame:
    text = message_of(F.col("route"), F.col("uid"), F.col("uname"), F.col("temp"))
    return df.select("line_no", "route", text.alias("message"))


def temperature_quantiles_by_location(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact reading counts with approximate median and 95th percentile per location.

    ``percentile_approx`` returns values from the data; its rank error is at
    most count / accuracy, well inside 1%.
    """
    r = readings(spark, data_dir)
    return r.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp", 0.5, accuracy).alias("p50"),
        F.percentile_approx("temp", 0.95, accuracy).alias("p95"))


def abnormal_readings_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, abnormal readings and the highest temperature per location and event-time hour."""
    r = routed(spark, data_dir).where(has_event_time())
    w = F.window(F.timestamp_millis("event_ms"), "1 hour")
    agg = r.groupBy("location", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("route") == "abnormal", 1)).alias("abnormal"),
        F.max("temp").alias("max_temp"))
    return agg.select("location", F.col("w.start").alias("hour_start"), "readings", "abnormal", "max_temp")


# ---- a user function receiving whole batches of lines ----------------------------------------------

_CTRL = "".join(chr(i) for i in range(0x21))
_OUT_SCHEMA = "line_no bigint, uid int, uname string, temp double, event_ms bigint, location string"


def parse_reading_batches(batches):
    """User batch function: parse lines into readings, with setup once per batch."""
    for pdf in batches:
        int_re = re.compile(r"[+-]?[0-9]+")
        dec_re = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
        out = []
        for line_no, line in zip(pdf["line_no"], pdf["line"]):
            if line is None:
                continue
            parts = [""] if line == "" else line.split(" ")
            while line != "" and parts and parts[-1] == "":
                parts.pop()
            if len(parts) < 5:
                continue
            f = [p.strip(_CTRL) for p in parts[:5]]
            if not (int_re.fullmatch(f[0]) and -2**31 <= int(f[0]) < 2**31):
                continue
            if f[1] == "" or f[4] == "" or not dec_re.fullmatch(f[2]):
                continue
            if not (int_re.fullmatch(f[3]) and -2**63 <= int(f[3]) < 2**63):
                continue
            out.append((int(line_no), int(f[0]), f[1], float(f[2]), int(f[3]), f[4]))
        yield pd.DataFrame(out, columns=READING_COLUMNS).astype(
            {"line_no": "int64", "uid": "int32", "temp": "float64", "event_ms": "int64"})


def per_partition_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings parsed by a user function that receives each partition as Arrow batches."""
    lines = read_table(spark, data_dir, "temp_lines").select("line_no", "line")
    return lines.mapInPandas(parse_reading_batches, _OUT_SCHEMA)
