"""Lookup enrichment against small dimensions.

Whether a dimension is broadcast is left to Spark, which goes by its size in
bytes, again at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_version(updates: DataFrame, key: str, value: str, version: str) -> DataFrame:
    """One row per key holding the value of its highest version."""
    return updates.groupBy(key).agg(F.max_by(value, version).alias(value))


def version_history(updates: DataFrame, key: str, time_col: str, version: str, value: str) -> DataFrame:
    """One row per key with all its updates as an array of (time, version, value) structs."""
    entry = F.struct(F.col(time_col).alias("t"), F.col(version).alias("v"), F.col(value).alias("x"))
    return updates.groupBy(key).agg(F.collect_list(entry).alias("history"))


def value_in_force(history: Column, at: Column) -> Column:
    """Value of the highest version among updates published at or before ``at``; null if none."""
    applied = F.filter(history, lambda h: h["t"] <= at)
    best = F.reduce(applied, F.lit(None).cast("struct<t:timestamp,v:bigint,x:string>"),
                    lambda acc, h: F.when(acc.isNull() | (h["v"] > acc["v"]), h).otherwise(acc))
    return best["x"]
