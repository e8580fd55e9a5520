"""Time, count and session windows over report lines.

Processing-time windows use ``received_at``; event-time windows use the
line's ``event_ms``.  Windows are epoch-aligned and half-open, and empty
windows produce nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.records import has_event_time
from rivulet.operators.sessions import sessionize
from rivulet.plans.reports import reports


def _windowed_sum(spark: SparkSession, data_dir: str, size: str, slide: str | None = None) -> DataFrame:
    r = reports(spark, data_dir)
    w = F.window("received_at", size, slide) if slide else F.window("received_at", size)
    agg = r.groupBy("province", w.alias("w")).agg(F.sum("adds").cast("bigint").alias("adds"),
                                                   F.count(F.lit(1)).alias("lines"))
    return agg.select("province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "adds", "lines")


def province_tumbling_add_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds per province in 5-second tumbling processing-time windows."""
    return _windowed_sum(spark, data_dir, "5 seconds")


def province_sliding_add_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds per province in 5-second windows starting every 2 seconds."""
    return _windowed_sum(spark, data_dir, "5 seconds", "2 seconds")


def window_max_add_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and 5-second window, the line with the largest adds; later lines win ties."""
    r = reports(spark, data_dir)
    best = F.max(F.struct("adds", "line_no", "dt", "possibles"))
    agg = r.groupBy("province", F.window("received_at", "5 seconds").alias("w")).agg(best.alias("b"))
    return agg.select("province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "b.line_no", "b.dt", "b.adds", "b.possibles")


def window_mean_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floating-point mean of adds per province and 5-second window, from a 64-bit sum and a count."""
    r = reports(spark, data_dir)
    agg = r.groupBy("province", F.window("received_at", "5 seconds").alias("w")).agg(
        F.sum("adds").cast("bigint").alias("s"), F.count(F.lit(1)).alias("lines"))
    return agg.select("province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      (F.col("s").cast("double") / F.col("lines")).alias("mean_adds"), "lines")


def window_int_mean_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean (truncated toward zero) over 10-second windows every 5 seconds."""
    r = reports(spark, data_dir)
    agg = r.groupBy("province", F.window("received_at", "10 seconds", "5 seconds").alias("w")).agg(
        F.sum("adds").cast("bigint").alias("s"), F.count(F.lit(1)).alias("lines"))
    return agg.select("province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.expr("s div lines").alias("int_mean"), "lines")


def window_early_fire(spark: SparkSession, data_dir: str, size: str = "20 seconds", every: int = 5) -> DataFrame:
    """20-second windows that report after every fifth line and again when they close.

    Results are cumulative.  Early rows come from a running count and sum per
    window (one window's lines at a time); the final row is the window total.
    """
    r = reports(spark, data_dir)
    win = r.withColumn("w", F.window("received_at", size))
    w = Window.partitionBy("province", "w").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    early = (win.withColumn("lines", F.count(F.lit(1)).over(w))
             .withColumn("adds", F.sum(F.col("adds").cast("bigint")).over(w))
             .where(F.col("lines") % every == 0)
             .select("province", "w", F.lit("early").alias("kind"), "lines", "adds"))
    final = win.groupBy("province", "w").agg(F.count(F.lit(1)).alias("lines"),
                                             F.sum("adds").cast("bigint").alias("adds"))
    final = final.select("province", "w", F.lit("final").alias("kind"), "lines", "adds")
    both = early.unionByName(final)
    return both.select("province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "kind", "lines", "adds")


def province_event_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Event-time sessions per province closed by a 5-second gap."""
    r = reports(spark, data_dir).where(has_event_time())
    r = r.withColumn("t", F.timestamp_millis("event_ms"))
    s = sessionize(r, ["province"], "t", gap_seconds,
                   {"adds": F.col("adds").cast("bigint"), "lines": F.lit(1).cast("bigint")})
    return s.select("province", "session_start", "session_end", "adds", "lines")


def province_ingest_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    """Processing-time sessions per province closed by 5 seconds without arrivals."""
    r = reports(spark, data_dir)
    s = sessionize(r, ["province"], "received_at", gap_seconds,
                   {"adds": F.col("adds").cast("bigint"), "lines": F.lit(1).cast("bigint")})
    return s.select("province", "session_start", "session_end", "adds", "lines")


# ---- user-supplied aggregate and window functions ----------------------------------------------

class MeanAggregate:
    """A mergeable user aggregate: accumulator (count, sum) and a floating-point mean."""

    @staticmethod
    def create() -> tuple[int, int]:
        return (0, 0)

    @staticmethod
    def add(acc: tuple[int, int], value: int) -> tuple[int, int]:
        return (acc[0] + 1, acc[1] + int(value))

    @staticmethod
    def merge(a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
        return (a[0] + b[0], a[1] + b[1])

    @staticmethod
    def result(acc: tuple[int, int]) -> float:
        return acc[1] / acc[0]


#: Arrow types of the columns that user functions return.
RESULT_TYPES = {"long": pa.int64(), "double": pa.float64()}


def apply_to_groups(df: DataFrame, keys: list[str], function: Callable[[tuple, dict[str, np.ndarray]], tuple],
                    results: dict[str, str]) -> DataFrame:
    """Call ``function(key, rows)`` once per group; it returns one value for each column of ``results``.

    ``rows`` holds an array per remaining column with all of the group's rows,
    in no order.  Python receives many groups at a time, since a group of a few
    rows costs far less than a data frame of its own.  One group must fit in a
    task's memory.
    """
    columns = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias("rows"))
    schema = StructType([df.schema[k] for k in keys])
    for name, kind in results.items():
        schema = schema.add(name, kind)

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            groups, key_columns = batch.column("rows"), [batch.column(k) for k in keys]
            ends = groups.offsets.to_numpy().tolist()
            arrays = [(c, groups.values.field(c).to_numpy(zero_copy_only=False)) for c in columns]
            rows = ({c: values[start:end] for c, values in arrays} for start, end in zip(ends, ends[1:]))
            found = zip(*map(function, zip(*(column.to_pylist() for column in key_columns)), rows))
            yield pa.RecordBatch.from_arrays(
                key_columns + [pa.array(values, RESULT_TYPES[kind]) for values, kind in zip(found, results.values())],
                names=schema.names)

    return grouped.mapInArrow(call, schema)


def apply_mergeable(df: DataFrame, keys: list[str], value: str, agg, result_name: str) -> DataFrame:
    """Run a user aggregate (create/add/merge/result) in two distributed phases.

    Phase 1 folds the rows of each batch into one accumulator per key
    (``mapInPandas``, a map-side combine), so a task holds the keys of one batch
    only; phase 2 merges the partial accumulators of a key.
    """
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in keys}
    partial_schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + ["acc_n bigint", "acc_s bigint"])

    def fold(batches):
        for pdf in batches:
            accs: dict = {}
            for *k, v in zip(*(pdf[c] for c in [*keys, value])):
                k = tuple(k)
                accs[k] = agg.add(accs.get(k, agg.create()), v)
            if accs:
                rows = [list(k) + [a[0], a[1]] for k, a in accs.items()]
                yield pd.DataFrame(rows, columns=keys + ["acc_n", "acc_s"])

    def finish(key: tuple, partials: dict[str, np.ndarray]) -> tuple[float, int]:
        acc = agg.create()
        for part in zip(partials["acc_n"].tolist(), partials["acc_s"].tolist()):
            acc = agg.merge(acc, part)
        return agg.result(acc), acc[0]

    partial = df.select(*keys, value).mapInPandas(fold, partial_schema)
    return apply_to_groups(partial, keys, finish, {result_name: "double", "lines": "long"})


def custom_mergeable_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed mean of adds through a user aggregate with create, add, merge and result."""
    r = reports(spark, data_dir)
    w = F.window("received_at", "5 seconds")
    keyed = r.select("province", w.start.alias("window_start"), w.end.alias("window_end"), "adds")
    return apply_mergeable(keyed, ["province", "window_start", "window_end"], "adds", MeanAggregate,
                           "mean_adds").select("province", "window_start", "window_end", "mean_adds", "lines")


def int_mean_window_function(key: tuple, rows: dict[str, np.ndarray]) -> tuple[int, int]:
    """User window function: (province, window start, window end) and all of the window's rows -> integer mean and lines."""
    total = int(rows["adds"].sum(dtype=np.int64))
    n = len(rows["adds"])
    return abs(total) // n * (1 if total >= 0 else -1), n


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer mean of adds per 10-second window every 5 seconds, via a user window function.

    Each window's rows are handed to the function together, so one window must
    fit in a task's memory; windows are bounded by arrival rate times 10 s.
    """
    r = reports(spark, data_dir)
    w = F.window("received_at", "10 seconds", "5 seconds")
    keyed = r.select("province", w.start.alias("window_start"), w.end.alias("window_end"), "adds")
    return apply_to_groups(keyed, ["province", "window_start", "window_end"], int_mean_window_function,
                           {"int_mean": "long", "lines": "long"})
