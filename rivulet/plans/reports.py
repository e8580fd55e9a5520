"""Jobs over daily case-report lines: parsing, grouped sums, rankings, running totals.

Report lines read ``date province add possible [event_ms]``.  Every job
starts from :func:`reports` (valid lines) and keys compare exactly: dates
stay unpadded text and provinces keep their case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.operators.records import parse_report_lines as parse_lines
from rivulet.operators.records import rejected, valid
from rivulet.operators.running import block_of, running
from rivulet.session import run_folder, use_utc
from rivulet.sources.jdbc import local_database_url, read_table_jdbc, upsert
from rivulet.sources.tables import read_table

REPORTS_VIEW = "reports"
TIMED_REPORTS_VIEW = "timed_reports"


def parsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_lines(read_table(spark, data_dir, "report_lines"))


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid report lines: line_no, received_at, line, dt, province, adds, possibles, event_ms."""
    return valid(parsed_reports(spark, data_dir))


def parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed report rows; :func:`report_line_quarantine` holds the quarantined lines."""
    return reports(spark, data_dir).select("line_no", "dt", "province", "adds", "possibles", "event_ms")


def report_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected(parsed_reports(spark, data_dir), "line_no")


def table_alias_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading positional fields renamed to d, p, a."""
    r = reports(spark, data_dir).select("dt", "province", "adds", "line_no")
    return r.toDF("d", "p", "a", "line_no").select("line_no", "d", "p", "a")


def table_reports_adds_over_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, province and adds of lines whose adds exceed 10."""
    r = reports(spark, data_dir)
    return r.select("line_no", "dt", "province", "adds").where(F.col("adds") > 10)


SQL_ADDS_OVER_TEN = "SELECT line_no, dt, event_ms, province, adds, possibles FROM timed_reports WHERE adds > 10"


def sql_reports_adds_over_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL filter over the registered view of timed report rows."""
    r = reports(spark, data_dir).where(F.col("event_ms").isNotNull())
    r.select("line_no", "dt", "event_ms", "province", "adds", "possibles").createOrReplaceTempView(TIMED_REPORTS_VIEW)
    return spark.sql(SQL_ADDS_OVER_TEN)


def province_add_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reports(spark, data_dir)
    return r.groupBy("province").agg(F.sum("adds").cast("bigint").alias("adds"),
                                     F.sum("possibles").cast("bigint").alias("possibles"),
                                     F.count(F.lit(1)).alias("lines"))


def report_sum_and_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total adds and smallest possibles, computed in one pass."""
    r = reports(spark, data_dir)
    return r.agg(F.sum("adds").cast("bigint").alias("adds_sum"), F.min("possibles").alias("possibles_min"))


def max_province_add_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reports(spark, data_dir)
    sums = r.groupBy("province").agg(F.sum("adds").cast("bigint").alias("s"))
    return sums.agg(F.max("s").alias("max_adds"))


def extreme_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row with the smallest (adds, possibles) and with the largest; earliest line wins ties."""
    r = reports(spark, data_dir)
    lo = F.min(F.struct("adds", "possibles", "line_no", "dt", "province"))
    hi = F.max(F.struct("adds", "possibles", (-F.col("line_no")).alias("neg_line"), "line_no", "dt", "province"))
    both = r.agg(lo.alias("lo"), hi.alias("hi"))
    fields = ("line_no", "dt", "province", "adds", "possibles")
    rows = F.array(
        F.struct(F.lit("min").alias("kind"), *[F.col(f"lo.{n}").alias(n) for n in fields]),
        F.struct(F.lit("max").alias("kind"), *[F.col(f"hi.{n}").alias(n) for n in fields]))
    return both.select(F.inline(rows))


def daily_province_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (date, province) pair seen in the data, with zero sums where nothing was reported.

    The province list is a scalar subquery (one small array value), so the grid
    is built by exploding it per date rather than by a cross join.
    """
    r = reports(spark, data_dir)
    r.select("dt", "province", "adds").createOrReplaceTempView("_grid_reports")
    sums = r.groupBy("dt", "province").agg(F.sum("adds").cast("bigint").alias("adds"),
                                           F.count(F.lit(1)).alias("lines"))
    grid = spark.sql(
        "SELECT dt, explode((SELECT array_sort(collect_set(province)) FROM _grid_reports)) AS province "
        "FROM (SELECT DISTINCT dt FROM _grid_reports)")
    out = grid.join(sums, ["dt", "province"], "left")
    return out.select("dt", "province", F.coalesce("adds", F.lit(0)).cast("bigint").alias("adds"),
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def first_report_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reports(spark, data_dir)
    first = r.groupBy("province").agg(F.min(F.struct("line_no", "dt", "adds", "possibles")).alias("f"))
    return first.select("province", "f.line_no", "f.dt", "f.adds", "f.possibles")


def province_add_rank(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """1-based position of each line within its province by (adds, line_no).

    A distributed rank: a running count over blocks of (adds, line range), so a
    hot province is spread over many tasks.
    """
    r = reports(spark, data_dir).select("line_no", "province", "adds")
    block = F.struct(F.col("adds"), block_of("line_no", block_rows))
    ranked = running(r, ["province"], ["adds", "line_no"], block, {"position": ("sum", F.lit(1))})
    return ranked.select("line_no", "province", "adds", F.col("position").cast("int").alias("position"))


def top_adds_per_province(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k lines with the largest adds per province (a per-group limit, pre-filtered map-side)."""
    r = reports(spark, data_dir)
    w = Window.partitionBy("province").orderBy(F.col("adds").desc(), F.col("line_no").asc())
    top = r.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("province", F.col("rank").cast("int").alias("rank"), "line_no", "adds")


def report_job_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole-job totals gathered by an observation while the main output is written.

    The main output (valid report rows, Parquet in ``out_dir``) carries the
    observation; its totals come from the single successful execution of the
    write, so retried tasks do not count twice.  They are read once the job ends.
    """
    out_dir = out_dir or run_folder(spark, "report_job_counters")
    obs = Observation("report_counters")
    r = reports(spark, data_dir).observe(
        obs, F.sum("adds").cast("bigint").alias("adds_total"),
        F.sum("possibles").cast("bigint").alias("possibles_total"))
    r.select("line_no", "dt", "province", "adds", "possibles").write.mode("overwrite").parquet(out_dir)
    got = obs.get
    return spark.createDataFrame([(got.get("adds_total"), got.get("possibles_total"))],
                                 "adds_total bigint, possibles_total bigint")


# ---- running aggregates in arrival order -----------------------------------------------------

def running_report_totals(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    r = reports(spark, data_dir).select("line_no", "dt", "province", "adds", "possibles")
    out = running(r, ["dt", "province"], ["line_no"], block_of("line_no", block_rows), {
        "adds_total": ("sum", F.col("adds").cast("bigint")),
        "possibles_total": ("sum", F.col("possibles").cast("bigint"))})
    return out.select("line_no", "dt", "province", "adds_total", "possibles_total")


def running_sum_per_province(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    r = reports(spark, data_dir).select("line_no", "province", "adds")
    out = running(r, ["province"], ["line_no"], block_of("line_no", block_rows),
                  {"running_adds": ("sum", F.col("adds").cast("bigint"))})
    return out.select("line_no", "province", "adds", "running_adds")


def running_min_max_per_province(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    r = reports(spark, data_dir).select("line_no", "province", "adds")
    out = running(r, ["province"], ["line_no"], block_of("line_no", block_rows),
                  {"running_min": ("min", F.col("adds")), "running_max": ("max", F.col("adds"))})
    return out.select("line_no", "province", "running_min", "running_max")


def running_extreme_row_per_province(spark: SparkSession, data_dir: str,
                                     block_rows: int = 1 << 20) -> DataFrame:
    """Earlier row with the smallest and the largest adds so far; earliest line wins ties."""
    r = reports(spark, data_dir).select("line_no", "province", "adds")
    out = running(r, ["province"], ["line_no"], block_of("line_no", block_rows), {
        "lo": ("min", F.struct(F.col("adds").alias("a"), F.col("line_no").alias("l"))),
        "hi": ("max", F.struct(F.col("adds").alias("a"), (-F.col("line_no")).alias("l")))})
    return out.select("line_no", "province", F.col("lo.l").alias("min_line_no"), F.col("lo.a").alias("min_adds"),
                      (-F.col("hi.l")).alias("max_line_no"), F.col("hi.a").alias("max_adds"))


def _numbered(spark: SparkSession, data_dir: str, block_rows: int) -> DataFrame:
    """Valid lines with ``n``: 1-based position within the province in line order."""
    r = reports(spark, data_dir).select("line_no", "province", "adds")
    return running(r, ["province"], ["line_no"], block_of("line_no", block_rows), {"n": ("sum", F.lit(1))})


def pair_average_state(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Per province, consecutive line pairs and the truncated integer mean of their adds."""
    n = _numbered(spark, data_dir, block_rows)
    pairs = n.groupBy("province", F.floor((F.col("n") + 1) / 2).cast("bigint").alias("pair_no")).agg(
        F.count(F.lit(1)).alias("c"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("second_line_no"), F.sum("adds").cast("bigint").alias("s"))
    return pairs.where(F.col("c") == 2).select(
        "province", "pair_no", "first_line_no", "second_line_no", F.expr("s div 2").alias("avg_adds"))


def count_window_tumbling(spark: SparkSession, data_dir: str, size: int = 3,
                          block_rows: int = 1 << 20) -> DataFrame:
    """Sums over full groups of ``size`` consecutive lines per province."""
    n = _numbered(spark, data_dir, block_rows)
    groups = n.groupBy("province", (F.floor((F.col("n") - 1) / size) + 1).cast("bigint").alias("window_no")).agg(
        F.count(F.lit(1)).alias("c"), F.max("line_no").alias("last_line_no"),
        F.sum("adds").cast("bigint").alias("adds"))
    return groups.where(F.col("c") == size).select("province", "window_no", "last_line_no", "adds")


def count_window_sliding(spark: SparkSession, data_dir: str, size: int = 5, every: int = 2,
                         block_rows: int = 1 << 20) -> DataFrame:
    """At every ``every``-th line of a province, the sum over the last ``size`` lines or fewer.

    Each line is sent to the emitting positions that cover it, so the work is a
    plain aggregation over groups of at most ``size`` rows.
    """
    n = _numbered(spark, data_dir, block_rows)
    targets = F.filter(F.sequence(F.col("n"), F.col("n") + size - 1), lambda e: e % every == 0)
    spread = n.withColumn("e", F.explode(targets))
    agg = spread.groupBy("province", "e").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("adds").cast("bigint").alias("adds"),
        F.max(F.struct("n", "line_no")).alias("last"))
    return agg.where(F.col("last.n") == F.col("e")).select(
        "province", F.col("last.line_no").alias("line_no"), "lines", "adds")


def report_totals_changelog(spark: SparkSession, data_dir: str, block_rows: int = 1 << 20) -> DataFrame:
    """Retract/add changelog of the per-(dt, province) totals, one or two rows per line."""
    r = reports(spark, data_dir).select("line_no", "dt", "province", "adds", "possibles")
    out = running(r, ["dt", "province"], ["line_no"], block_of("line_no", block_rows), {
        "a": ("sum", F.col("adds").cast("bigint")), "p": ("sum", F.col("possibles").cast("bigint")),
        "n": ("sum", F.lit(1))})
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("a") - F.col("adds")).alias("adds"),
                       (F.col("p") - F.col("possibles")).alias("possibles"))
    add = F.struct(F.lit(True).alias("is_add"), F.col("a").alias("adds"), F.col("p").alias("possibles"))
    changes = F.when(F.col("n") == 1, F.array(add)).otherwise(F.array(retract, add))
    ex = out.select("line_no", "dt", "province", F.explode(changes).alias("c"))
    return ex.select("line_no", "c.is_add", "dt", "province", "c.adds", "c.possibles")


# ---- batch load into a database -------------------------------------------------------------------

def report_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reports(spark, data_dir)
    return r.groupBy("dt", "province").agg(F.sum("adds").cast("bigint").alias("adds"),
                                           F.sum("possibles").cast("bigint").alias("possibles"))


def load_report_sums(sums: DataFrame, url: str, table: str, files_dir: str) -> None:
    """Upsert the sums keyed on (dt, province) and write them as text lines and CSV, overwriting."""
    upsert(sums, url, table, ["dt", "province"])
    text = sums.select(F.format_string("(%s,%s,%d,%d)", "dt", "province", "adds", "possibles").alias("value"))
    text.write.mode("overwrite").text(f"{files_dir}/text")
    sums.write.mode("overwrite").csv(f"{files_dir}/csv")


def report_sums_upsert_batch(spark: SparkSession, data_dir: str, url: str | None = None,
                             table: str = "report_sums") -> DataFrame:
    """Sum report lines per (dt, province) and upsert them; re-running the load is harmless."""
    run = run_folder(spark, "report_sums_upsert_batch")
    url = url or local_database_url(spark, "report_sums")
    sums = report_sums(spark, data_dir)
    sums.write.mode("overwrite").parquet(f"{run}/sums")
    stored = spark.read.parquet(f"{run}/sums")
    load_report_sums(stored, url, table, f"{run}/files")
    return read_table_jdbc(spark, url, table).select("dt", "province", "adds", "possibles")
