"""Boilerplate lines of web sites: lines found on a large share of one host's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_SHARE = 0.05
LEAST_PAGES = 3
#: The pages of a host are spread over so many tasks at most, each with a copy of the host's short list.
SPREAD = 32


def html_lines(html: Column) -> Column:
    """Visible text of a page, one line per block element; scripts, styles and comments are left out."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|nav|article|section|header|footer"
                                  r"|title|body|head|aside|main|blockquote|pre|form|td|th)\b[^>]*>", "\n")
    return F.regexp_replace(text, r"<[a-zA-Z/!][^>]*>", "")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(pages: DataFrame, host: str, text: str, most_share: float = MOST_SHARE,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop from ``text`` each line that stands on more than ``most_share`` of its host's pages.

    A line counts once per page, surrounding spaces aside; blank lines always
    stay.  Lines on fewer than ``least_pages`` pages stay too, since a share
    says nothing on a tiny site.  All columns are kept, and ``lines_dropped``
    is added.  Rows without a host form one site of their own; a null text
    stays null with 0 dropped lines.  Pages of a host with the same lines count
    as one page, so that a page stored many times does not lose its own text.

    Only 64-bit line hashes are shuffled for counting.  The result per host is
    a short list (at most lines per page / ``most_share`` entries), joined to
    the pages, so texts are never taken apart and put together again.
    """
    site = F.coalesce(F.col(host), F.lit(""))
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    keys = F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _key))
    distinct = (pages.select(site.alias("_site"), keys.alias("_keys"))
                .groupBy("_site", F.xxhash64("_keys").alias("_page")).agg(F.first("_keys").alias("_keys")))
    # Each page also has one null line, whose count is the number of pages.
    counts = (distinct.select("_site", F.explode(F.concat("_keys", F.array(F.lit(None).cast("long")))).alias("_line"))
              .groupBy("_site", "_line").agg(F.count("*").alias("_n")))
    totals = counts.groupBy("_site").agg(F.max(F.when(F.col("_line").isNull(), F.col("_n"))).alias("_pages"))
    repeated = (counts.where(F.col("_n") >= least_pages).join(totals, "_site")
                .where(F.col("_n") > most_share * F.col("_pages"))
                .groupBy("_site").agg(F.collect_list("_line").alias("_repeated")))
    # Other columns, such as ids, also tell copies of a page apart.
    others = [name for name, kind in pages.dtypes if name not in (host, text) and "map<" not in kind]
    part = F.pmod(F.xxhash64(*(others or [text])), F.lit(SPREAD))
    spread = repeated.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    joined = pages.withColumn("_site", site).withColumn("_part", part).join(spread, ["_site", "_part"], "left")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_repeated", _key(x)))
    has = F.col("_repeated").isNotNull() & F.col(text).isNotNull()
    joined = joined.withColumn("_kept", F.when(has, kept))
    dropped = F.when(has, F.size(lines) - F.size("_kept")).otherwise(0)
    return (joined.withColumn("lines_dropped", dropped)
            .withColumn(text, F.when(has, F.concat_ws("\n", "_kept")).otherwise(F.col(text)))
            .select(*[name for name in pages.columns if name != "lines_dropped"], "lines_dropped"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of all ``pages`` without the lines that their host repeats."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    texts = pages.select("page_id", host.alias("host"), html_lines(F.col("html")).alias("text"))
    return drop_boilerplate(texts, "host", "text")
