"""Word-count jobs over text files, one row per line (``line_id, file_name, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from rivulet.functions.text import is_blank
from rivulet.operators.running import block_of, running
from rivulet.operators.tokens import line_tokens as tokenize
from rivulet.operators.tokens import split_like_jvm
from rivulet.session import run_folder
from rivulet.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its position."""
    return tokenize(text_lines(spark, data_dir))


def count_words(tokens: DataFrame) -> DataFrame:
    """Occurrences per exact token (map-side combined before the shuffle)."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def write_counts_text(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``(word,count)`` lines, overwriting ``path``.

    Files are written in parallel, one per partition.  ``single_file=True``
    funnels everything through one task and is meant for small outputs only.
    """
    lines = counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)


def word_count_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     single_file: bool = False) -> DataFrame:
    """Count every word and write the counts as text lines, in one file if asked for; returns the counts."""
    out_dir = out_dir or run_folder(spark, "word_count_batch")
    counts = count_words(line_tokens(spark, data_dir))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    stored = spark.read.parquet(f"{out_dir}/counts")
    write_counts_text(stored, f"{out_dir}/text", single_file)
    return stored


def top_words(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k most frequent words, ties by word in code-point order.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a
    merge of k rows per partition.
    """
    counts = count_words(line_tokens(spark, data_dir))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def word_count_changelog(spark: SparkSession, data_dir: str, block_rows: int = 1 << 16) -> DataFrame:
    """Retract/add changelog of a grouped word count in (line_id, pos) order.

    A running count per word; frequent words are split into blocks of lines so
    that no task holds all occurrences of one word.
    """
    t = line_tokens(spark, data_dir)
    n = running(t, ["token"], ["line_id", "pos"], block_of("line_id", block_rows), {"n": ("sum", F.lit(1))})
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("n") - 1).alias("count"))
    add = F.struct(F.lit(True).alias("is_add"), F.col("n").alias("count"))
    changes = F.when(F.col("n") == 1, F.array(add)).otherwise(F.array(retract, add))
    ex = n.select("line_id", "pos", F.col("token").alias("word"), F.explode(changes).alias("c"))
    return ex.select("line_id", F.col("pos").cast("int").alias("pos"), "c.is_add", "word",
                     F.col("c.count").cast("bigint").alias("count"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = text_lines(spark, data_dir)
    return t.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))


def nonblank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a character left after trimming characters <= U+0020."""
    return text_lines(spark, data_dir).where(~is_blank("line")).select("line_id", "line")


def nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of length above 0, whitespace-only lines included."""
    return text_lines(spark, data_dir).where(F.length("line") > 0).select("line_id", "line")


@udtf(returnType="pos int, token string")
class TokensOfLine:
    """User table function: zero or more (pos, token) rows per line."""

    def eval(self, line: str):
        if line is None:
            return
        for i, tok in enumerate(split_like_jvm(line)):
            yield i, tok


def custom_flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens through a Python table function joined laterally to each line."""
    t = text_lines(spark, data_dir)
    out = t.lateralJoin(TokensOfLine(F.col("line").outer()))
    return out.select("line_id", "pos", "token")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per word over all lines, without writing the text output."""
    return count_words(line_tokens(spark, data_dir))
