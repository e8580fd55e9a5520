"""People and gender-code jobs: lookups from a small, changing code table.

``gender_codes`` holds (code, label, version, updated_at); a later version
replaces the label of its code.  The table is a small dimension: it is
size-checked and broadcast, so person lines are never shuffled for a lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import jvm_trim
from rivulet.operators.enrich import (latest_by_version, value_in_force,
                                      version_history)
from rivulet.operators.records import parse_person_lines, valid
from rivulet.session import run_folder, use_utc
from rivulet.sources.tables import read_table

BATCH_DEFAULT = "妖"  # label for a code missing from the lookup in the batch job
STREAM_DEFAULT = "o"  # label for a code missing from the lookup in the stream and file jobs
PERSON_COLUMNS = ["line_no", "uid", "uname", "gender", "addr"]


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid person lines: line_no, received_at, uid (text), uname, code, addr."""
    use_utc(spark)
    return valid(parse_person_lines(read_table(spark, data_dir, "person_lines")))


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gender_codes")


def gender_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of each person's code at its highest version; unknown codes get the batch default."""
    latest = latest_by_version(codes(spark, data_dir), "code", "label", "version")
    joined = persons(spark, data_dir).join(latest, "code", "left")
    return joined.select("line_no", "uid", "uname",
                         F.coalesce("label", F.lit(BATCH_DEFAULT)).alias("gender"), "addr")


def labels_in_force(people: DataFrame, updates: DataFrame) -> DataFrame:
    """Each person with the label in force at its ``received_at`` (or the stream default).

    The choice is made with array functions on the updates of each code, so
    people are not shuffled while that history is small enough to broadcast.
    """
    hist = version_history(updates, "code", "updated_at", "version", "label")
    joined = people.join(hist, "code", "left")
    label = value_in_force(F.coalesce("history", F.array().cast("array<struct<t:timestamp,v:bigint,x:string>>")),
                           F.col("received_at"))
    return joined.withColumn("gender", F.coalesce(label, F.lit(STREAM_DEFAULT))).drop("history")


def gender_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming lookup: the label in force when each person arrived."""
    return labels_in_force(persons(spark, data_dir), codes(spark, data_dir)).select(*PERSON_COLUMNS)


def gender_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per UTC day of arrival and gender label in force on arrival."""
    p = labels_in_force(persons(spark, data_dir), codes(spark, data_dir))
    return p.groupBy(F.to_date("received_at").alias("day"), "gender").agg(F.count(F.lit(1)).alias("people"))


def person_code_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of people with every code row of the same code (all versions)."""
    dim = codes(spark, data_dir).select("code", "version", "label")
    j = persons(spark, data_dir).join(dim, "code", "inner")
    return j.select("line_no", "uid", "code", "version", "label")


def replicate_rows(spark: SparkSession, data_dir: str, consumers: int = 4) -> DataFrame:
    """Every code row once per downstream consumer 0..consumers-1."""
    c = codes(spark, data_dir)
    return c.select(F.explode(F.sequence(F.lit(0), F.lit(consumers - 1))).alias("target"),
                    "code", "label", "version", "updated_at")


# ---- the code file shipped to every worker --------------------------------------------------------

def write_code_file(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the code file ('code label' lines in version order) and return its path.

    The file mirrors the code table, a small dimension, so it is written as one file.
    """
    c = codes(spark, data_dir).orderBy("version")
    lines = c.select(F.concat_ws(" ", F.col("code").cast("string"), F.col("label")).alias("value"))
    lines.coalesce(1).write.mode("overwrite").text(folder)
    files = [f for f in spark.read.text(folder).inputFiles() if "part-" in f]
    return files[0]


def read_code_file(spark: SparkSession, path: str) -> DataFrame:
    """Code -> first character of the trimmed label on the code's last line in the file."""
    whole = spark.read.option("wholetext", "true").text(path)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "l")).where(F.col("l") != "")
    parsed = lines.select("pos", F.split_part("l", F.lit(" "), F.lit(1)).try_cast("int").alias("code"),
                          F.regexp_replace("l", "^[^ ]* ", "").alias("label"))
    last = parsed.groupBy("code").agg(F.max_by("label", "pos").alias("label"))
    return last.select("code", F.substring(jvm_trim(F.col("label")), 1, 1).alias("gender"))


def gender_lookup_cached_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-character labels from the shipped code file; unknown codes get the default."""
    path = write_code_file(spark, data_dir, run_folder(spark, "gender_code_file"))
    lookup = read_code_file(spark, path)
    j = persons(spark, data_dir).join(lookup, "code", "left")
    return j.select("line_no", "uid", "uname", F.coalesce("gender", F.lit(STREAM_DEFAULT)).alias("gender"), "addr")


class CodeFileLookup:
    """User map function with setup: opens the shipped code file once per task."""

    def __init__(self, file_name: str):
        self.file_name = file_name
        self.table: dict[int, str] | None = None

    def open(self) -> None:
        table: dict[int, str] = {}
        with open(SparkFiles.get(self.file_name), encoding="utf-8") as fh:
            for raw in fh.read().split("\n"):
                if raw == "":
                    continue
                code, _, label = raw.partition(" ")
                try:
                    table[int(code)] = label.strip("".join(chr(i) for i in range(0x21)))[:1]
                except ValueError:
                    continue
        self.table = table

    def map(self, code: int) -> str:
        return self.table.get(int(code), STREAM_DEFAULT)

    def close(self) -> None:
        self.table = None


def custom_map_with_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cached-file lookup as a user function that loads the file once per task."""
    path = write_code_file(spark, data_dir, run_folder(spark, "gender_code_file"))
    spark.sparkContext.addFile(path)
    name = path.rsplit("/", 1)[-1]

    @F.pandas_udf("string")
    def lookup(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = CodeFileLookup(name)
        fn.open()
        try:
            for codes_batch in batches:
                yield pd.Series([fn.map(c) for c in codes_batch])
        finally:
            fn.close()

    p = persons(spark, data_dir)
    return p.select("line_no", "uid", "uname", lookup(F.col("code")).alias("gender"), "addr")
