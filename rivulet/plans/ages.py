"""Jobs over the headerless ``name,age`` CSV file (one row per line: ``line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.csv_lines import parse_name_age
from rivulet.sources.tables import read_table

AGES_VIEW = "ages"


def parsed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_name_age(read_table(spark, data_dir, "age_csv"))


def age_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows: line_no, name (unquoted, not trimmed), age."""
    p = parsed_ages(spark, data_dir)
    return p.where(F.col("reason").isNull()).select("line_no", "name", "age")


def age_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_ages(spark, data_dir)
    return p.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


SUM_AGES_SQL = "SELECT name, CAST(sum(age) AS BIGINT) AS sum_ages FROM ages GROUP BY name"


def age_sum_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total age per name through the named-column ``ages`` table."""
    age_csv_parse(spark, data_dir).select("name", "age").createOrReplaceTempView(AGES_VIEW)
    return spark.sql(SUM_AGES_SQL)
