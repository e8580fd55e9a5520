"""Headerless CSV lines parsed by a declared two-field schema, with quarantine.

Fields are comma-separated; a field may be enclosed in double quotes, inside
which commas are literal and a doubled quote stands for one quote; a quote
inside an unquoted field is an ordinary character.  Parsing
is a single regular expression per line, evaluated JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import as_int32

# Possessive repetition keeps long fields from filling the stack.
_FIELD = r'("(?:[^"]|"")*+"|(?!")[^,]*+)'
_TWO_FIELDS = rf"^{_FIELD},{_FIELD}\z"


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and undouble inner quotes; unquoted fields are unchanged."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def parse_name_age(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``name, age, reason`` (reason null when valid); empty lines are dropped."""
    d = lines.where(F.col(line_col) != "")
    ok_shape = F.col(line_col).rlike(_TWO_FIELDS)
    d = d.select("*", ok_shape.alias("_ok"),
                 F.regexp_extract(F.col(line_col), _TWO_FIELDS, 1).alias("_f1"),
                 F.regexp_extract(F.col(line_col), _TWO_FIELDS, 2).alias("_f2"))
    d = d.withColumn("name", unquote(F.col("_f1"))).withColumn("_age_text", unquote(F.col("_f2")))
    d = d.withColumn("age", F.when(F.col("_ok"), as_int32(F.col("_age_text"))))
    reason = (F.when(~F.col("_ok"), F.lit("not exactly 2 fields"))
              .when(F.col("age").isNull(), F.lit("age is not a 32-bit integer"))
              .otherwise(F.lit(None).cast("string")))
    return (d.withColumn("reason", reason)
            .withColumn("name", F.when(F.col("_ok"), F.col("name")))
            .drop("_ok", "_f1", "_f2", "_age_text"))


def read_name_age_csv(spark, path: str) -> DataFrame:
    """Headerless ``name,age`` CSV files read by Spark's CSV reader with a declared schema.

    Quoted fields may hold commas and doubled quotes.  Malformed records are
    kept with their raw text in ``corrupt_record`` (and null fields) rather
    than failing the job; empty lines are skipped.
    """
    return (spark.read.schema("name string, age int, corrupt_record string")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "corrupt_record")
            .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))
