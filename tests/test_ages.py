"""CSV age jobs against DuckDB SQL and hand-made edge cases."""

from __future__ import annotations

import pytest

from rivulet.plans import ages, ages_sql
from rivulet.sources.csv_lines import parse_name_age
from tests.compare import assert_same


@pytest.mark.parametrize("name,sql", [("age_csv_parse", ages_sql.AGE_CSV_PARSE_SQL),
                                      ("age_sum_by_name", ages_sql.AGE_SUM_BY_NAME_SQL)])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(ages, name)(spark, d), sql, d)


def test_quoting_rules(spark):
    lines = ['"Ann, B",30', 'Ann,x', '"Q""uote",5', 'a,1,2', '', 'Bob,', ' Cy ,7', '"Ann, B",2', 'Dee,99999999999']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.line_no: (r.name, r.age, r.reason) for r in parse_name_age(df).collect()}
    assert got[0][:2] == ("Ann, B", 30) and got[0][2] is None
    assert got[1][2] is not None and got[3][2] is not None and got[5][2] is not None and got[8][2] is not None
    assert got[2][:2] == ('Q"uote', 5)
    assert 4 not in got
    assert got[6][:2] == (" Cy ", 7)


def test_csv_file_reader_agrees_on_well_formed_lines(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from rivulet.sources.csv_lines import read_name_age_csv

    good = ages.age_csv_parse(spark, small_dir)
    lines = ages.parsed_ages(spark, small_dir).where(F.col("reason").isNull()).select(F.col("line").alias("value"))
    lines.write.text(str(tmp_path / "csv"))
    back = read_name_age_csv(spark, str(tmp_path / "csv"))
    assert all(r.corrupt_record is None for r in back.collect())
    assert back.select("name", "age").exceptAll(good.select("name", "age")).count() == 0
    assert good.select("name", "age").exceptAll(back.select("name", "age")).count() == 0
