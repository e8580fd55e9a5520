"""Hand-written odd inputs: strict parsing, extreme numbers, tables stored as folders of part files."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.functions.text import double_text
from rivulet.plans import lateness, report_windows, reports
from rivulet.sources.csv_lines import parse_name_age
from rivulet.streaming import jobs


def test_csv_fields(spark):
    lines = ["Ann,30", "Ann,30\r", "Ann,30\n", 'Bo"b,3', '"a,b",4', '"' + "x" * 20_000 + '",5', "a,b,6"]
    rows = parse_name_age(spark.createDataFrame(list(enumerate(lines)), "n int, line string")).collect()
    assert {row.n: (row.name[:4], row.age) for row in rows if row.reason is None} == {
        0: ("Ann", 30), 3: ('Bo"b', 3), 4: ("a,b", 4), 5: ("xxxx", 5)}


def test_double_texts(spark):
    values = [1e22, 1e-20, -1.25e-5, 12345678.5, 1e7, 38.0, -2.5e10, 1.7976931348623157e308]
    texts = [row[0] for row in spark.createDataFrame([(v,) for v in values], "v double").select(double_text("v")).collect()]
    assert [float(text) for text in texts] == values and not any("E" in text for text in texts)
    assert texts[0] == "1" + "0" * 22 + ".0" and texts[3] == "12345678.5"


def test_times_beyond_timestamps_count_where_no_timestamp_is_needed(spark, tmp_path):
    lines = [f"2026-11-3 hubei {n} 2 {ms}" for n, ms in enumerate((5, 2**63 - 1, -2**63, 2**63))]
    (spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
     .withColumn("received_at", F.lit("2026-11-03").cast("timestamp")).write.parquet(f"{tmp_path}/report_lines.parquet"))
    assert [tuple(row) for row in reports.province_add_sums(spark, str(tmp_path)).collect()] == [("hubei", 3, 6, 3)]
    assert lateness.watermark_trace(spark, str(tmp_path)).count() == 3
    assert [row["lines"] for row in report_windows.province_event_sessions(spark, str(tmp_path)).collect()] == [1]
    assert sum(row["lines"] for row in lateness.late_drop_windows(spark, str(tmp_path)).collect()) == 1


def test_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/text_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    whole, parts = jobs.word_count_stream(spark, small_dir), jobs.word_count_stream(spark, str(tmp_path))
    assert parts.agg(F.count("*")).first()[0] > 0
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
