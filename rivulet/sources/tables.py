"""Parquet tables of the suite, read in batch or replayed as a stream.

Every table is ``<data_dir>/<name>.parquet``, one Parquet file or a folder of part files.  Schemas are
declared here, never inferred, so a stream over the same folder can start
before any data is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import is_folder

# Declared schemas of the raw inputs.
SCHEMAS: dict[str, str] = {
    "behavior_log": "msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key string, value string",
    "report_lines": "line_no bigint, received_at timestamp, line string",
    "temp_lines": "line_no bigint, received_at timestamp, line string",
    "person_lines": "line_no bigint, received_at timestamp, line string",
    "gender_codes": "code int, label string, version bigint, updated_at timestamp",
    "students": "id bigint, name string",
    "age_csv": "line_no bigint, line string",
    "pattern_events": ("seq bigint, source_id bigint, event_ts timestamp, id int, name string, "
                       "price double, volume double"),
    "text_lines": "line_id bigint, file_name string, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a table as a file stream, and read files that arrive later as new micro-batches.

    A table stored as a folder of part files is streamed from that folder.  A
    table that is one file is streamed from its parent folder, with later
    deliveries named ``<name>_<number>.parquet``.
    """
    reader, path = spark.readStream.schema(SCHEMAS[name]), table_path(data_dir, name)
    if not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", f"{{{name}.parquet,{name}_[0-9]*.parquet}}")
        path = data_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
