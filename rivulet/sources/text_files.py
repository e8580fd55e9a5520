"""Plain text files and message-queue topics as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: ``file_name, line``."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def stream_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """New text files dropped into ``path`` as a stream of lines."""
    return spark.readStream.text(path).select(F.input_file_name().alias("file_name"),
                                              F.col("value").alias("line"))


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream in the queue-record shape used by the jobs.

    Needs the Spark Kafka connector on the classpath.  Offsets are tracked in
    the query's checkpoint, so a restart resumes after the last committed batch.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))
