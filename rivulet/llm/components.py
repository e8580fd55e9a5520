"""Connected components of a link table, by repeated minima over neighbours and shortcuts to their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node in ``links(a, b)``; the label is the smallest node that links reach.

    Each round is written to the shared checkpoint folder, so a lost executor
    costs one round at most.  No links give no rows.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    both = spark.read.schema("a long, b long").parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")).write.parquet(f"{folder}/0")
    number, schema = 0, "node long, label long"
    while True:
        labels = spark.read.schema(schema).parquet(f"{folder}/{number}")
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        joined = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("best"))
        ahead = labels.select(F.col("node").alias("best"), F.col("label").alias("ahead"))
        number += 1
        (joined.join(ahead, "best", "left").select("node", F.least("best", "ahead").alias("label"),
                                                   F.col("label").alias("before"))
         .write.parquet(f"{folder}/{number}"))
        written = spark.read.schema(f"{schema}, before long").parquet(f"{folder}/{number}")
        if written.where("label != before").isEmpty():
            return written.select("node", "label")
