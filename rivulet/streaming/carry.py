"""A small table that a stream carries from one micro-batch to the next: totals, open matches, rows that wait.

A ``foreachBatch`` step reads what the batch before left and stores what the
next one needs, under its own batch id.  A batch that is run again after a
crash finds the same table and leaves the same one.  Rows are joined and summed
by Spark like any others, so a busy key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.running import block_of, running
from rivulet.session import folder_names, remove_folder
from rivulet.streaming.sinks import batch_folder, write_batch


class Carried:
    """The table's state after each micro-batch, in one folder per batch id under ``root``.

    Only the last two states are needed.  Older ones are removed if this object
    wrote them; those of earlier runs stay.
    """

    def __init__(self, root: str, schema: str):
        self.root, self.schema, self.written = root, schema, set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before left; nothing before the first."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(batch_folder(self.root, batch_id - 1))

    def after(self, rows: DataFrame, batch_id: int) -> None:
        """Store what the next batch needs."""
        write_batch(rows, self.root, batch_id)
        self.written.add(batch_id)
        if batch_id - 2 in self.written:
            remove_folder(rows.sparkSession, batch_folder(self.root, batch_id - 2))
            self.written.remove(batch_id - 2)


def last_state(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table as the last batch of a finished run left it; empty if there was none."""
    states = [name for name in folder_names(spark, root) if name.startswith("batch_id=")]
    return spark.read.schema(schema).parquet(f"{root}/{max(states)}") if states else spark.createDataFrame([], schema)


def running_totals(rows: DataFrame, before: DataFrame, keys: list[str], order: str,
                   sums: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Per row the 64-bit running sums of its key over all batches so far, and the totals to carry on.

    ``sums`` maps names of running sums to the columns that they add up;
    ``before`` has the keys and these names.  ``order`` must rise from batch to
    batch.  A busy key is cut into blocks of ``order``.
    """
    parts = {name: ("sum", F.col(column).cast("bigint")) for name, column in sums.items()}
    carried = before.select(*keys, *[F.col(name).alias(f"_before_{name}") for name in sums])
    per_row = running(rows, keys, [order], block_of(order), parts).join(carried, keys, "left")
    for name in sums:
        per_row = per_row.withColumn(name, F.col(name) + F.coalesce(f"_before_{name}", F.lit(0)))
    new = rows.groupBy(*keys).agg(*[F.sum(F.col(column).cast("bigint")).alias(name) for name, column in sums.items()])
    after = before.select(*keys, *sums).unionByName(new).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
    return per_row.drop(*[f"_before_{name}" for name in sums]), after
