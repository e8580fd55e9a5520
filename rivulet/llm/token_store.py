"""Token ids of a corpus in ORC: integer run-length encoding, row indexes, Bloom filters on document ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.tokens import default_tokenizer, encoded, ids_crc32, read_vocabulary
from rivulet.session import run_folder

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX = 1000


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode ``documents(doc_id, text)`` and write them to ``path`` in ascending ``doc_id`` order.

    One range partition of ids becomes one file.  Its rows carry the file's
    number and the count of ids before them in the file, so a reader finds
    every document's place in the corpus from one total per file.

    A null text is an empty document (only the end id).  Null ids come first;
    rows with the same id are ordered by text and all kept.  Other columns are
    ignored.  No input rows give a folder without rows.
    """
    vocabulary = read_vocabulary(tokenizer or default_tokenizer())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for piece, ids, starts in encoded(batches, vocabulary, end_id):
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(before + starts[:-1]), lists],
                                             ["doc_id", "start_in_file", "ids"])
            before += ids.size

    ordered = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "doc_id long, start_in_file long, ids array<int>")
     .withColumn("file_no", F.spark_partition_id())
     .write.option("compression", "zstd").option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.create.index", "true").option("orc.row.index.stride", ROWS_PER_INDEX)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start_in_file, ids, file_no)``; a filter on ``doc_id`` skips stripes and row groups by their metadata."""
    return spark.read.schema("doc_id long, start_in_file long, ids array<int>, file_no int").orc(path)


def token_digests(stored: DataFrame) -> DataFrame:
    """Per stored document: its start in the corpus, its number of ids and their CRC-32."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            crc = [ids_crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start_in_file"), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(crc, pa.int64()), batch.column("file_no")],
                ["doc_id", "start_in_file", "n_tokens", "ids_crc32", "file_no"])

    rows = stored.mapInArrow(digest, "doc_id long, start_in_file long, n_tokens long, ids_crc32 long, file_no int")
    totals = stored.groupBy("file_no").agg(F.sum(F.size("ids").cast("long")).alias("total"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file_no", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # One row per file, so the broadcast side is bounded by the number of files.
    return (rows.join(F.broadcast(bases), "file_no")
            .select("doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"))


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of all ``documents`` and describe them from the stored files."""
    path = f"{run_folder(spark, 'tokens')}/orc"
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return token_digests(read_tokens(spark, path))
