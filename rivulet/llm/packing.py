"""Training sequences of power-of-two lengths that never cross documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tokens import default_tokenizer, encoded, ids_crc32, read_vocabulary
from rivulet.session import run_folder

LONGEST = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, ids array<int>"


def binary_lengths(total: int, longest: int = LONGEST) -> list[int]:
    """``total`` as whole pieces of ``longest`` and then its remaining binary digits, largest first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(documents: DataFrame, tokenizer: str | None = None, end_id: int = 2, longest: int = LONGEST) -> DataFrame:
    """Cut every document's ids into pieces whose lengths are powers of two; each piece is one sequence.

    No sequence needs padding and none holds two documents.  Returns
    ``(doc_id, start, length, doc_tokens, ids, sequence_id)``.  A null text is
    an empty document (only the end id); repeated rows are packed each for
    itself; other columns are ignored; no input rows give no pieces.
    ``longest`` must be a power of two.
    """
    vocabulary = read_vocabulary(tokenizer or default_tokenizer())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, ids, starts in encoded(batches, vocabulary, end_id):
            totals = np.diff(starts)
            lengths = [binary_lengths(int(total), longest) for total in totals]
            rows = np.repeat(np.arange(piece.num_rows), [len(row) for row in lengths])
            length = np.concatenate(lengths).astype(np.int64)
            ends = np.cumsum(length)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(rows)), pa.array(ends - length - starts[rows]),
                 pa.array(length), pa.array(totals[rows]), lists],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences into one folder per length, so that a training batch reads equal lengths."""
    packed.write.partitionBy("length").option("compression", "zstd").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """All sequences; a filter on ``length`` reads only its folder."""
    schema = "doc_id long, start long, doc_tokens long, ids array<int>, sequence_id long, length long"
    return spark.read.schema(schema).parquet(path)


def sequence_digests(sequences: DataFrame) -> DataFrame:
    """Per sequence: its document, place, length and the CRC-32 of its ids."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            crc = [ids_crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "start", "length")], pa.array(crc, pa.int64()),
                 batch.column("doc_tokens"), batch.column("sequence_id"), pa.array(np.zeros(len(crc), np.int64))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return sequences.mapInArrow(digest, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                        "sequence_id long, offset long")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into length buckets and describe every sequence from the stored files."""
    path = f"{run_folder(spark, 'packed')}/sequences"
    write_buckets(pack(spark.read.parquet(f"{data_dir}/documents.parquet")), path)
    return sequence_digests(read_buckets(spark, path))
