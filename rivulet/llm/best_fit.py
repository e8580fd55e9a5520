"""Packing whole documents into training sequences of fixed capacity with little padding.

Token counts are whole numbers up to the capacity, so the packing follows from
the number of pieces of each length, however many pieces there are:

1. Pieces above a third of the capacity fit at most twice into a sequence.  From
   the longest on, each is matched with the longest other that fits beside it.
2. Shorter pieces, longest first, go where they leave the smallest gap.

This gives a short list of runs ("pieces number 500 to 900 of length 37 go to
sequences 80 to 180, four in each"), in which every piece finds its place by
its number among those of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.text_arrays import with_fields
from rivulet.llm.tokens import default_tokenizer, encoded, ids_crc32, read_vocabulary
from rivulet.session import run_folder

CAPACITY = 4096
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, number_in_file long, ids array<int>, file_no int"
#: Lengths and piece numbers share one 64-bit key: up to 2 ** 43 pieces of a length.
NUMBER_BITS = 43


class Run(NamedTuple):
    """Pieces of one length, from number ``first`` on: ``each`` of them per sequence, from ``offset`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Runs of sequences with one gap stay together, so the work and the result
    depend on ``capacity`` and not on the number of pieces.
    """
    runs, gaps, taken, sequences = [], [], dict.fromkeys(counts, 0), 0

    def put(length: int, number: int, each: int, sequence: int, gap: int, sequences_filled: int) -> None:
        """Put ``number`` pieces into ``sequences_filled`` sequences with ``gap`` tokens left, ``each`` in one."""
        runs.append(Run(length, taken[length], each, sequence, capacity - gap))
        taken[length] += number
        if gap > each * length:
            insort(gaps, (gap - each * length, sequence, sequences_filled))

    large = sorted(length for length, count in counts.items() if 3 * length > capacity and count)
    while large:
        longest = large[-1]
        left = counts[longest] - taken[longest]
        fits = bisect_left(large, capacity - longest + 1) - 1
        if fits == len(large) - 1 and left == 1:
            fits -= 1  # The last of its length cannot stand beside itself.
        if fits < 0:
            put(longest, left, 1, sequences, capacity, left)
            sequences += left
        elif large[fits] == longest:
            put(longest, left // 2 * 2, 2, sequences, capacity, left // 2)
            sequences += left // 2
        else:
            other = large[fits]
            pairs = min(left, counts[other] - taken[other])
            runs.append(Run(longest, taken[longest], 1, sequences, 0))
            taken[longest] += pairs
            put(other, pairs, 1, sequences, capacity - longest, pairs)
            sequences += pairs
        large = [length for length in large if taken[length] < counts[length]]

    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left := counts[length] - taken[length]:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                gap, sequence, filled = gaps.pop(at)
            else:
                gap, sequence, filled = capacity, sequences, -(-left // (capacity // length))
                sequences += filled
            each = gap // length
            whole = min(filled, left // each)
            if whole:
                put(length, whole * each, each, sequence, gap, whole)
            rest = min(left - whole * each, each) if whole < filled else 0
            if rest:
                put(length, rest, rest, sequence + whole, gap, 1)
            if untouched := filled - whole - bool(rest):
                insort(gaps, (gap, sequence + filled - untouched, untouched))
    return runs


def write_pieces(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                 capacity: int = CAPACITY) -> None:
    """Encode ``documents(doc_id, text)`` and store the ids, longer documents cut into pieces of ``capacity``.

    A null text is an empty document (only the end id); repeated rows and rows
    without an id are documents of their own; other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer or default_tokenizer())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros(capacity + 1, np.int64)
        for piece, ids, starts in encoded(batches, vocabulary, end_id):
            totals = np.diff(starts)
            count = -(-totals // capacity)
            rows = np.repeat(np.arange(totals.size), count)
            number = np.arange(rows.size) - np.repeat(np.cumsum(count) - count, count)
            begins = starts[rows] + number * capacity
            length = np.minimum(starts[rows + 1] - begins, capacity)
            order = np.argsort(length, kind="stable")
            in_file = np.empty_like(length)
            in_file[order] = np.arange(length.size) - np.searchsorted(length[order], length[order])
            in_file += before[length]
            before += np.bincount(length, minlength=capacity + 1)
            crc = [ids_crc32(ids[a:b]) for a, b in zip(begins, begins + length)]
            lists = pa.ListArray.from_arrays(pa.array(np.append(begins, ids.size), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(rows)), pa.array(number, pa.int32()), pa.array(number * capacity),
                 pa.array(length, pa.int32()), pa.array(crc, pa.int64()), pa.array(in_file), lists],
                ["doc_id", "piece", "start", "length", "ids_crc32", "number_in_file", "ids"])

    (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES.removesuffix(", file_no int"))
     .withColumn("file_no", F.spark_partition_id()).write.option("compression", "zstd").parquet(path))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PIECES).parquet(path)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; sequences are numbered from 0 and have no gaps but at their ends.

    Only the number of pieces per length reaches the driver, ``capacity`` rows
    at most, and only the runs of :func:`plan` go to all tasks.
    """
    spark = pieces.sparkSession
    per_file = pieces.groupBy("file_no", "length").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in per_file.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(runs)
    earlier = Window.partitionBy("length").orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.select("file_no", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["file_no", "length"]).select(
        *pieces.columns, (F.col("base") + F.col("number_in_file")).alias("number"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = shared.value.T
        keys = (length << NUMBER_BITS) | first
        for batch in batches:
            number, own = batch.column("number").to_numpy(), batch.column("length").to_numpy().astype(np.int64)
            run = np.searchsorted(keys, (own << NUMBER_BITS) | number, "right") - 1
            step = number - first[run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[run] + step // each[run]),
                 pa.array(offset[run] + step % each[run] * own)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(find, with_fields(pieces, sequence_id="long", offset="long"))


def sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, doc_ids, offsets, ids)``: the ids of each sequence end to end, and where its pieces begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets"),
        F.flatten("parts.ids").alias("ids"))


def best_fit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of all ``documents`` lies in sequences of 4,096 tokens."""
    path = f"{run_folder(spark, 'best-fit')}/pieces"
    write_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    stored = read_pieces(spark, path).drop("ids")
    return place(stored).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
