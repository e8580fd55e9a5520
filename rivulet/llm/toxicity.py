"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_arrays import PUNCTUATION, mix, pieces, text_bytes, with_fields, word_hashes

BITS = 20
#: At most about so many labelled documents train the model; beyond that a hash of their rows picks them.
TRAINING_DOCUMENTS = 20_000
EPOCHS = 3
#: Learning rate, its smoothing, and the L1 and L2 penalties of FTRL-proximal.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 12.0, 0.1
#: A toxic example counts as so many others, since there are few of them.
TOXIC_WEIGHT = 3.0
MODEL = "slot long, weight double"


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of each text, end to end, and the text that each belongs to.

    Features are words, pairs of neighbouring words, and pairs with one word
    skipped between them, hashed to ``2 ** BITS`` slots.
    """
    data, starts = text_bytes(texts)
    words, begins = word_hashes(data, starts, PUNCTUATION)
    rows = np.repeat(np.arange(len(texts)), np.diff(begins))
    found = [(rows << BITS) | (words >> np.uint64(64 - BITS)).astype(np.int64)]
    for gap in (1, 2):
        same = np.flatnonzero(rows[gap:] == rows[:-gap])
        pair = mix(words[same] * np.uint64(2 * gap + 1) + words[same + gap])
        found.append((rows[same] << BITS) | (pair >> np.uint64(64 - BITS)).astype(np.int64))
    found = np.sort(np.concatenate(found))
    distinct = found[np.append(True, found[1:] != found[:-1])] if found.size else found
    return distinct & ((1 << BITS) - 1), distinct >> BITS


def ftrl(slots: np.ndarray, starts: np.ndarray, stops: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept, learnt from texts whose features are ``slots[start:stop]``, after ``EPOCHS`` passes; each coordinate has its own learning rate."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        # The last coordinate is the intercept, which is not penalised.
        l1 = np.where(at == 1 << BITS, 0.0, L1)
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for row in order.permutation(labels.size):
            at = np.append(slots[starts[row]:stops[row]], 1 << BITS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[row]
            error *= TOXIC_WEIGHT if labels[row] else 1
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    final = weights(np.arange((1 << BITS) + 1))
    return final[:-1], float(final[-1])


def training_sample(labelled: DataFrame, most: int) -> DataFrame:
    """``(text, label)`` of about ``most`` labelled rows at most, drawn by a hash of ``doc_id`` (if given) and text."""
    labelled = labelled.where(F.col("label").isin(0, 1))
    share = most / max(labelled.count(), 1)
    if share < 1:
        drawn_by = [name for name in ("doc_id", "text") if name in labelled.columns]
        labelled = labelled.where(F.pmod(F.xxhash64(*drawn_by), F.lit(1_000_000)) < int(share * 1_000_000))
    return labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Fit on ``labelled(text, label)`` and return the non-zero weights as ``(slot, weight)``.

    Slot -1 is the intercept.  ``most`` bounds the rows that reach the one
    training task.  Rows without a label are ignored and a null text is empty.
    Without any labelled row the model is empty and every score is 0.5.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=1 << 20):
            slots, rows = features(piece.column("text"))
            offsets = np.searchsorted(rows, np.arange(piece.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([piece.column("label"), pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(slots.astype(np.int32)))], ["label", "slots"])

    def fit(rows: pa.Table) -> pa.Table:
        lists = rows.column("slots").combine_chunks()
        slots, ends, labels = lists.values.to_numpy(), lists.offsets.to_numpy(), rows.column("label").to_numpy()
        first = np.append(slots, 0)[ends[:-1]]
        order = np.lexsort((first, np.diff(ends), labels))
        weights, intercept = ftrl(slots, ends[:-1][order], ends[1:][order], labels[order])
        used = np.flatnonzero(weights)
        return pa.table({"slot": np.append(used, -1), "weight": np.append(weights[used], intercept)})

    sample = training_sample(labelled, most).mapInArrow(hashed, "label int, slots array<int>")
    return sample.groupBy(F.lit(0).alias("model")).applyInArrow(fit, MODEL)


def score(documents: DataFrame, model: DataFrame, name: str = "score") -> DataFrame:
    """Add column ``name``, the probability that ``text`` is toxic; the sparse weights are broadcast (at most 2 ** BITS)."""
    spark = documents.sparkSession
    rows = model.toPandas()
    known = rows[rows["slot"] >= 0]
    intercept = float(rows.loc[rows["slot"] < 0, "weight"].sum())
    shared = spark.sparkContext.broadcast((known["slot"].to_numpy(np.int64), known["weight"].to_numpy(np.float64)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[shared.value[0]] = shared.value[1]
        for piece in pieces(batches, limit=1 << 20):
            slots, rows = features(piece.column("text"))
            total = intercept + np.bincount(rows, weights[slots], piece.num_rows)
            result = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(result)], [*piece.schema.names, name])

    kept = documents.drop(name)
    return kept.mapInArrow(apply, with_fields(kept, **{name: "double"}))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text, label)`` of the documents that labels may be learnt from; the rest is held out for tests."""
    known = labels.where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return documents.select("doc_id", "text").join(known, "doc_id").select("doc_id", "text", "label")


def toxicity_model(documents: DataFrame, data_dir: str) -> DataFrame:
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train(labelled_documents(documents, labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` outside the held-out fifth."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score(documents, toxicity_model(documents, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
