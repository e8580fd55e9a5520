"""Language identification in two steps: first the family, then one linear SVM per pair of its languages."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_arrays import mix, pieces, text_bytes, with_fields

#: Families of ISO 639-1 codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNKNOWN = "und"
SLOTS = 1 << 12
#: At most about so many documents of each language train the classifiers.
DOCUMENTS_PER_LANGUAGE = 1500
STEPS, PENALTY = 200, 1e-4


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all runs of one to three bytes (A-Z in lower case; digits and punctuation as spaces), and their texts."""
    data, starts = text_bytes(texts)
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += np.uint64(32)
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    codes, rows = table[data], np.repeat(np.arange(len(texts)), np.diff(starts))
    slots, owners = [], []
    for size in (1, 2, 3):
        if codes.size < size:
            continue
        count = codes.size - size + 1
        run = np.full(count, size, np.uint64)
        for k in range(size):
            run = (run << np.uint64(8)) | codes[k:k + count]
        whole = (rows[:count] == rows[size - 1:]) & ~((codes[:count] == 32) & (codes[size - 1:] == 32))
        slots.append((mix(run[whole]) >> np.uint64(52)).astype(np.int64))
        owners.append(rows[:count][whole])
    if not slots:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(slots), np.concatenate(owners)


def shares(texts: pa.Array) -> np.ndarray:
    """One row per text: the share of each slot among its runs of letters, as square roots."""
    slots, rows = letter_grams(texts)
    counts = np.bincount(rows * SLOTS + slots, minlength=len(texts) * SLOTS).reshape(len(texts), SLOTS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept of a linear SVM (squared hinge loss, both classes weighted alike), labels -1 and 1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    # Rows have norm sqrt(2), so the gradient changes at most this fast.
    rate = 1 / (4 + PENALTY)
    for step in range(STEPS):
        short = np.maximum(1 - y * (x @ ahead), 0)
        moved = ahead - rate * (PENALTY * ahead - 2 * (cost * short * y) @ x)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


#: The learnt languages, and a task (``family`` or a family's name), two classes and weights per classifier.
Model = tuple[list[str], list[tuple[str, str, str, np.ndarray]]]


def train(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """Fit on ``labelled(text, lang)``: classifiers between families and between the languages of each family.

    Every classifier is one group of a grouped job over the bounded sample.
    Rows with a null text or language teach nothing.  A column ``doc_id`` only
    helps to draw the sample: without it all copies of a text are drawn together.
    """
    known = labelled.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    tasks = [("family", a, b) for a, b in combinations(sorted({family_of(c) for c in counts}), 2)]
    tasks += [(family_of(a), a, b) for a, b in combinations(sorted(counts), 2) if family_of(a) == family_of(b)]
    if not tasks:
        return sorted(counts), []
    drawn_by = [name for name in ("doc_id", "text") if name in known.columns]
    draw = F.pmod(F.xxhash64(*drawn_by), F.lit(1_000_000))
    limit = F.lit(0)
    for code, count in counts.items():
        limit = F.when(F.col("lang") == code, int(1_000_000 * min(1, per_language / count))).otherwise(limit)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=256 << 10):
            vectors = shares(piece.column("text"))
            for number, (task, first, second) in enumerate(tasks):
                of = family_of if task == "family" else str
                names = [of(code) for code in piece.column("lang").to_pylist()]
                rows = [i for i, name in enumerate(names) if name in (first, second)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(rows), pa.int32()),
                     pa.array([1 if names[i] == first else -1 for i in rows], pa.int32()),
                     pa.array([vectors[i].tobytes() for i in rows], pa.binary())], ["task", "y", "x"])

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), SLOTS)
        weights = fit_svm(x, rows["y"].to_numpy(np.float32))
        return pd.DataFrame({"task": [key[0]], "weights": [weights.tobytes()]})

    fitted = (known.where(draw < limit).select("text", "lang").mapInArrow(examples, "task int, y int, x binary")
              .groupBy("task").applyInPandas(fit, "task int, weights binary").collect())
    return sorted(counts), [(*tasks[row["task"]], np.frombuffer(row["weights"], np.float32)) for row in sorted(fitted)]


def _votes(margins: np.ndarray, pairs: list[tuple[str, str]], names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Winner of one-versus-one votes (margins settle ties), and its smallest probability against another."""
    strength = np.zeros((len(margins), len(names)))
    least = np.ones((len(margins), len(names)))
    for column, (first, second) in enumerate(pairs):
        chance = 1 / (1 + np.exp(-3 * np.clip(margins[:, column], -9, 9)))
        for name, value in ((first, chance), (second, 1 - chance)):
            at = names.index(name)
            strength[:, at] += (value > 0.5) + value / 100
            least[:, at] = np.minimum(least[:, at], value)
    best = strength.argmax(1)
    return best, least[np.arange(len(best)), best]


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learnt no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, classifiers = shared.value
        weights = np.stack([w for *_, w in classifiers]) if classifiers else np.zeros((0, SLOTS + 1), np.float32)
        tasks = [row[:3] for row in classifiers]
        families = sorted({family_of(code) for code in languages})
        for piece in pieces(batches, limit=1 << 20):
            texts = piece.column("text")
            margins = shares(texts) @ weights[:, :-1].T + weights[:, -1]
            names, chances = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if languages:
                of_family = [i for i, row in enumerate(tasks) if row[0] == "family"]
                best, chance = _votes(margins[:, of_family], [tasks[i][1:] for i in of_family], families)
                for number, family in enumerate(families):
                    rows = np.flatnonzero(best == number)
                    own = [i for i, row in enumerate(tasks) if row[0] == family]
                    members = [code for code in languages if family_of(code) == family]
                    winner, inner = _votes(margins[np.ix_(rows, own)], [tasks[i][1:] for i in own], members)
                    names[rows] = np.array(members, object)[winner]
                    chances[rows] = np.minimum(chance[rows], inner)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            names[~letters], chances[~letters] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(names, pa.string()), pa.array(chances)],
                [*piece.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    return kept.mapInArrow(apply, with_fields(kept, lang_pred="string", score="double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all ``documents``, learnt from those outside the held-out quarter."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents.where(~held_out).select("doc_id", "text", "lang"))
    return (predict(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
