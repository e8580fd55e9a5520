"""Exact removal of long repeated strings by a distributed merge sort of suffixes that keeps common prefixes.

A string of ``LENGTH`` bytes is found through its anchor: the run of ``GRAM``
bytes in it with the smallest hash.  Equal strings have their anchors at the
same place, so only suffixes that start at anchors need sorting, about one in
forty.  Anchors whose run occurs once in the corpus are left out beforehand.

Each task sorts its suffixes and sends them on front-coded, as the number of
bytes shared with the suffix before and the rest.  The receiving task merges
these runs with a loser tree that knows how many bytes a suffix shares with the
last one put out, and compares only what comes after.  From the merged order
and its common prefixes follows which strings also start earlier.

Copies that meet in one task are settled there, and only the earliest is sent
on, so a passage found in a large share of all documents makes no large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.shared_filter import in_filter, shared_filter
from rivulet.llm.text_arrays import pieces, rolling_hashes, text_bytes
from rivulet.session import run_folder

LENGTH, GRAM = 100, 20
REACH = LENGTH - GRAM
SPANS = "doc_id long, version long, start long, stop long"
RUN = "part int, docs binary, shared binary, rest binary, lefts binary, settled binary"
#: Per suffix: document, hash of its text, place of the anchor, and how far before it strings start (nearest, farthest).
PLACE = np.dtype([("doc", "<i8"), ("version", "<i8"), ("at", "<i8"), ("near", "u1"), ("far", "u1")])
SPAN = np.dtype([("doc_id", "<i8"), ("version", "<i8"), ("start", "<i8"), ("stop", "<i8")])


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions in ``data``, first and last start of the strings that each stands for, and the anchors' hashes."""
    none = np.zeros(0, np.int64)
    if data.size < LENGTH:
        return none, none, none, none.astype(np.uint64)
    grams = rolling_hashes(data, GRAM)
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams.size, dtype=np.uint64)
    size = 1
    while size * 2 <= REACH + 1:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = REACH + 1 - size
    keys = np.minimum(keys[:keys.size - rest], keys[rest:])
    ends = np.repeat(starts[1:], np.diff(starts))
    begins = np.flatnonzero(np.arange(keys.size) + LENGTH <= ends[:keys.size])
    if not begins.size:
        return none, none, none, none.astype(np.uint64)
    at = (keys[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return at[new], begins[new], begins[np.append(new[1:], at.size) - 1], grams[at[new]]


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Bytes that each row shares with the row before; 0 for the first."""
    differs = rows[1:] != rows[:-1]
    return np.append(0, np.where(differs.any(1), differs.argmax(1), rows.shape[1]))[:len(rows)].astype(np.uint8)


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows as their common prefixes and what follows them."""
    shared = common_prefixes(rows)
    return shared.tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes) -> list[bytes]:
    rows, at, last = [], 0, b""
    for keep in shared:
        last = last[:keep] + rest[at:at + LENGTH - keep]
        at += LENGTH - keep
        rows.append(last)
    return rows


def merge_runs(runs: list[tuple[list[bytes], bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of ``(suffixes, common prefixes)``.

    Returns the place of each suffix among all runs end to end, in sorted
    order, and the bytes that it shares with the one before.  A loser keeps the
    number of bytes it shares with the winner.  Of two suffixes the one that
    shares more with the last winner is smaller; bytes are read only if both
    share the same number, and only behind it.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    bases = np.append(0, np.cumsum([len(rows) for rows, _ in runs]))
    heads: list[bytes | None] = [rows[0] if rows else None for rows, _ in runs] + [None] * (leaves - len(runs))
    known, next_at = [0] * leaves, [0] * leaves
    losers = [0] * leaves

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix becomes the one it shares with the winner."""
        a, b = heads[one], heads[other]
        if b is None:
            return one, other
        if a is None:
            return other, one
        if known[one] != known[other]:
            return (one, other) if known[one] > known[other] else (other, one)
        a, b = a[known[one]:], b[known[one]:]
        if a == b:
            known[max(one, other)] = LENGTH
            return min(one, other), max(one, other)
        winner, loser = (one, other) if a < b else (other, one)
        differing = (int.from_bytes(a) ^ int.from_bytes(b)).bit_length()
        known[loser] += len(a) - (differing + 7) // 8
        return winner, loser

    def build(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    order, shared = np.empty(bases[-1], np.int64), np.empty(bases[-1], np.uint8)
    for number in range(bases[-1]):
        order[number], shared[number] = bases[winner] + next_at[winner], known[winner]
        rows, prefixes = runs[winner]
        next_at[winner] += 1
        if next_at[winner] < len(rows):
            heads[winner], known[winner] = rows[next_at[winner]], prefixes[next_at[winner]]
        else:
            heads[winner] = None
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, shared


def later_starts(places: np.ndarray, shared: np.ndarray, lefts: np.ndarray) -> pd.DataFrame:
    """Spans covered by strings that also start earlier; suffixes come in sorted order with their common prefixes."""
    by_place = np.argsort(places[["doc", "version", "at"]], order=("doc", "version", "at"), kind="stable")
    places, lefts = places[by_place], lefts[by_place]
    later = np.zeros((len(places), REACH + 2), bool)
    left_hash = np.zeros(len(places), np.uint64)
    for before in range(REACH + 1):
        if before:
            left_hash = (left_hash + lefts[:, REACH - before] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            left_hash ^= left_hash >> np.uint64(32)
        rows = np.flatnonzero((places["near"] <= before) & (before <= places["far"]))
        group = np.cumsum(shared < LENGTH - before)[by_place][rows].astype(np.uint64)
        _, first, of = np.unique((group * np.uint64(0xD6E8FEB86659FD93)) ^ left_hash[rows], return_index=True,
                                 return_inverse=True)
        earliest = places[rows[first[of]]]
        here = places[rows]
        later[rows, before] = ((earliest["at"] != here["at"]) | (earliest["doc"] != here["doc"])
                               | (earliest["version"] != here["version"]))
    edges = np.diff(later.astype(np.int8), axis=1, prepend=0)
    row, nearest = np.nonzero(edges == 1)
    farthest = np.nonzero(edges == -1)[1] - 1
    found = places[row]
    return pd.DataFrame({"doc_id": found["doc"], "version": found["version"], "start": found["at"] - farthest,
                         "stop": found["at"] - nearest + LENGTH})


def _positions(piece: pa.RecordBatch) -> tuple:
    data, starts = text_bytes(piece.column("text"))
    return data, starts, *anchors(data, starts)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(doc_id, version, start, stop)`` in bytes, possibly overlapping, of strings in ``texts`` that also start earlier."""
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "repeated-spans")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=1 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(_positions(piece)[-1].view(np.int64))], ["token"])

    (texts.mapInArrow(hashes, "token long").groupBy("token").count().where("count > 1").select("token")
     .write.parquet(f"{folder}/shared"))
    filled = spark.sparkContext.broadcast(shared_filter(spark.read.schema("token long").parquet(f"{folder}/shared")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, rights, lefts, targets = [], [], [], []
        for piece in pieces(batches, limit=1 << 20):
            data, starts, at, first, last, grams = _positions(piece)
            kept = in_filter(filled.value, grams)
            at, first, last, grams = at[kept], first[kept], last[kept], grams[kept]
            row = np.searchsorted(starts, at, "right") - 1
            place = np.zeros(at.size, PLACE)
            place["doc"], place["version"] = (piece.column(c).to_numpy()[row] for c in ("doc_id", "version"))
            place["at"], place["near"], place["far"] = at - starts[row], at - last, at - first
            padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(LENGTH, np.uint8)])
            around = np.lib.stride_tricks.sliding_window_view(padded, REACH + LENGTH)[at]
            # Bytes of neighbouring documents, and those that no string of this anchor covers, are blanked.
            column = np.arange(REACH + LENGTH) - REACH
            inside = (column >= (first - at)[:, None]) & (column < np.minimum(LENGTH, last + LENGTH - at)[:, None])
            around = np.where(inside, around, 0).astype(np.uint8)
            places.append(place)
            lefts.append(around[:, :REACH])
            rights.append(around[:, REACH:])
            targets.append((grams % np.uint64(parts)).astype(np.int64))
            if sum(map(len, places)) >= 200_000:
                yield from _sorted_runs(places, rights, lefts, targets)
                places, rights, lefts, targets = [], [], [], []
        if places:
            yield from _sorted_runs(places, rights, lefts, targets)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        order, shared = merge_runs([(decoded(a, b), a) for a, b in zip(rows["shared"], rows["rest"])])
        places = np.frombuffer(b"".join(rows["docs"]), PLACE)[order]
        lefts = np.frombuffer(b"".join(rows["lefts"]), np.uint8).reshape(-1, REACH)[order]
        settled = pd.DataFrame(np.frombuffer(b"".join(rows["settled"]), SPAN))
        return pd.concat([later_starts(places, shared, lefts), settled])

    return texts.mapInArrow(runs, RUN).groupBy("part").applyInPandas(merge, SPANS)


def in_order_of_place(places: np.ndarray) -> np.ndarray:
    """Rows of ``places`` by document and position, each place once: a repeated document is no copy of itself."""
    order = np.lexsort((places["at"], places["version"], places["doc"]))
    here = places[order]
    new = np.ones(len(here), bool)
    new[1:] = np.any([here[name][1:] != here[name][:-1] for name in ("doc", "version", "at")], axis=0)
    return order[new]


def copies_of_earlier(places: np.ndarray, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Which suffixes, given in order of place, stand for the same strings, byte for byte, as an earlier one."""
    whole = np.column_stack([lefts, rights, places["near"], places["far"]])
    _, first = np.unique(whole.view(f"S{whole.shape[1]}").ravel(), return_index=True)
    copies = np.ones(len(places), bool)
    copies[first] = False
    return copies


def _sorted_runs(places: list, rights: list, lefts: list, targets: list) -> Iterator[pa.RecordBatch]:
    """One front-coded run of sorted suffixes for each receiving part, and the spans of copies settled here."""
    place, right, left, target = map(np.concatenate, (places, rights, lefts, targets))
    kept = in_order_of_place(place)
    place, right, left, target = (rows[kept] for rows in (place, right, left, target))
    copies = copies_of_earlier(place, left, right)
    if copies.any():
        found, settled = place[copies], np.empty(copies.sum(), SPAN)
        settled["doc_id"], settled["version"] = found["doc"], found["version"]
        settled["start"], settled["stop"] = found["at"] - found["far"], found["at"] - found["near"] + LENGTH
        # Any part will do for these; that of the first suffix spreads them over all.
        yield _run(int(target[0]), settled=settled.tobytes())
        place, right, left, target = (rows[~copies] for rows in (place, right, left, target))
    order = np.lexsort((np.ascontiguousarray(right).view(f"S{LENGTH}").ravel(), target))
    bounds = np.flatnonzero(np.diff(target[order], prepend=-1, append=-1))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        at = order[begin:end]
        shared, rest = front_coded(right[at])
        yield _run(int(target[at[0]]), place[at].tobytes(), shared, rest, left[at].tobytes())


def _run(part: int, docs: bytes = b"", shared: bytes = b"", rest: bytes = b"", lefts: bytes = b"",
         settled: bytes = b"") -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), *[pa.array([x], pa.binary()) for x in (docs, shared, rest, lefts, settled)]],
        ["part", "docs", "shared", "rest", "lefts", "settled"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: texts as UTF-8 without bytes of strings that also start earlier.

    A string starts earlier in a document with a smaller ``doc_id`` or before
    in the same one.  A null text is empty; texts under ``LENGTH`` bytes stay
    whole.  Rows without an id come first; rows with one id are ordered by a
    hash of their text, and equal rows count as one document.
    """
    first = F.lit(-(1 << 63)).cast("long")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), first).alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    spans = (repeated_spans(texts).groupBy("doc_id", "version")
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, starts = text_bytes(piece.column("text"))
            sizes, removed, counts, kept = np.diff(starts), [], [], []
            for row, found in enumerate(piece.column("spans").to_pylist()):
                text, parts, at, count = data[starts[row]:starts[row + 1]].tobytes(), [], 0, 0
                for span in found or ():
                    if span["start"] > at or not count:
                        parts.append(text[at:span["start"]])
                        count += 1
                    at = max(at, span["stop"])
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                counts.append(count)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return (joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", first)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents``, with a hash of the remaining bytes."""
    rest = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
