"""Near-duplicate texts by the Jaccard similarity of their word shingles: T-occurrence search in the manner of DivideSkip.

Two similar texts share so many shingles that they also share one of those
that come first in any fixed order (all but the required overlap, plus one).
The inverted lists of first shingles are short if rare ones come first.  Only
these are merged; the long lists are never built, but probed through the sorted
shingles of the few candidates that are left.

1. Shingles among the first by hash value are counted over the corpus.  Texts
   that share none of them have no partner and are done.  The others order
   their shingles anew, unshared and rare ones first.
2. Texts that meet in a list are compared by bit maps of their shingles, which
   bound the overlap from above.  Pairs that can still reach it fetch both
   whole sets, and a binary search counts the overlap exactly.
3. First every text is held against one text of each of its lists only, which
   joins large groups of copies at once.  Then each list gives only as many of
   its closest pairs as connect all texts that may be linked in it.  Where all
   of these are linked, no other pair can add anything; the lists in which some
   are not give all pairs that are still apart.

Lists hold bit maps and ids, not texts, and a very long list is cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.shared_filter import in_filter, shared_filter
from rivulet.llm.text_arrays import mix, pieces, shingle_hashes, text_bytes, word_hashes
from rivulet.session import run_folder

#: Texts of one list that one task compares with each other; longer lists are cut into blocks.
BLOCK_TEXTS = 2048
#: So many ids of texts are broadcast at most (8 bytes each); more are joined by a shuffle.
BROADCAST_NODES = 4_000_000
#: Bytes of bit maps that are compared at once.
COMPARED_BYTES = 4 << 20
#: Buckets of the broadcast table that tells common shingles from rare ones.
FREQUENCY_BUCKETS = 1 << 20
DESCRIBED = "doc_id long, text_hash long, n_shingles long, node long, first array<long>, shingles binary, bits binary"
LINKS = "a long, b long"
CANDIDATES = f"token long, {LINKS}"


def text_hash() -> Column:
    """Tells texts apart, an empty one from null too."""
    return F.xxhash64("text", F.col("text").isNull())


def distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's begin."""
    hashes, starts = shingle_hashes(*word_hashes(*text_bytes(texts)), words)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    order = np.lexsort((hashes, rows))
    hashes = hashes[order]
    if hashes.size:
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))
        hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def first_count(size: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles a text must show so that no partner can miss them all."""
    return np.where(size > 0, size + (-size * percent // 100) + 1, 0)


def bit_map(hashes: np.ndarray) -> bytes:
    """One bit for each slot with an odd number of the hashes; there are as many slots as hashes or more, 512 at least."""
    slots = 1 << max(9, int(hashes.size - 1).bit_length())
    filled = np.bincount((hashes & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(filled.astype(np.uint8), bitorder="little").tobytes()


def _describe(documents: DataFrame, words: int, percent: int, order: object = None, met: object = None) -> DataFrame:
    """Per text the size and hash of its set, and its first shingles.

    Without ``order`` these are the smallest hashes.  With it, texts that share
    none of those are left without any, and the others order their shingles
    anew, rare ones first.  ``met`` is a filter of the first shingles in which
    texts meet; only texts with one of them keep it and carry their whole set,
    equal sets of a task once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for piece in pieces(batches, limit=1 << 19):
            hashes, starts = distinct_shingles(piece.column("text"), words)
            size = np.diff(starts)
            sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1))))
            nodes = mix(sums[starts[1:]] - sums[starts[:-1]] + size.astype(np.uint64)).view(np.int64)
            shown, rows = first_count(size, percent), np.repeat(np.arange(size.size), size)
            first = np.arange(hashes.size) - starts[rows] < shown[rows]
            tokens, owners, full, bits = hashes[first], rows[first], [None] * size.size, [None] * size.size
            if order is not None:
                shared, common = order.value
                able = np.bincount(owners[in_filter(shared, tokens)], minlength=size.size) > 0
                tokens, owners = hashes[able[rows]], rows[able[rows]]
                rank = common[(tokens & np.uint64(common.size - 1)).astype(np.int64)] + in_filter(shared, tokens)
                tokens = tokens[np.lexsort((tokens, rank, owners))]
                first = np.arange(tokens.size) - np.searchsorted(owners, owners) < shown[owners]
                tokens, owners = tokens[first], owners[first]
            if met is not None:
                meeting = np.bincount(owners[in_filter(met.value, tokens)], minlength=size.size) > 0
                for row in np.flatnonzero(meeting):
                    if nodes[row] in seen:
                        meeting[row] = False
                    else:
                        seen.add(int(nodes[row]))
                        own = hashes[starts[row]:starts[row + 1]]
                        full[row], bits[row] = own.tobytes(), bit_map(own)
                tokens, owners = tokens[meeting[owners]], owners[meeting[owners]]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(size.size + 1)), pa.int32()),
                                             pa.array(tokens.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_hash"), pa.array(size), pa.array(nodes, mask=size == 0), lists,
                 pa.array(full, pa.binary()), pa.array(bits, pa.binary())],
                ["doc_id", "text_hash", "n_shingles", "node", "first", "shingles", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text", text_hash().alias("text_hash")).mapInArrow(run, DESCRIBED)


def _meeting(described: DataFrame, path: str) -> DataFrame:
    """``(token, n)``: first shingles that different sets have, and how many texts show them."""
    tokens = described.select("node", F.explode("first").alias("token"))
    (tokens.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("n"))
     .where("least != most").select("token", "n").write.parquet(path))
    return described.sparkSession.read.schema("token long, n long").parquet(path)


def _common(shared: DataFrame) -> np.ndarray:
    """How common shingles are, by bucket: logarithms of the largest counts."""
    common = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    counts = (shared.where("n >= 8").groupBy(F.col("token").bitwiseAND(FREQUENCY_BUCKETS - 1).alias("bucket"))
              .agg(F.max(F.ceil(F.log2("n"))).cast("int").alias("size")).toPandas())
    common[counts["bucket"].to_numpy(np.int64)] = counts["size"].to_numpy(np.uint8)
    return common


def least_apart(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, bits: pa.Array, percent: int) -> np.ndarray:
    """How many shingles of each pair of rows at least stand in one set only; -1 if the pair cannot reach the similarity."""
    one, other = sizes[left], sizes[right]
    able = 100 * np.minimum(one, other) >= percent * np.maximum(one, other)
    # Bit maps take whole 64-bit words, in which all places and widths are counted.
    starts = np.frombuffer(bits.buffers()[1], np.int32, len(bits) + 1, bits.offset * 4) // 8
    data = np.frombuffer(bits.buffers()[2], np.uint64, starts[-1])
    widths = np.diff(starts)
    shared, least = np.minimum(widths[left], widths[right]), np.full(left.size, -1, np.int64)
    for width in np.unique(shared[able]):
        rows = np.flatnonzero(able & (shared == width))
        words = np.arange(width)
        step = max(1, COMPARED_BYTES // (8 * int(width)))
        for at in range(0, rows.size, step):
            some = rows[at:at + step]
            differs = np.zeros((some.size, width), np.uint64)
            for side in (left[some], right[some]):
                begins = starts[side]
                differs ^= data[begins[:, None] + words]
                # A map of twice the width folds into one of this width.
                wide = np.flatnonzero(widths[side] > width)
                differs[wide] ^= data[(begins[wide] + width)[:, None] + words]
            apart = np.bitwise_count(differs).sum(1, dtype=np.int64)
            most = (one[some] + other[some] - apart) // 2
            least[some] = np.where(100 * most >= percent * (one[some] + other[some] - most), apart, -1)
    return least


def closest_forest(pairs: np.ndarray, apart: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Numbers of the closest ``pairs`` (rows of two texts) that connect all that any of the pairs connect.

    ``group`` numbers the texts that are connected already, each group by one of its texts.
    """
    left, right, rank = *group[pairs[np.argsort(apart, kind="stable")]].T, np.argsort(apart, kind="stable")
    chosen = [np.zeros(0, np.int64)]
    while (open_pairs := left != right).any():
        left, right, rank = left[open_pairs], right[open_pairs], rank[open_pairs]
        # Every group is joined with the other end of its closest pair, the first in the order.
        nearest = np.full(group.size, left.size)
        np.minimum.at(nearest, left, np.arange(left.size))
        np.minimum.at(nearest, right, np.arange(left.size))
        joined, own = np.arange(group.size), np.flatnonzero(nearest < left.size)
        pick = nearest[own]
        joined[own] = left[pick] + right[pick] - own
        # Two groups that choose each other take the smaller number.
        both = own[(joined[joined[own]] == own) & (own < joined[own])]
        joined[both] = both
        while (further := joined[joined] != joined).any():
            joined[further] = joined[joined[further]]
        chosen.append(rank[np.unique(pick)])
        left, right = joined[left], joined[right]
    return np.concatenate(chosen)


def _candidates(lists: DataFrame, percent: int, kind: str) -> DataFrame:
    """Pairs ``(token, a, b)`` of texts with different labels that meet in the list of ``token`` and may be similar.

    ``lists(token, texts)`` has arrays of ``(label, node, draw, n_shingles, bits)``, sorted.
    With the kind ``hubs``, each text is only paired with the one that has the
    smallest ``draw``; with ``closest``, only pairs of :func:`closest_forest` are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("texts")
            ends = texts.offsets.to_numpy()[1:] - texts.offsets[0].as_py()
            label, node, draw, sizes, bits = texts.flatten().flatten()
            label, node, draw, sizes = (x.to_numpy() for x in (label, node, draw, sizes))
            if not label.size:
                continue
            group = np.repeat(np.arange(ends.size), np.diff(ends, prepend=0))
            token, begins = batch.column("token").to_numpy()[group], np.append(0, ends[:-1])[group]
            # Texts of a list with one label stand together, so all before their first have other labels.
            new = np.append(True, (label[1:] != label[:-1]) | (group[1:] != group[:-1]))
            same = np.maximum.accumulate(np.where(new, np.arange(label.size), 0))
            if kind == "hubs":
                first = np.lexsort((draw, group))[begins]
                count = (label != label[first]).astype(np.int64)
            else:
                first, count = begins, same - begins
            found, distances = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
            done, at = np.append(0, np.cumsum(count)), 0
            while at < label.size:
                end = max(at + 1, int(np.searchsorted(done, done[at] + (1 << 18), "right")) - 1)
                left = np.repeat(np.arange(at, end), count[at:end])
                right = np.arange(left.size) - np.repeat(done[at:end] - done[at], count[at:end]) + first[left]
                apart = least_apart(left, right, sizes, bits, percent)
                able = apart >= 0
                pairs, distances = np.stack([left[able], right[able]], 1), np.append(distances, apart[able])
                found = np.concatenate([found, pairs])
                if kind == "closest":
                    kept = closest_forest(found, distances, same)
                    found, distances = found[kept], distances[kept]
                elif found.size:
                    yield listed(token, node, found)
                    found, distances = found[:0], distances[:0]
                at = end
            if found.size:
                yield listed(token, node, found)

    def listed(token: np.ndarray, node: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
        ends = np.sort(node[pairs], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (token[pairs[:, 0]], ends[:, 0], ends[:, 1])],
                                          ["token", "a", "b"])

    return lists.mapInArrow(run, CANDIDATES)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar; ``sets(node, shingles)`` may list a set more than once."""
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # Up to the bound, sets that no pair asks for are left out before they are shuffled.
    if needed.count() <= BROADCAST_NODES:
        needed = F.broadcast(needed)
    known = sets.join(needed, "node").groupBy("node").agg(F.first("shingles").alias("shingles"))
    both = (pairs.join(known.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a")
            .join(known.select(F.col("node").alias("b"), F.col("shingles").alias("other")), "b"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, bool)
            for row, pair in enumerate(zip(batch.column("one"), batch.column("other"))):
                few, many = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in pair), key=len)
                at = np.minimum(np.searchsorted(many, few), many.size - 1)
                shared = int((many[at] == few).sum())
                similar[row] = 100 * shared >= percent * (few.size + many.size - shared)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    return both.mapInArrow(probe, LINKS)


def _labelled(rows: DataFrame, node: str, labels: DataFrame, name: str) -> DataFrame:
    """``rows`` with the label of their ``node``, which is itself if nothing is linked to it."""
    renamed = labels.select(F.col("node").alias(node), F.col("label").alias(name))
    return rows.join(renamed, node, "left").withColumn(name, F.coalesce(name, node))


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, label)`` of every row; similar texts have one label, texts without words none."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near-duplicates")
    shared = _meeting(_describe(documents, words, percent), f"{folder}/shared")
    order = spark.sparkContext.broadcast((shared_filter(shared), _common(shared)))
    met = _meeting(_describe(documents, words, percent, order), f"{folder}/met")
    met_filter = spark.sparkContext.broadcast(shared_filter(met))
    _describe(documents, words, percent, order, met_filter).write.parquet(f"{folder}/sets")
    for used in (order, met_filter):
        used.destroy()
    described = spark.read.schema(DESCRIBED).parquet(f"{folder}/sets")
    sets = described.where("shingles is not null")

    (sets.select("node", F.explode("first").alias("token")).distinct().join(met, "token")
     .select("token", "node", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")).write.parquet(f"{folder}/lists"))
    lists = spark.read.schema("token long, node long, blocks long").parquet(f"{folder}/lists")
    nodes = sets.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    known_sets = sets.select("node", "shingles")

    def candidates(kind: str, labels: DataFrame | None = None, tokens: DataFrame | None = None) -> DataFrame:
        """Pairs of texts with different labels that may be similar, of all lists or only those of ``tokens``."""
        texts = nodes.withColumn("label", F.col("node")) if labels is None else _labelled(nodes, "node", labels, "label")
        looked_at = lists if tokens is None else lists.join(tokens, "token")
        open_lists = looked_at.join(texts.select("node", "label"), "node").groupBy("token").agg(
            F.min("label").alias("least"), F.max("label").alias("most")).where("least != most").select("token")
        draw = F.xxhash64("node", F.lit(0))
        block = F.pmod(draw, F.col("blocks"))
        # Every two blocks of a list meet, each also with itself.
        meetings = F.array(F.struct(block.alias("one"), block.alias("other"))) if kind == "hubs" else F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
            lambda other: F.struct(F.least(block, other).alias("one"), F.greatest(block, other).alias("other")))
        members = (lists.join(open_lists, "token").join(texts, "node")
                   .select("token", F.struct("label", "node", draw.alias("draw"), "n_shingles", "bits").alias("text"),
                           F.explode(meetings).alias("blocks")))
        grouped = members.groupBy("token", "blocks").agg(F.array_sort(F.collect_list("text")).alias("texts"))
        path = f"{folder}/pairs/{kind}"
        _candidates(grouped.where(F.size("texts") > 1).select("token", "texts"), percent, kind).write.parquet(path)
        return spark.read.schema(CANDIDATES).parquet(path)

    def connected(pairs: DataFrame, number: int) -> DataFrame:
        """Labels of all texts after the similar ones among ``pairs`` are linked, too."""
        _similar(pairs.select("a", "b").distinct(), known_sets, percent).write.parquet(f"{folder}/links/round={number}")
        return components(spark.read.schema(f"{LINKS}, round int").parquet(f"{folder}/links"))

    labels = connected(candidates("hubs"), 0)
    closest = candidates("closest", labels)
    labels = connected(closest, 1)
    apart = _labelled(_labelled(closest, "a", labels, "label_a"), "b", labels, "label_b").where("label_a != label_b")
    labels = connected(candidates("all", labels, apart.select("token").distinct()), 2)
    return described.select("doc_id", "text_hash", "n_shingles", "node").join(labels, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("label", "node").alias("label"))


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: texts linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer than ``words`` words has one shingle, all of it; a
    null text or one without words has none and no links.  ``component_id`` is
    the smallest ``doc_id`` reachable by links, its own included (null only if
    all those ids are null).  Rows with one id are separate texts.  Sets are
    told apart by a 64-bit hash.  ``percent`` must be over 50.
    """
    known = _grouped(documents, words, percent)
    ids = known.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return known.join(ids, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def keep_one_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; texts without words all stay.

    Rows without an id count as the last.  Of rows with the same id and text
    one stays.  Different texts under one id are told apart.
    """
    groups = _grouped(documents, words, percent)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = groups.where("label is not null").groupBy("label").agg(F.min(row).alias("first"))
    repeated = groups.join(first, "label").where(row != F.col("first")).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    hashed = documents.withColumn("_text", text_hash())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash"))
    return hashed.join(repeated, same, "left_anti").dropDuplicates(["doc_id", "_text"]).select(*documents.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all ``documents`` whose sets of four-word shingles overlap by 85 percent or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
