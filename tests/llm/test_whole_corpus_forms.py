"""Whitening, best-fit packing and fill-in-the-middle texts against brute force and exact round trips, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import best_fit, fill_in_middle, tokens, whitening

DOCUMENT = "doc_id long, text string, fim_text string, sequence_id long"
NAN, INFINITE = float("nan"), float("inf")


def odd_texts(seed: int) -> list[tuple]:
    """Made-up texts: mixed scripts, markers, nulls, blanks, repeated rows, a long one, extra columns with clashing names."""
    rng = random.Random(seed)
    letters = "abc déñ北京🙂.<>PSM\n"
    rows = [(n, "".join(rng.choice(letters) for _ in range(rng.randint(0, 300)))) for n in range(60)]
    rows += [(60, None), (61, ""), (62, "a <P> b"), (63, "<S>"), (64, "x<M>"), (65, "one <|ENDOFTEXT|> two. Three"), (None, "no id"),
             (None, None), (3, rows[3][1]), (3, "other text, same id"), (66, "ab北é🙂" * 120_000), (67, "plain words here " * 2000)]
    return [(*row, "old", 7) for row in rows]


def pieces_of(text: str, form: str, prefix: int, middle: int) -> str:
    a, b = prefix, prefix + middle
    return {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]


def test_texts_are_cut_at_their_characters_and_restored(spark):
    rows = odd_texts(1)
    documents = spark.createDataFrame(rows, DOCUMENT)
    made = fill_in_middle.rearrange(documents)
    assert made.columns == ["doc_id", "text", "sequence_id", *fill_in_middle.FIELDS]
    back = made.select("*", fill_in_middle.restored(made["fim_text"], made["fim_form"]).alias("back")).collect()
    assert len(back) == len(rows)
    forms = defaultdict(int)
    for row in back:
        text = row["text"] or ""
        draws = hashlib.sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(draws[8 * k:8 * k + 8], 16) for k in range(4))
        assert row["back"] == text and row["n_units"] == len(text)
        forms[row["fim_form"]] += 1
        if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
            assert (row["fim_form"], row["fim_text"], row["prefix_units"], row["middle_units"]) == ("plain", text, None, None)
            continue
        first, second = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        assert (row["prefix_units"], row["middle_units"]) == (first, second - first)
        assert row["fim_form"] == ("spm" if h4 % 100 < 20 else "psm")
        assert row["fim_text"] == pieces_of(text, row["fim_form"], first, second - first)
    assert len(forms) == 3
    assert fill_in_middle.rearrange(documents.limit(0)).collect() == []


def test_rank_index_finds_every_character_over_several_blocks(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BLOCK_BYTES", 1000)
    rng = random.Random(2)
    text = "".join(rng.choice(["plain ascii text ", "北京", "é", "🙂" * 90, "x" * 500]) for _ in range(300))
    index = fill_in_middle.RankIndex(np.frombuffer(text.encode(), np.uint8))
    expected = np.cumsum([0] + [len(c.encode()) for c in text])
    assert (index.find(np.arange(len(text) + 1)) == expected).all()
    assert fill_in_middle.RankIndex(np.zeros(0, np.uint8)).find(np.array([0])).tolist() == [0]


def sequences_of(runs: list[best_fit.Run], counts: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """``(offset, length)`` of all pieces of each sequence, in order."""
    placed, runs = defaultdict(list), sorted(runs)
    for run, after in zip(runs, [*runs[1:], None]):
        stop = after.first if after and after.length == run.length else counts[run.length]
        for number in range(stop - run.first):
            placed[run.sequence + number // run.each].append((run.offset + number % run.each * run.length, run.length))
    return {sequence: sorted(parts) for sequence, parts in placed.items()}


def test_plans_place_every_piece_once_without_gaps():
    rng = random.Random(3)
    for _ in range(500):
        capacity = rng.choice([1, 2, 5, 12, 30, 100])
        counts = {rng.randint(1, capacity): rng.randint(1, 12) for _ in range(rng.randint(0, 8))}
        placed = sequences_of(best_fit.plan(counts, capacity), counts)
        assert sum(map(len, placed.values())) == sum(counts.values()) and sorted(placed) == list(range(len(placed)))
        for parts in placed.values():
            ends = [0] + [offset + length for offset, length in parts]
            assert [offset for offset, _ in parts] == ends[:-1] and ends[-1] <= capacity


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """By trying all ways."""
    def fits(rest: list[int], gaps: list[int]) -> bool:
        return not rest or any(fits(rest[1:], gaps[:at] + [gap - rest[0]] + gaps[at + 1:])
                               for at, gap in enumerate(gaps) if gap >= rest[0] and gap not in gaps[:at])
    return next(n for n in range(len(lengths) + 1) if fits(sorted(lengths, reverse=True), [capacity] * n))


def test_large_pieces_take_as_few_sequences_as_possible():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(11, 30) for _ in range(rng.randint(1, 7))]
        counts = {length: lengths.count(length) for length in lengths}
        assert len(sequences_of(best_fit.plan(counts, 30), counts)) == fewest_sequences(lengths, 30)


@pytest.mark.parametrize("partitions", [1, 5])
def test_packed_sequences_hold_the_tokens_of_every_document(spark, tmp_path, partitions):
    from tokenizers import Tokenizer

    rows = odd_texts(5)
    documents = spark.createDataFrame(rows, DOCUMENT).repartition(partitions)
    best_fit.write_pieces(documents, f"file://{tmp_path}/pieces", capacity=512)
    placed = best_fit.place(best_fit.read_pieces(spark, f"file://{tmp_path}/pieces"), capacity=512)
    sequences = {row["sequence_id"]: row for row in best_fit.sequences(placed).collect()}
    assert max(len(row["ids"]) for row in sequences.values()) <= 512

    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    expected = sorted((tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1] for row in rows))
    found, total = defaultdict(list), 0
    for row in placed.drop("ids").collect():
        ids = sequences[row["sequence_id"]]["ids"][row["offset"]:row["offset"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes()) and row["start"] == row["piece"] * 512
        assert row["length"] == 512 or ids[-1] == 1
        found[row["doc_id"]].append((row["piece"], ids))
        total += len(ids)
    assert total == sum(map(len, expected)) == sum(len(row["ids"]) for row in sequences.values())
    for doc_id, text in ((67, rows[-1][1]), (65, "one <|ENDOFTEXT|> two. Three"), (60, "")):
        whole = [number for _, ids in sorted(found[doc_id]) for number in ids]
        assert whole == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_packing_no_documents(spark, tmp_path):
    best_fit.write_pieces(spark.createDataFrame([], DOCUMENT), f"file://{tmp_path}/pieces")
    assert best_fit.place(best_fit.read_pieces(spark, f"file://{tmp_path}/pieces")).collect() == []


def test_ids_are_those_of_the_tokenizer_for_letters_before_marks_and_for_markers():
    from tokenizers import Tokenizer

    vocabulary = tokens.read_vocabulary(tokens.default_tokenizer())
    letters = [chr(code) for code in range(0x1100) if chr(code).isalpha()]
    texts = [f"{letter}{mark} x{letter}{mark}y" for letter in letters for mark in ".,!?;:"]
    texts += ["a<|ENDOFTEXT|>B. Hello", "<|endoftext|>", "Hello World.<|StartOfText|>x", "A<|B."]
    ids, starts = tokens.WordEncoder(vocabulary).encode(pa.array(texts), 1)
    whole = Tokenizer.from_str(vocabulary)
    for text, a, b in zip(texts, starts[:-1], starts[1:]):
        assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids + [1], text


def vectors(kind: str) -> list[list[float]]:
    draw = np.random.default_rng(6)
    if kind == "equal variances":  # Axes and their opposites: all components explain the same.
        return (np.vstack([np.eye(5), -np.eye(5)]) * 3).tolist()
    if kind == "few directions":
        return (draw.integers(-9, 9, (50, 2)) @ draw.integers(-9, 9, (2, 6))).astype(float).tolist()
    spread = np.array([9, 5, 3, 2] + [0.5] * 8) if kind == "clear components" else np.ones(12)
    return (draw.standard_normal((400, 12)) * spread + 4).tolist()


@pytest.mark.parametrize("kind", ["clear components", "flat", "equal variances", "few directions"])
def test_whitened_vectors_match_an_eigendecomposition(spark, kind):
    known = vectors(kind)
    rows = [(n, vector, "x", 1) for n, vector in enumerate(known + known[:40])]  # Repeated vectors count once in the fit.
    odd = [(900, None), (901, [1.0, None] + [0.0] * (len(known[0]) - 2)), (902, [NAN] * len(known[0])),
           (903, [INFINITE] * len(known[0])), (904, []), (905, [1.0])]
    frame = spark.createDataFrame(rows + [(*row, None, None) for row in odd],
                                  "vec_id long, embedding array<double>, whitened string, n int")
    found = whitening.whitened_embeddings(frame).toPandas()

    x = np.floor(256 * np.array([row[1] for row in rows])).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    count = min(4, int((values > 1e-6 * values.max()).sum()))
    assert sorted(found["component"].unique()) == list(range(1, count + 1)) and sorted(found["vec_id"].unique()) == list(range(len(rows)))
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    explained = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values[::-1][:count] / values.sum(), rtol=1e-9)
    apart = found.groupby("vec_id")["deviation"].first().to_numpy()
    assert (apart == ((n * x - sums) ** 2).sum(1)).all()
    if kind in ("clear components", "flat", "few directions"):
        white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
        expected = (x - sums / n) @ axes[:, ::-1][:, :count] / np.sqrt(values[::-1][:count])
        assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-8)


def test_whitening_nothing_or_one_vector(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        assert whitening.whitened_embeddings(spark.createDataFrame(rows, schema)).collect() == []


def test_bidiagonalisation_stops_before_all_dimensions_are_seen():
    draw = np.random.default_rng(7)
    x = draw.standard_normal((300, 40)) * np.array([50, 30, 20, 10] + [0.01] * 36)
    x -= x.mean(0)
    steps = []

    def product(w: np.ndarray) -> np.ndarray:
        steps.append(1)
        return x.T @ (x @ w)

    axes, squares = whitening.bidiagonalise(product, 40, float((x ** 2).sum()), 4)
    assert np.allclose(squares, np.linalg.svd(x, compute_uv=False)[:4] ** 2, rtol=1e-12) and len(steps) < 20
    assert np.allclose(axes @ axes.T, np.eye(4), atol=1e-12)
