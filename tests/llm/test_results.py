"""Corpus operators against brute force, exact round trips and held-out accuracy, on texts made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rivulet.llm import (boilerplate, decontamination, fingerprints, language_id, ngram_join, packing, repeated_spans,
                         secrets, token_store, tokens, toxicity)

WORDS = ("river stone cloud window garden silver market bridge candle forest meadow harbour signal lantern copper "
         "valley thunder basket ribbon orchard naïve Über 北京 it's 3.5 co-op e-mail").split()
DOCUMENT = "doc_id long, text string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def copies(seed: int) -> list[tuple[int, str]]:
    """Made-up texts in no order: fresh ones, exact copies, edited copies, a passage shared by many, a periodic text."""
    rng = random.Random(seed)
    fresh = [prose(rng, rng.randint(1, 120)) for _ in range(30)]
    passage = prose(rng, 40)
    edited = []
    for text in fresh[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        edited.append(" ".join(words))
    shared = [f"{prose(rng, 9)} {passage} {prose(rng, 9)}" for _ in range(25)]
    texts = fresh + fresh[5:15] + edited + shared + [passage] * 9 + ["ab" * 400, "", " \n", None]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def without_repeats(rows: list[tuple[int, str]], length: int) -> dict[int, tuple[int, int, bytes]]:
    """By looking up every string: bytes removed, runs removed, bytes left."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = [False] * len(data)
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                removed[at:at + length] = [True] * length
            seen.add(string)
        runs = sum(gone and not before for gone, before in zip(removed, [False, *removed]))
        out[doc_id] = sum(removed), runs, bytes(byte for byte, gone in zip(data, removed) if not gone)
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_strings_match_brute_force(spark, partitions):
    rows = copies(1)
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, DOCUMENT).repartition(partitions)).collect()
    expected = without_repeats(rows, repeated_spans.LENGTH)
    assert {row["doc_id"]: (row["n_removed"], row["n_spans"], bytes(row["kept"])) for row in found} == expected
    assert sum(n for n, _, _ in expected.values()) > 5000


@pytest.mark.parametrize("block", [2048, 3])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, block):
    """Also with lists cut into blocks of three texts."""
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    rows, sets = copies(2), {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[at:at + 4]) for at in range(max(len(words) - 3, 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for one in sets:
        for other in sets:
            both = len(sets[one] & sets[other])
            if both and 100 * both >= 85 * len(sets[one] | sets[other]) and group[one] != group[other]:
                low, high = sorted((group[one], group[other]))
                group = {doc_id: low if g == high else g for doc_id, g in group.items()}
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCUMENT), words=4, percent=85).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == {
        doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}
    assert len(set(group.values())) < len(group) - 20


def test_bit_maps_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(12)
    sets = []
    for size in (300, 500, 520, 900, 1020, 1030, 4000):
        whole = np.unique(rng.integers(0, 1 << 63, size, np.int64).astype(np.uint64))
        rng.shuffle(whole)  # So that what is cut off says nothing about its size.
        sets += [whole, whole[:size - size // 50], *[np.unique(np.concatenate([whole[cut:], rng.integers(0, 1 << 63, cut, np.int64).astype(np.uint64)]))
                          for cut in (size // 50, size // 16, size // 3)]]
    left, right = np.triu_indices(len(sets), 1)
    able = 0 <= ngram_join.least_apart(left, right, np.array([x.size for x in sets]), pa.array(map(ngram_join.bit_map, sets)), 85)
    similar = np.array([100 * np.intersect1d(sets[a], sets[b]).size >= 85 * np.union1d(sets[a], sets[b]).size for a, b in zip(left, right)])
    assert similar.sum() >= 16 and able[similar].all() and able.sum() < 2 * similar.sum()


def test_one_text_of_each_group_stays_also_if_texts_share_an_id(spark):
    rng = random.Random(13)
    one, other = prose(rng, 60), prose(rng, 60)
    rows = [(1, one), (5, one + " end"), (5, other), (None, other), (None, None), (7, ""), (5, other)]
    kept = ngram_join.keep_one_each(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (5, other), (None, None), (7, "")], key=str)


def test_stored_and_packed_tokens_are_those_of_the_tokenizer(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, rows = Tokenizer.from_file(tokens.default_tokenizer()), copies(3)
    expected = {doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids for doc_id, text in rows}
    documents = spark.createDataFrame(rows + [(2000, prose(random.Random(4), 6000))], DOCUMENT)
    expected[2000] = tokenizer.encode(prose(random.Random(4), 6000), add_special_tokens=False).ids

    token_store.write_tokens(documents, f"file://{tmp_path}/orc")
    stored = token_store.read_tokens(spark, f"file://{tmp_path}/orc").collect()
    assert {row["doc_id"]: row["ids"] for row in stored} == {doc_id: ids + [1] for doc_id, ids in expected.items()}

    packed: dict[int, list[int]] = {doc_id: [] for doc_id in expected}
    for piece in sorted(packing.pack(documents).collect(), key=lambda row: (row["doc_id"], row["start"])):
        assert piece["start"] == len(packed[piece["doc_id"]]) and piece["length"] <= packing.LONGEST
        packed[piece["doc_id"]] += piece["ids"]
    assert packed == {doc_id: ids + [2] for doc_id, ids in expected.items()}


def test_fingerprints_estimate_weighted_jaccard(spark):
    rng = random.Random(5)
    rows = [(n, prose(rng, 60)) for n in range(40)]
    errors = []
    for row in fingerprints.fingerprints_with_edits(spark.createDataFrame(rows, DOCUMENT)).collect():
        one, other = (Counter(rows[n % 40][1].lower().split()) for n in (row["doc_id"], row["doc_id"] + 1))
        errors.append(row["near_next"] - (one & other).total() / (one | other).total())
    assert abs(sum(errors) / len(errors)) < 0.08 and max(map(abs, errors)) < 0.4


def test_toxicity_on_texts_held_out(spark):
    # Made-up mild insults stand for toxic texts.
    rng = random.Random(6)
    rows = [(f"{prose(rng, 15)} {'you utter fool' if n % 4 == 0 else 'you kind friend'} {prose(rng, 15)}", int(n % 4 == 0))
            for n in range(600)]
    model = toxicity.train(spark.createDataFrame(rows[:400], "text string, label int"))
    scored = toxicity.score(spark.createDataFrame(rows[400:], "text string, label int"), model).collect()
    assert sum((row["score"] >= 0.5) == row["label"] for row in scored) >= 190
    assert model.count() < 5000


def test_language_on_texts_held_out(spark):
    common = {"en": "the and with that have this from which would there their about",
              "de": "der und mit dass haben diese nicht welche würde dort ihre über",
              "fr": "le et avec que avoir cette dans laquelle serait leur sur où",
              "es": "el y con que tener esta desde cual sería allí sus sobre"}
    rng = random.Random(7)
    rows = [(" ".join(rng.choice(words.split()) for _ in range(25)), lang) for _ in range(40) for lang, words in common.items()]
    model = language_id.train(spark.createDataFrame(rows[:100], "text string, lang string"))
    found = language_id.predict(spark.createDataFrame(rows[100:], "text string, lang string"), model).collect()
    assert sum(row["lang"] == row["lang_pred"] for row in found) >= 58


def test_reworded_questions_are_found_only_with_consistent_slots(spark):
    # Made-up questions for the test.
    question = "A farmer named {0} picks {1} apples and sells {2} apples, so how many of the {1} apples does {0} keep at home?"
    benchmark = spark.createDataFrame([(1, question.format("Alma", 12, 5))], "item_id long, text string")
    documents = spark.createDataFrame([
        (1, "Before it. " + question.format("Alma", 12, 5)), (2, question.format("Boris", 90, 7) + " After it."),
        (3, question.format("Boris", 90, 7).replace("the 90", "the 91")), (4, prose(random.Random(8), 50))], DOCUMENT)
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert {(row["doc_id"], row["reworded"]) for row in found} == {(1, False), (2, True)}


def test_lines_go_by_their_share_of_the_pages_of_their_host(spark):
    rows = [("a", f"menu\nstory {n}\n{'rare' if n < 3 else ''}") for n in range(10)] + [("b", f"menu\npost {n}") for n in range(2)]
    kept = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "host string, text string"), "host", "text", 0.4)
    assert sorted(row["text"] for row in kept.collect()) == sorted(
        text.removeprefix("menu\n") if host == "a" else text for host, text in rows)


def test_copies_of_a_page_keep_their_own_lines(spark):
    rows = [("a", f"menu\nstory {n}\nend {n}") for n in range(20)] + [("a", "menu\nsame story\nsame end")] * 10
    kept = boilerplate.drop_boilerplate(spark.createDataFrame(rows, "host string, text string"), "host", "text")
    assert sorted(row["text"] for row in kept.collect()) == sorted(text.removeprefix("menu\n") for _, text in rows)


@pytest.mark.parametrize("partitions", [1, 2])
def test_a_repeated_row_keeps_its_text(spark, partitions):
    text = prose(random.Random(9), 60)
    rows = spark.createDataFrame([(1, text), (2, "short"), (1, text)], DOCUMENT).repartition(partitions)
    found = repeated_spans.remove_repeats(rows).where("doc_id = 1").collect()
    assert [(row["n_removed"], bytes(row["kept"]).decode()) for row in found] == [(0, text)] * 2


def test_a_question_is_found_behind_a_similar_exercise(spark):
    # Made-up exercises for the test.
    exercise = "At the market Tom buys {} apples and {} pears for the whole family and then walks back home with all of them."
    benchmark = spark.createDataFrame([(1, exercise.format(5, 5))], "item_id long, text string")
    similar, between = exercise.format(3, 4), prose(random.Random(10), 40)
    documents = spark.createDataFrame([
        (1, f"{similar} {between} {exercise.format(5, 5)}"), (2, f"{similar} {between} {exercise.format(8, 8)}"),
        (3, f"{similar} {between} {similar}")], DOCUMENT)
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert {(row["doc_id"], row["reworded"]) for row in found} == {(1, False), (2, True)}


def test_short_passwords_and_passphrases_are_secrets(spark):
    # Made-up credentials; none of them is real.
    rng = random.Random(11)
    plain = [word for word in WORDS if word.isascii() and word.isalpha()]
    lines = []
    for n in range(60):
        phrase = " ".join(rng.sample(plain, 4))
        kinds = [('password = "', f"{rng.choice(plain)}{rng.randint(2, 99)}x", '"', 1), ('passwd: "', phrase, '"', 1),
                 ("password: ", rng.choice(plain), " ", 0), ("token = ", rng.choice(["None", "required"]), " ", 0)]
        lines += [(f"{n}-{before}", f"{prose(rng, 5)} {before}{value}{after}{prose(rng, 5)}", value, label)
                  for before, value, after, label in kinds]
    labelled = spark.createDataFrame(lines, "finding string, text string, value string, label int")
    documents = [(1, 'the hunter2x file has password = "hunter2x" in it', "hunter2x"),
                 (2, 'then set passwd: "candle forest silver bridge" and go on', "candle forest silver bridge"),
                 (3, "please enter your password: river stone cloud", None)]
    texts = spark.createDataFrame([row[:2] for row in documents] + [(4, " ".join(plain * 30))], DOCUMENT)
    found = secrets.find_secrets(texts, labelled).collect()
    assert {(row["doc_id"], row["found_at"], row["value_sha256"]) for row in found} == {
        (doc_id, text.rindex(value), hashlib.sha256(value.encode()).hexdigest()) for doc_id, text, value in documents if value}


def test_secrets_are_found_after_an_observed_query(spark):
    # Made-up credentials; none of them is real.
    lines = [(f"{n}", f'{before}{n:04d}{"ab3" * 12}"', f'{n:04d}{"ab3" * 12}', n % 2)
             for n, before in enumerate(['etag "', 'token = "'] * 10)]
    labelled = spark.createDataFrame(lines, "finding string, text string, value string, label int")
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    found = secrets.find_secrets(labelled.selectExpr("cast(finding as long) as doc_id", "text"), labelled).collect()
    assert {row["doc_id"] for row in found} == set(range(1, 20, 2))


def test_short_questions_are_found_word_for_word(spark):
    # Made-up questions for the test.
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "What is 7 times 8?"), (3, "?!"), (4, "")],
                                      "item_id long, text string")
    documents = spark.createDataFrame([
        (1, "The teacher asked Who wrote Hamlet, and they knew."), (2, "who wrote Othello? What is 7 times 9?"),
        (3, "First: what is 7 times 8"), (4, ""), (5, None)], DOCUMENT)
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert {(row["doc_id"], row["item_id"], row["reworded"]) for row in found} == {(1, 1, False), (3, 2, False)}


@pytest.mark.parametrize("languages", [["en"], ["en", "fr"], ["de", "en", "fr"]])
def test_only_learnt_languages_are_predicted(spark, languages):
    samples = {"en": "the house with the white door is where they will meet", "fr": "la maison avec une porte blanche est celle où ils vont",
               "de": "das Haus mit der weißen Tür ist dort wo sie sich treffen"}
    rows = [(f"{samples[code]} {n}", code) for code in languages for n in range(20)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    found = language_id.predict(texts, language_id.train(texts)).collect()
    assert all(row["lang_pred"] == row["lang"] for row in found)


def test_the_training_bound_holds_for_copies_of_one_text(spark):
    # Toxic words are made up; a third of the rows are copies of one text.
    rows = [(n, "same words again" if n % 3 == 0 else f"text {n}", n % 2) for n in range(3000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    drawn = toxicity.training_sample(labelled, 300)
    copies_drawn = drawn.where("text = 'same words again'").count()
    assert 200 < drawn.count() < 400 and 50 < copies_drawn < 150


def test_lists_of_near_copies_return_few_pairs(spark):
    # Made-up sets: 300 copies of 198 shingles, each with two of its own, all similar to each other.
    rng = np.random.default_rng(5)
    common, own = rng.integers(1 << 63, size=198, dtype=np.uint64), rng.integers(1 << 63, size=(300, 2), dtype=np.uint64)
    sets = [np.sort(np.append(common, two)) for two in own]
    texts = [(n, n, n, len(s), bytearray(ngram_join.bit_map(s))) for n, s in enumerate(sets)]
    lists = spark.createDataFrame([(7, texts)], "token long, texts array<struct<label: long, node: long, draw: long, "
                                                "n_shingles: long, bits: binary>>")
    pairs = {kind: [tuple(row) for row in ngram_join._candidates(lists, 85, kind).collect()] for kind in ("closest", "all")}
    assert len(pairs["all"]) == 300 * 299 // 2 and len(pairs["closest"]) == 299
    assert set(pairs["closest"]) <= set(pairs["all"]) and {n for _, a, b in pairs["closest"] for n in (a, b)} == set(range(300))
