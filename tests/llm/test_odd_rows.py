"""Every corpus operator and pipeline stage on made-up odd rows, and on an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rivulet.llm import (boilerplate, decontamination, fingerprints, language_id, ngram_join, packing, repeated_spans,
                         secrets, token_store, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label int, hash long"
PROSE = "the quick brown fox jumps over the lazy dog while seven small birds sing on a long green fence near here "

# Made-up rows: nulls in every column, empty and blank texts, repeats, one long text, clashing column names.
ROWS = [
    (1, PROSE, "en", "a", 5, 0.1, 1, 7), (1, PROSE, "en", "a", 5, 0.1, 1, 7), (2, None, "en", "a", None, None, None, None),
    (3, "", None, None, 0, None, 0, 1), (4, " \n\t ", "de", "b", 4, None, 0, 1), (None, PROSE, "fr", "b", 1, None, 1, 2),
    (None, None, None, None, None, None, None, None), (5, "x", "en", "a", 1, None, 0, 0),
    (6, PROSE * 400, "en", "a", 1, None, 0, 0), (7, "Übung macht den Meister, naïve Leute!", "de", "b", 3, None, 0, 0),
    (8, PROSE + "indeed", "en", "a", 5, None, 1, 7),
]


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def documents(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd rows" else [], SCHEMA)


def test_token_store(spark, documents, tmp_path):
    token_store.write_tokens(documents, f"file://{tmp_path}/orc")
    rows = token_store.token_digests(token_store.read_tokens(spark, f"file://{tmp_path}/orc")).collect()
    assert len(rows) == documents.count()
    at = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == at
        at += row["n_tokens"]


def test_packing(documents):
    pieces = packing.pack(documents).collect()
    assert all(row["length"] & (row["length"] - 1) == 0 and len(row["ids"]) == row["length"] for row in pieces)
    assert sum(row["start"] == 0 for row in pieces) == documents.count()
    assert len({row["sequence_id"] for row in pieces}) == len(pieces)


def test_toxicity(documents):
    scored = toxicity.score(documents, toxicity.train(documents)).collect()
    assert len(scored) == documents.count() and all(0 <= row["score"] <= 1 for row in scored)


def test_language(documents):
    rows = language_id.predict(documents, language_id.train(documents)).collect()
    assert len(rows) == documents.count()
    assert all(row["lang_pred"] == "und" and row["score"] == 0 for row in rows if not (row["text"] or "").strip())


def test_repeated_spans(documents):
    rows = repeated_spans.remove_repeats(documents).collect()
    assert len(rows) == documents.count()
    by_id = {row["doc_id"]: row for row in rows}
    if rows:
        assert by_id[6]["n_removed"] == len(PROSE) * 400 and by_id[2]["n_bytes"] == 0


def test_near_duplicates(documents):
    rows = ngram_join.near_duplicates(documents, words=4, percent=80).collect()
    assert len(rows) == documents.count()
    if rows:
        groups = {row["doc_id"]: row["component_id"] for row in rows if row["doc_id"]}
        assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 1, 7: 7, 8: 1}
        assert sorted(x["doc_id"] for x in ngram_join.keep_one_each(documents, 4, 80).where("doc_id > 0").collect()) == [
            1, 2, 3, 4, 5, 7]


def test_fingerprints(documents):
    rows = fingerprints.fingerprints_with_edits(documents).collect()
    assert len(rows) == documents.count()
    assert all(0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1 for row in rows)
    by_text = {row["n_chars"]: row["fingerprint"] for row in rows}
    assert all(by_text[row["n_chars"]] == row["fingerprint"] for row in rows if row["n_chars"] == len(PROSE))


def test_decontamination(spark, documents):
    benchmark = spark.createDataFrame([(1, PROSE), (1, PROSE), (2, None), (None, PROSE), (3, "too short")],
                                      "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.find_contamination(documents, benchmark).collect()}
    assert found == ({(1, 1), (6, 1), (8, 1)} if documents.count() else set())


def test_boilerplate(documents):
    kept = boilerplate.drop_boilerplate(documents, "source", "text", most_share=0.3, least_pages=2)
    assert kept.count() == documents.count()
    texts = {row["doc_id"]: row["text"] for row in kept.where("doc_id is not null").collect()}
    if texts:
        assert texts[1] == PROSE and texts[2] is None and texts[5] == "x"


def test_secrets(spark, documents):
    # Made-up findings; none of them is a real credential.
    lines = [(str(n), f'{PROSE[:20]} {before}{n:04d}{"ab3" * 12}" {PROSE[:20]}', f'{n:04d}{"ab3" * 12}', label)
             for n, (before, label) in enumerate([('token = "', 1), ('etag "', 0)] * 10)]
    labelled = spark.createDataFrame(lines, "finding string, text string, value string, label int")
    texts = documents.select("doc_id", "text").union(labelled.where("finding < '2'").selectExpr("100", "text"))
    found = secrets.find_secrets(texts, labelled).collect()
    assert len(found) == 6 and {row["doc_id"] for row in found} == {100}


@pytest.mark.parametrize("stage", [stage for name, stage in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_stages(spark, documents, stage, tmp_path):
    labels = spark.createDataFrame([(1, 1), (None, 0), (3, None), (5, 0)], "doc_id long, toxic int")
    labels.write.parquet(f"file://{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PROSE)], "item_id long, text string").write.parquet(f"file://{tmp_path}/benchmark.parquet")
    result = stage(spark, documents, f"file://{tmp_path}")
    result.collect()
    if stage is not corpus_pipeline.pack_sequences:
        assert result.columns == documents.columns
    if stage is corpus_pipeline.drop_toxic:
        assert {(row["doc_id"], row["score"]) for row in result.collect()} <= {(row[0], row[5]) for row in ROWS}


def test_no_secrets_without_labelled_findings(spark, documents):
    labelled = spark.createDataFrame([], "finding string, text string, value string, label int")
    assert secrets.find_secrets(documents, labelled).collect() == []
