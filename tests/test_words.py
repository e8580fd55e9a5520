"""Word-count jobs against DuckDB SQL, plus the tokenizer's edge cases."""

from __future__ import annotations

import pytest

from rivulet.operators.tokens import line_tokens, split_like_jvm
from rivulet.plans import words, words_sql
from tests.compare import assert_same

CASES = [
    ("line_tokens", words_sql.LINE_TOKENS_SQL),
    ("custom_flat_map_tokens", words_sql.CUSTOM_FLAT_MAP_TOKENS_SQL),
    ("word_count_batch", words_sql.WORD_COUNT_BATCH_SQL),
    ("top_words", words_sql.TOP_WORDS_SQL),
    ("word_count_changelog", words_sql.WORD_COUNT_CHANGELOG_SQL),
    ("distinct_lines", words_sql.DISTINCT_LINES_SQL),
    ("nonblank_lines", words_sql.NONBLANK_LINES_SQL),
    ("nonempty_lines", words_sql.NONEMPTY_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale_dirs, name, sql):
    for d in scale_dirs:
        assert_same(getattr(words, name)(spark, d), sql, d)


def test_changelog_small_blocks(spark, small_dir):
    assert_same(words.word_count_changelog(spark, small_dir, block_rows=3), words_sql.WORD_COUNT_CHANGELOG_SQL,
                small_dir)


EDGE_LINES = ["a  b  ", "", "  ", " a", "x\ty\r", "z"]
EXPECTED = [["a", "", "b"], [""], [], ["", "a"], ["x\ty\r"], ["z"]]


def test_tokens_edge_cases(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_LINES)), "line_id long, line string")
    got = {}
    for r in line_tokens(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    for i, exp in enumerate(EXPECTED):
        assert [t for _, t in sorted(got.get(i, []))] == exp
        assert split_like_jvm(EDGE_LINES[i]) == exp


def test_text_files_round_trip(spark, small_dir, tmp_path):
    from rivulet.sources.text_files import read_text_lines

    lines = words.text_lines(spark, small_dir).where("line NOT LIKE '%\\r%'")
    lines.select("line").write.text(str(tmp_path / "txt"))
    back = read_text_lines(spark, str(tmp_path / "txt")).select("line")
    assert back.exceptAll(lines.select("line")).count() == 0
    assert lines.select("line").exceptAll(back).count() == 0


def test_counts_in_a_single_text_file(spark, small_dir, tmp_path):
    counts = words.word_count_batch(spark, small_dir, str(tmp_path), single_file=True)
    files = list((tmp_path / "text").glob("part-*"))
    assert len(files) == 1
    assert sorted(files[0].read_bytes().decode().removesuffix("\n").split("\n")) == sorted(
        f"({row['word']},{row['count']})" for row in counts.collect())
