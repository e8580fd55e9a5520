"""Tokenizing text lines: split at single spaces, dropping trailing empty tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_spaces


def line_tokens(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per token: ``id_col, pos (0-based), token``; no trimming or case folding."""
    return lines.select(id_col, F.posexplode(split_spaces(F.col(line_col))).alias("pos", "token"))


def split_like_jvm(line: str) -> list[str]:
    """Python twin of :func:`split_spaces` for user functions that run per row."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
