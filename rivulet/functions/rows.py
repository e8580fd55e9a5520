"""Row-level helpers that shape how Catalyst evaluates expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column, columns: list[str] | None = None) -> DataFrame:
    """Keep rows satisfying ``condition`` while computing each column only once.

    A plain ``where`` on a column defined by a parsing expression (JSON
    decoding, line splitting) is pushed below the projection that defines it,
    with the expression substituted, so the parse runs once for the filter and
    again for the output.  Emitting a zero- or one-element array through a
    generator is opaque to that rewrite, so each row is parsed exactly once.
    """
    cols = columns or df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.when(condition, F.array(row))))
