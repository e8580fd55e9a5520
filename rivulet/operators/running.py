"""Running (prefix) aggregates in arrival order, distributed and skew-safe.

A keyed stream emits one output per input row: the running sum, minimum,
maximum or extreme row of its key so far.  A plain
``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task,
which does not survive a hot key holding a third of the data.  Instead the
order column is cut into blocks:

1. one shuffle on (key, block); within it a window gives each row its running
   value inside the block, and the block's total;
2. carry: the aggregate of all earlier blocks of the key, a window over the
   small per-block table;
3. the carry is joined back to the rows and combined with the in-block value.

No task holds more than one block of one key.  Rows and block totals come from
the same shuffle, so the input is read and parsed once; select the columns that
are needed beforehand, since all of them are shuffled.  Sums, counts, minima and maxima (of numbers or of structs, for
"whole row with the smallest value, earliest wins ties") are associative, so
block results combine exactly.  Keys must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def block_of(order_value: str | Column, span: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block number of a dense integer order column (line numbers, offsets)."""
    c = F.col(order_value) if isinstance(order_value, str) else order_value
    return F.floor(c / F.lit(span)).cast("bigint")


def _with_all_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """The same rows, by a condition that always holds and reads ``columns``.

    Without it Spark prunes the columns of each branch over ``df`` on its own,
    the branches' shuffles differ, and none can be reused for the other.
    """
    return df.where(F.hash(*columns) >= F.lit(-(1 << 31)))


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def running(df: DataFrame, keys: list[str], order: list[str], block: Column,
            aggs: dict[str, tuple[str, Column]], inclusive: bool = True,
            descending: bool = False) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, value)`` with kind ``sum``, ``min``
    or ``max``; a running count is ``("sum", F.lit(1))``.  ``order`` must be a
    total order within each key and ``block`` must not decrease along it.
    ``inclusive=False`` aggregates strictly earlier rows only (null when there
    are none, 0 for sums).  ``descending=True`` runs from the end backwards.
    """
    blk = "_rv_blk"
    d = df.withColumn(blk, block)
    for name, (_, value) in aggs.items():
        d = d.withColumn(f"_rv_v_{name}", value)
    # The join below asks for this on one side only, which would make the two shuffles differ.
    for name in (*keys, blk):
        d = d.where(F.col(name).isNotNull())

    row_order = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    in_block = Window.partitionBy(*keys, blk)
    upper = 0 if inclusive else -1
    w_rows = in_block.orderBy(*row_order).rowsBetween(Window.unboundedPreceding, upper)
    local = d
    for name, (kind, _) in aggs.items():
        local = (local.withColumn(f"_rv_l_{name}", _AGG[kind](f"_rv_v_{name}").over(w_rows))
                 .withColumn(f"_rv_t_{name}", _AGG[kind](f"_rv_v_{name}").over(in_block)))
    local = _with_all_columns(local, d.columns)

    totals = local.groupBy(*keys, blk).agg(*[F.first(f"_rv_t_{n}").alias(f"_rv_t_{n}") for n in aggs])
    blk_order = F.col(blk).desc() if descending else F.col(blk).asc()
    w_blocks = Window.partitionBy(*keys).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, blk, *[_AGG[kind](f"_rv_t_{name}").over(w_blocks).alias(f"_rv_c_{name}")
                                        for name, (kind, _) in aggs.items()])
    out = local.join(carry, [*keys, blk], "inner")
    for name, (kind, _) in aggs.items():
        out = out.withColumn(name, _combine(kind, F.col(f"_rv_c_{name}"), F.col(f"_rv_l_{name}")))
    drop = [blk] + [f"_rv_{p}_{n}" for n in aggs for p in ("v", "l", "t", "c")]
    return out.drop(*drop)
