"""User functions with keyed state on a stream, run on blocks of a key.

A function sees the rows of its key in order and keeps a state between them
(:class:`KeyState`).  If it clears the state after every ``period`` rows, the
rows of a key can be cut at multiples of ``period`` and each block handled on
its own, so no task holds all rows of a busy key.  Rows after the last cut are
carried to the next micro-batch with the number of rows before them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.running import block_of, running
from rivulet.streaming.carry import Carried

ROWS_PER_CALL = 1 << 16


class KeyState:
    """The state that a user function keeps for one key: ``value`` is None until it is updated, and after ``clear``."""

    def __init__(self) -> None:
        self.value = None

    def update(self, value: object) -> None:
        self.value = value

    def clear(self) -> None:
        self.value = None


#: Takes the state, the row and its 1-based number within the key; yields output rows without the key.
UserFunction = Callable[[KeyState, tuple, int], Iterator[tuple]]


def apply_with_state(rows: DataFrame, key: str, order: str, function: UserFunction, period: int, output: str, root: str,
                     batch_id: int, rows_per_call: int = ROWS_PER_CALL) -> DataFrame:
    """Apply ``function`` to the rows of one micro-batch and those carried from earlier ones.

    ``order`` must rise from batch to batch.  ``output`` is the schema of the
    result, the key first.  Rows reach the function as tuples of the columns of
    ``rows``.  What waits for the next batch is kept under ``root``.
    """
    spark, columns = rows.sparkSession, rows.columns
    kind = dict(rows.dtypes)[key]
    waiting = Carried(f"{root}/waiting", ", ".join(f"{name} {kind}" for name, kind in rows.dtypes))
    counts = Carried(f"{root}/counts", f"{key} {kind}, finished bigint")
    finished = counts.before(spark, batch_id)
    known = waiting.before(spark, batch_id).unionByName(rows)
    numbered = running(known, [key], [order], block_of(order), {"_number": ("sum", F.lit(1).cast("bigint"))})
    numbered = numbered.join(finished, key, "left").withColumn("_number", F.col("_number") + F.coalesce("finished", F.lit(0)))
    totals = known.groupBy(key).count().join(finished, key, "full").select(
        key, (F.floor((F.coalesce("finished", F.lit(0)) + F.coalesce("count", F.lit(0))) / period) * period).alias("finished"))
    counts.after(totals, batch_id)
    numbered = numbered.drop("finished").join(counts.before(spark, batch_id + 1), key)
    waiting.after(numbered.where(F.col("_number") > F.col("finished")).select(*columns), batch_id)

    names = [part.split()[0] for part in output.split(", ")]
    size = max(1, rows_per_call // period) * period

    def call(block: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        state, out = KeyState(), []
        frame = frame.sort_values("_number")
        for number, row in zip(frame["_number"], frame[columns].itertuples(index=False, name=None)):
            out += [(block[0], *result) for result in function(state, row, int(number))]
        return pd.DataFrame(out, columns=names)

    whole = numbered.where(F.col("_number") <= F.col("finished")).select(*columns, "_number")
    return whole.groupBy(key, F.floor((F.col("_number") - 1) / size)).applyInPandas(call, output)


def pair_average(state: KeyState, row: tuple, number: int) -> Iterator[tuple]:
    """Every second line gives the pair's number, both line numbers and the mean of their adds, cut to a whole number."""
    _, line_no, adds = row
    if state.value is None:
        state.update((line_no, adds))
        return
    first_line, first_adds = state.value
    total = int(first_adds) + int(adds)
    state.clear()
    yield number // 2, first_line, line_no, abs(total) // 2 * (1 if total >= 0 else -1)
