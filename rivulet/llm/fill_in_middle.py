"""Fill-in-the-middle training texts: each text is cut in three, and its middle goes last.

Cuts are counted in characters, but texts are stored as bytes.  A learned rank
index gives the byte at which any character begins: straight lines fitted to
all character boundaries, each off by ``BOUND`` bytes at most, and one byte of
correction per character that makes every prediction exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text_arrays import pieces, text_bytes, with_fields

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: A line may be off by so many bytes; corrections must fit in one signed byte.
BOUND = 120
#: Boundaries are listed for so many bytes at a time, so a long text needs one byte for each character, not eight.
BLOCK_BYTES = 1 << 20
FIELDS = {"fim_text": "string", "fim_form": "string", "n_units": "long", "prefix_units": "long", "middle_units": "long"}


def fit_line(offsets: np.ndarray) -> tuple[int, float]:
    """The longest run at the front of ``offsets`` that one line through its first point meets within ``BOUND``, and its slope."""
    low, high, at, size = 1.0, 4.0, 1, 256
    while at < offsets.size:
        run = np.arange(at, min(at + size, offsets.size))
        rise = (offsets[run] - offsets[0]).astype(np.float64)
        lows = np.maximum(np.maximum.accumulate((rise - BOUND) / run), low)
        highs = np.minimum(np.minimum.accumulate((rise + BOUND) / run), high)
        fits = int(np.searchsorted(lows > highs, True))
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        at += fits
        if fits < run.size:
            break
        size *= 2
    return at, (low + high) / 2


class RankIndex:
    """Where each character of UTF-8 ``data`` begins, by lines and corrections."""

    def __init__(self, data: np.ndarray):
        lines, corrections, before = [], [], 0
        for start in range(0, data.size + 1, BLOCK_BYTES):
            block = data[start:start + BLOCK_BYTES]
            offsets = np.flatnonzero((block & 0xC0) != 0x80) + start
            if start + BLOCK_BYTES > data.size:
                offsets = np.append(offsets, data.size)  # The end counts as a boundary.
            while offsets.size:
                count, slope = fit_line(offsets)
                lines.append((before, offsets[0], slope))
                line = offsets[0] + np.rint(slope * np.arange(count)).astype(np.int64)
                corrections.append((offsets[:count] - line).astype(np.int8))
                offsets, before = offsets[count:], before + count
        self.ranks, self.offsets = (np.array([line[k] for line in lines], np.int64) for k in (0, 1))
        self.slopes = np.array([line[2] for line in lines])
        self.corrections = np.concatenate(corrections)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The byte at which each of the given characters begins; the number of all characters gives the end."""
        line = np.searchsorted(self.ranks, ranks, "right") - 1
        predicted = self.offsets[line] + np.rint(self.slopes[line] * (ranks - self.ranks[line])).astype(np.int64)
        return predicted + self.corrections[ranks]


def rearrange(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Add ``fim_text`` and how it was made: ``fim_form``, ``n_units``, ``prefix_units``, ``middle_units`` (in characters).

    ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle, each
    behind its marker.  ``plain_percent`` of all texts stay as they are, and so
    does every text that is empty or contains a marker; they have no cuts.  A
    null text is empty.  Cuts and forms follow from ``seed`` and ``doc_id``
    alone, so a repeated row gets the same ones; rows without an id share the
    empty id.  Other columns are kept, those of the added names replaced.
    """
    kept = documents.drop(*FIELDS)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    schema = with_fields(kept, **FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = piece.column("text").cast(pa.large_string()).fill_null("")
            data, starts = text_bytes(texts)
            drawn = np.stack([x.to_numpy(zero_copy_only=False) for x in piece.column(piece.num_columns - 1).flatten()])
            sizes = pc.utf8_length(texts).to_numpy()
            cuts = np.sort(drawn[:2] % (sizes + 1), axis=0)
            plain = (sizes == 0) | (drawn[2] % 100 >= 100 - plain_percent)
            for marker in (PREFIX, SUFFIX, MIDDLE):
                plain |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
            forms = np.where(plain, PLAIN, np.where(drawn[3] % 100 < suffix_first_percent, SUFFIX_FIRST, PREFIX_FIRST))
            first, second = RankIndex(data).find(cuts + np.cumsum(sizes) - sizes)
            whole, out = memoryview(data), []
            for form, a, b, c, d in zip(forms, starts[:-1], first, second, starts[1:]):
                if form == PLAIN:
                    out.append(bytes(whole[a:d]))
                    continue
                parts = [PREFIX.encode(), whole[a:b], SUFFIX.encode(), whole[c:d]]
                out.append(b"".join((parts if form == PREFIX_FIRST else parts[2:] + parts[:2]) + [MIDDLE.encode(), whole[b:c]]))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns[:-1], pa.array(out, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(cuts[0], mask=plain), pa.array(cuts[1] - cuts[0], mask=plain)], schema.names)

    return kept.select("*", F.struct(*[draw.alias(f"draw{k}") for k, draw in enumerate(draws)]).alias("_draws")).mapInArrow(
        run, schema)


def restored(text: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    front, middle = F.substring_index(text, MIDDLE, 1), F.substring_index(text, MIDDLE, -1)

    def ends(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(front, second, 1), first, -1), F.substring_index(front, second, -1)

    prefix, suffix = ends(PREFIX, SUFFIX)
    late_suffix, late_prefix = ends(SUFFIX, PREFIX)
    return (F.when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
            .when(form == SUFFIX_FIRST, F.concat(late_prefix, middle, late_suffix)).otherwise(text))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` rearranged, with digests of the new texts and of the originals rebuilt from them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    text = F.col("fim_text")
    return rearrange(documents).select(
        "doc_id", F.col("n_units").alias("n"), F.col("fim_form").alias("form"), F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2(text, 256).alias("output_sha256"),
        F.sha2(restored(text, F.col("fim_form")), 256).alias("restored_sha256"))
