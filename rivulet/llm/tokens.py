"""Tokenizing document texts inside Arrow tasks."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rivulet.llm.text_arrays import pieces


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: The vocabulary writes bytes as letters; of the bytes beyond ASCII, these stand for other letters than Latin-1 gives.
BYTE_LETTERS = {byte: byte + 162 for byte in range(127, 161)} | {173: 323}


def as_symbols(word: str) -> str | None:
    """A word in the vocabulary's letters if it has only lower-case Latin ones, which need no normalising or splitting."""
    if word.isascii():
        return word if word.isalpha() and word.islower() else None
    if word.isalpha() and max(word) < "\u0250" and word == word.lower():
        return word.encode().decode("latin-1").translate(BYTE_LETTERS)
    return None


class WordEncoder:
    """Encodes texts by a lower-case vocabulary whose tokens never cross white space, each distinct word once.

    Words between spaces and line ends are encoded by the tokenizer the first
    time they come up; texts are then put together from the stored ids.  The
    store is emptied when it holds ``most_words``, so its memory is bounded.
    """

    def __init__(self, vocabulary: str, most_words: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.most_words = most_words
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The place of each distinct word in the store, encoding the new ones."""
        if len(self.known) + len(words) > self.most_words:
            self._clear()
        new = [word for word in words if word not in self.known]
        if new:
            model, symbols = self.tokenizer.model, [as_symbols(word) for word in new]
            rest = [word for word, plain in zip(new, symbols) if plain is None]
            others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
            rows = [next(others).ids if plain is None else [token.id for token in model.tokenize(plain)]
                    for plain in symbols]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(rows), np.int32)])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(row) for row in rows]))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end_id``, and where each begins; null is empty."""
        # Lower case, and a space between a-z and a mark after it, change no id and leave fewer distinct words.
        # Only the vocabulary's own markers, such as <|endoftext|>, depend on case.
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        texts = pc.replace_substring_regex(texts, r"([a-z])([.,!?;:])", r"\1 \2")
        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        number = self._numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        sizes = self.starts[number + 1] - self.starts[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[number] - ends[:-1], sizes)]
        per_text = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        return np.insert(ids, per_text[1:], end_id), per_text + np.arange(per_text.size)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(vocabulary)


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str,
            end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each bounded piece of the input, the ids of its texts end to end, and where each text's begin.

    ``vocabulary`` is the JSON definition itself, so that executors need no
    file.  ``end_id`` follows every document; a null text is empty.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = word_encoder(vocabulary)
    for piece in pieces(batches):
        yield piece, *encoder.encode(piece.column("text"), end_id)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
