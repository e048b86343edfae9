"""Packing token streams into training windows by the sum-of-squares rule.

A document fills whole windows first. Its remainder goes to the fill level that keeps the
sum of squared counts of partly filled windows smallest, so that no level piles up and
later remainders find a window they complete. Counts are kept in an array by fill level.

Every task packs the documents of its own partition, without a shuffle. Windows still
open at its end are completed by cutting up the emptiest of them; what is left over last
becomes windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WIDTH = 4  # bytes of a token id
SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
#: Words whose ids a Python worker remembers.
REMEMBERED = 1 << 20


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordIds(dict):
    """Token ids by word, as little-endian unsigned 32-bit numbers, computed when missing.

    For byte-level tokenizers that ignore case and white space and part letters from
    punctuation. Plain words go straight to the vocabulary's model, which skips the slower
    normalisation; all others take the tokenizer's full way.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        stem = word.rstrip(b".,")
        text = stem.decode()
        low = text.lower()
        if len(stem) < len(word) and low[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif low.isalpha() and len(stem) == len(word) and is_normalized("NFC", text) and "\u03a3" not in text:
            found = self.model.tokenize(low if low.isascii() else "".join(map(self.letters.get, low.encode())))
            ids = np.array([t.id for t in found], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class Packer:
    """Windows of one task; ``done`` holds finished pieces until they are taken."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)
        self.done: list[tuple] = []

    def finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, total in pieces:
            length = len(tokens) // WIDTH
            self.done.append((doc, start, length, tokens, total, self.next_id, offset))
            offset += length
        self.next_id += 1

    def add(self, doc: int, tokens: bytes) -> None:
        total, step = len(tokens) // WIDTH, self.window * WIDTH
        whole = total // self.window * self.window
        for start in range(0, whole, self.window):
            self.finish([(doc, start, tokens[start * WIDTH:start * WIDTH + step], total)])
        if total > whole:
            self.place((doc, whole, tokens[whole * WIDTH:], total), total - whole)

    def place(self, piece: tuple, length: int) -> None:
        # A window that moves from level h to h + length changes the sum of squares by
        # 2 * (counts[h + length] - counts[h] + 1); a new window or a full one counts on
        # one side only.
        levels = np.flatnonzero(self.counts[:self.window - length + 1])
        after = levels + length
        change = 2 * (self.counts[after] - self.counts[levels]) + 2 - (after == self.window)
        at = 0
        if len(levels) and change.min() <= 2 * self.counts[length] + 1:
            at = int(levels[change.argmin()])
        pieces = self.open[at].pop() if at else []
        self.counts[at] -= at > 0
        pieces.append(piece)
        if at + length == self.window:
            self.finish(pieces)
        else:
            self.open[at + length].append(pieces)
            self.counts[at + length] += 1

    def close(self) -> None:
        """Complete the fullest open windows with cuts from the emptiest."""
        left = [(level, pieces) for level in sorted(self.open) for pieces in self.open[level]]
        self.open.clear()
        self.counts[:] = 0
        spare: list[tuple] = []
        while left:
            level, pieces = left.pop()
            level = self.fill(pieces, level, spare, left)
            if level == self.window:
                self.finish(pieces)
                continue
            bit = 1 << level.bit_length()  # the last window: its length as a sum of powers of two
            while pieces:
                bit >>= 1
                if level & bit:
                    part: list[tuple] = []
                    self.move(pieces, part, bit)
                    self.finish(part)
        assert not spare

    def fill(self, pieces: list, level: int, spare: list, left: list) -> int:
        while level < self.window and (spare or left):
            if not spare:
                spare += left.pop(0)[1]
            level += self.move(spare, pieces, self.window - level)
        if spare and not left:  # nothing else is open: the rest is a window of its own
            left.append((sum(len(p[2]) for p in spare) // WIDTH, spare[:]))
            spare.clear()
        return level

    @staticmethod
    def move(source: list, target: list, most: int) -> int:
        """Move up to ``most`` tokens from the front of ``source``, cutting a piece."""
        moved = 0
        while source and moved < most:
            doc, start, tokens, total = source.pop(0)
            cut = min(len(tokens) // WIDTH, most - moved)
            target.append((doc, start, tokens[:cut * WIDTH], total))
            if cut * WIDTH < len(tokens):
                source.insert(0, (doc, start + cut, tokens[cut * WIDTH:], total))
            moved += cut
        return moved


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, text: str = "text", id: str = "doc_id",
) -> DataFrame:
    """A row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    Each document ends with ``end_id``; null text is empty, so it gives that id alone.
    Repeated rows are packed as separate documents. ``tokenizer`` is a file that every
    worker can read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        schema = pa.schema([(c.split()[0], pa.binary() if "binary" in c else pa.int64()) for c in SCHEMA.split(", ")])

        def taken() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [[] for _ in schema]
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            for doc, text in zip(batch.column(0), texts):
                packer.add(doc.as_py(), encoder.encode(text.as_py()) + end)
                if len(packer.done) >= 2000:
                    yield taken()
        packer.close()
        yield taken()

    return docs.select(docs[id].cast("long"), docs[text]).mapInArrow(pack, SCHEMA)
