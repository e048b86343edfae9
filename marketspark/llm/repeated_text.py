"""Passages that occur twice or more, removed but for their first occurrence.

Suffix automata of reference text find the repeats: a document's words are streamed through
an automaton of all text before them, which tells at every word how long a match ends there,
and words within matches of at least ``window`` words go.

One automaton can't hold a corpus, so the text is cut into shards that never share a match.
Every window of words has an anchor, the least hash among the short word groups in it. Equal
windows have equal anchors, and neighbouring windows mostly the same one: so a document falls
into pieces, one for each stretch of windows with one anchor, and the pieces of an anchor are
a shard. Most shards have a single piece and repeat nothing. Equal pieces count once, the
later ones being repeats as a whole. Only different pieces of one anchor, as at the ends of
copied passages, and pieces that may repeat themselves go through an automaton. Where they are
too many for one, as around a phrase that everybody uses, their windows are compared by hash
instead, each in a shard of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.tables import work_root

#: Words of different pieces that one automaton takes.
SHARD_WORDS = 1 << 17
#: Rows without id count as the first documents.
NO_ID = -(1 << 63)
#: Odd factors of the hashes of characters, words and word groups, and their inverses.
FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MASK = (1 << 64) - 1
_powers: dict[int, np.ndarray] = {}

PIECE = "doc bigint, place bigint, length bigint, anchor bigint, print bigint"


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(2 * n, base, np.uint64))))
    return _powers[base][:n]


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each stretch, the same wherever it lies."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(factor, len(values)))))
    h = (sums[ends] - sums[starts]) * powers(pow(factor, -1, 1 << 64), len(values) + 1)[starts]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(FACTORS[0])
    return h ^ (h >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    return stretch_hashes(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2], FACTORS[0])


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def cut(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Start, length, anchor and hash of every piece of a text, in words, and whether the piece
    may have a window twice."""
    words, group = word_hashes(text), window * 2 // 5
    if len(words) < window:
        return *(np.zeros(0, np.int64),) * 4, np.zeros(0, bool)
    at = np.arange(len(words) - group + 1)
    groups, reach = stretch_hashes(words, at, at + group, FACTORS[1]), window - group
    anchors = least_of(groups, reach + 1)
    starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    ends = np.append(starts[1:], len(anchors)) + window - 1
    # Equal windows begin with equal groups; those further apart than ``reach`` need a long piece.
    n, again = len(anchors), np.zeros(len(anchors), bool)
    for distance in range(1, reach + 1):
        again |= groups[:n] == groups[distance:distance + n]
    again = np.logical_or.reduceat(again, starts) | (ends - starts > window + reach)
    return starts, ends - starts, anchors[starts].view(np.int64), stretch_hashes(words, starts, ends, FACTORS[1]).view(np.int64), again


def cut_documents(texts: DataFrame, window: int) -> DataFrame:
    """The pieces of all texts. ``place`` is the start, above it the text's version."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = (batch.column(k).to_numpy() for k in (0, 1))
            found = [cut(t.as_py(), window) for t in batch.column(2).cast(pa.binary())]
            n = [len(f[0]) for f in found]
            starts, *rest = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (np.repeat(docs, n), np.repeat(versions << 32, n) + starts, *rest)], names=["doc", "place", "length", "anchor", "print", "again"])

    return texts.select("doc", "version", "text").mapInArrow(pieces, f"{PIECE}, again boolean")


class Automaton:
    """Suffix automaton of the words added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.size, self.last = [-1], [0], 0

    def state(self, following: dict, link: int, size: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def add(self, word: object) -> None:
        following, link, size = self.next, self.link, self.size
        at, new = self.last, self.state({}, 0, self.size[self.last] + 1)
        self.last = new
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at < 0:
            return
        there = following[at][word]
        if size[there] != size[at] + 1:
            copy = self.state(dict(following[there]), link[there], size[at] + 1)
            link[there], whole = copy, there
            while at >= 0 and following[at].get(word) == whole:
                following[at][word] = copy
                at = link[at]
            there = copy
        link[new] = there

    def repeats(self, words: list[bytes], window: int) -> list[tuple[int, int]]:
        """Stretches of ``words``, which are added, within matches of ``window`` words or more
        with anything added before."""
        following, link, size = self.next, self.link, self.size
        found, at, length = [], 0, 0
        for k, word in enumerate(words):
            while at and length <= size[link[at]]:  # adding words may have split the state
                at = link[at]
            while at and word not in following[at]:
                at = link[at]
                length = size[at]
            if word in following[at]:
                at, length = following[at][word], length + 1
            self.add(word)
            if length >= window:
                start = k + 1 - window
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], k + 1)
                else:
                    found.append((start, k + 1))
        self.add(object())  # no match goes on into the next text
        return found


def later_copies(pieces: DataFrame, firsts: DataFrame) -> DataFrame:
    """The stretches of ``pieces`` that are equal to an earlier piece."""
    copies = pieces.join(firsts.select("anchor", "print", "length", "first"), ["anchor", "print", "length"])
    return copies.where(F.struct("doc", "place") != F.col("first")).select("doc", "place", "length")


def first_copies(pieces: DataFrame, *same: str) -> DataFrame:
    """The first of equal pieces, with the columns ``same`` that equal pieces share."""
    return pieces.groupBy("anchor", "print", "length", *same).agg(F.min(F.struct("doc", "place")).alias("first"))


def cut_out(texts: DataFrame, wanted: DataFrame, window: int, whole: bool) -> DataFrame:
    """The text of the ``wanted`` pieces, or instead of each piece its windows: each different
    one once, and without anchor the stretches that later windows equal to them cover."""
    version = F.shiftright("place", 32)
    asked = wanted.groupBy("doc", version.alias("version")).agg(
        F.collect_list(F.struct("anchor", "place", "length")).alias("pieces"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, pieces in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["pieces"].to_pylist()):
                words = text.split()
                for p in pieces:
                    start = p["place"] & 0xFFFFFFFF
                    rows.append((doc, p["place"], p["length"], p["anchor"], b" ".join(words[start:start + p["length"]])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc", "place", "length", "anchor", "piece"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, pieces in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["pieces"].to_pylist()):
                words = word_hashes(text)
                for p in pieces:
                    starts = (p["place"] & 0xFFFFFFFF) + np.arange(p["length"] - window + 1)
                    anchor, check = (stretch_hashes(words, starts, starts + window, f).view(np.int64) for f in FACTORS)
                    new = np.zeros(len(starts) + 2, bool)
                    new[np.unique(anchor, return_index=True)[1] + 1] = new[[0, -1]] = True
                    bounds = np.flatnonzero(new[1:] != new[:-1])  # of later windows in a row
                    again, first = bounds[::2], np.flatnonzero(new[1:-1])
                    places = p["place"] + np.concatenate((first, again))
                    lengths = np.concatenate((np.full(len(first), 0), bounds[1::2] - again - 1)) + window
                    none = [None] * len(again)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(places), doc)), pa.array(places), pa.array(lengths),
                        pa.array([*anchor[first].tolist(), *none], pa.int64()), pa.array([*check[first].tolist(), *none], pa.int64()),
                    ], names=["doc", "place", "length", "anchor", "print"])

    found = texts.join(asked, ["doc", "version"]).select("doc", "text", "pieces")
    return found.mapInArrow(slices, "doc bigint, place bigint, length bigint, anchor bigint, piece binary") if whole else found.mapInArrow(windows, PIECE)


def matched(pieces: DataFrame, window: int) -> DataFrame:
    """The stretches of ``pieces`` with a match in an earlier piece of their anchor."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, automaton = None, Automaton()
        for batch in batches:
            found = []
            for doc, place, anchor, piece in zip(*(batch[c].to_pylist() for c in ("doc", "place", "anchor", "piece"))):
                if anchor != shard:
                    shard, automaton = anchor, Automaton()
                found += [(doc, place + a, b - a) for a, b in automaton.repeats(piece.split(), window)]
            columns = list(zip(*found)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "place", "length"])

    return pieces.repartition("anchor").sortWithinPartitions("anchor", "doc", "place").mapInArrow(match, "doc bigint, place bigint, length bigint")


def remove_repeats(docs: DataFrame, window: int = 20, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: each text's words joined by one space,
    without those in a stretch of ``window`` words that also starts earlier, in a document of
    smaller id or before in the same one.

    Words are parted by ASCII white space and compared unchanged. Null text has no words.
    Documents without an id come first; different texts that share an id are documents of
    their own, and rows repeated whole count as one document. Other columns are left out.
    """
    spark = docs.sparkSession
    whole = F.coalesce(docs[text], F.lit(""))
    texts = docs.select(
        F.coalesce(docs[id].cast("long"), F.lit(NO_ID)).alias("doc"), F.pmod(F.xxhash64(whole), F.lit(1 << 30)).alias("version"), whole.alias("text"),
        docs[id].cast("long").alias("id"))
    pieces = cut_documents(texts, window)
    busy = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    path = f"{work_root(spark)}/repeated-text-{uuid.uuid4()}"
    pieces.join(busy, "anchor", "left_semi").write.parquet(f"{path}/pieces")
    shared = spark.read.parquet(f"{path}/pieces")
    first_copies(shared, "again").write.parquet(f"{path}/firsts")
    firsts = spark.read.parquet(f"{path}/firsts")
    shards = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("words"), F.max("again").alias("again")).where("n > 1 or again")
    mixed = firsts.join(shards, "anchor").select("anchor", "first.doc", "first.place", "length", "words")
    single = cut_out(texts, mixed.where(F.col("words") > SHARD_WORDS), window, whole=False)
    removed = [
        later_copies(shared, firsts),
        matched(cut_out(texts, mixed.where(F.col("words") <= SHARD_WORDS), window, whole=True), window),
        later_copies(single, first_copies(single.where("anchor IS NOT NULL"))),
        single.where("anchor IS NULL").select("doc", "place", "length")]
    stretches = reduce(DataFrame.unionByName, removed).groupBy("doc", F.shiftright("place", 32).alias("version")).agg(
        F.collect_list(F.struct(F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).alias("start"), "length")).alias("stretches"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, gone in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["stretches"].to_pylist()):
                words = t.split()
                n = len(words)
                if gone:
                    kept = np.ones(n, bool)
                    for s in gone:
                        kept[s["start"]:s["start"] + s["length"]] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                rows.append((n, n - len(words), b" ".join(words)))
            n, removed, kept = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["id", "n_words", "n_removed", "kept"])

    kept = texts.join(stretches, ["doc", "version"], "left").select("id", "text", "stretches").mapInArrow(
        keep, "id bigint, n_words bigint, n_removed bigint, kept string")
    return kept.withColumnRenamed("id", id)
