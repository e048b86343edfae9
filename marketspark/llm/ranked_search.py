"""Ranked word search with Block-Max MaxScore.

Documents are dealt into shards, each a row of the index: its documents, and for each term
the places where it occurs, gaps and counts packed into blocks of ``BLOCK`` places. A block
states its first document, its greatest count and its shortest document, which bound the
score that any of its documents can get from the term.

A shard answers a query term by term, strongest first. Once all terms left together can't
reach the tenth best score so far, no new document can enter: the terms before are the
essential ones. The terms left only add to documents found already, and a document whose
block can't lift it to the tenth best score is dropped before the block is unpacked. The
best of each shard are merged last. Scores are whole numbers, so results are exact and the
same for any number of shards.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places of a block, and words and documents after which a shard is full.
BLOCK, SHARD_WORDS, SHARD_DOCS = 128, 1 << 21, 1 << 14
#: Queries answered in one pass over the index: bounds what is sent to the tasks.
QUERIES = 5000
#: What terms are made of: digits, letters and everything beyond ASCII; A-Z in lower case.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
NUMBERS = ["places", "first", "greatest", "shortest", "ends"]


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def pack(numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``numbers`` in as few bytes as hold seven bits each, and where each number ends."""
    width = 1 + sum((numbers >> shift > 0).astype(np.int64) for shift in (7, 14, 21, 28))
    ends = np.cumsum(width)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(5):
        wide = width > k
        more = (width[wide] > k + 1).astype(np.int64) << 7
        out[ends[wide] - width[wide] + k] = numbers[wide] >> 7 * k & 127 | more
    return out.tobytes(), ends


def unpack(data: np.ndarray) -> np.ndarray:
    last = data < 128
    starts = np.concatenate(([0], np.flatnonzero(last)[:-1] + 1))
    within = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * within, starts)


def shard_row(ids: list, sizes: list[int], words: list[np.ndarray], vocabulary: dict[bytes, int]) -> dict:
    """The index row of one shard's documents; ``words`` holds their term numbers."""
    sizes, n = np.array(sizes, np.int64), len(ids)
    places = np.concatenate(words) * n + np.repeat(np.arange(n), sizes) if words else np.zeros(0, np.int64)
    places, counts = np.unique(places, return_counts=True)
    term, doc = np.divmod(places, n)
    held = np.bincount(term, minlength=len(vocabulary))  # places of each term
    rank = np.arange(len(term)) - np.repeat(np.cumsum(held) - held, held)
    starts = np.flatnonzero(rank % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[starts] = 0
    data, ends = pack(np.column_stack((gaps, counts)).ravel())
    bounds = np.append(starts[1:], len(term))
    reduce = lambda f, x: f.reduceat(x, starts) if len(starts) else x
    return {
        "ids": ids, "sizes": sizes, "terms": list(vocabulary), "places": held, "first": doc[starts],
        "greatest": reduce(np.maximum, counts), "shortest": reduce(np.minimum, sizes[doc]), "ends": ends[2 * bounds - 1] if len(starts) else bounds[:0],
        "data": data}


def index_documents(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The index of ``docs``, a row per shard. Documents without a term are left out; repeated
    rows are documents of their own."""
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    longs = pa.list_(pa.int64())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start():
            vocabulary = defaultdict()
            vocabulary.default_factory = vocabulary.__len__
            return [], [], [], vocabulary

        def batch_of(ids, sizes, words, vocabulary) -> pa.RecordBatch:
            row = shard_row(ids, sizes, words, vocabulary)
            kinds = {"ids": pa.list_(id_type), "terms": pa.list_(pa.binary()), "data": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, longs)) for k, v in row.items()], names=list(row))

        (ids, sizes, words, vocabulary), total, id_type = start(), 0, pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            for doc, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if terms := terms_of(t):
                    ids.append(doc)
                    sizes.append(len(terms))
                    words.append(np.fromiter(map(vocabulary.__getitem__, terms), np.int64, len(terms)))
                    total += len(terms)
                if total >= SHARD_WORDS or len(ids) == SHARD_DOCS:
                    yield batch_of(ids, sizes, words, vocabulary)
                    (ids, sizes, words, vocabulary), total = start(), 0
        if ids:
            yield batch_of(ids, sizes, words, vocabulary)

    numbers = ", ".join(f"{name} array<bigint>" for name in NUMBERS)
    return rows.mapInArrow(index, f"ids array<{kind}>, sizes array<bigint>, terms array<binary>, {numbers}, data binary")


class Shard:
    """One row of the index, ready for queries."""

    def __init__(self, row: dict[str, pa.Scalar], wanted: dict[bytes, int], n_docs: int, n_terms: int):
        arrays = {name: row[name].values.to_numpy(zero_copy_only=False) for name in [*NUMBERS, "sizes"]}
        self.ids, self.data = row["ids"].values, np.frombuffer(row["data"].as_py(), np.uint8)
        damping = lambda sizes: 25 + 75 * sizes * n_docs // n_terms
        self.damping = damping(arrays["sizes"])
        self.first, self.ends = arrays["first"], arrays["ends"]
        self.begins = np.concatenate(([0], self.ends[:-1]))
        self.bounds = impact(arrays["greatest"], damping(arrays["shortest"]))
        last = np.cumsum(-(-arrays["places"] // BLOCK)).tolist()
        self.blocks = {t: (last[k - 1] if k else 0, last[k]) for k, t in enumerate(row["terms"].as_py()) if t in wanted}
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, and what the term gives each, before its weight."""
        if k not in self.unpacked:
            pairs = unpack(self.data[self.begins[k]:self.ends[k]]).reshape(-1, 2)
            docs = self.first[k] + np.cumsum(pairs[:, 0])
            self.unpacked[k] = docs, impact(pairs[:, 1], self.damping[docs])
        return self.unpacked[k]

    def best(self, query: dict[bytes, int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best, more if tied; none below ``floor``."""
        lists = [(weight * int(self.bounds[slice(*self.blocks[t])].max()), weight, *self.blocks[t])
                 for t, weight in query.items() if t in self.blocks and weight]
        lists.sort(reverse=True)
        left = np.cumsum([bound for bound, *_ in lists][::-1])[::-1].tolist() + [0]
        scores, at = np.zeros(len(self.damping), np.int64), 0
        while at < len(lists) and left[at] >= max(floor, 1):  # essential terms
            _, weight, low, high = lists[at]
            for b in range(low, high):
                docs, gain = self.block(b)
                scores[docs] += weight * gain
            at += 1
            floor = max(floor, kth(scores, k))
        found = np.flatnonzero(scores)
        for n, (_, weight, low, high) in enumerate(lists[at:], at + 1):
            place = np.searchsorted(self.first[low:high], found, "right") - 1 + low
            bound = np.where(place >= low, self.bounds[np.maximum(place, low)], 0) * weight
            able = scores[found] + bound + left[n] >= floor
            found, place = found[able], place[able]
            for b in np.unique(place[place >= low]).tolist():
                docs, gain = self.block(b)
                mine = found[place == b]
                spot = np.minimum(np.searchsorted(docs, mine), len(docs) - 1)
                scores[mine] += np.where(docs[spot] == mine, gain[spot], 0) * weight
            floor = max(floor, kth(scores[found], k))
        found = found[scores[found] >= floor]
        return found, scores[found]


def impact(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + 8 * damping)


def kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def search(index: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", id: str = "item_id") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each
    distinct row of ``queries``; of equal scores the lesser document id comes first.

    ``index`` is read twice and should be a stored table or a checkpoint. Queries without a
    known term find nothing.
    """
    asked = queries.select(queries[id].alias("item"), F.coalesce(queries[text], F.lit("")).alias("text")).distinct()
    asked = asked.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(asked.count() // QUERIES + 1)))
    n_docs, n_terms = index.agg(
        F.sum(F.size("ids").cast("long")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    results = [answer(index, asked.where(F.col("part") == p[0]), k, n_docs or 0, n_terms or 0) for p in asked.select("part").distinct().collect()]
    found = results[0] if results else answer(index.limit(0), asked, k, 0, 0)
    for more in results[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("item", "text").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("item").alias(id), "rank", "doc_id", "score")


def answer(index: DataFrame, asked: DataFrame, k: int, n_docs: int, n_terms: int) -> DataFrame:
    """The best documents of each shard for at most about ``QUERIES`` queries."""
    rows = asked.select("item", "text").collect()
    queries = [Counter(terms_of(r["text"].encode())) for r in rows]
    known = asked.sparkSession.createDataFrame([(t,) for t in sorted({t for q in queries for t in q})], "term binary")
    held = index.select(F.explode(F.arrays_zip("terms", "places")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.places").alias("n"))
    spread = held.join(F.broadcast(known), "term").groupBy("term").agg(F.sum("n").alias("n")).collect()
    weights = {bytes(r["term"]): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["n"] + 1))) for r in spread}
    weighed = [{t: weights[t] * n for t, n in q.items() if t in weights} for q in queries]
    kinds = index.schema["ids"].dataType.elementType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [0] * len(weighed)  # what the shards of this task have reached
        heaps = [np.zeros(0, np.int64)] * len(weighed)
        for batch in batches:
            for at in range(batch.num_rows):
                shard = Shard({name: batch.column(name)[at] for name in batch.schema.names}, weights, n_docs, n_terms)
                number, docs, scores = [], [], []
                for q, query in enumerate(weighed):
                    found, reached = shard.best(query, k, floors[q])
                    heaps[q] = np.sort(np.concatenate((heaps[q], reached)))[-k:]
                    floors[q] = int(heaps[q][0]) if len(heaps[q]) == k else 0
                    number.append(np.full(len(found), q))
                    docs.append(found)
                    scores.append(reached)
                if number:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(number)), shard.ids.take(pa.array(np.concatenate(docs))),
                        pa.array(np.concatenate(scores))], names=["q", "doc_id", "score"])

    items = asked.sparkSession.createDataFrame(
        [(q, r["item"], r["text"]) for q, r in enumerate(rows)],
        f"q bigint, item {asked.schema['item'].dataType.simpleString()}, text string")
    return index.mapInArrow(find, f"q bigint, doc_id {kinds}, score bigint").where("score > 0").join(F.broadcast(items), "q").drop("q")
