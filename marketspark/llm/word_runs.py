"""Periodic runs of words, found in an enhanced suffix array.

A run is a stretch of words that repeats with a fixed period, and that no word beside it
continues. At its right end lies a square, two equal halves of one period, whose halves are
followed by different words. Both halves start in one LCP interval, whose depth is the
period, but in different children of it. So for each LCP interval the suffixes of all
children but the largest look up, through the inverse suffix array, whether the suffix one
period further or earlier lies in the interval too. Squares found so are moved to the left
word by word, which merges them into runs. Intervals are walked with a stack of bounds; no
tree is built.

Every document is searched on its own, so the work is one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def repeats_stretch(words: list[bytes], size: int) -> bool:
    """Whether some stretch of ``size`` words, a power of two, may occur twice."""
    if len(words) <= size:
        return False
    hashes, step = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while step < size:
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(31))) * MIX + hashes[step:]
        step *= 2
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse, and the common prefix of each suffix with the one before it,
    by doubling the words that ranks tell apart."""
    n, ranks, step = len(ids), [np.unique(ids, return_inverse=True)[1].astype(np.int64)], 1
    while ranks[-1].max() < n - 1:
        later = np.zeros(n, np.int64)
        later[:n - step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1])
    common, a, b = np.zeros(n, np.int64), order[1:].copy(), order[:-1].copy()
    for k in range(len(ranks) - 2, -1, -1):
        fits = np.maximum(a, b) + (1 << k) <= n
        same = np.flatnonzero(fits)[ranks[k][a[fits]] == ranks[k][b[fits]]]
        common[same + 1] += 1 << k
        a[same] += 1 << k
        b[same] += 1 << k
        a, b = np.minimum(a, n), np.minimum(b, n)
    return order, ranks[-1], common


def lcp_intervals(common: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Depth and bounds of the children of every LCP interval of depth 1 or more."""
    stack: list[tuple[int, list[int]]] = []
    for k in range(1, len(common) + 1):
        depth, start = common[k] if k < len(common) else 0, k - 1
        while stack and stack[-1][0] > depth:
            inner, bounds = stack.pop()
            yield inner, [*bounds, k]
            start = bounds[0]
        if stack and stack[-1][0] == depth:
            stack[-1][1].append(k)
        elif depth:
            stack.append((depth, [start, k]))


def branching_squares(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, period) of squares whose halves are followed by different words."""
    order, inverse, common = (x.tolist() for x in suffix_array(ids))
    n = len(order)
    for depth, bounds in lcp_intervals(common):
        low, high = bounds[0], bounds[-1]
        children = sorted(zip(bounds, bounds[1:]), key=lambda c: c[0] - c[1])
        for first, end in children[1:]:
            for i in order[first:end]:
                for start, other in ((i, i + depth), (i - depth, i - depth)):
                    if 0 <= other < n and low <= inverse[other] < high and not first <= inverse[other] < end:
                        yield start, depth


def word_runs(words: list[bytes], least_length: int = 24, least_periods: int = 3) -> list[Run]:
    """(start, length, period) of every run of at least ``least_length`` words and
    ``least_periods`` periods, by start, then period."""
    # A run has all but its first period twice: without so long a repeat there is none.
    repeat = least_length - least_length // least_periods
    if not repeats_stretch(words, 1 << repeat.bit_length() - 1):
        return []
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    found, ending = set(), {}
    for start, period in sorted(set(branching_squares(ids)), key=lambda s: s[1]):
        end, known = start + 2 * period, ending.setdefault(start + 2 * period, [])
        if any(period % p == 0 and first <= start for first, p in known):
            continue  # several periods of a run at once
        step = 16
        while start:
            low = max(0, start - step)
            apart = np.flatnonzero(ids[low:start] != ids[low + period:start + period])
            start = low + int(apart[-1]) + 1 if len(apart) else low
            if len(apart):
                break
            step *= 4
        known.append((start, period))
        if end - start >= max(least_length, least_periods * period):
            found.add((start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with only the first period of each run."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[k] for k in np.flatnonzero(keep)]


def find_word_runs(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed``, the words
    joined by one space without what runs repeat.

    Words are parted by ASCII white space. Null text has no words. A row per input row,
    repeated rows included; other columns are left out.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            runs = [word_runs(words) for words in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], kind),
                pa.array([b" ".join(collapse(w, r)) for w, r in zip(texts, runs)], pa.binary()).cast(pa.string()),
            ], names=[id, "runs", "collapsed"])

    rows = docs.select(docs[id].alias(id), docs[text].alias("text"))
    return rows.mapInArrow(find, f"`{id}` {rows.schema[id].dataType.simpleString()}, runs {RUNS}, collapsed string")
