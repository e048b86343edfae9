"""Near duplicates by SimHash and deletion-variant signatures.

Two fingerprints of 64 bits that differ in at most two bits have, cut into two segments, a
segment that differs in at most one bit. So each segment is indexed once for every bit
left out: such a pair shares a variant. Variants are matched by equality and the pairs
they give are verified on all bits.

A variant shared by more than two fingerprints would give many pairs. Its fingerprints are
linked another exact way: each is filed under itself and its 64 one-bit neighbours. Two
of them meet there exactly if they differ in at most two bits, and no more than 65 can
meet in one place. Equal fingerprints count as one throughout, so work grows with the
number of different ones, whatever the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketspark.llm.components import components

#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - size + 1)
    starts, ends = starts[:n].tolist(), (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for k in range(0, n, BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[k:k + BLOCK], ends[k:k + BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, size: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return of(text)


def segment_variants(f: Column) -> Column:
    """Both 32-bit segments with each bit left out, marked with segment and bit."""
    low = lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF))
    halves = F.array(low(f), low(F.shiftrightunsigned(f, 32)).bitwiseOR(F.lit(1 << 38)))
    return F.flatten(F.transform(halves, lambda h: F.transform(
        F.sequence(F.lit(0), F.lit(31)),
        lambda i: h.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), i))).bitwiseOR(
            F.call_function("shiftleft", i.cast("long"), F.lit(32))))))


def neighbours(f: Column) -> Column:
    """The fingerprint and those that differ from it in one bit."""
    return F.concat(F.array(f), F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: f.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))


def near_links(prints: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between different fingerprints of ``prints`` (column ``f``) that
    join all those reachable over steps of at most two bits."""
    # Few bytes, but many variants: adaptive execution would gather them in a task or two.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(parts, "f")
    variants = prints.select("f", F.explode(segment_variants(F.col("f"))).alias("v"))
    # A window needs one shuffle of two numbers a row, and keeps the members of each variant.
    alike = W.partitionBy("v")
    shared = variants.select(
        "f", F.count(F.lit(1)).over(alike).alias("n"), F.min("f").over(alike).alias("b")).where("n > 1").checkpoint()
    pairs = shared.where((F.col("n") == 2) & (F.col("f") != F.col("b")) & (
        F.bit_count(F.col("f").bitwiseXOR(F.col("b"))) <= 2)).select(F.col("f").alias("a"), "b")
    crowded = shared.where("n > 2").select("f").distinct()
    met = crowded.select("f", F.explode(neighbours(F.col("f"))).alias("at"))
    met = met.withColumn("b", F.min("f").over(W.partitionBy("at"))).where("f != b").select(F.col("f").alias("a"), "b")
    return pairs.union(met)


def near_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", size: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the smallest id
    reachable over fingerprints that differ in at most two bits.

    Null and empty texts have fingerprint 0 and are linked like any other. A row per input
    row, repeated rows included. Needs a checkpoint folder.
    """
    rows = docs.select(docs[id].alias("id"), fingerprints(docs[text], size).alias("f")).checkpoint()
    prints = rows.groupBy("f").agg(F.min("id").alias("first")).checkpoint()
    roots = components(near_links(prints))
    placed = prints.join(roots, F.col("f") == F.col("node"), "left").select(
        "f", "first", F.coalesce("root", "f").alias("root"))
    heads = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(heads, "root").select(F.col("f").alias("g"), "component_id")
    return rows.join(named, F.col("f") == F.col("g")).select(
        F.col("id").alias(id), F.col("f").alias("fingerprint"), "component_id")
