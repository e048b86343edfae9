"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def both_ways(edges: DataFrame) -> DataFrame:
    back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(F.inline(F.array(F.struct("a", "b"), back)))


def stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them.

    A large star looks at all neighbours and moves the greater ones; a small star looks at
    the lesser neighbours and moves the node too.
    """
    both = both_ways(edges) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least.withColumn("least", F.least("a", "least")), "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.inline(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is linked to) for every node but the roots.

    ``edges`` has columns ``a`` and ``b``, in any direction; nulls are not allowed. The
    number of passes grows with the logarithm of the longest path. Needs a checkpoint
    folder.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        print_of = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if print_of == before or print_of[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = print_of
        now = stars(stars(now, large=True), large=False).checkpoint()
