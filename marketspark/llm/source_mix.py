"""Mixing sources to target weights by pivotal dependent rounding.

A source that should supply ``t`` of its ``s`` words repeats each document ``t / s``
times on average. The whole part of that is certain; the rest is a probability. Pairs of
documents exchange probability mass, weighted by their words so that the expected words
of the pair stay the same, until one of the two is certain to be taken or left. The other
goes on to the next pair. Each group of documents leaves one uncertain document, which
meets those of other groups in the next level of a reduction tree, until a source has
none left. So each source lands within one document of its target.

All coin flips are hashes of the seed and the two documents: reruns agree. Groups are
dealt by hash and bounded, so a source of any size spreads over the cluster. Rows alike in
id, source and size are counted first and then numbered, so that they spread as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketspark.llm.columns import let

#: Documents that one task passes the uncertain document along.
GROUP = 256
TRIES = 32
CHUNK = 1 << 16
#: Probabilities this near to 0 or 1 count as certain; far below a word of any document.
CERTAIN = 1e-9


def source_targets(
    totals: DataFrame, weights: list[float], budget_share: float, max_repeats: float
) -> DataFrame:
    """``totals`` (one row per source: ``source``, ``source_size``) with each ``target``.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``budget_share`` times all sizes. A target stops at ``max_repeats`` times its source's
    size; what it can't take is shared among the rest by weight. The windows run over one
    row per source.
    """
    every = W.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumns({
        "weight": weight,
        "cap": max_repeats * F.col("source_size").cast("double"),
        "budget": budget_share * F.sum("source_size").over(every).cast("double"),
    })
    # Sources fill up in the order of cap / weight. The budget left before each source,
    # shared by the weights left, rises while sources fill and falls after the last that does.
    order = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))) / (
        F.sum("weight").over(order.rowsBetween(W.currentRow, W.unboundedFollowing)))
    levels = capped.withColumn("level", level)
    share = F.max("level").over(every)
    return levels.withColumn("share", share).select(
        *totals.columns, F.least(F.col("cap"), F.col("share") * F.col("weight")).alias("target"))


def exchange(a: Column, b: Column, seed: Column) -> Column:
    """The pair after its exchange: ``done`` is settled at 0 or 1, ``left`` goes on."""
    up = F.least((1 - a["p"]) * a["size"], b["p"] * b["size"])  # words that can move from b to a
    down = F.least(a["p"] * a["size"], (1 - b["p"]) * b["size"])
    coin = F.pmod(F.xxhash64(seed, a["doc"], b["doc"]), F.lit(1 << 30)) / float(1 << 30)
    row = lambda x, p: F.struct(x["size"].alias("size"), x["doc"].alias("doc"), p.alias("p"))
    gap = lambda p: F.least(F.abs(p), F.abs(1 - p))

    def settle(moved: Column) -> Column:
        pa, pb = a["p"] + moved / a["size"], b["p"] - moved / b["size"]
        pair = lambda done, left: F.struct(done.alias("done"), left.alias("left"))
        return F.when(gap(pa) <= gap(pb), pair(row(a, F.round(pa)), row(b, pb))).otherwise(
            pair(row(b, F.round(pb)), row(a, pa)))

    return let(F.when(coin * (up + down) < down, up).otherwise(-down), settle)


def settle_group(rows: Column, seed: Column) -> Column:
    """Pass an uncertain document along ``rows``: those ``settled``, and the one ``left``."""

    def step(state: Column, row: Column) -> Column:
        return let(exchange(state["left"], row, seed), lambda x: F.struct(
            F.array_append(state["settled"], x["done"]).alias("settled"), x["left"].alias("left")))

    start = F.struct(F.slice(rows, 1, 0).alias("settled"), rows[0].alias("left"))
    return F.aggregate(F.slice(rows, F.lit(2), F.size(rows)), start, step)


def settle_last(rows: Column, seed: Column) -> Column:
    """As ``settle_group``, for the last group of a source: of ``TRIES`` series of coin
    flips, that whose uncertain document can be rounded at the least loss of words."""

    def tried(k: Column) -> Column:
        loss = lambda x: F.abs(x["left"]["p"] - F.round(x["left"]["p"])) * x["left"]["size"]
        return let(settle_group(rows, seed + k), lambda x: F.struct(loss(x).alias("loss"), k.alias("k"), x.alias("x")))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.lit(TRIES)), tried))["x"]


def mix_sources(
    docs: DataFrame, size: Column, weights: list[float], budget_share: float = 1.0,
    max_repeats: float = 2.0, id: str = "doc_id", source: str = "source", seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (its source's) and ``copies``.

    ``size`` measures a document (null counts as 0). A document of size 0 is taken as
    often as its source's whole repeats. Null sources form a source of their own. Rows
    repeated with the same id are mixed as separate documents. Needs a checkpoint folder.
    """
    alike = docs.select(
        docs[id].alias("id"), docs[source].alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
    ).groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    totals = alike.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("n"))
    # Numbered in chunks, so that no array grows with the rows that are alike.
    chunks = alike.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(CHUNK).cast("long"))).alias("first"))
    numbers = F.sequence("first", F.least(F.col("first") + CHUNK, F.col("rows")) - 1)
    narrow = chunks.select("id", "source", "size", F.explode(numbers).alias("number")).select(
        F.struct("id", "number").alias("doc"), "source", "size")
    targets = source_targets(totals, weights, budget_share, max_repeats)
    mean = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    whole = F.floor(mean + CERTAIN)
    rest = F.when((mean - whole < CERTAIN) | (F.col("size") == 0), 0.0).otherwise(mean - whole)
    about = ["source", "source_size", "target", "whole"]
    rows = narrow.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "source", "size", "source_size", "target", whole.alias("whole"), rest.alias("p"), "n")

    parts = [rows.where("p = 0").select(*about, "size", "doc", "p")]
    open_rows, most = rows.where("p > 0"), totals.agg(F.max("n")).first()[0] or 0
    # A source's last group gets the tries, at whatever level it comes to one.
    settled_rows = F.when(F.col("n") == 1, settle_last(F.col("rows"), F.lit(seed))).otherwise(settle_group(F.col("rows"), F.lit(seed)))
    level = 0
    while most > 0:
        groups = F.ceil(F.col("n") / GROUP)
        dealt = F.pmod(F.xxhash64(F.lit(seed + level), "doc"), groups)
        settled = open_rows.groupBy(*about, groups.alias("n"), dealt.alias("dealt")).agg(
            F.sort_array(F.collect_list(F.struct("size", "doc", "p")), asc=False).alias("rows")
        ).select(*about, "n", settled_rows.alias("x")).checkpoint()
        parts.append(settled.select(*about, F.inline("x.settled")))
        open_rows = settled.select(*about, "x.left.*", "n")
        most = 0 if most <= GROUP else -(-most // GROUP)
        level += 1
    if level:
        parts.append(open_rows.select(*about, "size", "doc", F.round("p").alias("p")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("doc.id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                      (F.col("whole") + F.col("p")).cast("int").alias("copies"))
