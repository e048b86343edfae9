"""Exact duplicates by progressive refinement.

Documents can only be equal if their lengths are; of those, only if a hash of their
beginnings is; and only the rest have their full content hashed. Each step finds the
values that two or more documents share and marks them in a bit table of fixed size,
which is broadcast. A marked bit may be due to another value, which costs a needless
hash but never a wrong result; the last step compares full hashes.

Groups are aggregated before the shuffle. Rows meet their group's figures by hash and by the
part of the group that their id falls into, so one text may make up any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import free_name

#: Bits of a table of shared values: 2 ** 22 bits are at most 65,536 rows of 64 bits.
TABLE_BITS = 22
PREFIX = 256
#: Parts that the rows of one text are dealt into.
PARTS = 64


def mark_shared(docs: DataFrame, value: Column, maybe: str) -> DataFrame:
    """Narrow the flag ``maybe`` to rows whose ``value`` may occur twice or more."""
    place = F.pmod(F.xxhash64(value), F.lit(1 << TABLE_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    shared = (
        docs.where(F.col(maybe)).groupBy(value.alias("value")).count().where("count > 1")
        .select(F.pmod(F.xxhash64("value"), F.lit(1 << TABLE_BITS)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("shared_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("shared_bits"))
    )
    joined = docs.withColumns({"own_word": word, "own_bit": bit}).join(
        F.broadcast(shared), F.col("own_word") == F.col("shared_word"), "left")
    hit = F.coalesce(F.getbit("shared_bits", F.col("own_bit")) == 1, F.lit(False))
    return joined.withColumn(maybe, F.col(maybe) & hit).drop("own_word", "own_bit", "shared_word", "shared_bits")


def mark_suspects(docs: DataFrame, text: Column, maybe: str) -> DataFrame:
    """``docs`` with the flag ``maybe``: false where length or beginning rule out a copy."""
    rows = mark_shared(docs.withColumn(maybe, F.lit(True)), F.octet_length(text), maybe)
    return mark_shared(rows, F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX)), maybe)


def drop_exact_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The row of ``docs`` with the largest id for each text; null counts as empty.

    Only texts that may have a copy are shuffled, one of a kind from each task. Of rows
    repeated with the same id one stays; a row without an id only where no copy has one.
    """
    maybe = free_name(docs.columns, "maybe")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = mark_suspects(docs, whole, maybe)
    last = F.max_by(F.struct(*docs.columns), F.struct(id)).alias("row")
    single = rows.where(F.col(maybe)).groupBy(F.sha2(whole, 256)).agg(last).select("row.*")
    return rows.where(~F.col(maybe)).select(docs.columns).unionByName(single)


def mark_exact_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` with ``keep_id`` (the largest id among equal texts), ``group_size`` and
    ``kept``; input columns of these names are replaced.

    Texts are equal when identical; null counts as empty. Rows repeated with the same id
    count as copies and are all marked like their group's last one. A row without an id
    stays only where no copy has one; its ``keep_id`` is null then.
    """
    names = docs.columns
    maybe, key, part = free_name(names, "maybe"), free_name(names, "key"), free_name(names, "part")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = mark_suspects(docs.drop("keep_id", "group_size", "kept"), whole, maybe)
    # A row that can't have a copy gets a key of its own, so that such rows spread evenly.
    rows = rows.withColumn(key, F.when(F.col(maybe), F.sha2(whole, 256)).otherwise(
        F.concat(F.lit("id "), F.coalesce(F.col(id), F.xxhash64(whole)).cast("string"))))
    rows = rows.withColumn(part, F.pmod(F.xxhash64(id), F.lit(PARTS)))
    parts = rows.where(F.col(maybe)).groupBy(F.col(key).alias("group_key"), F.col(part).alias("group_part")).agg(
        F.max(id).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = parts.groupBy("group_key").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.collect_list("group_part").alias("parts")
    ).select("group_key", "keep_id", "group_size", F.explode("parts").alias("group_part"))
    own_part = (F.col(key) == F.col("group_key")) & (F.col(part) == F.col("group_part"))
    return rows.join(groups, own_part, "left").withColumns({
        "keep_id": F.coalesce("keep_id", F.col(id)),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }).withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id))).drop(maybe, key, part, "group_key", "group_part")
