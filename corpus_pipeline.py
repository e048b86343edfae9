"""From raw documents to packed training sequences.

The stages clean by line quality, drop exact and near copies, mix the sources by weight and
pack the result. Each stage's result is written as Parquet and read again as the next one's
documents, so a stage never repeats the work before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.columns import free_name
from marketspark.llm.exact_copies import drop_exact_copies
from marketspark.llm.line_quality import judge_documents
from marketspark.llm.queries import SOURCE_WEIGHTS, packed_documents, word_count
from marketspark.llm.simhash_copies import near_copies
from marketspark.llm.source_mix import mix_sources
from marketspark.sources.tables import work_root


def set_aside(docs: DataFrame) -> DataFrame:
    """Id and text of ``docs``, with all other columns in the struct ``rest``, so that none
    has the name of a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail.

    Null and empty texts fail. Repeated rows are judged alike.
    """
    judged = judge_documents(set_aside(docs), by_script=True).where("kept")
    clean = judged.select("doc_id", F.col("clean_text").alias("text"), "rest.*")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; one row of it, if its rows are repeated.

    Null and empty texts are equal. Of copies without an id one stays if none has an id.
    """
    return drop_exact_copies(set_aside(docs)).select("doc_id", "text", "rest.*").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Different texts that share an id all stay if one of them does; so do those without an id.
    """
    work_root(spark)
    stay = near_copies(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first"))
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["first"]), "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them: not at all, once or twice.

    Different texts that share an id, or have none, are taken as often as the one taken most.
    """
    work_root(spark)
    mix = mix_sources(docs, word_count(), SOURCE_WEIGHTS, budget_share=1.5)
    own, times = free_name(docs.columns, "own_id"), free_name(docs.columns, "times")
    taken = mix.where("copies > 0").groupBy(F.col("doc_id").alias(own)).agg(F.max("copies").alias(times))
    each = F.explode(F.sequence(F.lit(1), F.col(times)))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col(own))).withColumn(times, each).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", keep_one_of_equal),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
