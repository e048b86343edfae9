"""The operators applied to whole tables below a folder, one function per job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.columns import WORD
from marketspark.llm.exact_copies import mark_exact_copies
from marketspark.llm.language_id import held_out, learn_languages, predict_languages
from marketspark.llm.line_quality import judge_documents
from marketspark.llm.main_text import extract_main_text
from marketspark.llm.packing import pack_documents
from marketspark.llm.personal_data import KINDS, personal_spans
from marketspark.llm.ranked_search import index_documents, search
from marketspark.llm.repeated_text import remove_repeats
from marketspark.llm.simhash_copies import near_copies
from marketspark.llm.source_mix import mix_sources
from marketspark.llm.url_rules import SPAM_PATTERNS, judge_urls, prefix_rule, wildcard_rule
from marketspark.llm.warc_archive import read_archive, write_archive
from marketspark.llm.word_runs import find_word_runs
from marketspark.sources.tables import work_root

URL_RULES = [
    prefix_rule("org/", "allow"), prefix_rule("example.org/es/", "block"),
    prefix_rule("example.org/en/1", "block"), prefix_rule("com/fr/", "allow"),
    prefix_rule("com/de/", "block"), *[wildcard_rule(p, "block") for p in SPAM_PATTERNS],
]
SITE_RULES = [r.text for r in URL_RULES if r.rank > 0]
SOURCE_WEIGHTS = [3, 1, 2]


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/pages.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page's address by site rules, then by spam patterns."""
    judged = judge_urls(pages(spark, sf_dir).select("page_id", "url"), URL_RULES)
    site = F.when(F.col("rule").isin(SITE_RULES), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("matched"))


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    work_root(spark)
    mix = mix_sources(documents(spark, sf_dir), word_count(), SOURCE_WEIGHTS, budget_share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "source", "copies")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for each document, equal texts sharing one."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether line cleaning keeps it."""
    return judge_documents(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to a WARC archive, read it back and resolve its revisits."""
    path = f"{work_root(spark)}/archive-{uuid.uuid4()}"
    archive = write_archive(pages(spark, sf_dir), path)
    records = read_archive(spark, path, archive)
    sized = records.select(
        F.col("record_id").cast("long").alias("page_id"), "record_type", F.col("refers_to").cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("own_bytes"), F.sha2("payload", 256).alias("own_digest"), "digest")
    # A revisit's payload is its original's.
    originals = sized.where("refers_to is not null").select("refers_to").distinct().join(
        sized.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("bytes")).distinct(),
        "refers_to")
    return sized.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("own_digest", "digest").alias("payload_digest"), "record_type", "refers_to")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(pages(spark, sf_dir).select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` in training sequences of at most 4096 tokens."""
    pieces = pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 4096."""
    return packed_documents(documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones that aren't held out."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    work_root(spark)
    found = near_copies(documents(spark, sf_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches and terms that give them away."""
    work_root(spark)
    found = personal_spans(documents(spark, sf_dir))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that start earlier in the corpus."""
    return remove_repeats(documents(spark, sf_dir), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, from a stored index."""
    path = f"{work_root(spark)}/index-{uuid.uuid4()}"
    index_documents(documents(spark, sf_dir)).write.parquet(path)
    return search(spark.read.parquet(path), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), k=10)


def word_run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of word runs, the one with the most periods, and digests of all
    runs and of the text without what they repeat."""
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return find_word_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
