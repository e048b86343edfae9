"""WARC archives with revisit records.

Of pages with equal payloads only one is stored whole; the others become revisit records
that refer to it. Page headers are grouped by payload digest to find the original, and
every page is written with a fresh header. Archives are written and read through Spark's
text source, so they work on any file system, survive lost executors, and no file is ever
held in memory whole.

Records follow WARC 1.1. Each archive has an id of its own that starts every record id;
reading splits the files at that mark, which no payload written before can contain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.columns import free_name
from marketspark.llm.exact_copies import mark_suspects

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
#: Payloads of fewer bytes are stored again: a revisit header would be longer.
LEAST_BYTES = 100


def record_mark(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:{archive}#"


def resolve_revisits(pages: DataFrame, payload: str, id: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``pages`` with ``payload_bytes``, ``payload_digest`` (SHA-256) and ``refers_to``:
    the smallest id with the same payload, null for that page itself and small payloads.

    A row repeated with the original's id is stored as a response too. Rows without id can
    refer to others, but none refers to them. Only payloads that may have a copy are shuffled.
    """
    names = [*pages.columns, "payload_bytes", "payload_digest"]
    maybe = free_name([*names, "refers_to", "shared"], "maybe")
    rows = mark_suspects(pages, F.col(payload), maybe).withColumns({
        "payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha2(payload, 256)})
    able = F.col(maybe) & (F.col("payload_bytes") >= least_bytes)
    originals = rows.where(able).groupBy(F.col("payload_digest").alias("shared")).agg(F.min(id).alias("refers_to"))
    copies = rows.where(able).join(originals, F.col("payload_digest") == F.col("shared"), "left").select(
        *names, F.when(~F.col("refers_to").eqNullSafe(F.col(id)), F.col("refers_to")).alias("refers_to"))
    return copies.unionByName(rows.where(~able).select(*names, F.lit(None).cast(pages.schema[id].dataType).alias("refers_to")))


def write_archive(
    pages: DataFrame, path: str, payload: str = "html", url: str = "url", id: str = "page_id",
    compression: str = "gzip",
) -> str:
    """Write a record per page below ``path`` (a new folder); returns the archive's id.

    Null payloads are empty; a page without address has an empty target, and one without id
    an empty id, which is read as null. Line breaks in an
    address are written as spaces, since a header ends at its line.
    """
    archive = str(uuid.uuid4())
    narrow = pages.select(
        F.when(pages[id].cast("string") != "", pages[id]).alias("id"), F.coalesce(pages[url], F.lit("")).alias("url"),
        F.coalesce(pages[payload], F.lit("")).alias("payload"))
    rows = resolve_revisits(narrow, "payload", "id")
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    fields: list[Column] = [
        F.concat(F.lit(record_mark(archive)), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:uuid:{archive}#"),
                                 F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *fields), F.lit(END), body)
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", compression).text(path)
    return archive


def header(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records below ``path``: ``record_id`` (null for pages without id), ``record_type``, ``url``, ``digest``,
    ``refers_to`` (a record id, null for responses) and ``payload`` (null for revisits)."""
    mark = record_mark(archive)
    raw = spark.read.option("lineSep", END + mark).text(path)
    # The first record of a file still has its mark.
    record = F.when(F.startswith("value", F.lit(mark)), F.substr("value", F.lit(len(mark) + 1))).otherwise(F.col("value"))
    head = F.substring_index("record", END, 1)
    body = F.substr("record", F.length("head") + len(END) + 1)
    # The last record of a file still has its end: the stated length tells.
    whole = F.when(F.octet_length("body") > F.col("bytes"), F.substr("body", F.lit(1), F.length("body") - len(END))).otherwise(F.col("body"))
    return (
        raw.select(record.alias("record")).withColumn("head", head).withColumn("body", body)
        .withColumn("bytes", header(F.col("head"), "Content-Length").cast("long"))
        .select(
            F.nullif(F.substring_index("head", ">", 1), F.lit("")).alias("record_id"),
            header(F.col("head"), "WARC-Type").alias("record_type"),
            header(F.col("head"), "WARC-Target-URI").alias("url"),
            F.substring_index(header(F.col("head"), "WARC-Payload-Digest"), ":", -1).alias("digest"),
            F.regexp_extract(header(F.col("head"), "WARC-Refers-To"), r"#(.*)>", 1).alias("refers_to"),
            whole.alias("payload"))
        .withColumn("payload", F.when(F.col("record_type") == "response", F.col("payload")))
    )
