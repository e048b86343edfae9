"""Streaming decode and incremental refresh of landed responses.

Both jobs read ``payloads`` as a file stream and process each micro-batch with
``foreachBatch``: the batch is decoded with the batch decoders and merged into a
stored table by key. Merges are idempotent, and the stored table is the state, so a
batch replayed after a failure, or the same responses landing again in a later batch,
change nothing. The stream checkpoint records which input files were consumed; a
restart continues from it without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.functions.dates import utc_date
from marketspark.sources.decoded import classified_values, decoded_values, price_elements
from marketspark.sources.tables import table_exists, upsert_table, work_root

PAYLOAD_SCHEMA = (
    "fetch_id bigint, source string, series string, page int, request_date date, "
    "fetched_at timestamp, status int, body string"
)
DECODED_KEYS = ["fetch_id", "position"]
PRICE_KEYS = ["source", "series", "date"]
NEWEST = ["fetched_at", "fetch_id", "position"]


#: Files of a micro-batch in the jobs: bounds the batch, and so what a restart repeats.
FILES_PER_BATCH = 200


def read_payload_stream(
    spark: SparkSession, path: str, files: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files of landed responses below ``path`` as a stream; ``files`` is an
    optional file-name glob (such as ``'payloads*.parquet'``)."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table ``<root>/<table>.parquet`` as a stream, be it one file or a folder.

    A file stream starts from a folder or a pattern; the bracket makes the path a pattern
    that fits the table alone.
    """
    return read_payload_stream(spark, f"{root}/{table}.parque[t]", files_per_batch=FILES_PER_BATCH)


def decode_batch(batch: DataFrame, table: str, quarantine: str) -> None:
    """Merge one micro-batch: decoded values by ``(fetch_id, position)``, and fetches of any
    source that are failed, empty or malformed into the quarantine by ``fetch_id``.

    Both tables are partitioned by the month of ``fetched_at``, which copies of a fetch
    share: a batch rewrites the months it has fetches of, however large the tables grow.
    """
    spark = batch.sparkSession
    work_root(spark)
    month = F.date_format(utc_date("fetched_at"), "yyyy-MM")
    fetches = classified_values(batch).checkpoint()
    bad = fetches.where("class <> 'ok'").drop("els")
    upsert_table(spark, quarantine, bad, ["fetch_id"], "fetched_month", month, staged=True)
    upsert_table(spark, table, decoded_values(fetches), DECODED_KEYS, "fetched_month", month, staged=True)


def stream_decode_payloads(
    stream: DataFrame, table: str, quarantine: str, checkpoint: str
) -> StreamingQuery:
    """Start decoding landed responses into ``table`` as they arrive; processes what
    is available and stops. Undecodable fetches go to ``quarantine``."""
    return (
        stream.writeStream.foreachBatch(lambda batch, _id: decode_batch(batch, table, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def refresh_batch(batch: DataFrame, table: str, lookback_days: int) -> None:
    """Merge one micro-batch into the daily price table: per (source, series, date) the
    element newest by (fetched_at, fetch_id, position) wins, across batches too. Elements
    dated more than ``lookback_days`` before their request date are dropped."""
    recent = F.col("date") >= F.date_sub("request_date", lookback_days)
    rows = price_elements(batch).where(recent).drop("request_date")
    upsert_table(batch.sparkSession, table, rows, PRICE_KEYS, partition_by="year", newest_by=NEWEST)


def incremental_refresh(
    stream: DataFrame, table: str, checkpoint: str, lookback_days: int = 7
) -> StreamingQuery:
    """Start upserting landed price responses into ``table``; processes what is
    available and stops. Restartable from ``checkpoint`` in any batch split."""
    return (
        stream.writeStream.foreachBatch(lambda batch, _id: refresh_batch(batch, table, lookback_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_table(spark: SparkSession, table: str, columns: list[str], schema: str) -> DataFrame:
    """The stored table's columns, or an empty frame of ``schema`` when absent."""
    if table_exists(spark, table):
        return spark.read.parquet(table).select(*columns)
    return spark.createDataFrame([], schema)


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
