"""Stored tables: snapshots and keyed upserts on plain Parquet.

No table format is assumed, so an upsert reads the touched partitions, merges them with
the incoming rows, cuts the lineage with a reliable checkpoint (the stored files are
about to be replaced) and overwrites only those partitions. One writer per table is
assumed; dynamic partition overwrite is not atomic across partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.dedup import last_by
from marketspark.operators.sets import upsert


def work_root(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables that every executor shares.

    That is the session's ``spark.checkpoint.dir``; where none is set, a folder in
    ``spark.sql.warehouse.dir``, which a cluster shares too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_work")
    return sc.getCheckpointDir()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table: false if the folder is missing or has no
    files yet. Any other failure to read it is raised, so that a table is never taken for a
    missing one and overwritten.
    """
    try:
        spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` with the columns of ``like``; no rows where there is no table."""
    return spark.read.parquet(path).select(*like.columns) if table_exists(spark, path) else like.limit(0)


def has_rows(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table with at least one row."""
    return table_exists(spark, path) and not spark.read.parquet(path).isEmpty()


def touched_rows(
    spark: SparkSession, path: str, rows: DataFrame, partition_by: str, partition: Column
) -> DataFrame | None:
    """The table at ``path`` where its partitions are those that ``rows`` fall into; None if
    there is no table. The column ``partition_by`` holds ``partition`` of each row."""
    if not table_exists(spark, path):
        return None
    # Calendar periods: few, however many rows. Literal values prune the scan.
    touched = [r[0] for r in rows.select(partition).distinct().collect()]
    unplaced = F.col(partition_by).isNull() if None in touched else F.lit(False)
    return spark.read.parquet(path).where(F.col(partition_by).isin([t for t in touched if t is not None]) | unplaced)


def write_snapshot(df: DataFrame, path: str, date: str = "date", refuse_empty: bool = True) -> bool:
    """Replace the table at ``path`` with ``df`` in ascending date order.

    Rows are range-partitioned by date, then by the other columns, and sorted within each
    file: the files read in order give ascending dates, and one date may fill several. An
    empty ``df`` leaves an existing table unchanged: the rows are then staged with a
    reliable checkpoint first, so they are computed once for both the emptiness check and
    the write. Returns whether it was written.
    """
    spark = df.sparkSession
    if refuse_empty and table_exists(spark, path):
        work_root(spark)
        df = df.checkpoint(eager=True)
        if df.isEmpty():
            return False
    ordered = df.repartitionByRange(date, *[c for c in df.columns if c != date]).sortWithinPartitions(date)
    ordered.write.mode("overwrite").parquet(path)
    return True


def upsert_table(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: list[str],
    partition_by: str | None = "year",
    partition: Column | None = None,
    incoming_order: list | None = None,
    existing_order: list | None = None,
    newest_by: list[str] | None = None,
    staged: bool = False,
    one_file: bool = False,
) -> DataFrame:
    """Merge ``incoming`` into the table at ``path``: incoming rows replace stored rows
    of the same key whole; other stored rows stay. Creates the table when absent.

    The table is partitioned by ``partition``, by default the year of ``date``, under the
    name ``partition_by``; rows of one key must share it. Only the partitions that incoming
    rows touch are read and rewritten, each by as many tasks as its rows need. Repeating
    the same upsert changes nothing. With ``newest_by`` a stored row is replaced only by a
    newer row in that order, so a replayed or late batch never replaces a newer row.
    Without incoming rows the table stays as it is. ``staged`` rows are read from files or a
    checkpoint already and aren't written again before the merge. With ``one_file`` each
    partition, which must be small, is one file: only files with incoming keys are replaced.
    Returns the table as read back, empty if there is none.
    """
    cols = incoming.columns
    work_root(spark)
    incoming = incoming if staged else incoming.checkpoint(eager=True)
    if incoming.isEmpty():
        return read_or_empty(spark, path, incoming)
    partition = F.year("date") if partition is None else partition
    if partition_by:
        stored = touched_rows(spark, path, incoming, partition_by, partition)
    else:
        stored = spark.read.parquet(path) if table_exists(spark, path) else None
    stored = stored if stored is None else stored.select(*cols)
    if newest_by is not None:
        both = incoming if stored is None else stored.unionByName(incoming)
        merged = last_by(both, keys, newest_by)
    else:
        base = incoming.limit(0) if stored is None else stored
        merged = upsert(base, incoming, keys, incoming_order, existing_order)
    if partition_by:
        merged = merged.withColumn(partition_by, partition)
    if stored is not None:  # its files are about to be replaced
        merged = merged.checkpoint(eager=True)
    spread = [partition_by, *keys] if partition_by else keys
    dealt = merged.repartition(partition_by) if one_file else merged.repartitionByRange(*spread)
    writer = dealt.sortWithinPartitions(*spread).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*cols)
