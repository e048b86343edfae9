"""Refresh of the five stored tables: a full rebuild or a daily upsert."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.dates import utc_date
from marketspark.plans.panels import coin_panel, stock_panel, volatility_refresh
from marketspark.plans.premiums import (
    coin_premium_history,
    coin_premium_spot,
    gold_premium_history,
    gold_premium_spot,
)
from marketspark.sources.tables import has_rows, table_exists, upsert_table, write_snapshot

TABLES = ["stock", "coin", "volatility", "coin_premium", "gold_premium"]
# Asset code of the coin whose premium history is stored; spot premiums of other
# coins join it in the same table, keyed by (asset, date).
HOT_COIN = "AXC"


def landed_by(payloads: DataFrame, bars: DataFrame, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Inputs as they stood at the end of the run date (UTC)."""
    return (
        payloads.where(utc_date("fetched_at") <= F.lit(run_date)),
        bars.where(utc_date("loaded_at") <= F.lit(run_date)),
    )


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, rows)`` of the stored tables; an absent table counts 0."""
    counts = []
    for name in TABLES:
        path = os.path.join(root, name)
        n = spark.read.parquet(path).count() if table_exists(spark, path) else 0
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def build_tables(payloads: DataFrame, bars: DataFrame, asset_symbols: DataFrame,
                 run_date: dt.date) -> dict[str, DataFrame]:
    """The five tables from everything landed up to the run date."""
    p, b = landed_by(payloads, bars, run_date)
    return {
        "stock": stock_panel(b, p),
        "coin": coin_panel(p, asset_symbols),
        "volatility": volatility_refresh(b, None, run_date),
        "coin_premium": coin_premium_history(p, b).select(
            F.lit(HOT_COIN).alias("asset"), "*"
        ),
        "gold_premium": gold_premium_history(p, b, end=run_date),
    }


def refresh_all_full(spark: SparkSession, payloads: DataFrame, bars: DataFrame,
                     asset_symbols: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """Replace each table under ``root`` (sorted by date; an empty result leaves the
    stored table as it was) and report ``(table_name, rows)``."""
    for name, df in build_tables(payloads, bars, asset_symbols, run_date).items():
        write_snapshot(df, os.path.join(root, name))
    return row_counts(spark, root)


def refresh_all_daily(spark: SparkSession, payloads: DataFrame, bars: DataFrame,
                      quotes: DataFrame, asset_symbols: DataFrame, root: str,
                      run_date: dt.date) -> DataFrame:
    """Upsert the run date's rows into the tables under ``root`` and report row counts.

    Panels are rebuilt from all landed data, but only their run-date rows replace
    stored rows of the same date; the volatility series takes its last seven days; the
    spot premiums of the run date upsert the premium tables by (asset, date) and date.
    A table without stored rows receives all rows the job produced. Running it
    twice gives the same tables.
    """
    p, b = landed_by(payloads, bars, run_date)
    q = quotes.where(utc_date("ts") <= F.lit(run_date))

    def path(name: str) -> str:
        return os.path.join(root, name)

    def stored_or_all(name: str, df: DataFrame, keys: list[str]) -> None:
        if has_rows(spark, path(name)):
            upsert_table(spark, path(name), df.where(F.col("date") == F.lit(run_date)), keys, None)
        else:
            write_snapshot(df, path(name))

    stored_or_all("stock", stock_panel(b, p), ["date"])
    stored_or_all("coin", coin_panel(p, asset_symbols), ["date"])
    stored_vol = (
        spark.read.parquet(path("volatility")).withColumn("written_at", F.lit(None).cast("timestamp"))
        if has_rows(spark, path("volatility")) else None
    )
    vol = volatility_refresh(b, stored_vol, run_date)
    if stored_vol is None:
        write_snapshot(vol, path("volatility"))
    else:
        upsert_table(spark, path("volatility"), vol, ["date"], None)
    spot = coin_premium_spot(q, b, run_date)
    if has_rows(spark, path("coin_premium")):
        upsert_table(spark, path("coin_premium"), spot, ["asset", "date"], None)
    else:
        write_snapshot(spot, path("coin_premium"))
    gold = gold_premium_spot(p, b, run_date)
    if has_rows(spark, path("gold_premium")):
        upsert_table(spark, path("gold_premium"), gold, ["date"], None)
    else:
        write_snapshot(gold, path("gold_premium"))
    return row_counts(spark, root)
