"""Wide daily panels and the volatility series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.numbers import round_scaled
from marketspark.operators.align import align_outer
from marketspark.operators.dedup import last_by
from marketspark.plans.history import (
    START,
    coin_price_history,
    daily_crypto_sentiment,
    daily_stock_sentiment,
)
from marketspark.sources.bars import bar_closes

# Index tickers of the stock panel and their columns.
STOCK_INDEXES = {"^TCX": "nasdaq", "^BRD": "sp500"}
# Coin assets of the coin panel and their columns.
COIN_ASSETS = {"axc-coin": "axc", "brn-chain": "brn", "cyl-network": "cyl", "dmt-token": "dmt"}
VOLATILITY_TICKER = "^VLT"


def stock_panel(
    bars: DataFrame, payloads: DataFrame, start: dt.date = START,
    indexes: dict[str, str] | None = None,
) -> DataFrame:
    """``(date, nasdaq, sp500, fear_greed)``: index closes and the stock sentiment score,
    outer-aligned on date from ``start`` on."""
    indexes = indexes or STOCK_INDEXES
    closes = bar_closes(bars, list(indexes)).select(
        F.col("ticker").alias("series"), "date", F.col("close").alias("value")
    )
    score = daily_stock_sentiment(payloads).select(
        F.lit("fear_greed").alias("series"), "date", F.col("score").cast("double").alias("value")
    )
    long = closes.unionByName(score).where(F.col("date") >= F.lit(start))
    columns = {**indexes, "fear_greed": "fear_greed"}
    return align_outer(long, columns, types={"fear_greed": "int"})


def coin_panel(
    payloads: DataFrame, asset_symbols: DataFrame, assets: dict[str, str] | None = None,
    start: dt.date = START,
) -> DataFrame:
    """``(date, crypto_fear_greed, axc, brn, cyl, dmt)``: crypto sentiment and coin
    prices (each from its preferred source), outer-aligned on date."""
    assets = assets or COIN_ASSETS
    prices = coin_price_history(payloads, asset_symbols, list(assets), start).select(
        F.col("asset").alias("series"), "date", F.col("price").alias("value")
    )
    score = daily_crypto_sentiment(payloads).select(
        F.lit("crypto_fear_greed").alias("series"), "date", F.col("score").cast("double").alias("value")
    )
    columns = {"crypto_fear_greed": "crypto_fear_greed", **assets}
    return align_outer(prices.unionByName(score), columns, types={"crypto_fear_greed": "int"})


def volatility_refresh(
    bars: DataFrame, stored: DataFrame | None, run_date: dt.date, lookback_days: int = 7,
    ticker: str = VOLATILITY_TICKER,
) -> DataFrame:
    """``(date, close_price)``: the stored volatility series with the last
    ``lookback_days`` of clean two-place closes upserted.

    ``stored`` holds ``(date, close_price, written_at)``; with nothing stored, all
    history is taken. Per date the incoming row replaces the stored one; otherwise the
    stored row latest by ``written_at`` stays, NULL values included.
    """
    has_stored = stored is not None and not stored.isEmpty()
    closes = bar_closes(bars, [ticker])
    if has_stored:
        closes = closes.where(
            F.col("date").between(F.lit(run_date - dt.timedelta(days=lookback_days)), F.lit(run_date))
        )
    incoming = closes.select("date", round_scaled("close", 2).alias("close_price")).where(
        F.col("close_price").isNotNull() & ~F.isnan("close_price")
    )
    if not has_stored:
        return incoming
    old = last_by(stored, ["date"], ["written_at", "close_price"], ["close_price"])
    kept = old.join(incoming.select("date"), "date", "left_anti")
    return kept.unionByName(incoming)
