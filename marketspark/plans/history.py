"""Daily histories built from landed responses.

Every history reduces decoded elements to one value per key and date, taking the
element last by ``(fetched_at, fetch_id, position)``: the newest reading wins, and
copies of a re-landed response collapse in the map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.align import exchange_symbols
from marketspark.operators.dedup import last_by
from marketspark.sources.pages import PAGE_SIZES, decoded_pages, kept_pages
from marketspark.sources.payloads import (
    decode_crypto_sentiment,
    decode_gold_settlements,
    decode_market_chart,
    decode_stock_sentiment,
)

NEWEST = ["fetched_at", "fetch_id", "position"]
START = dt.date(2017, 1, 1)


def kept_rows(payloads: DataFrame, source: str, start: dt.date = START) -> DataFrame:
    """Decoded elements on the kept pages of a paged source, with ``series`` and the fetch.

    Pages are chosen with their decoded elements at hand, so a body is parsed once.
    """
    kept = kept_pages(decoded_pages(payloads, source), PAGE_SIZES[source], start)
    return kept.select("series", "fetch_id", "fetched_at", F.inline("els"))


def fx_rate_history(payloads: DataFrame, start: dt.date = START) -> DataFrame:
    """``(date, usd_krw_rate)`` from paged rate tables: newest reading per date."""
    rows = kept_rows(payloads, "fx_table", start)
    daily = last_by(rows, ["date"], NEWEST, ["rate"])
    return daily.select("date", F.col("rate").alias("usd_krw_rate"))


def gold_local_history(payloads: DataFrame) -> DataFrame:
    """``(date, krx)``: one settlement price per requested day, newest fetch wins."""
    rows = decode_gold_settlements(payloads, dedupe=False)
    return last_by(rows, ["date"], ["fetched_at", "fetch_id"], ["krx"])


def daily_stock_sentiment(payloads: DataFrame) -> DataFrame:
    """``(date, score)``: newest stock sentiment point per date."""
    return last_by(decode_stock_sentiment(payloads, dedupe=False), ["date"], NEWEST, ["score"])


def daily_crypto_sentiment(payloads: DataFrame, with_classification: bool = False) -> DataFrame:
    """``(date, score[, classification])``: newest crypto sentiment point per date."""
    rows = decode_crypto_sentiment(payloads, dedupe=False, with_classification=with_classification)
    cols = ["score", "classification"] if with_classification else ["score"]
    return last_by(rows, ["date"], NEWEST, cols)


def crypto_sentiment_table(payloads: DataFrame) -> DataFrame:
    """Stored crypto sentiment: ``(date, fear_greed_value, classification)``, with the
    classification text as sent."""
    daily = daily_crypto_sentiment(payloads, with_classification=True)
    return daily.select("date", F.col("score").alias("fear_greed_value"), "classification")


def coin_price_history(
    payloads: DataFrame,
    asset_symbols: DataFrame,
    assets: list[str] | None = None,
    start: dt.date = START,
    exchange: str = "spot_usdt",
) -> DataFrame:
    """``(asset, date, price, source)``: daily coin prices from exchange candles when the
    asset has any candle on a kept page, else from the market chart; never mixed."""
    both = daily_coin_prices(payloads, asset_symbols, assets, start, exchange)
    # An asset has a row per day and source, so its window stays small.
    has_candles = F.max(F.col("source") == "klines").over(Window.partitionBy("asset"))
    both = both.withColumn("has_candles", has_candles)
    return both.where((F.col("source") == "klines") | ~F.col("has_candles")).drop("has_candles")


def daily_coin_prices(
    payloads: DataFrame,
    asset_symbols: DataFrame,
    assets: list[str] | None = None,
    start: dt.date = START,
    exchange: str = "spot_usdt",
) -> DataFrame:
    """``(asset, date, price, source)``: daily coin prices of both sources, exchange candles
    and market charts.

    Candles are reduced to one close per symbol and date before the symbol-to-asset
    join, so the join sees daily rows only. With ``assets`` the responses are narrowed
    before decoding: market charts by series at the scan, candles by a broadcast
    semi-join with the (at most ``len(assets)``) symbols.
    """
    symbols = exchange_symbols(asset_symbols, exchange)
    klines = payloads.where(F.col("source") == "klines")
    charts = payloads.where(F.col("source") == "market_chart")
    if assets is not None:
        symbols = symbols.where(F.col("asset").isin(assets))
        klines = klines.join(
            F.broadcast(symbols.select(F.col("symbol").alias("series"))), "series", "left_semi"
        )
        charts = charts.where(F.col("series").isin(assets))
    candles = kept_rows(klines, "klines", start)
    daily_candles = last_by(candles, ["series", "date"], NEWEST, ["close"])
    primary = daily_candles.join(symbols, daily_candles["series"] == symbols["symbol"]).select(
        "asset", "date", F.col("close").alias("price"), F.lit("klines").alias("source")
    )
    chart_rows = decode_market_chart(charts, dedupe=False)
    daily_charts = last_by(chart_rows, ["series", "date"], NEWEST, ["price"]).select(
        F.col("series").alias("asset"), "date", "price", F.lit("market_chart").alias("source")
    )
    return primary.unionByName(daily_charts)
