"""Cross-market premiums: a local price against a foreign price at the exchange rate.

History premiums join daily series on the dates they share and round half to even at
two places of the scaled value; spot premiums use the run date's quotes and round the
exact binary value, as the stored tables always have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.bands import sentiment_band
from marketspark.functions.dates import utc_date
from marketspark.functions.numbers import premium_percent, price_per_gram, round_exact, round_scaled
from marketspark.operators.align import latest_quotes
from marketspark.operators.dedup import last_by
from marketspark.operators.filters import filter_date_range
from marketspark.plans.history import (
    NEWEST,
    START,
    daily_crypto_sentiment,
    fx_rate_history,
    gold_local_history,
)
from marketspark.sources.bars import bar_closes
from marketspark.sources.html import extract_html_labelled_value, extract_html_price
from marketspark.sources.payloads import decode_day_candles, decode_klines

RATE_TICKER = "KRW=X"
GOLD_TICKER = "GLD=F"


def coin_premium_history(
    payloads: DataFrame, bars: DataFrame, n: int = 200,
    local_series: str = "KRW-AXC", foreign_series: str = "AXCUSDT", rate_ticker: str = RATE_TICKER,
) -> DataFrame:
    """``(date, local_price_krw, foreign_price_usd, usd_krw_rate, premium_percent)`` for
    the newest ``n`` local dates that the foreign close and the rate share."""
    local_rows = decode_day_candles(payloads.where(F.col("series") == local_series), dedupe=False)
    local = last_by(local_rows, ["date"], NEWEST, ["price"]).orderBy(F.desc("date")).limit(n)
    foreign_rows = decode_klines(payloads.where(F.col("series") == foreign_series), dedupe=False)
    # Foreign closes before the first local date never meet a local row in the date join.
    foreign = last_by(foreign_rows, ["date"], NEWEST, ["close"])
    rate = bar_closes(bars, [rate_ticker]).select("date", F.col("close").alias("usd_krw_rate"))
    joined = (
        local.withColumnRenamed("price", "local_price_krw")
        .join(foreign.withColumnRenamed("close", "foreign_price_usd"), "date")
        .join(rate, "date")
    )
    premium = premium_percent("local_price_krw", "foreign_price_usd", "usd_krw_rate")
    return joined.select(
        "date", "local_price_krw", "foreign_price_usd", "usd_krw_rate",
        round_scaled(premium, 2).alias("premium_percent"),
    )


def _fallback_close(bars: DataFrame, ticker: str, run_date: dt.date, lookback: int,
                    valid_only: bool) -> DataFrame:
    """``(date=run_date, close)``: the close of the ticker's bar latest by (date,
    loaded_at) among dates in ``[run_date - lookback, run_date]``."""
    rows = bars.where(F.col("ticker") == ticker).select(
        utc_date("ts").alias("bar_date"), "loaded_at",
        F.when(~F.isnan("close"), F.col("close")).alias("close"),
    ).where(
        F.col("bar_date").between(F.lit(run_date - dt.timedelta(days=lookback)), F.lit(run_date))
    )
    if valid_only:
        rows = rows.where(F.col("close").isNotNull() & (F.col("close") != 0))
    latest = rows.groupBy().agg(
        F.max_by("close", F.struct("bar_date", "loaded_at", "close")).alias("close"),
        F.count(F.lit(1)).alias("_n"),
    )
    return latest.where(F.col("_n") > 0).select(F.lit(run_date).alias("date"), "close")


def spot_rate(quotes: DataFrame, bars: DataFrame, run_date: dt.date, lookback: int = 5) -> DataFrame:
    """``(date, usd_krw_rate)`` for the run date: the valid spot quote, else the latest
    valid rate close of the look-back days. No row when neither exists."""
    q = latest_quotes(quotes.where((F.col("asset") == "USDKRW") & (F.col("venue") == "fx")), run_date)
    spot = q.select("date", F.col("value").alias("rate"))
    fallback = _fallback_close(bars, RATE_TICKER, run_date, lookback, valid_only=True)
    return spot.join(fallback, "date", "full").select(
        "date", F.coalesce("rate", "close").alias("usd_krw_rate")
    ).where(F.col("usd_krw_rate").isNotNull())


def coin_premium_spot(quotes: DataFrame, bars: DataFrame, run_date: dt.date) -> DataFrame:
    """``(asset, date, local_price_krw, foreign_price_usd, usd_krw_rate, premium_percent)``
    from the run date's spot quotes; the premium is computed from unrounded inputs, then
    foreign price, rate and premium are rounded to 2 places (exact binary value)."""
    q = latest_quotes(quotes.where(~F.col("asset").isin("USDKRW", "GOLD")), run_date)
    local = q.where(F.col("venue") == "local").select("asset", "date", F.col("value").alias("local"))
    foreign = q.where(F.col("venue") == "foreign").select("asset", "date", F.col("value").alias("foreign"))
    rate = spot_rate(quotes, bars, run_date)
    return rounded_spot_premiums(local.join(foreign, ["asset", "date"]).join(rate, "date"))


def rounded_spot_premiums(prices: DataFrame) -> DataFrame:
    """The columns of ``coin_premium_spot`` from ``(asset, date, local, foreign, usd_krw_rate)``."""
    premium = premium_percent("local", "foreign", "usd_krw_rate")
    return prices.select(
        "asset", "date",
        F.col("local").alias("local_price_krw"),
        round_exact("foreign", 2).alias("foreign_price_usd"),
        round_exact("usd_krw_rate", 2).alias("usd_krw_rate"),
        round_exact(premium, 2).alias("premium_percent"),
    )


def gold_premium_history(
    payloads: DataFrame, bars: DataFrame, start: dt.date = START, end: dt.date | None = None,
) -> DataFrame:
    """``(date, krx, usd, usd_krw_rate, premium_percent)`` on dates that the local gold
    price, the international ounce price and the exchange rate all share."""
    krx = filter_date_range(gold_local_history(payloads), start, end)
    usd = filter_date_range(
        bar_closes(bars, [GOLD_TICKER]).select("date", F.col("close").alias("usd")), start, end
    )
    rate = filter_date_range(fx_rate_history(payloads), start, end)
    joined = krx.join(usd, "date").join(rate, "date")
    premium = premium_percent("krx", price_per_gram("usd", "usd_krw_rate"), F.lit(1.0))
    return joined.select("date", "krx", "usd", "usd_krw_rate", round_scaled(premium, 2).alias("premium_percent"))


def gold_premium_spot(payloads: DataFrame, bars: DataFrame, run_date: dt.date,
                      lookback: int = 5) -> DataFrame:
    """``(date, krx, usd, usd_krw_rate, premium_percent)`` for the run date from the
    local price page, the last international close and the spot rate (falling back to
    the latest rate close of the look-back days)."""
    on_run = payloads.where(F.col("request_date") == F.lit(run_date))
    page = last_by(extract_html_price(on_run, dedupe=False), ["request_date"],
                   ["fetched_at", "fetch_id"], ["price"])
    krx = page.select(F.col("request_date").alias("date"), F.col("price").alias("krx"))
    label = last_by(extract_html_labelled_value(on_run, dedupe=False), ["request_date"],
                    ["fetched_at", "fetch_id"], ["value"])
    spot = label.select(F.col("request_date").alias("date"), F.col("value").alias("rate"))
    fallback = _fallback_close(bars, RATE_TICKER, run_date, lookback, valid_only=False)
    rate = spot.join(fallback, "date", "full").select(
        "date", F.coalesce("rate", "close").alias("usd_krw_rate")
    )
    usd_rows = bars.where(F.col("ticker") == GOLD_TICKER).select(
        utc_date("ts").alias("bar_date"), "loaded_at",
        F.when(~F.isnan("close"), F.col("close")).alias("close"),
    ).where(F.col("bar_date") <= F.lit(run_date))
    usd = usd_rows.groupBy().agg(
        F.max_by("close", F.struct("bar_date", "loaded_at", "close")).alias("usd")
    ).select(F.lit(run_date).alias("date"), "usd")
    joined = krx.join(usd, "date").join(rate, "date").where(
        F.col("krx").isNotNull() & F.col("usd").isNotNull()
        & F.col("usd_krw_rate").isNotNull() & (F.col("usd_krw_rate") != 0)
    )
    premium = premium_percent("krx", price_per_gram("usd", "usd_krw_rate"), F.lit(1.0))
    return joined.select("date", "krx", "usd", "usd_krw_rate", round_exact(premium, 2).alias("premium_percent"))


def premium_with_sentiment(payloads: DataFrame, bars: DataFrame, n: int = 200) -> DataFrame:
    """``(date, premium_percent, score, label)``: the daily coin premium with the crypto
    sentiment score of that date and its English band.

    The coin panel's score column is the newest crypto sentiment reading per date, so
    it is read straight from that daily series instead of building the whole panel.
    """
    premium = coin_premium_history(payloads, bars, n).select("date", "premium_percent")
    score = daily_crypto_sentiment(payloads)
    joined = premium.join(score, "date", "left")
    return joined.select(
        "date", "premium_percent", "score", sentiment_band("score")["label"].alias("label")
    )
