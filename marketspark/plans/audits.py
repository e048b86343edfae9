"""Looking back: how published prices and premiums held, premiums at the moment of each
quote, and what prices did after a sentiment reading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.bands import sentiment_band
from marketspark.functions.numbers import premium_percent, price_per_gram, round_exact
from marketspark.operators.dedup import last_by
from marketspark.plans.history import NEWEST, coin_price_history, daily_crypto_sentiment
from marketspark.plans.panels import STOCK_INDEXES, stock_panel
from marketspark.plans.premiums import GOLD_TICKER, RATE_TICKER, gold_premium_history
from marketspark.sources.bars import bar_closes
from marketspark.sources.html import extract_html_labelled_value, extract_html_price
from marketspark.sources.payloads import decode_day_candles, decode_klines, decode_market_chart

#: Parts among which the quotes of one time slot are dealt for a rate that all of them need.
RATE_PARTS = 16


def daily_run_audit(payloads: DataFrame) -> DataFrame:
    """``(source, series, date, published, settled, status, change_percent)``: the price
    that the run of a day stored for that day, and the one that later runs settled on.

    ``status`` is ``missed`` where no run published the day, ``open`` where none came
    later, else ``same`` or ``changed``. Both prices come from one aggregation.
    """
    decoded = {
        "klines": decode_klines(payloads, dedupe=False).withColumnRenamed("close", "value"),
        "market_chart": decode_market_chart(payloads, dedupe=False).withColumnRenamed("price", "value"),
        "day_candles": decode_day_candles(payloads, dedupe=False).withColumnRenamed("price", "value"),
    }
    rows = None
    for source, df in decoded.items():
        part = df.select(F.lit(source).alias("source"), "series", "date", "request_date", *NEWEST, "value")
        rows = part if rows is None else rows.unionByName(part)
    own_day = F.col("request_date") == F.col("date")
    newest = F.struct(*NEWEST)
    prices = rows.where(F.col("date") <= F.col("request_date")).groupBy("source", "series", "date").agg(
        F.max_by("value", F.when(own_day, newest)).alias("published"),
        F.max_by("value", F.when(~own_day, newest)).alias("settled"),
    )
    status = (
        F.when(F.col("published").isNull(), "missed").when(F.col("settled").isNull(), "open")
        .when(F.col("published") == F.col("settled"), "same").otherwise("changed")
    )
    change = (F.try_divide("settled", "published") - 1) * 100
    return prices.withColumns({"status": status, "change_percent": change})


def gold_premium_audit(payloads: DataFrame, bars: DataFrame, lookback: int = 5) -> DataFrame:
    """``(date, spot_premium, settled_premium, difference)``: the gold premium as each
    day's run saw it, and as settlement prices and the rate table give it.

    The run's price and rate are the newest readings of its pages; a missing rate falls
    back to the last close of the look-back days, and the ounce price is the last close.
    All sides have a row a day, so the window over days stays small.
    """
    fetched = ["fetched_at", "fetch_id"]
    day = F.col("request_date").alias("date")
    krx = last_by(extract_html_price(payloads, dedupe=False), ["request_date"], fetched, ["price"])
    label = last_by(extract_html_labelled_value(payloads, dedupe=False), ["request_date"], fetched, ["value"])
    closes = bar_closes(bars, [GOLD_TICKER, RATE_TICKER]).groupBy("date").agg(
        F.max(F.when(F.col("ticker") == GOLD_TICKER, F.struct("close"))).alias("ounce"),
        F.max(F.when((F.col("ticker") == RATE_TICKER) & (F.col("close") != 0), F.col("close"))).alias("rate_close"),
    )
    days = closes.join(krx.select(day, "price"), "date", "full").join(label.select(day, "value"), "date", "left")
    by_day = Window.orderBy(F.unix_date("date"))
    seen = days.select(
        "date", "price",
        F.last("ounce", ignorenulls=True).over(by_day)["close"].alias("usd"),
        F.coalesce("value", F.last("rate_close", ignorenulls=True).over(by_day.rangeBetween(-lookback, 0))).alias("rate"),
    )
    premium = premium_percent("price", price_per_gram("usd", "rate"), F.lit(1.0))
    spot = seen.select("date", round_exact(premium, 2).alias("spot_premium")).where("spot_premium is not null")
    settled = gold_premium_history(payloads, bars, start=None).select(
        "date", F.col("premium_percent").alias("settled_premium")).where("settled_premium is not null")
    return spot.join(settled, "date", "full").withColumn("difference", F.col("spot_premium") - F.col("settled_premium"))


def with_last_quote(rows: DataFrame, quotes: DataFrame, keys: list[str], max_age: dt.timedelta, name: str) -> DataFrame:
    """``rows`` with the value, as ``name``, of the quote of the same ``keys`` that was
    newest by ``(ts, quote_id)`` at the row's ``ts`` and at most ``max_age`` old; rows
    without such a quote are dropped.

    Time is cut into slots as long as ``max_age``. A quote can only count in its own slot
    and the next, so it is filed under both, and no window holds more than a slot.
    """
    width = max_age // dt.timedelta(microseconds=1)
    slot = F.floor(F.unix_micros("ts") / width)
    known = quotes.select(
        *keys, "ts", "quote_id", F.struct("ts", "value").alias("quote"), F.explode(F.array(slot, slot + 1)).alias("slot"))
    both = rows.withColumn("slot", slot).unionByName(known, allowMissingColumns=True)
    # At the same moment quotes come before the rows that may use them.
    order = Window.partitionBy(*keys, "slot").orderBy("ts", F.col("quote").isNull(), "quote_id")
    newest = F.last("quote", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("newest", newest).where(F.col("quote").isNull())
    fresh = F.unix_micros("ts") - F.unix_micros("newest.ts") <= width
    return found.where(fresh).select(*rows.columns, F.col("newest.value").alias(name))


def intraday_premium(quotes: DataFrame, max_age: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """``(quote_id, asset, ts, local_price, foreign_price, usd_krw_rate, premium_percent)``
    for every local quote, against the foreign price and the exchange rate known then.

    Only quotes with a value other than zero count. Later quotes never change a row.
    """
    valid = quotes.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") != 0))
    local = valid.where("venue = 'local'").select("quote_id", "asset", "ts", F.col("value").alias("local_price"))
    priced = with_last_quote(local, valid.where("venue = 'foreign'"), ["asset"], max_age, "foreign_price")
    # All assets need the same few rates: the rates are copied to every part.
    parts = F.explode(F.array(*[F.lit(k).cast("long") for k in range(RATE_PARTS)]))
    rates = valid.where("venue = 'fx' and asset = 'USDKRW'").withColumn("part", parts)
    dealt = priced.withColumn("part", F.pmod(F.xxhash64("quote_id"), F.lit(RATE_PARTS)))
    rated = with_last_quote(dealt, rates, ["part"], max_age, "usd_krw_rate").drop("part")
    premium = F.when(
        F.col("asset") == "GOLD",
        premium_percent("local_price", price_per_gram("foreign_price", "usd_krw_rate"), F.lit(1.0)),
    ).otherwise(premium_percent("local_price", "foreign_price", "usd_krw_rate"))
    return rated.withColumn("premium_percent", round_exact(premium, 2))


def sentiment_forward_returns(
    payloads: DataFrame, bars: DataFrame, asset_symbols: DataFrame, horizons: tuple[int, ...] = (7, 28, 91),
) -> DataFrame:
    """``(market, series, horizon_days, label, pairs, mean_return, rising)``: what a price
    did in the days after each sentiment band, for both stock indices and every coin.

    A pair needs a price on both days; days without one are never filled. Later prices come
    from one window per series, which has a row a day.
    """
    stocks = stock_panel(bars, payloads)
    index = F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("price")) for c in STOCK_INDEXES.values()]))
    stock = stocks.select("date", F.col("fear_greed").alias("score"), index.alias("x")).select(
        F.lit("stock").alias("market"), "x.series", "date", "x.price", "score")
    coins = coin_price_history(payloads, asset_symbols).join(daily_crypto_sentiment(payloads), "date", "left")
    crypto = coins.select(F.lit("crypto").alias("market"), F.col("asset").alias("series"), "date", "price", "score")
    prices = stock.unionByName(crypto).where((F.col("price") > 0) & ~F.isnan("price"))
    by_day = Window.partitionBy("market", "series").orderBy(F.unix_date("date"))
    later = F.array(*[
        F.struct(F.lit(h).alias("horizon_days"), F.first("price").over(by_day.rangeBetween(h, h)).alias("later"))
        for h in horizons])
    pairs = prices.withColumn("later", later).where("score is not null").select(
        "market", "series", "price", sentiment_band("score")["label"].alias("label"), F.inline("later"))
    return pairs.where("later is not null").groupBy("market", "series", "horizon_days", "label").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg((F.col("later") / F.col("price") - 1) * 100).alias("mean_return"),
        F.count_if(F.col("later") > F.col("price")).alias("rising"),
    )
