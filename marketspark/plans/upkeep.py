"""Stored premiums and prices kept up to date by what landed since the last run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.dates import utc_date
from marketspark.functions.numbers import premium_percent, round_scaled
from marketspark.operators.dedup import last_by
from marketspark.plans.premiums import RATE_TICKER
from marketspark.sources.decoded import price_elements
from marketspark.sources.tables import touched_rows, upsert_table, work_root

READING_KEYS = ["side", "asset", "date"]
#: The newest reading of a price counts: of equal times the later fetch, then the later place.
NEWEST = ["seen_at", "fetch_id", "position", "value"]
PREMIUM = ["local_price_krw", "foreign_price_usd", "usd_krw_rate", "premium_percent"]


def month_of(date: str = "date") -> Column:
    return F.year(date) * 100 + F.month(date)


def daily_readings(payloads: DataFrame, bars: DataFrame) -> DataFrame:
    """``(side, asset, date, seen_at, fetch_id, position, value)``: every reading that daily
    premiums are made of. ``local`` are day candles of series ``KRW-<asset>``, ``foreign``
    candles of ``<asset>USDT``; ``rate`` are closes of the exchange rate, without asset."""
    local = (F.col("source") == "day_candles") & F.col("series").startswith("KRW-")
    foreign = (F.col("source") == "klines") & F.col("series").endswith("USDT")
    prices = price_elements(payloads.where(local | foreign)).select(
        F.when(local, "local").otherwise("foreign").alias("side"),
        F.when(local, F.substring("series", 5, 1 << 20)).otherwise(F.regexp_extract("series", r"(?s)^(.*)USDT$", 1)).alias("asset"),
        "date", F.col("fetched_at").alias("seen_at"), "fetch_id", "position", "value")
    rates = bars.where(F.col("ticker") == RATE_TICKER).select(
        F.lit("rate").alias("side"), F.lit("").alias("asset"), utc_date("ts").alias("date"), F.col("loaded_at").alias("seen_at"),
        F.when(~F.isnan("close"), F.col("close")).alias("value"))
    return prices.unionByName(rates, allowMissingColumns=True)


def premiums_of(readings: DataFrame) -> DataFrame:
    """``(asset, date)`` with the columns ``PREMIUM``, wherever all three sides have a reading."""
    side = lambda name: F.max(F.when(F.col("side") == name, F.struct("value")))["value"]
    prices = readings.where("side <> 'rate'").groupBy("asset", "date").agg(
        side("local").alias("local_price_krw"), side("foreign").alias("foreign_price_usd")
    ).where("local_price_krw IS NOT NULL AND foreign_price_usd IS NOT NULL")
    rates = readings.where("side = 'rate'").select("date", F.col("value").alias("usd_krw_rate"))
    premium = premium_percent("local_price_krw", "foreign_price_usd", "usd_krw_rate")
    return prices.join(rates, "date").withColumn("premium_percent", round_scaled(premium, 2)).select("asset", "date", *PREMIUM)


def refresh_changed_premiums(
    spark: SparkSession, payloads: DataFrame, bars: DataFrame, readings: str, premiums: str
) -> DataFrame:
    """Bring the table ``premiums`` up to date with newly landed ``payloads`` and ``bars``, and
    return the rows that were added or changed, with the ``previous_premium``.

    The newest reading of each price is kept in the table ``readings``, so older responses
    are never read again. Only dates with new readings are recomputed, and only months with
    changed rows are written, a file each. After a run that broke off, the same call
    finishes it.
    """
    work_root(spark)
    new = last_by(daily_readings(payloads, bars), READING_KEYS, NEWEST).checkpoint()
    upsert_table(spark, readings, new, READING_KEYS, "month", month_of(), newest_by=NEWEST, staged=True)
    known = touched_rows(spark, readings, new, "month", month_of())
    known = new if known is None else known
    rows = premiums_of(known.join(new.select("date").distinct(), "date", "left_semi"))
    stored = touched_rows(spark, premiums, new, "month", month_of())
    stored = rows.limit(0) if stored is None else stored
    old = stored.select(F.col("asset").alias("old_asset"), F.col("date").alias("old_date"), F.struct(*PREMIUM).alias("old"))
    compared = rows.join(old, (F.col("asset") == F.col("old_asset")) & (F.col("date") == F.col("old_date")), "left")
    changes = compared.where(~F.struct(*PREMIUM).eqNullSafe(F.col("old"))).select(
        *rows.columns, F.col("old.premium_percent").alias("previous_premium"),
        F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change")).checkpoint()
    upsert_table(spark, premiums, changes.select(rows.columns), ["asset", "date"], "month", month_of(), staged=True, one_file=True)
    return changes


def price_versions(payloads: DataFrame) -> DataFrame:
    """``(source, series, date, known_from, known_until, value)``: every version of each daily
    price, with the time in which it was the newest known; ``known_until`` is excluded, and
    null for the current version.

    Readings that repeat the known value start no version. A window holds the fetches that
    cover one date of a series.
    """
    last = F.max_by("value", F.struct("fetch_id", "position")).alias("value")
    seen = price_elements(payloads).groupBy("source", "series", "date", "fetched_at").agg(last)
    by_time = Window.partitionBy("source", "series", "date").orderBy("fetched_at")
    starts = seen.withColumn("before", F.lag("value").over(by_time)).where(~F.col("before").eqNullSafe(F.col("value")))
    return starts.select(
        "source", "series", "date", F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(by_time).alias("known_until"), "value")


def known_at(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """``(source, series, date, value)`` as a rebuild from the responses landed by ``time``
    would give them."""
    t = F.lit(time)
    current = (F.col("known_from") <= t) & (F.col("known_until").isNull() | (F.col("known_until") > t))
    return versions.where(current).select("source", "series", "date", "value")
