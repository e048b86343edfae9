"""Premiums and source alarms kept current while responses land.

Responses land in any order and some very late, so neither job closes a time window.
Each keeps a small table of what it has seen, merges every micro-batch into it by key, and
recomputes only what the batch touches. Merging the same batch again changes nothing: a
restart neither loses nor repeats anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.operators.align import quote_with_fallback
from marketspark.plans.premiums import RATE_TICKER, rounded_spot_premiums
from marketspark.sources.bars import bar_closes
from marketspark.sources.html import labelled_value
from marketspark.sources.payloads import spot_price
from marketspark.sources.tables import read_or_empty, touched_rows, upsert_table, work_root
from marketspark.sources.validation import fetch_class

RATE_LABEL = "기준 환율"
READING_KEYS = ["side", "asset", "date"]
SERIES = ["source", "series"]
#: Time slots of one partition of the landed fetches.
SLOTS = 16


def spot_readings(payloads: DataFrame) -> DataFrame:
    """``(side, asset, date, value, fetched_at, fetch_id)`` of spot responses: the ``local``
    price of series ``KRW-<asset>``, the ``foreign`` price of ``<asset>USDT`` and the ``rate``
    of the labelled page, which has no asset. Zero counts as no reading."""
    source, series = F.col("source"), F.col("series")
    asset = F.when(source == "spot_local", F.regexp_extract(series, r"(?s)^KRW-(.+)$", 1)).when(
        source == "spot_foreign", F.regexp_extract(series, r"(?s)^(.+)USDT$", 1))
    side = F.when(source == "spot_local", "local").when(source == "spot_foreign", "foreign").otherwise("rate")
    value = F.when(source == "fx_label", labelled_value("body", RATE_LABEL)).otherwise(spot_price("source", "body"))
    landed = payloads.where(source.isin("spot_local", "spot_foreign", "fx_label") & (F.col("status") == 200))
    read = landed.select(side.alias("side"), F.coalesce(asset, F.lit("")).alias("asset"),
                         F.col("request_date").alias("date"), value.alias("value"), "fetched_at", "fetch_id")
    return read.where((F.col("value") != 0) & ((F.col("asset") != "") | (F.col("side") == "rate")))


def spot_premiums(readings: DataFrame, closes: DataFrame, lookback: int = 5) -> DataFrame:
    """Premiums of every asset and date that has both prices and a rate, from the newest
    ``readings``. A date without rate takes the newest of ``closes`` in the look-back days."""
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("value"))).alias(side)
    prices = readings.where("side <> 'rate'").groupBy("asset", "date").agg(of("local"), of("foreign")).where(
        "local IS NOT NULL AND foreign IS NOT NULL")
    rates = readings.where("side = 'rate'").select("date", F.col("value").alias("rate"))
    rated = quote_with_fallback(prices.select("date"), rates, closes, lookback).where("usd_krw_rate IS NOT NULL")
    return rounded_spot_premiums(prices.join(rated, "date"))


def refresh_premiums(batch: DataFrame, bars: DataFrame, readings: str, premiums: str) -> None:
    """Merge one micro-batch into the table ``readings``, and bring the premiums of the dates
    that it has readings of up to date in the table ``premiums``."""
    spark = batch.sparkSession
    work_root(spark)
    new = spot_readings(batch).checkpoint()
    upsert_table(spark, readings, new, READING_KEYS, newest_by=["fetched_at", "fetch_id"], staged=True)
    known = touched_rows(spark, readings, new, "year", F.year("date"))
    if known is None:  # nothing but other sources so far
        return
    closes = bar_closes(bars, [RATE_TICKER]).where("close IS NOT NULL AND close <> 0").select("date", "close")
    rows = spot_premiums(known.join(new.select("date").distinct(), "date", "left_semi"), closes)
    upsert_table(spark, premiums, rows, ["asset", "date"])


def live_premiums(stream: DataFrame, bars: DataFrame, readings: str, premiums: str, checkpoint: str) -> StreamingQuery:
    """Start keeping ``premiums`` current with landed spot responses; processes what is
    available and stops. Any order, split or restart gives the same table."""
    return (
        stream.writeStream.foreachBatch(lambda batch, _id: refresh_premiums(batch, bars, readings, premiums))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_fetches(payloads: DataFrame, max_silence: dt.timedelta) -> DataFrame:
    """``(fetch_id, source, series, fetched_at, usable, slot)``; slots are as long as
    ``max_silence``."""
    slot = F.floor(F.unix_micros("fetched_at") / (max_silence // dt.timedelta(microseconds=1)))
    return payloads.select("fetch_id", *SERIES, "fetched_at", (fetch_class() == "ok").alias("usable"), slot.alias("slot"))


def slot_summaries(fetches: DataFrame) -> DataFrame:
    """What landed per series and time slot: its ``first`` and ``last`` usable fetch, the
    unusable ones before, after or, without a usable one, at any time in it, and the time
    of its newest fetch of either kind."""
    key = [*SERIES, "slot"]
    times = fetches.groupBy(*key, "fetched_at", "usable").agg(F.count(F.lit(1)).alias("n"))
    ends = times.groupBy(*key).agg(
        F.min(F.when(F.col("usable"), F.col("fetched_at"))).alias("first"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last"), F.max("fetched_at").alias("newest"))
    number = lambda when, name: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias(name)
    bad = times.where("NOT usable").join(ends.drop("newest"), key).groupBy(*key).agg(
        number(F.col("first").isNull(), "idle"), number(F.col("fetched_at") < F.col("first"), "before"),
        number(F.col("fetched_at") > F.col("last"), "after"))
    return ends.join(bad, key, "left").fillna(0, ["idle", "before", "after"])


def outages(summaries: DataFrame, max_silence: dt.timedelta) -> DataFrame:
    """``(source, series, silent_since, resumed_at, bad_fetches)``: times of more than
    ``max_silence`` without a usable fetch, up to the newest fetch of any series.

    Fetches so far apart lie in different slots, so each slot's first and last usable fetch
    tell all outages, and a window holds a row per slot.
    """
    now = summaries.agg(F.max(F.unix_micros("newest"))).first()[0]
    by_slot = Window.partitionBy(*SERIES).orderBy("slot")
    every = Window.partitionBy(*SERIES)
    counted = summaries.withColumns({"idle_so_far": F.sum("idle").over(by_slot), "idle_in_all": F.sum("idle").over(every)})
    following = lambda c: F.lead(c).over(by_slot)
    gaps = counted.where("first IS NOT NULL").select(
        *SERIES, F.col("last").alias("silent_since"), following("first").alias("resumed_at"),
        (F.col("after") + F.coalesce(following("idle_so_far") + following("before"), F.col("idle_in_all"))
         - F.col("idle_so_far")).alias("bad_fetches"))
    end = F.coalesce(F.unix_micros("resumed_at"), F.lit(now).cast("long"))
    return gaps.where(end - F.unix_micros("silent_since") > max_silence // dt.timedelta(microseconds=1))


def watch_batch(batch: DataFrame, fetches: str, summaries: str, alarms: str, max_silence: dt.timedelta) -> None:
    """Merge one micro-batch into the tables of landed fetches and of their summaries, and
    add an alarm for every outage that has none yet."""
    spark = batch.sparkSession
    work_root(spark)
    new = landed_fetches(batch, max_silence).checkpoint()
    if new.isEmpty():
        return
    period = F.floor(F.col("slot") / SLOTS)
    upsert_table(spark, fetches, new, ["fetch_id"], "period", period, staged=True)
    touched = new.select(*SERIES, "slot").distinct()
    landed = touched_rows(spark, fetches, new, "period", period).join(touched, [*SERIES, "slot"], "left_semi")
    known = upsert_table(spark, summaries, slot_summaries(landed), [*SERIES, "slot"], "period", period)
    key = [*SERIES, "silent_since"]
    found = outages(known, max_silence).select(*key, F.current_timestamp().alias("raised_at"))
    unknown = found.join(read_or_empty(spark, alarms, found), key, "left_anti")
    upsert_table(spark, alarms, unknown, key, None)


def watch_sources(
    stream: DataFrame, fetches: str, summaries: str, alarms: str, checkpoint: str,
    max_silence: dt.timedelta = dt.timedelta(hours=48),
) -> StreamingQuery:
    """Start watching for series that stop landing usable responses; processes what is
    available and stops. ``outages`` of the table ``summaries`` lists them at any time."""
    step = lambda batch, _id: watch_batch(batch, fetches, summaries, alarms, max_silence)
    return stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
