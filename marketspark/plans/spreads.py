"""What premiums are normal, and when they were not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.dates import utc_date

#: Size of the quantile summaries: ranks are off by about 0.3 % at most.
SUMMARY_SIZE = 1024


def daily_summaries(premiums: DataFrame) -> DataFrame:
    """``(asset, date, quotes, summary)``: the number of premiums per asset and UTC day, and a
    mergeable summary of their distribution."""
    return premiums.groupBy("asset", utc_date("ts").alias("date")).agg(
        F.count("premium_percent").alias("quotes"), F.kll_sketch_agg_double("premium_percent", SUMMARY_SIZE).alias("summary"))


def premium_percentiles(summaries: DataFrame, percentiles: list[int]) -> DataFrame:
    """``(asset, percentile, premium_percent, quotes)`` from daily summaries alone."""
    merged = summaries.groupBy("asset").agg(
        F.sum("quotes").alias("quotes"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary")).where("quotes > 0")
    at = F.array(*[F.struct(
        F.lit(p).alias("percentile"), F.kll_sketch_get_quantile_double("summary", F.lit(p / 100)).alias("premium_percent")) for p in percentiles])
    return merged.select("asset", "quotes", F.inline(at)).select("asset", "percentile", "premium_percent", "quotes")


def premium_episodes(premiums: DataFrame, open_at: float = 3.0, close_at: float = 2.0) -> DataFrame:
    """``(quote_id, asset, started_at, ended_at, peak_at, peak_premium, quotes)``: times of high
    premium. An episode opens at a premium of ``open_at`` or more and ends at the next one
    below ``close_at``; values in between change nothing.

    So the last value outside the band tells whether an episode is open. Rows are ordered
    within a day only; what is open at its start comes from a row per day, and the parts of
    an episode, a row per day at least, are put together last.
    """
    day, order = ["asset", "date"], ["ts", "quote_id"]
    p = F.col("premium_percent")
    rows = premiums.select("quote_id", "asset", "ts", "premium_percent", utc_date("ts").alias("date"),
                           F.when(p >= open_at, True).when(p < close_at, False).alias("high"))
    ends = rows.groupBy(*day).agg(F.max_by("high", F.when(F.col("high").isNotNull(), F.struct(*order))).alias("high"))
    earlier = Window.partitionBy("asset").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*day, F.coalesce(F.last("high", ignorenulls=True).over(earlier), F.lit(False)).alias("open_before"))
    within = Window.partitionBy(*day).orderBy(*order)
    opened = rows.join(before, day).withColumn(
        "open", F.coalesce(F.last("high", ignorenulls=True).over(within), F.col("open_before")))
    opened = opened.withColumn("was_open", F.coalesce(F.lag("open").over(within), F.col("open_before")))
    opened = opened.where("open OR was_open").withColumn("starts", F.col("open") & ~F.col("was_open"))
    parts = opened.withColumn("part", F.count_if("starts").over(within)).groupBy(*day, "part").agg(
        F.max(F.when(F.col("starts"), F.struct("quote_id", "ts"))).alias("start"),
        F.min(F.when(~F.col("open"), F.col("ts"))).alias("ended_at"),
        F.max(F.when(F.col("open"), F.struct("premium_percent", (-F.unix_micros("ts")).alias("sooner")))).alias("peak"),
        F.count_if("open").alias("quotes"))
    number = F.count("start").over(Window.partitionBy("asset").orderBy("date", "part"))
    return parts.withColumn("number", number).groupBy("asset", "number").agg(
        F.max("start").alias("start"), F.min("ended_at").alias("ended_at"), F.max("peak").alias("peak"),
        F.sum("quotes").alias("quotes"),
    ).select(
        "start.quote_id", "asset", F.col("start.ts").alias("started_at"), "ended_at",
        F.timestamp_micros(-F.col("peak.sooner")).alias("peak_at"), F.col("peak.premium_percent").alias("peak_premium"), "quotes")
