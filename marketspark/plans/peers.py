"""Comparisons between coins and between the sources of their prices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.plans.history import daily_coin_prices

#: Coins whose returns are multiplied with each other in one task, on either side.
BLOCK = 256


def daily_returns(prices: DataFrame) -> DataFrame:
    """``(asset, date, ret)``: change since the calendar day before, where both prices are
    above zero. An asset has a row a day, so its window stays small."""
    by_day = Window.partitionBy("asset").orderBy("date")
    price, before = F.col("price"), F.lag("price").over(by_day)
    change = F.when(F.date_diff("date", F.lag("date").over(by_day)) == 1, price / before - 1)
    good = prices.where((price > 0) & ~F.isnan("price"))
    return good.select("asset", "date", change.alias("ret")).where("ret IS NOT NULL")


def closest(own: pd.DataFrame, other: pd.DataFrame, n: int, least_days: int) -> list[tuple]:
    """``(asset, peer, common_days, correlation)`` of the ``n`` assets in ``other`` closest to
    each in ``own``, more where the last are tied.

    Matrix products over the common days rank all pairs; the best are computed again with
    centred values, so that rounding errors neither order them nor hide constant returns.
    """
    first = min(d.min() for d in [*own["days"], *other["days"]])
    width = max(d.max() for d in [*own["days"], *other["days"]]) - first + 1

    def matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        values, known = np.zeros((len(rows), width)), np.zeros((len(rows), width))
        for k, (days, returns) in enumerate(zip(rows["days"], rows["returns"])):
            values[k, days - first], known[k, days - first] = returns, 1
        return values, known

    (x, has_x), (y, has_y) = matrix(own), matrix(other)
    days = has_x @ has_y.T
    sx, sy, sxy = x @ has_y.T, has_x @ y.T, x @ y.T
    vx, vy = days * (x * x @ has_y.T) - sx * sx, days * (has_x @ (y * y).T) - sy * sy
    with np.errstate(all="ignore"):
        rough = (days * sxy - sx * sy) / np.sqrt(vx * vy)
    names = other["asset"].to_numpy()
    found = []
    for k, asset in enumerate(own["asset"]):
        able = np.flatnonzero((days[k] >= least_days) & (names != asset))
        sure = able[np.isfinite(rough[k, able]) & (np.abs(rough[k, able]) <= 1 + 1e-6)]
        line = np.sort(rough[k, sure])[-n] - 1e-5 if len(sure) > n else -np.inf
        exact = []
        for j in able[~(rough[k, able] < line)]:
            both = (has_x[k] * has_y[j]).astype(bool)
            a, b = x[k, both], y[j, both]
            if np.ptp(a) > 0 and np.ptp(b) > 0:
                a, b = a - a.mean(), b - b.mean()
                exact.append((float(np.round((a @ b) / np.sqrt((a @ a) * (b @ b)), 6)) + 0.0, names[j], int(both.sum())))
        exact.sort(key=lambda e: (-e[0], e[1]))
        found += [(asset, peer, common, value) for value, peer, common in exact[:n]]
    return found


def coin_peers(prices: DataFrame, n: int = 5, least_days: int = 90) -> DataFrame:
    """``(asset, rank, peer, common_days, correlation)``: for every coin the ``n`` others whose
    daily returns follow its own most closely, over at least ``least_days`` common days.

    Every pair is a candidate. Coins are dealt into blocks; each pair of blocks is one matrix
    product, which passes on the best few of each coin only.
    """
    series = daily_returns(prices).groupBy("asset").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret"))).alias("r")
    ).where(F.size("r") >= least_days).select("asset", F.col("r.day").alias("days"), F.col("r.ret").alias("returns"))
    series = series.checkpoint()
    blocks = series.count() // BLOCK + 1
    own = F.pmod(F.xxhash64("asset"), F.lit(blocks))
    dealt = series.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("met"))
    left = dealt.withColumnsRenamed({"own": "a", "met": "b"}).groupBy("a", "b")
    # Names of its own keep the right side's columns apart from the left's: Spark else drops them
    # where the result is only counted.
    names = {"asset": "other_asset", "days": "other_days", "returns": "other_returns"}
    right = dealt.withColumnsRenamed({"own": "b", "met": "a", **names}).groupBy("a", "b")

    def compare(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        other = other.rename(columns={new: old for old, new in names.items()})
        rows = closest(own, other, n, least_days) if len(own) and len(other) else []
        return pd.DataFrame(rows, columns=["asset", "peer", "common_days", "correlation"])

    pairs = left.cogroup(right).applyInPandas(compare, "asset string, peer string, common_days bigint, correlation double")
    best = Window.partitionBy("asset").orderBy(F.desc("correlation"), "peer")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "asset", "rank", "peer", "common_days", "correlation")


def fallback_check(payloads: DataFrame, asset_symbols: DataFrame) -> DataFrame:
    """How well the fallback prices of each coin cover and match its main prices, for coins
    that have both: days with both, with one only, and the difference in percent of the main
    price (mean, greatest, and the first date with the greatest)."""
    price = lambda source: F.max(F.when(F.col("source") == source, F.col("price")))
    days = daily_coin_prices(payloads, asset_symbols).groupBy("asset", "date").agg(
        price("klines").alias("main"), price("market_chart").alias("fallback"))
    difference = F.abs(F.try_divide("fallback", "main") - 1) * 100
    greatest = F.max(F.when(F.col("difference").isNotNull(), F.struct("difference", (-F.unix_date("date")).alias("sooner"))))
    found = days.withColumn("difference", difference).groupBy("asset").agg(
        F.count_if(F.col("main").isNotNull() & F.col("fallback").isNotNull()).alias("common_days"),
        F.count_if(F.col("fallback").isNull()).alias("main_only_days"), F.count_if(F.col("main").isNull()).alias("fallback_only_days"),
        F.avg("difference").alias("mean_difference_percent"), greatest.alias("greatest"))
    both = (F.col("common_days") > 0) | ((F.col("main_only_days") > 0) & (F.col("fallback_only_days") > 0))
    return found.where(both).select(
        "asset", "common_days", "main_only_days", "fallback_only_days", "mean_difference_percent",
        F.col("greatest.difference").alias("greatest_difference_percent"),
        F.date_from_unix_date(-F.col("greatest.sooner")).alias("greatest_date"))
