"""Alignment of daily series on date, and source and symbol resolution.

N-way alignment is one ``groupBy(keys, date)`` over the union of long series, instead
of N-1 chained joins: a single shuffle, whatever the number of series. It equals the
chained full (or inner) joins when each series has one row per key and date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.dates import utc_date
from marketspark.operators.dedup import last_by


def align_outer(
    long: DataFrame,
    columns: dict[str, str],
    keys: list[str] | None = None,
    series: str = "series",
    value: str = "value",
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Wide rows ``(*keys, date, col...)`` for every date present in any series.

    ``long`` holds ``(*keys, series, date, value)`` with one row per series and date;
    ``columns`` maps a series name to its output column, in output order. A series
    without a row on a date, or with a NULL value, gives NULL.
    """
    keys = keys or []
    types = types or {}
    wanted = long.where(F.col(series).isin(list(columns)))
    aggs = [
        F.max(F.when(F.col(series) == name, F.col(value))).cast(types.get(col, "double")).alias(col)
        for name, col in columns.items()
    ]
    return wanted.groupBy(*keys, "date").agg(*aggs)


def align_inner(
    long: DataFrame,
    columns: dict[str, str],
    keys: list[str] | None = None,
    series: str = "series",
    value: str = "value",
    types: dict[str, str] | None = None,
) -> DataFrame:
    """As ``align_outer``, only dates where every series has a row (a NULL value counts)."""
    keys = keys or []
    types = types or {}
    wanted = long.where(F.col(series).isin(list(columns)))
    aggs = [
        F.max(F.when(F.col(series) == name, F.col(value))).cast(types.get(col, "double")).alias(col)
        for name, col in columns.items()
    ]
    present = F.size(F.collect_set(F.col(series))).alias("_present")
    return (
        wanted.groupBy(*keys, "date")
        .agg(*aggs, present)
        .where(F.col("_present") == len(columns))
        .drop("_present")
    )


def clip_to_anchor(
    df: DataFrame, anchors: DataFrame, on: list[str], date: str = "date"
) -> DataFrame:
    """Rows of ``df`` dated on or after their key's anchor date (keys without one drop).

    ``anchors`` holds ``(*on, anchor_date)``, one row per key: a small table.
    """
    return df.join(anchors, on, "inner").where(F.col(date) >= F.col("anchor_date")).drop(
        "anchor_date"
    )


def first_dates(df: DataFrame, keys: list[str], date: str = "date") -> DataFrame:
    """``(*keys, anchor_date)``: the earliest date per key."""
    return df.groupBy(*keys).agg(F.min(date).alias("anchor_date"))


def exchange_symbols(asset_symbols: DataFrame, exchange: str = "spot_usdt") -> DataFrame:
    """``(asset, symbol)`` on one exchange; status is not considered. Rows equal in
    ``(asset, exchange)`` are copies, so at most one symbol per asset remains."""
    return (
        asset_symbols.where(F.col("exchange") == exchange)
        .select("asset", "symbol")
        .dropDuplicates(["asset"])
    )


def map_symbols(
    assets: DataFrame, asset_symbols: DataFrame, exchange: str = "spot_usdt",
    primary: str = "klines", fallback: str = "market_chart",
) -> DataFrame:
    """Per asset: its symbol on ``exchange`` (or NULL), the source it is read from
    (``primary`` when it has a symbol, else ``fallback``) and its output name (the id).
    Matching is exact, case and spaces included."""
    symbols = exchange_symbols(asset_symbols, exchange)
    return (
        assets.select("asset").distinct()
        .join(symbols, "asset", "left")
        .select(
            "asset",
            "symbol",
            F.when(F.col("symbol").isNotNull(), F.lit(primary)).otherwise(F.lit(fallback)).alias("source"),
            F.col("asset").alias("name"),
        )
    )


def prefer_source(df: DataFrame, priority: list[str], key: str = "asset", source: str = "source") -> DataFrame:
    """Per key, all rows of the first source in ``priority`` that has any row; a later
    source never patches single dates."""
    rank = F.array_position(F.array(*[F.lit(s) for s in priority]), F.col(source))
    ranked = df.withColumn("_rank", rank).where(F.col("_rank") > 0)
    best = ranked.groupBy(key).agg(F.min("_rank").alias("_rank"))
    return ranked.join(best, [key, "_rank"], "left_semi").drop("_rank")


def quote_with_fallback(
    days: DataFrame, spot: DataFrame, closes: DataFrame, lookback: int = 5
) -> DataFrame:
    """``(date, usd_krw_rate, origin)`` for each day: the spot rate, else the last valid
    close within ``[day - lookback, day]``, else NULL.

    ``spot`` holds one valid ``(date, rate)`` per date; ``closes`` holds ``(date, close)``
    valid closes, one per date. The look-back is an equi-join: each close is offered to
    the ``lookback + 1`` days it can serve, so no range or cross join is planned.
    """
    offered = closes.select(
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), lookback))).alias("day"),
        F.col("date").alias("close_date"),
        "close",
    )
    fallback = offered.groupBy("day").agg(F.max_by("close", "close_date").alias("close"))
    d = days.select(F.col("date").alias("day")).distinct()
    joined = d.join(spot.withColumnRenamed("date", "day"), "day", "left").join(fallback, "day", "left")
    return joined.select(
        F.col("day").alias("date"),
        F.coalesce("rate", "close").alias("usd_krw_rate"),
        F.when(F.col("rate").isNotNull(), "spot").when(F.col("close").isNotNull(), "close").alias("origin"),
    )


def require_all_inputs(df: DataFrame, key: str, by: str, required: list[str]) -> DataFrame:
    """Rows of keys that have at least one row for every required value of ``by``."""
    flags = [F.max((F.col(by) == r).cast("int")).alias(f"_has{i}") for i, r in enumerate(required)]
    complete = df.groupBy(key).agg(*flags)
    cond = F.lit(True)
    for i in range(len(required)):
        cond = cond & (F.col(f"_has{i}") == 1)
    return df.join(complete.where(cond).select(key), key, "left_semi")


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with a value that is not NULL, NaN or zero, with the UTC date of ``ts``."""
    v = F.col("value")
    return quotes.where(v.isNotNull() & ~F.isnan(v) & (v != 0)).withColumn("date", utc_date("ts"))


def latest_quotes(quotes: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """One valid quote per ``(asset, venue, date)``: the latest by ``(ts, quote_id)``."""
    q = valid_quotes(quotes)
    if run_date is not None:
        q = q.where(F.col("date") == F.lit(run_date))
    return last_by(q, ["asset", "venue", "date"], ["ts", "quote_id"], ["value", "ts", "quote_id"])
