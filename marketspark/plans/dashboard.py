"""Datasets a dashboard draws: sentiment cards and chart points."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.bands import sentiment_band
from marketspark.functions.dates import date_to_epoch_ms
from marketspark.operators.columns import select_series
from marketspark.operators.dedup import latest_valid
from marketspark.operators.filters import trailing_window


def sentiment_cards(spark: SparkSession, scores: dict[str, DataFrame]) -> DataFrame:
    """``(market, date, score, label, label_ko, color)``: per market the latest date with
    a score. ``scores`` maps a market to its ``(date, score)`` rows; a market without
    any score keeps a row of NULLs."""
    latest = reduce(
        DataFrame.unionByName,
        [
            latest_valid(df.select(F.lit(m).alias("market"), "date", "score"), ["market"], "score")
            for m, df in scores.items()
        ],
    )
    markets = spark.createDataFrame([(m,) for m in scores], "market string")
    joined = markets.join(latest, "market", "left")
    band = sentiment_band("score")
    return joined.select(
        "market", "date", F.col("score").cast("int").alias("score"),
        band["label"].alias("label"), band["label_ko"].alias("label_ko"), band["color"].alias("color"),
    )


def chart_points(
    tables: list[tuple[DataFrame | None, dict[str, str]]],
    period: int | str = 90,
    as_of: dt.datetime | None = None,
) -> DataFrame | None:
    """``(series, epoch_ms, value)`` chart points of the switched-on series.

    ``tables`` pairs a dated table with a mapping of its columns to series names; a
    missing table (``None``) adds no rows. Dates are kept when their UTC midnight lies
    in the trailing period; NULL and NaN values are dropped, zeros kept.
    """
    parts = []
    for df, series in tables:
        if df is None:
            continue
        windowed = trailing_window(df, period, as_of)
        long = select_series(windowed, list(series), ["date"])
        long = long.replace(series, subset=["series"]) if any(k != v for k, v in series.items()) else long
        parts.append(long)
    if not parts:
        return None
    points = reduce(DataFrame.unionByName, parts)
    v = F.col("value")
    return points.where(v.isNotNull() & ~F.isnan(v)).select(
        "series", date_to_epoch_ms("date").alias("epoch_ms"), "value"
    )
