"""Decoded elements of responses of any source, in one pass over the bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.sources.payloads import (
    crypto_sentiment_elements,
    day_candle_elements,
    first_per_date,
    kline_elements,
    market_chart_elements,
    stock_sentiment_elements,
)
from marketspark.sources.validation import payload_class

FETCH = ["fetch_id", "source", "series", "request_date", "fetched_at", "status"]
#: The elements of a response by source, and the field that holds their value.
ELEMENTS = {
    "klines": (kline_elements, "close"),
    "market_chart": (market_chart_elements, "price"),
    "day_candles": (day_candle_elements, "price"),
    "stock_sentiment": (stock_sentiment_elements, "score"),
    "crypto_sentiment": (crypto_sentiment_elements, "score"),
}
PRICE_SOURCES = ["klines", "market_chart", "day_candles"]


def parsed_bodies(payloads: DataFrame) -> DataFrame:
    """``FETCH``, ``class`` and a column per source of ``ELEMENTS`` with what its decoder finds."""
    good = lambda source: (F.col("source") == source) & (F.col("status") == 200)
    return payloads.select(
        *FETCH, payload_class().alias("class"),
        *[F.when(good(source), elements("body")).alias(source) for source, (elements, _) in ELEMENTS.items()])


def typed_values(sources: list[str]) -> Column:
    """The ``(position, date, value)`` of each element in the columns of ``parsed_bodies``."""
    kept = lambda source: first_per_date(source) if source == "klines" else F.col(source)
    typed = lambda source, value: F.transform(kept(source), lambda e: F.struct(
        e["position"].alias("position"), e["date"].alias("date"), e[value].cast("double").alias("value")))
    return F.coalesce(*[typed(source, ELEMENTS[source][1]) for source in sources])


def classified_values(payloads: DataFrame) -> DataFrame:
    """Every fetch with its ``class`` and ``els``, the decoded ``(position, date, value)`` of
    its elements: sentiment scores as doubles, candle closes and chart prices. One pass reads
    each body once; sources without such elements have none."""
    return parsed_bodies(payloads).select(*FETCH, "class", typed_values(list(ELEMENTS)).alias("els"))


def decoded_values(classified: DataFrame) -> DataFrame:
    """``(fetch_id, position, source, series, fetched_at, date, value)`` of every element."""
    rows = classified.select("fetch_id", "source", "series", "fetched_at", F.inline("els"))
    return rows.select("fetch_id", "position", "source", "series", "fetched_at", "date", "value")


def price_elements(payloads: DataFrame) -> DataFrame:
    """``(source, series, request_date, fetched_at, fetch_id, position, date, value)`` of all
    candles, chart points and day candles. Repeated responses repeat their elements."""
    bodies = parsed_bodies(payloads.where(F.col("source").isin(PRICE_SOURCES)))
    # The array is written out here: for a column of that name Spark would infer a filter and
    # read every body again for it.
    return bodies.select("source", "series", "request_date", "fetched_at", "fetch_id", F.inline(typed_values(PRICE_SOURCES)))
