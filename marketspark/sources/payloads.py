"""Decoders of landed service responses.

Each landed response is one row of a ``payloads`` table (``fetch_id, source, series,
page, request_date, fetched_at, status, body``). A decoder keeps the rows of its
source with HTTP status 200, parses the body with built-in JSON functions and emits
one row per element. Parsing is narrow: no shuffle touches a response body.

Bodies are parsed in one typed pass; a response whose typed parse fails because of one
odd element is parsed again element by element (raw element text, then typed fields),
so that element is skipped without losing the rest of its response. An incomplete
body parses to NULL and gives no rows.

A re-landed response repeats its row exactly. Decoders that return per-element rows
drop those copies by ``(fetch_id, position)`` after decoding, so only small decoded
rows are shuffled. Pipelines that reduce to one value per date pass ``dedupe=False``:
their "last by (fetched_at, fetch_id, position)" aggregation already treats copies as
one, and keeps its map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.cache import per_context

from marketspark.functions.dates import epoch_to_date
from marketspark.functions.numbers import parse_decimal, round_exact, round_scaled

META = ["fetch_id", "source", "series", "page", "request_date", "fetched_at"]

_INTEGER_TEXT = r"^[+-]?\d+$"
_ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}([T ].*)?$"


def landed(payloads: DataFrame, sources: list[str]) -> DataFrame:
    """Successful responses (status 200) of the given sources, with metadata and body."""
    return payloads.where(F.col("source").isin(sources) & (F.col("status") == 200)).select(
        *META, "body"
    )


def _elements(body: Column, path_schema: str | None = None) -> Column:
    """Raw JSON text of each element of the top-level array (or of a nested array field).

    ``path_schema`` wraps the array in objects, e.g. ``'prices'`` or ``'result.output'``.
    """
    if path_schema is None:
        return F.from_json(body, "array<string>")
    fields = path_schema.split(".")
    schema = "array<string>"
    for name in reversed(fields):
        schema = f"struct<{name}: {schema}>"
    parsed = F.from_json(body, schema)
    for name in fields:
        parsed = parsed.getField(name)
    return parsed


def typed_elements(body: Column, element_schema: str, path_schema: str | None = None) -> Column:
    """The elements of a body's array, each parsed with ``element_schema``.

    The whole array is first parsed in one pass with the typed schema. Only when that
    fails (one element of another shape makes the whole typed parse NULL) are the
    elements parsed one by one, so an odd element becomes NULL instead of dropping its
    response. ``coalesce`` evaluates the slower path for those responses only.
    """
    schema = f"array<{element_schema}>"
    fields = path_schema.split(".") if path_schema else []
    for name in reversed(fields):
        schema = f"struct<{name}: {schema}>"
    fast = F.from_json(body, schema)
    for name in fields:
        fast = fast.getField(name)
    slow = F.transform(_elements(body, path_schema), lambda e: F.from_json(e, element_schema))
    return F.coalesce(fast, slow)


def _dedupe(df: DataFrame, keys: list[str], dedupe: bool) -> DataFrame:
    return df.dropDuplicates(keys) if dedupe else df


def first_per_date(elements: str) -> Column:
    """Keep, within one response, the lowest position of each date.

    ``elements`` names an already projected array sorted by (date, position), such as
    ``kline_elements``; each element is compared with the previous one, O(n) per
    response and no shuffle. It must be a column reference: an inline expression would
    be re-evaluated for every element.
    """
    arr = F.col(elements)
    return F.filter(
        arr, lambda e, i: F.coalesce(e["date"] != F.get(arr, i - 1)["date"], F.lit(True))
    )


@per_context
def kline_elements(body: Column | str) -> Column:
    """Valid daily candles of a klines body: array<struct<date, position, close>>, sorted.

    Item 0 is the open time in epoch milliseconds, item 4 the close as numeric text,
    rounded to 4 places as its exact binary value rounds. Elements with fewer than five
    items or unreadable items are skipped. A date may still occur twice; project the
    array, then apply ``first_per_date`` to keep the lower position.
    """
    body = F.col(body) if isinstance(body, str) else body
    raw = F.transform(
        typed_elements(body, "array<string>"),
        lambda items, i: F.struct(items.alias("items"), i.alias("position")),
    )
    typed = F.transform(
        raw,
        lambda r: F.struct(
            F.size(r["items"]).alias("n"),
            epoch_to_date(parse_decimal(F.get(r["items"], 0)), "ms").alias("date"),
            r["position"].alias("position"),
            round_exact(parse_decimal(F.get(r["items"], 4)), 4).alias("close"),
        ),
    )
    valid = F.filter(
        typed,
        lambda t: (t["n"] >= 5) & t["date"].isNotNull() & t["close"].isNotNull(),
    )
    return F.array_sort(
        F.transform(
            valid,
            lambda t: F.struct(
                t["date"].alias("date"), t["position"].alias("position"), t["close"].alias("close")
            ),
        )
    )


def decode_klines(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Daily candle arrays to ``(fetch_id, series, request_date, fetched_at, position,
    date, close)``, one row per date per response."""
    parsed = landed(payloads, ["klines"]).select(*META, kline_elements("body").alias("els"))
    out = parsed.select(*META, F.explode(first_per_date("els")).alias("e")).select(
        "fetch_id", "series", "request_date", "fetched_at", "e.position", "e.date", "e.close"
    )
    return _dedupe(out, ["fetch_id", "position"], dedupe)


@per_context
def market_chart_elements(body: Column | str) -> Column:
    """Valid ``prices`` points of a market chart body: array<struct<position, date, price>>.

    Each point is [epoch ms, price]; the price is rounded half to even at 4 places of
    the scaled value. Points that are not two numbers, or whose time fits no date, are skipped; several points on
    one date all stay.
    """
    body = F.col(body) if isinstance(body, str) else body
    points = F.transform(
        typed_elements(body, "array<double>", "prices"),
        lambda p, i: F.struct(i.alias("position"), p.alias("p")),
    )
    valid = F.filter(
        points,
        lambda r: (F.size(r["p"]) == 2)
        & ~F.isnan(F.get(r["p"], 0))
        & ~F.isnan(F.get(r["p"], 1))
        & F.get(r["p"], 0).isNotNull()
        & F.get(r["p"], 1).isNotNull(),
    )
    typed = F.transform(
        valid,
        lambda r: F.struct(
            r["position"].alias("position"),
            epoch_to_date(F.get(r["p"], 0), "ms").alias("date"),
            round_scaled(F.get(r["p"], 1), 4).alias("price"),
        ),
    )
    return F.filter(typed, lambda r: r["date"].isNotNull())


def decode_market_chart(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Market chart responses to ``(fetch_id, series, request_date, fetched_at, position,
    date, price)``."""
    rows = landed(payloads, ["market_chart"]).select(
        *META, F.explode(market_chart_elements("body")).alias("e")
    )
    out = rows.select(
        "fetch_id", "series", "request_date", "fetched_at",
        "e.position", "e.date", "e.price",
    )
    return _dedupe(out, ["fetch_id", "position"], dedupe)


@per_context
def day_candle_elements(body: Column | str) -> Column:
    """Valid day candles: array<struct<position, date, price>>; date is the date part of
    ``candle_date_time_utc``, price the unrounded ``trade_price``."""
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.transform(
        typed_elements(body, "struct<candle_date_time_utc: string, trade_price: double>"),
        lambda c, i: F.struct(i.alias("position"), c.alias("c")),
    )
    typed = F.transform(
        parsed,
        lambda r: F.struct(
            r["position"].alias("position"),
            F.when(
                r["c"]["candle_date_time_utc"].rlike(_ISO_DATE_PREFIX),
                F.try_to_date(F.substring(r["c"]["candle_date_time_utc"], 1, 10), "yyyy-MM-dd"),
            ).alias("date"),
            F.when(~F.isnan(r["c"]["trade_price"]), r["c"]["trade_price"]).alias("price"),
        ),
    )
    return F.filter(typed, lambda r: r["date"].isNotNull() & r["price"].isNotNull())


def decode_day_candles(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Local-market day candles to ``(fetch_id, series, request_date, fetched_at, position,
    date, price)``, one row per element."""
    rows = landed(payloads, ["day_candles"]).select(
        *META, F.explode(day_candle_elements("body")).alias("e")
    )
    out = rows.select(
        "fetch_id", "series", "request_date", "fetched_at",
        "e.position", "e.date", "e.price",
    )
    return _dedupe(out, ["fetch_id", "position"], dedupe)


@per_context
def stock_sentiment_elements(body: Column | str) -> Column:
    """History points of a stock sentiment body: array<struct<position, date, score>>.

    ``x`` is epoch milliseconds (a number, fraction allowed); ``y`` is rounded half to
    even to an integer. Points whose x or y is missing or not a number are skipped.
    """
    body = F.col(body) if isinstance(body, str) else body
    points = F.transform(
        typed_elements(body, "struct<x: double, y: double>", "fear_and_greed_historical.data"),
        lambda p, i: F.struct(i.alias("position"), p.alias("p")),
    )
    valid = F.filter(
        points,
        lambda r: r["p"]["x"].isNotNull() & r["p"]["y"].isNotNull()
        # A day that no date can hold, or a score that no integer can, isn't a point.
        & epoch_to_date(r["p"]["x"], "ms").isNotNull()
        & F.rint(r["p"]["y"]).try_cast("int").isNotNull(),
    )
    return F.transform(
        valid,
        lambda r: F.struct(
            r["position"].alias("position"),
            epoch_to_date(r["p"]["x"], "ms").alias("date"),
            F.rint(r["p"]["y"]).cast("int").alias("score"),
        ),
    )


def decode_stock_sentiment(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Stock sentiment to ``(fetch_id, series, fetched_at, position, date, score)``."""
    rows = landed(payloads, ["stock_sentiment"]).select(
        *META, F.explode(stock_sentiment_elements("body")).alias("e")
    )
    out = rows.select("fetch_id", "series", "fetched_at", "e.position", "e.date", "e.score")
    return _dedupe(out, ["fetch_id", "position"], dedupe)


@per_context
def crypto_sentiment_elements(body: Column | str) -> Column:
    """Points of a crypto sentiment body: array<struct<position, date, score, classification>>.

    ``timestamp`` is epoch seconds and ``value`` an integer, both as decimal integer
    text; elements where either is missing, empty or not an integer are skipped.
    """
    body = F.col(body) if isinstance(body, str) else body
    points = F.transform(
        typed_elements(
            body, "struct<value: string, timestamp: string, value_classification: string>", "data"
        ),
        lambda p, i: F.struct(i.alias("position"), p.alias("p")),
    )
    typed = F.transform(
        points,
        lambda r: F.struct(
            r["position"].alias("position"),
            epoch_to_date(
                F.when(r["p"]["timestamp"].rlike(_INTEGER_TEXT), r["p"]["timestamp"].try_cast("long")),
                "s",
            ).alias("date"),
            F.when(r["p"]["value"].rlike(_INTEGER_TEXT), r["p"]["value"].try_cast("int")).alias("score"),
            r["p"]["value_classification"].alias("classification"),
        ),
    )
    return F.filter(typed, lambda r: r["date"].isNotNull() & r["score"].isNotNull())


def decode_crypto_sentiment(
    payloads: DataFrame, dedupe: bool = True, with_classification: bool = False
) -> DataFrame:
    """Crypto sentiment to ``(fetch_id, series, fetched_at, position, date, score)``."""
    rows = landed(payloads, ["crypto_sentiment"]).select(
        *META, F.explode(crypto_sentiment_elements("body")).alias("e")
    )
    cols = ["fetch_id", "series", "fetched_at", "e.position", "e.date", "e.score"]
    if with_classification:
        cols.append("e.classification")
    return _dedupe(rows.select(*cols), ["fetch_id", "position"], dedupe)


@per_context
def spot_price(source: Column | str, body: Column | str) -> Column:
    """Price of a spot ticker body: ``[0].trade_price`` (a JSON number) for the local
    market, ``.price`` (numeric text) for the foreign one. Zero is kept; NaN is not."""
    source = F.col(source) if isinstance(source, str) else source
    body = F.col(body) if isinstance(body, str) else body
    local = F.from_json(F.get(_elements(body), 0), "struct<trade_price: double>")["trade_price"]
    foreign = parse_decimal(F.from_json(body, "struct<price: string>")["price"])
    price = F.when(source == "spot_local", local).when(source == "spot_foreign", foreign)
    return F.when(~F.isnan(price), price)


def decode_spot_tickers(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Spot tickers to one ``(fetch_id, source, series, request_date, fetched_at, price)``
    row per fetch."""
    rows = landed(payloads, ["spot_local", "spot_foreign"]).select(
        "fetch_id", "source", "series", "request_date", "fetched_at",
        spot_price("source", "body").alias("price"),
    )
    return _dedupe(rows.where(F.col("price").isNotNull()), ["fetch_id"], dedupe)


@per_context
def settlement_price(body: Column | str) -> Column:
    """``end_pr`` of the first element of ``result.output``, commas removed, as a double."""
    body = F.col(body) if isinstance(body, str) else body
    first = F.get(_elements(body, "result.output"), 0)
    text = F.from_json(first, "struct<end_pr: string>")["end_pr"]
    return parse_decimal(F.trim(F.regexp_replace(text, ",", "")))


def decode_gold_settlements(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Daily gold settlements to ``(fetch_id, date, fetched_at, krx)``, dated by the
    request, not by any date in the body."""
    rows = (
        landed(payloads, ["gold_settlement"])
        .where(F.trim(F.col("body")) != "")
        .select(
            "fetch_id",
            F.col("request_date").alias("date"),
            "fetched_at",
            settlement_price("body").alias("krx"),
        )
        .where(F.col("krx").isNotNull())
    )
    return _dedupe(rows, ["fetch_id"], dedupe)
