"""Runnable jobs: each takes a Spark session and a folder of input tables.

``root`` holds one Parquet dataset per table (``payloads``, ``bars``, ``quotes``,
``holidays``, ``asset_symbols``, ``stored_closes``, ``legacy_panels``, ``csv_lines``,
``stock_csv_lines``, ``gold_payloads``), named ``<table>.parquet``. Every job returns a
DataFrame; jobs that maintain stored tables write them under the session's checkpoint
folder (see ``work_root``) and return the table as read back. Parameters are fixed here so
runs are repeatable; the functions they call take them as arguments.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions import (
    utc_date,
    first_number,
    format_date,
    parse_amount,
    parse_date,
    parse_prefix_number,
    round_exact,
    round_scaled,
    sentiment_band,
)
from marketspark.operators import align, calendar, columns, dedup, filters, sets
from marketspark.plans import (
    audits, dashboard, history, maintenance, monitoring, panels, peers, premiums, refresh, regimes, spreads, upkeep)
from marketspark.sources import bars as bar_source
from marketspark.sources import csv as csv_source
from marketspark.sources import html, pages, payloads as payload_source, tables, validation
from marketspark.streaming import jobs as streaming
from marketspark.streaming import live

RUN_DATE = dt.date(2026, 12, 30)
GOLD_SPOT_DATE = dt.date(2024, 12, 15)
AS_OF = dt.datetime(2025, 1, 4, 12, 0, tzinfo=dt.timezone.utc)
CHART_PERIOD = 365
WINDOW_PERIOD = 90
RANGE = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
LAST_N = 5
LAST_RUN = dt.datetime(2026, 12, 31, 12, tzinfo=dt.timezone.utc)
MAX_SILENCE = dt.timedelta(hours=48)
PERCENTILES = [1, 5, 25, 50, 75, 95, 99]
HOT_LOCAL, HOT_FOREIGN = "KRW-AXC", "AXCUSDT"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def scratch(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the session's shared work root."""
    return os.path.join(tables.work_root(spark), "jobs", job, uuid.uuid4().hex)


# Projections and filters -------------------------------------------------------------

def rename_present_job(spark, root):
    """Rename the legacy score and two price columns of the stored panels that exist."""
    mapping = {"fear_greed_value": "crypto_fear_greed", "price_axc_price": "axc",
               "price_brn_price": "brn", "price_zzz_price": "zzz"}
    return columns.rename_present(read(spark, root, "legacy_panels"), mapping)


def select_present_job(spark, root):
    """Keep date, book, the dmt price and the score of the stored panels."""
    order = ["date", "book", "price_dmt_price", "price_eth_price", "fear_greed_value"]
    return columns.select_present(read(spark, root, "legacy_panels"), order)


def clean_numeric_job(spark, root):
    """Stored closes rounded to two places, rows with a missing field dropped."""
    return filters.clean_numeric(read(spark, root, "stored_closes"), "value", 2)


def filter_run_date_job(spark, root):
    return filters.filter_run_date(read(spark, root, "stored_closes"), RUN_DATE)


def filter_date_range_job(spark, root):
    return filters.filter_date_range(read(spark, root, "stored_closes"), *RANGE)


def trailing_window_job(spark, root):
    return filters.trailing_window(read(spark, root, "stored_closes"), WINDOW_PERIOD, AS_OF)


def to_points_job(spark, root):
    """Chart points of the price cells of exported price files."""
    rows = csv_source.scan_csv_lenient(read(spark, root, "csv_lines"))
    rows = rows.where(F.col("file").endswith("_price.csv") & (F.col("field") == "price"))
    return filters.to_points(rows, "date_text", "value_text").select("file", "line_no", "epoch_ms", "value")


def select_series_job(spark, root):
    on = ["price_axc_price", "price_cyl_price", "fear_greed_value"]
    return columns.select_series(read(spark, root, "legacy_panels"), on, ["book", "date"])


def require_rate_job(spark, root):
    q = read(spark, root, "quotes").where((F.col("asset") == "USDKRW") & (F.col("venue") == "fx"))
    return filters.require_rate(q, "value")


def sort_by_date_job(spark, root):
    order = ["date", "written_at", F.col("value").asc_nulls_last()]
    return dedup.sort_by_date(read(spark, root, "stored_closes"), ["series"], order)


# Decoders -----------------------------------------------------------------------------

def decode_spot_tickers_job(spark, root):
    return payload_source.decode_spot_tickers(read(spark, root, "payloads"))


def decode_day_candles_job(spark, root):
    return payload_source.decode_day_candles(read(spark, root, "payloads"))


def decode_gold_settlements_job(spark, root):
    return payload_source.decode_gold_settlements(read(spark, root, "payloads"))


def extract_html_rate_table_job(spark, root):
    return html.extract_html_rate_table(read(spark, root, "payloads"), "rate_grid")


def extract_html_labelled_value_job(spark, root):
    return html.extract_html_labelled_value(read(spark, root, "payloads"), "기준 환율")


def extract_html_price_job(spark, root):
    return html.extract_html_price(read(spark, root, "payloads"), "p", "px_now")


def decode_close_bars_job(spark, root):
    return bar_source.decode_close_bars(read(spark, root, "bars"))


def decode_stock_sentiment_job(spark, root):
    return payload_source.decode_stock_sentiment(read(spark, root, "payloads"))


def decode_crypto_sentiment_job(spark, root):
    return payload_source.decode_crypto_sentiment(read(spark, root, "payloads"))


def decode_klines_job(spark, root):
    return payload_source.decode_klines(read(spark, root, "payloads"))


def decode_market_chart_job(spark, root):
    return payload_source.decode_market_chart(read(spark, root, "payloads"))


def assemble_pages_job(spark, root):
    return pages.assemble_pages(read(spark, root, "payloads"), history.START)


def payload_validation_job(spark, root):
    """Counts per source and series; the non-ok fetches are written to a quarantine.

    Bodies are read once: each fetch is classified into a staged table that keeps the
    body of bad fetches only, and both outputs come from it.
    """
    base = scratch(spark, "payload_validation")
    staged_path, quarantine_path = os.path.join(base, "classified"), os.path.join(base, "quarantine")
    p = read(spark, root, "payloads")
    cls = validation.payload_class()
    p.select("fetch_id", "source", "series", "request_date", "fetched_at", "status",
             cls.alias("class"), F.when(cls != "ok", F.col("body")).alias("body")
             ).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path).dropDuplicates(["fetch_id"])
    validation.quarantine(staged).write.parquet(quarantine_path)
    return validation.validation_counts(staged)


# Histories ------------------------------------------------------------------------------

def fx_rate_history_job(spark, root):
    return history.fx_rate_history(read(spark, root, "payloads"))


def gold_local_history_job(spark, root):
    return history.gold_local_history(read(spark, root, "payloads"))


def coin_price_history_job(spark, root):
    """Daily coin prices, written as one price series per asset."""
    prices = history.coin_price_history(read(spark, root, "payloads"), read(spark, root, "asset_symbols"))
    path = os.path.join(scratch(spark, "coin_price_history"), "coin_prices")
    prices.repartition("asset").sortWithinPartitions("asset", "date").write.partitionBy(
        "asset").mode("overwrite").parquet(path)
    return spark.read.schema(prices.schema).parquet(path).select("asset", "date", "price", "source")


def crypto_sentiment_table_job(spark, root):
    table = history.crypto_sentiment_table(read(spark, root, "payloads"))
    path = os.path.join(scratch(spark, "crypto_sentiment_table"), "crypto_sentiment")
    tables.write_snapshot(table, path)
    return spark.read.parquet(path)


# Alignment and sources --------------------------------------------------------------------

ALIGNED = {"nasdaq": "tcx", "sp500": "brd", "volatility": "vlt", "gold_usd": "gld", "usd_krw": "krw"}


def _closes_long(spark, root):
    closes = bar_source.decode_close_bars(read(spark, root, "bars"), tickers=list(bar_source.SERIES_NAMES))
    return closes.withColumnRenamed("close", "value")


def align_outer_job(spark, root):
    return align.align_outer(_closes_long(spark, root), ALIGNED).select("date", *ALIGNED.values())


def align_inner_job(spark, root):
    return align.align_inner(_closes_long(spark, root), ALIGNED).select("date", *ALIGNED.values())


def clip_to_anchor_job(spark, root):
    """Foreign closes of each coin on or after the first date of its local series."""
    p = read(spark, root, "payloads")
    local = payload_source.decode_day_candles(p.where(F.col("series").startswith("KRW-")), dedupe=False)
    anchors = align.first_dates(local, ["series"]).select(
        F.concat(F.substring("series", 5, 1 << 20), F.lit("USDT")).alias("series"), "anchor_date"
    )
    klines = payload_source.decode_klines(p)
    return align.clip_to_anchor(klines, anchors, ["series"])


def map_symbols_job(spark, root):
    p = read(spark, root, "payloads")
    symbols = read(spark, root, "asset_symbols")
    assets = symbols.select("asset").unionByName(
        p.where(F.col("source") == "market_chart").select(F.col("series").alias("asset"))
    )
    return align.map_symbols(assets, symbols, "spot_usdt")


def prefer_source_job(spark, root):
    p = read(spark, root, "payloads")
    symbols = align.exchange_symbols(read(spark, root, "asset_symbols"), "spot_usdt")
    kl = payload_source.decode_klines(p).join(symbols, F.col("series") == F.col("symbol")).select(
        "asset", F.lit("klines").alias("source"), "fetch_id", "position", "date",
        F.col("close").alias("value"))
    mc = payload_source.decode_market_chart(p).select(
        F.col("series").alias("asset"), F.lit("market_chart").alias("source"), "fetch_id",
        "position", "date", F.col("price").alias("value"))
    return align.prefer_source(kl.unionByName(mc), ["klines", "market_chart"])


def quote_with_fallback_job(spark, root):
    quotes = read(spark, root, "quotes")
    days = quotes.select(F.col("ts")).select(utc_date("ts").alias("date"))
    spot = align.latest_quotes(quotes.where((F.col("asset") == "USDKRW") & (F.col("venue") == "fx")))
    spot = spot.select("date", F.col("value").alias("rate"))
    closes = bar_source.decode_close_bars(read(spark, root, "bars"), tickers=["KRW=X"])
    closes = closes.where(F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") != 0))
    return align.quote_with_fallback(days, spot, closes.select("date", "close"), 5)


def require_all_inputs_job(spark, root):
    return align.require_all_inputs(read(spark, root, "quotes"), "asset", "venue", ["local", "foreign"])


def append_batches_job(spark, root):
    stored = read(spark, root, "stored_closes").select("series", "date", "value", "written_at")
    decoded = payload_source.decode_klines(read(spark, root, "payloads")).select(
        "series", "date", F.col("close").alias("value"), "fetch_id")
    return sets.append_batches([stored, decoded]).select("series", "date", "value", "written_at", "fetch_id")


def last_n_periods_job(spark, root):
    order = [F.desc("date"), F.desc("written_at"), F.col("value").desc_nulls_last()]
    return dedup.last_n_periods(read(spark, root, "stored_closes"), ["series"], order, LAST_N)


# Panels and premiums --------------------------------------------------------------------------

def _write_and_read(spark, df, job, name):
    path = os.path.join(scratch(spark, job), name)
    tables.write_snapshot(df, path)
    return spark.read.parquet(path) if tables.table_exists(spark, path) else df.limit(0)


def stock_panel_job(spark, root):
    panel = panels.stock_panel(read(spark, root, "bars"), read(spark, root, "payloads"))
    return _write_and_read(spark, panel, "stock_panel", "stock")


def coin_panel_job(spark, root):
    panel = panels.coin_panel(read(spark, root, "payloads"), read(spark, root, "asset_symbols"))
    return _write_and_read(spark, panel, "coin_panel", "coin")


def _stored_volatility(spark, root):
    return read(spark, root, "stored_closes").where(F.col("series") == panels.VOLATILITY_TICKER).select(
        "date", F.col("value").alias("close_price"), "written_at")


def volatility_refresh_job(spark, root):
    """The volatility table after the run date's upsert, written and read back."""
    vol = panels.volatility_refresh(read(spark, root, "bars"), _stored_volatility(spark, root), RUN_DATE)
    return _write_and_read(spark, vol, "volatility_refresh", "volatility")


def coin_premium_history_job(spark, root):
    df = premiums.coin_premium_history(read(spark, root, "payloads"), read(spark, root, "bars"), 200,
                                       HOT_LOCAL, HOT_FOREIGN)
    return _write_and_read(spark, df, "coin_premium_history", "coin_premium")


def coin_premium_spot_job(spark, root):
    df = premiums.coin_premium_spot(read(spark, root, "quotes"), read(spark, root, "bars"), RUN_DATE)
    path = os.path.join(scratch(spark, "coin_premium_spot"), "coin_premium")
    return tables.upsert_table(spark, path, df, ["asset", "date"], partition_by=None)


def gold_premium_history_job(spark, root):
    df = premiums.gold_premium_history(read(spark, root, "payloads"), read(spark, root, "bars"),
                                       history.START, RUN_DATE)
    path = os.path.join(scratch(spark, "gold_premium_history"), "gold_premium")
    return tables.upsert_table(spark, path, df, ["date"], partition_by=None)


def gold_premium_spot_job(spark, root):
    df = premiums.gold_premium_spot(read(spark, root, "payloads"), read(spark, root, "bars"), GOLD_SPOT_DATE)
    path = os.path.join(scratch(spark, "gold_premium_spot"), "gold_premium")
    return tables.upsert_table(spark, path, df, ["date"], partition_by=None)


def premium_with_sentiment_job(spark, root):
    """The daily coin premium and the crypto sentiment band of that day."""
    return premiums.premium_with_sentiment(read(spark, root, "payloads"), read(spark, root, "bars"))


# Maintenance ------------------------------------------------------------------------------------

def _write_books(spark, panel, path):
    """One panel per book, its files in date order."""
    panel.repartitionByRange("book", "date").sortWithinPartitions("book", "date").write.partitionBy("book").parquet(path)
    return spark.read.schema(panel.schema).parquet(path).select(*panel.columns)


def consolidate_panels_job(spark, root):
    """One wide coin panel per book from its exported price and sentiment files."""
    panel = maintenance.consolidate_panels(read(spark, root, "csv_lines"))
    return _write_books(spark, panel, os.path.join(scratch(spark, "consolidate_panels"), "coin_panels"))


def consolidate_stock_panels_job(spark, root):
    """One wide stock panel per book from its exported index and sentiment files."""
    panel = maintenance.consolidate_panels(read(spark, root, "stock_csv_lines"), maintenance.STOCK_EXPORT_COLUMNS)
    return _write_books(spark, panel, os.path.join(scratch(spark, "consolidate_stock_panels"), "stock_panels"))


def refetch_list_job(spark, root):
    """Requested pages without a usable response."""
    return monitoring.refetch_list(read(spark, root, "payloads"))


def migrate_legacy_panel_job(spark, root):
    migrated = maintenance.migrate_legacy_panel(read(spark, root, "legacy_panels"))
    path = os.path.join(scratch(spark, "migrate_legacy_panel"), "coin_panel")
    migrated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drop_classification_job(spark, root):
    dropped = maintenance.drop_classification(read(spark, root, "legacy_panels"))
    path = os.path.join(scratch(spark, "drop_classification"), "coin_panel")
    dropped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reductions ----------------------------------------------------------------------------------------

def dedup_keep_last_job(spark, root):
    return dedup.dedup_keep_last(read(spark, root, "stored_closes"), ["series", "date"],
                                 ["written_at"], ["value"])


def dedup_keep_first_job(spark, root):
    rows = payload_source.decode_klines(read(spark, root, "payloads"), dedupe=False)
    first = dedup.first_by(rows, ["series", "date"], ["fetched_at", "fetch_id", "position"], ["close", "fetch_id"])
    return first.select("series", "date", "close", "fetch_id")


def latest_valid_job(spark, root):
    rows = read(spark, root, "legacy_panels").select("book", "date", F.col("fear_greed_value").alias("score"))
    return dedup.latest_valid(rows, ["book"], "score")


def last_close_job(spark, root):
    return dedup.last_close(read(spark, root, "bars"))


def series_extent_job(spark, root):
    return dedup.series_extent(read(spark, root, "stored_closes"), ["series"])


# Calendar and quality ------------------------------------------------------------------------------

def forward_fill_job(spark, root):
    return calendar.forward_fill(align_outer_job(spark, root), list(ALIGNED.values()))


def align_to_calendar_job(spark, root):
    closes = bar_source.decode_close_bars(read(spark, root, "bars"))
    return calendar.align_to_calendar(closes, read(spark, root, "holidays"), ["series"], "close")


def check_calendar_job(spark, root):
    bars = read(spark, root, "bars").select("ticker", utc_date("ts").alias("date"))
    return calendar.check_calendar(bars, read(spark, root, "holidays"), ["ticker"])


def check_values_job(spark, root):
    return calendar.check_values(
        read(spark, root, "legacy_panels"), ["book"], ["fear_greed_value"],
        ["price_axc_price", "price_brn_price", "price_cyl_price", "price_dmt_price"])


def calendar_spine_job(spark, root):
    extent = dedup.series_extent(read(spark, root, "stored_closes"), ["series"])
    return calendar.calendar_spine(extent, ["series"])


# Refresh and streaming ------------------------------------------------------------------------------

def refresh_all_full_job(spark, root):
    out = scratch(spark, "refresh_all_full")
    return refresh.refresh_all_full(spark, read(spark, root, "payloads"), read(spark, root, "bars"),
                                    read(spark, root, "asset_symbols"), out, RUN_DATE)


def refresh_all_daily_job(spark, root):
    """Full refresh for the day before, then the run date's daily upsert."""
    out = scratch(spark, "refresh_all_daily")
    p, b, s = read(spark, root, "payloads"), read(spark, root, "bars"), read(spark, root, "asset_symbols")
    refresh.refresh_all_full(spark, p, b, s, out, RUN_DATE - dt.timedelta(days=1))
    return refresh.refresh_all_daily(spark, p, b, read(spark, root, "quotes"), s, out, RUN_DATE)


def incremental_refresh_stream_job(spark, root, lookback_days: int = 7):
    base = scratch(spark, "incremental_refresh_stream")
    table, checkpoint = os.path.join(base, "prices"), os.path.join(base, "checkpoint")
    stream = streaming.read_table_stream(spark, root, "payloads")
    streaming.run_to_completion(streaming.incremental_refresh(stream, table, checkpoint, lookback_days))
    return streaming.read_table(spark, table, ["source", "series", "date", "value", "fetched_at"],
                                "source string, series string, date date, value double, fetched_at timestamp")


def stream_decode_payloads_job(spark, root):
    base = scratch(spark, "stream_decode_payloads")
    table, quarantine = os.path.join(base, "decoded"), os.path.join(base, "quarantine")
    stream = streaming.read_table_stream(spark, root, "payloads")
    streaming.run_to_completion(
        streaming.stream_decode_payloads(stream, table, quarantine, os.path.join(base, "checkpoint")))
    return streaming.read_table(
        spark, table, ["fetch_id", "position", "source", "series", "fetched_at", "date", "value"],
        "fetch_id bigint, position int, source string, series string, fetched_at timestamp, "
        "date date, value double")


# Dashboard ------------------------------------------------------------------------------------------

def sentiment_cards_job(spark, root):
    p = read(spark, root, "payloads")
    stock = history.daily_stock_sentiment(p).where(F.col("date") >= F.lit(history.START))
    crypto = history.daily_crypto_sentiment(p)
    return dashboard.sentiment_cards(spark, {"stock": stock, "crypto": crypto})


def chart_stock_view_job(spark, root):
    b, p = read(spark, root, "bars"), read(spark, root, "payloads")
    stock = panels.stock_panel(b, p)
    vol = panels.volatility_refresh(b, _stored_volatility(spark, root), RUN_DATE)
    return dashboard.chart_points(
        [(stock, {"nasdaq": "nasdaq", "sp500": "sp500", "fear_greed": "fear_greed"}),
         (vol, {"close_price": "close_price"})], CHART_PERIOD, AS_OF)


def chart_crypto_view_job(spark, root):
    coin = panels.coin_panel(read(spark, root, "payloads"), read(spark, root, "asset_symbols"))
    cols = ["crypto_fear_greed", "axc", "brn", "cyl", "dmt"]
    return dashboard.chart_points([(coin, {c: c for c in cols})], CHART_PERIOD, AS_OF)


def chart_premium_view_job(spark, root):
    p, b = read(spark, root, "payloads"), read(spark, root, "bars")
    coin = premiums.coin_premium_history(p, b)
    gold = premiums.gold_premium_history(p, b, history.START, RUN_DATE)
    return dashboard.chart_points(
        [(coin, {"premium_percent": "coin_premium"}), (gold, {"premium_percent": "gold_premium"})],
        CHART_PERIOD, AS_OF)


# Stored series tables -----------------------------------------------------------------------------

def upsert_table_job(spark, root):
    """Upsert the newest decoded candle closes into a copy of the stored series table."""
    path = os.path.join(scratch(spark, "upsert_table"), "closes")
    stored = read(spark, root, "stored_closes")
    tables.upsert_table(spark, path, stored, ["series", "date"],
                        incoming_order=["written_at", "value"])
    rows = payload_source.decode_klines(read(spark, root, "payloads"), dedupe=False)
    incoming = dedup.last_by(
        rows.select(
            F.regexp_replace(F.lower("series"), "usdt$", "").alias("series"), "date",
            F.col("close").alias("value"), F.col("fetched_at").alias("written_at"),
            "fetch_id", "position"),
        ["series", "date"], ["written_at", "fetch_id", "position"], ["value", "written_at"])
    return tables.upsert_table(spark, path, incoming.select("series", "date", "value", "written_at"),
                               ["series", "date"])


def write_snapshot_job(spark, root):
    path = os.path.join(scratch(spark, "write_snapshot"), "closes")
    tables.write_snapshot(read(spark, root, "stored_closes"), path)
    return spark.read.parquet(path)


# Scalar functions ----------------------------------------------------------------------------------

def parse_date_text_job(spark, root):
    rows = csv_source.scan_csv_lenient(read(spark, root, "csv_lines"))
    firsts = rows.select("file", "line_no", "date_text").dropDuplicates(["file", "line_no"])
    return firsts.select("file", "line_no", "date_text", parse_date("date_text").alias("date"))


def format_date_job(spark, root):
    dates = read(spark, root, "stored_closes").select("date").distinct()
    return dates.select("date", format_date("date", "iso").alias("iso"),
                        format_date("date", "compact").alias("compact"),
                        format_date("date", "epoch_ms").alias("epoch_ms"))


def parse_amount_job(spark, root):
    rows = csv_source.scan_csv_lenient(read(spark, root, "csv_lines"))
    return rows.select("file", "line_no", "field", "value_text", parse_amount("value_text").alias("amount"))


def parse_prefix_number_job(spark, root):
    rows = csv_source.scan_csv_lenient(read(spark, root, "csv_lines"))
    return rows.select("file", "line_no", "field", "value_text",
                       parse_prefix_number("value_text", as_int=True).alias("as_int"),
                       parse_prefix_number("value_text").alias("as_double"))


def first_number_job(spark, root):
    return read(spark, root, "csv_lines").select("file", "line_no", first_number("text").alias("number"))


def round_half_even_job(spark, root):
    q = read(spark, root, "quotes").where(F.col("value").isNotNull() & ~F.isnan("value"))
    return q.select("quote_id", "value", round_scaled("value", 2).alias("r2"), round_scaled("value", 4).alias("r4"))


def round_exact_decimal_job(spark, root):
    q = read(spark, root, "quotes").where(F.col("value").isNotNull() & ~F.isnan("value"))
    return q.select("quote_id", "value", round_exact("value", 2).alias("r2"))


def sentiment_band_job(spark, root):
    scores = read(spark, root, "legacy_panels").select(F.col("fear_greed_value").alias("score")).distinct()
    band = sentiment_band("score")
    return scores.select("score", band["label"].alias("label"), band["label_ko"].alias("label_ko"),
                         band["color"].alias("color"))


# CSV ---------------------------------------------------------------------------------------------------

def scan_csv_lenient_job(spark, root):
    return csv_source.scan_csv_lenient(read(spark, root, "csv_lines"))


def scan_catalog_job(spark, root):
    return csv_source.scan_catalog(read(spark, root, "csv_lines"))


# Monitoring ------------------------------------------------------------------------------------------

def coin_premium_by_coin_job(spark, root):
    """Daily premium of every coin that trades on both markets, over the whole history."""
    return monitoring.coin_premium_by_coin(read(spark, root, "payloads"), read(spark, root, "bars"))


def premium_with_sentiment_by_coin_job(spark, root):
    """Every coin's daily cross-market premium with that day's crypto sentiment band."""
    return monitoring.premium_with_sentiment_by_coin(read(spark, root, "payloads"), read(spark, root, "bars"))


def premium_summary_job(spark, root):
    """Monthly count, mean, least and greatest daily premium per coin."""
    return monitoring.premium_summary(coin_premium_by_coin_job(spark, root))


def premium_outliers_job(spark, root):
    """Days where a coin's premium leaves its trailing 30-day band by over three deviations."""
    return monitoring.premium_outliers(coin_premium_by_coin_job(spark, root))


def series_gaps_job(spark, root):
    """Runs of missing trading days per downloaded ticker."""
    bars = read(spark, root, "bars").select("ticker", utc_date("ts").alias("date"))
    return monitoring.series_gaps(bars, read(spark, root, "holidays"), ["ticker"])


def landing_lag_job(spark, root):
    """Landing delays of responses per source."""
    return monitoring.landing_lag(read(spark, root, "payloads"))


def bar_revisions_job(spark, root):
    """Revised and repeated downloaded bars per ticker."""
    return monitoring.bar_revisions(read(spark, root, "bars"))


# Looking back ----------------------------------------------------------------------------------------

def daily_run_audit_job(spark, root):
    """Prices that daily runs stored for their own day, against those that later runs settled on."""
    return audits.daily_run_audit(read(spark, root, "payloads"))


def gold_premium_audit_job(spark, root):
    """Gold premiums as each day's run saw them, against those of settlement prices."""
    return audits.gold_premium_audit(read(spark, root, "gold_payloads"), read(spark, root, "bars"))


def intraday_premium_job(spark, root):
    """Premium of every local quote at its moment, for all coins and gold."""
    return audits.intraday_premium(read(spark, root, "quotes"))


def sentiment_forward_returns_job(spark, root):
    """Returns of coins and stock indices 7, 28 and 91 days after each sentiment band."""
    return audits.sentiment_forward_returns(
        read(spark, root, "payloads"), read(spark, root, "bars"), read(spark, root, "asset_symbols"))


# Kept current ----------------------------------------------------------------------------------------

def live_premium_stream_job(spark, root):
    """The premium table that follows landed spot prices and exchange rates."""
    base = scratch(spark, "live_premium_stream")
    readings, premium_table = os.path.join(base, "readings"), os.path.join(base, "premiums")
    stream = streaming.read_table_stream(spark, root, "payloads")
    streaming.run_to_completion(live.live_premiums(
        stream, read(spark, root, "bars"), readings, premium_table, os.path.join(base, "checkpoint")))
    return streaming.read_table(
        spark, premium_table, ["asset", "date", "local_price_krw", "foreign_price_usd", "usd_krw_rate", "premium_percent"],
        "asset string, date date, local_price_krw double, foreign_price_usd double, usd_krw_rate double, premium_percent double")


def source_outages_job(spark, root):
    """Times in which a series landed no usable response, from a stream of all responses."""
    base = scratch(spark, "source_outages")
    fetches, summaries, alarms = (os.path.join(base, t) for t in ("fetches", "summaries", "alarms"))
    stream = streaming.read_table_stream(spark, root, "payloads")
    streaming.run_to_completion(live.watch_sources(stream, fetches, summaries, alarms, os.path.join(base, "checkpoint"), MAX_SILENCE))
    known = live.slot_summaries(live.landed_fetches(read(spark, root, "payloads").limit(0), MAX_SILENCE))
    return live.outages(tables.read_or_empty(spark, summaries, known), MAX_SILENCE)


def refresh_changed_premiums_job(spark, root):
    """Premiums that were added or changed by what landed after the last run."""
    base = scratch(spark, "refresh_changed_premiums")
    stored = os.path.join(base, "readings"), os.path.join(base, "premiums")
    payloads, bars = read(spark, root, "payloads"), read(spark, root, "bars")
    fetched, loaded = F.col("fetched_at") <= F.lit(LAST_RUN), F.col("loaded_at") <= F.lit(LAST_RUN)
    upkeep.refresh_changed_premiums(spark, payloads.where(fetched), bars.where(loaded), *stored)
    return upkeep.refresh_changed_premiums(spark, payloads.where(~fetched), bars.where(~loaded), *stored)


def price_versions_job(spark, root):
    """Every version of each daily price, written by source."""
    versions = upkeep.price_versions(read(spark, root, "payloads"))
    path = os.path.join(scratch(spark, "price_versions"), "versions")
    versions.repartitionByRange("source", "series", "date").write.partitionBy("source").parquet(path)
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


# Distributions and comparisons ------------------------------------------------------------------------

def premium_percentiles_job(spark, root):
    """Percentiles of every asset's premiums, from a stored summary per asset and day."""
    path = os.path.join(scratch(spark, "premium_percentiles"), "summaries")
    days = spreads.daily_summaries(intraday_premium_job(spark, root))
    return spreads.premium_percentiles(tables.upsert_table(spark, path, days, ["asset", "date"]), PERCENTILES)


def premium_episodes_job(spark, root):
    """Episodes of high premium per asset."""
    return spreads.premium_episodes(intraday_premium_job(spark, root))


def premium_regimes_job(spark, root):
    """The levels that the daily premium of every coin and of gold kept, and their shifts."""
    coins = coin_premium_by_coin_job(spark, root).withColumnRenamed("coin", "asset")
    gold = premiums.gold_premium_history(read(spark, root, "payloads"), read(spark, root, "bars"), history.START)
    daily = coins.unionByName(gold.withColumn("asset", F.lit("GOLD")), allowMissingColumns=True)
    return regimes.premium_regimes(daily.select("asset", "date", "premium_percent"))


def coin_peers_job(spark, root):
    """For every coin, the five others whose daily returns follow its own most closely."""
    tables.work_root(spark)
    return peers.coin_peers(history.coin_price_history(read(spark, root, "payloads"), read(spark, root, "asset_symbols")))


def fallback_check_job(spark, root):
    """Cover and agreement of the fallback price source per coin."""
    return peers.fallback_check(read(spark, root, "payloads"), read(spark, root, "asset_symbols"))
