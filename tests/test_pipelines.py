"""Pipelines over hand-made rows with expected values."""

import datetime as dt

import pytest

from marketspark.functions import round_exact
from marketspark.plans.audits import intraday_premium
from marketspark.plans.maintenance import STOCK_EXPORT_COLUMNS, consolidate_panels
from marketspark.plans.panels import volatility_refresh
from marketspark.plans.premiums import gold_premium_history, gold_premium_spot
from marketspark.streaming.jobs import PAYLOAD_SCHEMA

BARS = "ticker string, ts timestamp, open double, high double, low double, close double, volume bigint, loaded_at timestamp"
DAY = dt.date(2024, 5, 6)
NOON = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)


def bar(ticker, close, days=0, loaded=0):
    ts = NOON + dt.timedelta(days=days)
    return (ticker, ts, close, close, close, close, 1, ts + dt.timedelta(hours=1 + loaded))


def payload(fetch_id, source, series, body, page=1, status=200, hours=0):
    return (fetch_id, source, series, page, DAY, NOON + dt.timedelta(hours=hours), status, body)


RATES = "<table class='rate_grid'><tr><td>2024.05.06</td><td>1,350.00</td></tr><tr><td>2024.05.03</td><td>1,340.00</td></tr></table>"


def test_gold_premiums(spark):
    payloads = spark.createDataFrame([
        payload(1, "gold_settlement", "GOLD_KRX", '{"result":{"output":[{"end_pr":"103,000"}]}}'),
        payload(2, "fx_table", "USDKRW", RATES),
        payload(3, "gold_page", "GOLD_KRX_SPOT", "<p class='px_now'>102,500</p>"),
        payload(4, "fx_label", "USDKRW", "<table><tr><th>x</th><td>1</td><th>기준 환율</th><td>1,360.00</td></tr></table>"),
    ], PAYLOAD_SCHEMA)
    bars = spark.createDataFrame([bar("GLD=F", 2300.0), bar("GLD=F", 2310.0, loaded=1), bar("GLD=F", 2200.0, -3), bar("KRW=X", 1355.0)], BARS)
    history = gold_premium_history(payloads, bars).collect()
    assert [(r.date, r.krx, r.usd, r.usd_krw_rate, r.premium_percent) for r in history] == [
        (DAY, 103000.0, 2310.0, 1350.0, round((103000 / (2310 / 31.1035 * 1350) - 1) * 100, 2))]
    spot = gold_premium_spot(payloads, bars, DAY).collect()
    assert [(r.krx, r.usd_krw_rate, r.premium_percent) for r in spot] == [
        (102500.0, 1360.0, round((102500 / (2310 / 31.1035 * 1360) - 1) * 100, 2))]
    fallback = gold_premium_spot(payloads.where("fetch_id <> 4"), bars, DAY).collect()
    assert [r.usd_krw_rate for r in fallback] == [1355.0]


def test_volatility_refresh_takes_seven_days(spark):
    bars = spark.createDataFrame([bar("^VLT", 10.0 + k, -k) for k in range(10)], BARS)
    stored = spark.createDataFrame(
        [(DAY, 99.0, NOON), (DAY - dt.timedelta(days=9), 98.0, NOON)], "date date, close_price double, written_at timestamp")
    assert volatility_refresh(bars, None, DAY).count() == 10
    got = {r.date: r.close_price for r in volatility_refresh(bars, stored, DAY).collect()}
    assert got[DAY] == 10.0 and got[DAY - dt.timedelta(days=7)] == 17.0 and got[DAY - dt.timedelta(days=9)] == 98.0
    assert DAY - dt.timedelta(days=8) not in got
    unchanged = {r.date: r.close_price for r in volatility_refresh(bars.limit(0), stored, DAY).collect()}
    assert unchanged == {DAY: 99.0, DAY - dt.timedelta(days=9): 98.0}


@pytest.mark.parametrize("places", [2, 4])
def test_exact_rounding_equals_the_language(spark, places):
    import random

    r = random.Random(places)
    values = [k / 10 ** (places + 1) for k in range(-3005, 3005, 5)] + [r.uniform(-1, 1) * 10 ** r.randint(-6, 9) for _ in range(5000)]
    values += [0.00005, 2.675, 1e300, -0.0, 4503599627370497.5]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_exact("v", places).alias("r")).collect()
    assert [(x.v, x.r) for x in rows if x.r != round(x.v, places)] == []


def test_stock_exports_give_one_panel(spark):
    files = {"exports/b/tcx_index.csv": ["date,close_price", "2024-05-06,1.5", "2024-05-06,2.5,9", "2024-02-30,3"],
             "exports/b/stock_fear_greed.csv": [" date , fear_greed_value\r", "2024-05-06,n/a", "2024-05-07,41.25"]}
    lines = [(f, n, t) for f, texts in files.items() for n, t in enumerate(texts, 1)]
    panel = consolidate_panels(spark.createDataFrame(lines, "file string, line_no int, text string"), STOCK_EXPORT_COLUMNS)
    assert panel.columns == ["book", "date", "nasdaq", "sp500", "fear_greed"]
    assert sorted(map(tuple, panel.collect())) == [("b", DAY, 2.5, None, None), ("b", dt.date(2024, 5, 7), None, None, 41.25)]


def test_premium_uses_only_quotes_known_then(spark):
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    quotes = spark.createDataFrame([
        (1, "AXC", "local", at(60), 1500.0),   # both bounds of the hour count
        (2, "AXC", "foreign", at(0), 1.0),
        (3, "USDKRW", "fx", at(60), 1000.0),
        (4, "USDKRW", "fx", at(60), 1250.0),   # the greater id wins at the same moment
        (5, "AXC", "local", at(61), 1500.0),   # its foreign price is too old
        (6, "AXC", "foreign", at(62), 2.0),
        (7, "AXC", "foreign", at(63), 0.0),    # zero isn't a price
        (8, "AXC", "local", at(63), 2600.0),
        (9, "BRN", "local", at(63), 2600.0),
    ], "quote_id long, asset string, venue string, ts timestamp, value double")
    got = {r.quote_id: (r.foreign_price, r.usd_krw_rate, r.premium_percent) for r in intraday_premium(quotes).collect()}
    assert got == {1: (1.0, 1250.0, 20.0), 8: (2.0, 1250.0, 4.0)}
    assert intraday_premium(quotes.limit(0)).isEmpty()


def test_coin_histories_keep_ids_that_look_like_numbers(spark, scratch_dir):
    from marketspark import jobs

    chart = '{"prices":[[1714953600000,5.5]]}'
    for name, bodies in (("one", [payload(1, "market_chart", "007", chart)]), ("none", [])):
        spark.createDataFrame(bodies, PAYLOAD_SCHEMA).write.parquet(f"{scratch_dir}/{name}/payloads.parquet")
        spark.createDataFrame([], "asset string, exchange string, symbol string, status string").write.parquet(
            f"{scratch_dir}/{name}/asset_symbols.parquet")
    assert [r.asset for r in jobs.coin_price_history_job(spark, f"{scratch_dir}/one").collect()] == ["007"]
    assert jobs.coin_price_history_job(spark, f"{scratch_dir}/none").collect() == []
