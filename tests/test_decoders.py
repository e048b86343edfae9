"""Decoders on hand-written response bodies.

All bodies here are made up for the tests, shaped after the fields each decoder reads.
Every decoder is also given a failed status, an empty body, truncated text and an
empty list: each must give no rows and keep its schema.
"""

import datetime as dt

import pytest

from marketspark.sources import html, payloads as P

DAY = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
SCHEMA = ("fetch_id bigint, source string, series string, page int, request_date date, "
          "fetched_at timestamp, status int, body string")


def landed(spark, source, bodies, status=200, series="s"):
    rows = [(i + 1, source, series, 1, dt.date(2024, 1, 5), TS, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def decoded(fn, df, cols):
    return [tuple(r[c] for c in cols) for r in fn(df).orderBy("fetch_id").collect()]


def test_stock_sentiment(spark):
    body = ('{"fear_and_greed_historical":{"data":[{"x":1704067200000.0,"y":44.5},'
            '{"x":"bad","y":1},{"x":1704153600000,"y":55.5},{"y":3},{"x":1704240000000,"y":24.5},'
            '{"x":1704326400000,"y":75.5}]}}')
    got = decoded(P.decode_stock_sentiment, landed(spark, "stock_sentiment", [body]), ["position", "date", "score"])
    assert got == [(0, DAY, 44), (2, dt.date(2024, 1, 2), 56), (4, dt.date(2024, 1, 3), 24),
                   (5, dt.date(2024, 1, 4), 76)]


def test_crypto_sentiment_reads_integer_text(spark):
    body = ('{"data":[{"value":"25","timestamp":"1704067200","value_classification":"Fear"},'
            '{"value":"2.5","timestamp":"1704067200"},{"value":"30","timestamp":""},'
            '{"value":"31","timestamp":"1704153600"}]}')
    got = decoded(P.decode_crypto_sentiment, landed(spark, "crypto_sentiment", [body]), ["position", "date", "score"])
    assert got == [(0, DAY, 25), (3, dt.date(2024, 1, 2), 31)]


def test_klines_round_the_close_and_keep_the_first_of_a_date(spark):
    body = ('[[1704067200000,"1","3","0.5","2.123456","9"],[1704067200000,"1","3","0.5","9.0","9"],'
            '[1704153600000,"1"],[1704153600000,"1","3","0.5","x","9"],[1704153600000,"1","3","0.5","1.00005","9"]]')
    got = decoded(P.decode_klines, landed(spark, "klines", [body]), ["position", "date", "close"])
    assert got == [(0, DAY, 2.1235), (4, dt.date(2024, 1, 2), 1.0001)]


def test_market_chart_keeps_every_point_of_a_date(spark):
    body = '{"prices":[[1704070800000,2.123456],[1704074400000,2.00005],[1704078000000,"3"],[1]]}'
    got = decoded(P.decode_market_chart, landed(spark, "market_chart", [body]), ["position", "date", "price"])
    assert got == [(0, DAY, 2.1235), (1, DAY, 2.0)]


def test_spot_tickers(spark):
    local = landed(spark, "spot_local", ['[{"trade_price":1500.0}]', '[{"trade_price":0}]', '[]'])
    foreign = landed(spark, "spot_foreign", ['{"price":"1.25"}', '{"price":""}', '{"price":"NaN"}'])
    foreign = foreign.selectExpr("fetch_id + 10 as fetch_id", *[c for c in foreign.columns if c != "fetch_id"])
    got = decoded(P.decode_spot_tickers, local.unionByName(foreign), ["source", "price"])
    assert got == [("spot_local", 1500.0), ("spot_local", 0.0), ("spot_foreign", 1.25)]


def test_day_candles(spark):
    body = ('[{"candle_date_time_utc":"2024-01-01T00:00:00","trade_price":1500.0},'
            '{"candle_date_time_utc":"2024-02-30T00:00:00","trade_price":1.0},'
            '{"candle_date_time_utc":"2024-01-02T00:00:00","trade_price":"7"}]')
    got = decoded(P.decode_day_candles, landed(spark, "day_candles", [body]), ["position", "date", "price"])
    assert got == [(0, DAY, 1500.0)]


def test_gold_settlements_are_dated_by_the_request(spark):
    bodies = ['{"result":{"output":[{"end_pr":"86,340"},{"end_pr":"1"}]}}', '{"result":{"output":[]}}', "  "]
    got = decoded(P.decode_gold_settlements, landed(spark, "gold_settlement", bodies), ["date", "krx"])
    assert got == [(dt.date(2024, 1, 5), 86340.0)]


def test_rate_table_reads_the_exact_class_only(spark):
    body = ('<table class="rate_grid_summary"><tr><td>2000.01.01</td><td>1.00</td></tr></table>'
            '<table class="x rate_grid"><tr><th>d</th></tr><tr><td> 2024.01.02 </td><td>1,310.50</td></tr>'
            '<tr><td>x</td><td>1</td></tr><tr><td>2024.1.3</td><td>1,311.00원</td></tr></table>')
    got = decoded(html.extract_html_rate_table, landed(spark, "fx_table", [body]), ["position", "date", "rate"])
    assert got == [(0, dt.date(2024, 1, 2), 1310.5), (2, dt.date(2024, 1, 3), 1311.0)]


def test_labelled_value(spark):
    body = '<tr><th>현찰 살 때</th><td>9</td></tr><tr><th>기준 환율</th><td> 1,310.50원</td></tr>'
    got = decoded(html.extract_html_labelled_value, landed(spark, "fx_label", [body]), ["value"])
    assert got == [(1310.5,)]


def test_price_paragraph_joins_nested_tags(spark):
    body = ('<p class="px_prev"><em>1</em></p>'
            '<p class="px_now"><em><span>86</span><span>,</span><span>340.5</span></em>원</p>')
    got = decoded(html.extract_html_price, landed(spark, "gold_page", [body]), ["price"])
    assert got == [(86340.5,)]


BAD_BODIES = [None, "", "[", '{"data":[{"value":"1"', "[]", "{}", "null"]
DECODERS = [
    ("stock_sentiment", P.decode_stock_sentiment), ("crypto_sentiment", P.decode_crypto_sentiment),
    ("klines", P.decode_klines), ("market_chart", P.decode_market_chart),
    ("day_candles", P.decode_day_candles), ("spot_local", P.decode_spot_tickers),
    ("spot_foreign", P.decode_spot_tickers), ("gold_settlement", P.decode_gold_settlements),
    ("fx_table", html.extract_html_rate_table), ("fx_label", html.extract_html_labelled_value),
    ("gold_page", html.extract_html_price),
]


@pytest.mark.parametrize("source,fn", DECODERS)
def test_bad_responses_give_no_rows(spark, source, fn):
    bad = landed(spark, source, BAD_BODIES)
    failed = landed(spark, source, ['[[1704067200000,"1","3","0.5","2","9"]]'], status=500)
    expected_schema = fn(landed(spark, source, ["[]"])).schema
    out = fn(bad.unionByName(failed))
    assert out.count() == 0
    assert out.schema == expected_schema


def test_copies_of_a_response_count_once(spark):
    body = '[[1704067200000,"1","3","0.5","2.5","9"]]'
    df = landed(spark, "klines", [body])
    assert P.decode_klines(df.unionByName(df)).count() == 1


@pytest.mark.parametrize("source, fn, body", [
    ("klines", P.decode_klines, '[[99999999999999999999,"1","1","1","5"],[1704067200000,"1","1","1","7"]]'),
    ("market_chart", P.decode_market_chart, '{"prices":[[99999999999999999999,5],[1704067200000,7]]}'),
    ("crypto_sentiment", P.decode_crypto_sentiment,
     '{"data":[{"value":"5","timestamp":"999999999999999"},{"value":"7","timestamp":"1704067200"}]}'),
    ("stock_sentiment", P.decode_stock_sentiment, '{"fear_and_greed_historical":{"data":[{"x":1e22,"y":5},{"x":1704067200000,"y":7}]}}'),
])
def test_an_element_whose_time_fits_no_date_is_skipped(spark, source, fn, body):
    assert [r.date for r in fn(landed(spark, source, [body])).collect()] == [DAY]


def test_labels_split_by_tags_are_found(spark):
    page = "<tr><th>기준 <b>환율</b></th><td>1,310.50원</td></tr>"
    assert [r.value for r in html.extract_html_labelled_value(landed(spark, "fx_label", [page])).collect()] == [1310.5]
