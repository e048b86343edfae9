"""Column functions on hand-made values, including the rounding and parsing edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketspark.functions import (
    epoch_to_date,
    first_number,
    format_date,
    parse_amount,
    parse_date,
    parse_prefix_number,
    premium_percent,
    price_per_gram,
    round_exact,
    round_scaled,
    sentiment_band,
    utc_date,
)


from marketspark.functions.numbers import parse_stored


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_round_scaled_ties_go_to_even_of_the_scaled_double(spark):
    df = one_col(spark, [0.005, 0.125, 1.015, 2.665, 2.675, -0.001], "double")
    got = [r[0] for r in df.select(round_scaled("x", 2)).collect()]
    assert got == [0.0, 0.12, 1.01, 2.66, 2.68, 0.0]
    assert str(got[-1]) == "0.0"


def test_round_exact_rounds_the_binary_value(spark):
    df = one_col(spark, [0.005, 0.125, 1.015, 2.665, 2.675, -0.001], "double")
    got = [r[0] for r in df.select(round_exact("x", 2)).collect()]
    assert got == [0.01, 0.12, 1.01, 2.67, 2.67, 0.0]
    assert str(got[-1]) == "0.0"


def test_round_exact_at_four_places(spark):
    df = one_col(spark, [2.123456, 0.12345, 1.00005], "double")
    got = [r[0] for r in df.select(round_exact("x", 4)).collect()]
    assert got == [round(2.123456, 4), round(0.12345, 4), round(1.00005, 4)]


def test_premiums_of_the_stored_tables(spark):
    df = spark.createDataFrame(
        [(168280000.0, 111166.01, 1417.0, 193025.29, 4260.7998046875)],
        "local double, foreign double, fx double, krx double, ounce double")
    row = df.select(
        round_exact(premium_percent("local", "foreign", "fx"), 2).alias("coin"),
        round_exact(premium_percent(F.col("krx"), F.col("ounce") / 31.1035, F.col("fx")), 2).alias("gold"),
        price_per_gram("ounce", "fx").alias("per_gram"),
    ).first()
    assert row.coin == 6.83
    assert row.gold == -0.56
    assert row.per_gram == pytest.approx(4260.7998046875 / 31.1035 * 1417.0)


def test_premium_is_null_for_a_zero_or_missing_divisor(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0), (1.0, None, 3.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(premium_percent("a", "b", "c")).collect()] == [None, None]


def test_sentiment_bands_at_their_edges(spark):
    df = one_col(spark, [0, 24, 25, 44, 45, 55, 56, 75, 76, 100, -5, 140, None], "int")
    got = [tuple(r[0]) if r[0] is not None else None
           for r in df.select(sentiment_band("x")).collect()]
    labels = [g[0] for g in got]
    assert labels == ["Extreme Fear", "Extreme Fear", "Fear", "Fear", "Neutral", "Neutral", "Greed",
                      "Greed", "Extreme Greed", "Extreme Greed", "Extreme Fear", "Extreme Greed", None]
    assert got[0] == ("Extreme Fear", "극도의 공포", "#dc2626")
    assert got[8] == ("Extreme Greed", "극도의 탐욕", "#15803d")
    assert got[-1] == (None, None, None)


def test_prefix_numbers_truncate_for_integers(spark):
    df = one_col(spark, ["45.9", "12abc", "0", "abc", "", " -3.5x", "NaN", None], "string")
    got = df.select(parse_prefix_number("x", as_int=True), parse_prefix_number("x")).collect()
    assert [r[0] for r in got] == [45, 12, 0, None, None, -3, None, None]
    assert [r[1] for r in got] == [45.9, 12.0, 0.0, None, None, -3.5, None, None]


def test_amounts_drop_separators_and_currency(spark):
    df = one_col(spark, [" 1,310.50원", "\t86,340 ", "NaN", "Infinity", "1d", "", "abc", None], "string")
    got = [r[0] for r in df.select(parse_amount("x")).collect()]
    assert got == [1310.5, 86340.0, None, None, None, None, None, None]


def test_first_number_takes_the_first_run(spark):
    df = one_col(spark, ["<em>86</em>,340.5원", "price 1,234.5 and 7", ".", "1.2.3", "none"], "string")
    got = [r[0] for r in df.select(first_number(F.regexp_replace("x", "<[^>]+>", ""))).collect()]
    assert got == [86340.5, 1234.5, None, None, None]


def test_dates_parse_strictly(spark):
    texts = ["2024-01-02", " 2024-01-02\r", "2024-01-02T10:11:12", "2024.1.2", "2024.01.02",
             "2024-02-30", "2024-1-2", "02/01/2024", "2024-01-02T25:00:00", "", None]
    df = one_col(spark, texts, "string")
    got = [r[0] for r in df.select(parse_date("x")).collect()]
    d = dt.date(2024, 1, 2)
    assert got == [d, d, d, d, d, None, None, None, None, None, None]


def test_epoch_days_are_utc_and_floor_before_1970(spark):
    df = spark.createDataFrame([(1704067200000.0, 1704067200), (1704153599999.9, 1704153599),
                                (-1.0, -1)], "ms double, s long")
    got = df.select(epoch_to_date("ms", "ms"), epoch_to_date("s", "s")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
        (dt.date(2024, 1, 1), dt.date(2024, 1, 1)),
        (dt.date(1969, 12, 31), dt.date(1969, 12, 31)),
    ]


def test_utc_date_ignores_the_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_date_formats(spark):
    df = one_col(spark, [dt.date(2024, 1, 31)], "date")
    row = df.select(format_date("x", "iso"), format_date("x", "compact"), format_date("x", "epoch_ms")).first()
    assert tuple(row) == ("2024-01-31", "20240131", 1706659200000)


def test_expression_builders_are_reused_within_a_context(spark):
    from marketspark.sources.payloads import kline_elements

    assert kline_elements("body") is kline_elements("body")
    assert kline_elements("body") is not kline_elements("other")


def test_numbers_too_long_for_a_double_are_null(spark):
    df = one_col(spark, ["9" * 400, "1.6828E8", "12"], "string")
    assert [tuple(r) for r in df.select(parse_amount("x"), parse_stored("x")).collect()] == [
        (None, None), (None, 168280000.0), (12.0, 12.0)]


def test_days_outside_the_calendar_are_null(spark):
    df = one_col(spark, [1e22, -1e22, float("nan"), 253402300799999.0, 253402300800000.0], "double")
    assert [r[0] for r in df.select(epoch_to_date("x")).collect()] == [None, None, None, dt.date(9999, 12, 31), None]
