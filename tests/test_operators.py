"""Operators on small hand-built tables, with properties checked by hypothesis."""

import datetime as dt
from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketspark.operators import align, calendar, columns, dedup, filters, sets
from marketspark.plans.maintenance import migrate_legacy_panel
from marketspark.sources.pages import assemble_pages

DAY1, DAY2, DAY3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def long_series(spark, data):
    return spark.createDataFrame(data, "series string, date date, value double")


def test_outer_and_inner_alignment(spark):
    df = long_series(spark, [("a", DAY1, 1.0), ("a", DAY2, 2.0), ("b", DAY2, 3.0), ("b", DAY3, None)])
    cols = {"a": "a", "b": "b"}
    assert rows(align.align_outer(df, cols), "date") == [(DAY1, 1.0, None), (DAY2, 2.0, 3.0), (DAY3, None, None)]
    assert rows(align.align_inner(df, cols), "date") == [(DAY2, 2.0, 3.0)]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6),
                          st.one_of(st.none(), st.floats(-1e6, 1e6))), max_size=25))
def test_alignment_equals_chained_full_joins(spark, data):
    unique = {(s, d): v for s, d, v in data}
    long = long_series(spark, [(s, DAY1 + dt.timedelta(days=d), v) for (s, d), v in unique.items()])
    cols = {"a": "a", "b": "b", "c": "c"}
    frames = [long.where(F.col("series") == s).select("date", F.col("value").alias(s)) for s in cols]
    chained = reduce(lambda x, y: x.join(y, "date", "full"), frames)
    assert rows(align.align_outer(long, cols), "date") == rows(chained.select("date", "a", "b", "c"), "date")


def test_prefer_source_never_patches_dates(spark):
    df = spark.createDataFrame(
        [("x", "primary", DAY1), ("x", "fallback", DAY1), ("x", "fallback", DAY2), ("y", "fallback", DAY2)],
        "asset string, source string, date date")
    got = rows(align.prefer_source(df, ["primary", "fallback"]), "asset", "date")
    assert got == [("x", "primary", DAY1), ("y", "fallback", DAY2)]


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    existing = spark.createDataFrame([(DAY1, 1.0, 2.0)], "date date, a double, b double")
    incoming = spark.createDataFrame([(DAY1, 3.0, None), (DAY2, 4.0, 5.0)], "date date, a double, b double")
    got = rows(sets.upsert(existing, incoming, ["date"]), "date")
    assert got == [(DAY1, 3.0, None), (DAY2, 4.0, 5.0)]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), max_size=12),
       st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), max_size=12))
def test_upsert_is_idempotent(spark, old, new):
    schema = "date date, v int"
    existing = spark.createDataFrame([(DAY1 + dt.timedelta(days=d), v) for d, v in old], schema)
    incoming = spark.createDataFrame([(DAY1 + dt.timedelta(days=d), v) for d, v in new], schema)
    once = sets.upsert(existing, incoming, ["date"])
    twice = sets.upsert(once, incoming, ["date"])
    assert rows(once, "date") == rows(twice, "date")


def test_append_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2, 3.5)], "id int, v double")
    assert rows(sets.append_batches([a, b]), "id") == [(1, "x", None), (2, None, 3.5)]


def test_keep_last_takes_the_whole_row_with_nulls(spark):
    df = spark.createDataFrame(
        [("s", DAY1, 1.0, 1), ("s", DAY1, None, 2), ("s", DAY2, 5.0, 1), ("s", DAY2, 6.0, 1)],
        "series string, date date, value double, written int")
    got = rows(dedup.dedup_keep_last(df, ["series", "date"], ["written"], ["value"]), "date")
    assert got == [("s", DAY1, None, 2), ("s", DAY2, 6.0, 1)]


def test_latest_valid_counts_zero(spark):
    df = spark.createDataFrame([("k", DAY1, 30), ("k", DAY2, 0), ("k", DAY3, None)], "k string, date date, score int")
    assert rows(dedup.latest_valid(df, ["k"], "score"), "k") == [("k", DAY2, 0)]


def test_sort_by_date_gives_consecutive_positions(spark):
    data = [("s", DAY1 + dt.timedelta(days=i % 4), float(i)) for i in range(10)] + [("t", DAY2, None)]
    df = long_series(spark, data)
    out = dedup.sort_by_date(df, ["series"], ["date", F.col("value").asc_nulls_last()])
    got = rows(out.select("series", "position", "date", "value"), "series", "position")
    expected = sorted(data, key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))
    assert [(s, i) for s, i, _, _ in got if s == "s"] == [("s", i) for i in range(10)]
    assert [(s, d, v) for s, _, d, v in got] == expected


def test_last_n_periods(spark):
    df = long_series(spark, [("s", DAY1, 1.0), ("s", DAY2, 2.0), ("s", DAY3, 3.0), ("t", DAY1, 4.0)])
    out = dedup.last_n_periods(df, ["series"], [F.desc("date")], 2)
    assert rows(out, "series", "rank") == [("s", DAY3, 3.0, 1), ("s", DAY2, 2.0, 2), ("t", DAY1, 4.0, 1)]


def test_trailing_window_bounds(spark):
    df = spark.createDataFrame([(DAY1 + dt.timedelta(days=i),) for i in range(40)], "date date")
    noon = dt.datetime(2024, 1, 31, 12, tzinfo=dt.timezone.utc)
    midnight = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
    got = [r[0] for r in filters.trailing_window(df, 30, noon).orderBy("date").collect()]
    assert got[0] == DAY2 and got[-1] == dt.date(2024, 1, 31) and len(got) == 30
    assert filters.trailing_window(df, 30, midnight).count() == 31
    assert filters.trailing_window(df, "all").count() == 40


def test_require_rate_drops_missing_and_zero(spark):
    df = spark.createDataFrame([(1, 1400.0), (2, 0.0), (3, None), (4, float("nan"))], "id int, value double")
    assert [r[0] for r in filters.require_rate(df).collect()] == [1]


def test_quote_falls_back_to_recent_closes(spark):
    days = spark.createDataFrame([(DAY1,), (DAY3,), (dt.date(2024, 1, 20),)], "date date")
    spot = spark.createDataFrame([(DAY3, 1300.0)], "date date, rate double")
    closes = spark.createDataFrame([(dt.date(2023, 12, 28), 1290.0), (DAY2, 1295.0)], "date date, close double")
    got = rows(align.quote_with_fallback(days, spot, closes, 5), "date")
    assert got == [(DAY1, 1290.0, "close"), (DAY3, 1300.0, "spot"), (dt.date(2024, 1, 20), None, None)]


def test_required_inputs(spark):
    df = spark.createDataFrame([("a", "local"), ("a", "foreign"), ("b", "local")], "asset string, venue string")
    got = rows(align.require_all_inputs(df, "asset", "venue", ["local", "foreign"]), "venue")
    assert got == [("a", "foreign"), ("a", "local")]


def test_forward_fill_keeps_leading_gaps(spark):
    df = spark.createDataFrame([(DAY1, None), (DAY2, 1.0), (DAY3, None)], "date date, a double")
    assert rows(calendar.forward_fill(df, ["a"]), "date") == [(DAY1, None), (DAY2, 1.0), (DAY3, 1.0)]


def test_calendar_checks(spark):
    holidays = spark.createDataFrame([("US", dt.date(2024, 1, 15), "made-up holiday")],
                                     "market string, date date, name string")
    present = spark.createDataFrame(
        [("T", dt.date(2024, 1, 12)), ("T", dt.date(2024, 1, 13)), ("T", dt.date(2024, 1, 15)),
         ("T", dt.date(2024, 1, 17))], "ticker string, date date")
    got = rows(calendar.check_calendar(present, holidays, ["ticker"]), "date", "issue")
    assert got == [("T", dt.date(2024, 1, 13), "weekend"), ("T", dt.date(2024, 1, 15), "holiday"),
                   ("T", dt.date(2024, 1, 16), "missing")]


def test_migration_leaves_current_layouts_alone(spark):
    current = spark.createDataFrame([(DAY1, 1.0, "x")], "date date, axc double, extra string")
    assert migrate_legacy_panel(current).columns == ["date", "axc", "extra"]
    legacy = spark.createDataFrame([("b", DAY1, 5, 1.0, "Fear")],
                                   "book string, date date, fear_greed_value int, price_axc_price double, "
                                   "classification string")
    assert migrate_legacy_panel(legacy).columns == ["book", "date", "crypto_fear_greed_value", "axc"]
    assert columns.select_present(legacy, ["date", "nope", "book"]).columns == ["date", "book"]


def _kline_page(n_days, first_day):
    items = ",".join(f'[{(first_day + i) * 86400000},"1","1","1","1","1"]' for i in range(n_days))
    return f"[{items}]"


def test_assemble_pages_stops(spark):
    schema = ("fetch_id bigint, source string, series string, page int, request_date date, "
              "fetched_at timestamp, status int, body string")
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rd = dt.date(2024, 1, 1)
    day = 19800
    data = [
        # request A: pages of 2, 1 and 2 elements with page size 2 -> pages 1 and 2
        (1, "klines", "A", 1, rd, ts, 200, _kline_page(2, day)),
        (2, "klines", "A", 2, rd, ts, 200, _kline_page(1, day + 2)),
        (3, "klines", "A", 3, rd, ts, 200, _kline_page(2, day + 3)),
        # request B: page 2 failed -> page 1 only
        (4, "klines", "B", 1, rd, ts, 200, _kline_page(2, day)),
        (5, "klines", "B", 2, rd, ts, 500, "error"),
        (6, "klines", "B", 3, rd, ts, 200, _kline_page(2, day + 4)),
        # request C: page 1 missing -> nothing
        (7, "klines", "C", 2, rd, ts, 200, _kline_page(2, day)),
    ]
    df = spark.createDataFrame(data, schema)
    got = rows(assemble_pages(df, dt.date(2017, 1, 1), {"klines": 2}).select("series", "page"), "series", "page")
    assert got == [("A", 1), ("A", 2), ("B", 1)]


def test_positions_keep_rows_without_series_or_date(spark):
    df = long_series(spark, [("a", DAY1, 1.0), ("a", None, 2.0), (None, DAY1, 3.0)])
    got = dedup.sort_by_date(df, ["series"], ["date", "value"])
    assert {(r.series, r.date, r.position) for r in got.collect()} == {("a", DAY1, 0), ("a", None, 1), (None, DAY1, 0)}
