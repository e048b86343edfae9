"""Calendars, gap filling and data-quality checks of daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_spine(extent: DataFrame, keys: list[str], start: str = "first_date",
                   end: str = "last_date") -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive, per key. Rows with start
    after end give nothing (``sequence`` would count down)."""
    ok = extent.where(F.col(start) <= F.col(end))
    return ok.select(*keys, F.explode(F.sequence(F.col(start), F.col(end))).alias("date"))


def trading_days(spine: DataFrame, holidays: DataFrame, market: str = "US") -> DataFrame:
    """Monday to Friday, minus the market's holidays. The holiday table is a fixed,
    small calendar, so it is broadcast."""
    closed = holidays.where(F.col("market") == market).select("date").distinct()
    weekdays = spine.where(F.weekday("date") < 5)
    return weekdays.join(F.broadcast(closed), "date", "left_anti")


def forward_fill(df: DataFrame, cols: list[str], keys: list[str] | None = None,
                 order: str = "date") -> DataFrame:
    """Replace NULLs by the latest earlier non-NULL value of the same column; leading
    NULLs stay. Without keys the window is over the whole table, which suits a daily
    panel (at most one row per calendar day)."""
    keys = keys or []
    w = Window.orderBy(order) if not keys else Window.partitionBy(*keys).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        *[
            F.last(F.col(c), ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def align_to_calendar(series: DataFrame, holidays: DataFrame, keys: list[str],
                      value: str = "close", market: str = "US") -> DataFrame:
    """Each series re-indexed to trading days between its first and last dates; values
    on non-trading days are dropped, missing trading days are NULL."""
    extent = series.groupBy(*keys).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    days = trading_days(calendar_spine(extent, keys), holidays, market)
    return days.join(series.select(*keys, "date", value), [*keys, "date"], "left").select(
        *keys, "date", value
    )


def check_calendar(rows: DataFrame, holidays: DataFrame, keys: list[str],
                   market: str = "US") -> DataFrame:
    """``(*keys, date, issue)``: 'weekend' and 'holiday' for present dates on closed
    days, 'missing' for trading days between a key's first and last date without rows."""
    present = rows.select(*keys, "date").distinct()
    closed = holidays.where(F.col("market") == market).select("date").distinct()
    weekend = present.where(F.weekday("date") >= 5).withColumn("issue", F.lit("weekend"))
    holiday = present.join(F.broadcast(closed), "date", "left_semi").withColumn("issue", F.lit("holiday"))
    extent = present.groupBy(*keys).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    expected = trading_days(calendar_spine(extent, keys), holidays, market)
    missing = expected.join(present, [*keys, "date"], "left_anti").withColumn("issue", F.lit("missing"))
    cols = [*keys, "date", "issue"]
    return weekend.select(*cols).unionByName(holiday.select(*cols)).unionByName(missing.select(*cols))


def check_values(panel: DataFrame, keys: list[str], score_fields: list[str],
                 price_fields: list[str]) -> DataFrame:
    """Per key and field: rows, empty values (NULL or NaN) and out-of-range values
    (scores outside 0 to 100, prices not above zero)."""
    fields = [*score_fields, *price_fields]
    long = panel.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("v")) for f in fields])
        ).alias("x"),
    ).select(*keys, "x.field", "x.v")
    empty = F.col("v").isNull() | F.isnan("v")
    bad = F.when(F.col("field").isin(score_fields), (F.col("v") < 0) | (F.col("v") > 100)).otherwise(
        F.col("v") <= 0
    )
    return long.groupBy(*keys, "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(empty).alias("empty"),
        F.count_if(~empty & bad).alias("out_of_range"),
    )
