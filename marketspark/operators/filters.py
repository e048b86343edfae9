"""Row filters and cleaning of daily series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.dates import date_to_epoch_ms, parse_date
from marketspark.functions.numbers import parse_prefix_number, round_scaled

PERIODS = (30, 90, 180, 365, "all")


def clean_numeric(df: DataFrame, col: str = "value", places: int = 2) -> DataFrame:
    """NaN becomes missing, values are rounded half to even at ``places`` of the scaled
    value, and rows with any missing field are dropped."""
    v = F.col(col)
    cleaned = df.withColumn(col, F.when(~F.isnan(v), round_scaled(v, places)))
    return cleaned.dropna(how="any")


def filter_run_date(df: DataFrame, run_date: dt.date, col: str = "date") -> DataFrame:
    """Rows dated on the run date. The run date is always an argument, never the clock."""
    return df.where(F.col(col) == F.lit(run_date))


def filter_date_range(
    df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "date"
) -> DataFrame:
    """Rows with ``start <= date <= end`` (either bound optional); start after end gives none."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def _as_utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def trailing_window(
    df: DataFrame, period: int | str = 90, as_of: dt.datetime | None = None, col: str = "date"
) -> DataFrame:
    """Rows whose date's UTC midnight lies in ``[as_of - period days, as_of]``.

    ``'all'`` keeps every row. A naive ``as_of`` is read as UTC. The bounds become date
    literals, so the filter reaches a Parquet scan.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    if period == "all":
        return df
    if as_of is None:
        raise ValueError("as_of is required for a bounded period")
    as_of = _as_utc(as_of)
    start = as_of - dt.timedelta(days=int(period))
    first = start.date() if start.time() == dt.time(0) else start.date() + dt.timedelta(days=1)
    last = as_of.date()
    return df.where(F.col(col).between(F.lit(first), F.lit(last)))


def to_points(df: DataFrame, date_text: str, value_text: str) -> DataFrame:
    """Dashboard text rows to chart points: ``epoch_ms`` of the ISO date and the leading
    decimal number of the value. Rows whose date or value does not read are dropped;
    zero is kept."""
    epoch = date_to_epoch_ms(parse_date(date_text, "iso"))
    value = parse_prefix_number(value_text)
    out = df.withColumn("epoch_ms", epoch).withColumn("value", value)
    return out.where(F.col("epoch_ms").isNotNull() & F.col("value").isNotNull())


def require_rate(df: DataFrame, col: str = "value") -> DataFrame:
    """Rows whose exchange rate is present: not NULL, not NaN and not zero."""
    v = F.col(col)
    return df.where(v.isNotNull() & ~F.isnan(v) & (v != 0))
