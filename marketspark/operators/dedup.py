"""Reductions to one row per key, ranking and series summaries.

"Last" and "first" always follow an explicit total order, never file order. One row
per key is taken with ``max_by``/``min_by`` over an ordering struct: a grouped
aggregate with map-side partial aggregation, so repeated rows are combined before the
shuffle. Struct orderings put NULL lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.dates import utc_date


def _pick(df: DataFrame, keys: list[str], order: list, cols: list[str], fn) -> DataFrame:
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = fn(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def last_by(df: DataFrame, keys: list[str], order: list, cols: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the columns of the row greatest by ``order``."""
    cols = cols or [c for c in df.columns if c not in keys]
    return _pick(df, keys, order, cols, F.max_by)


def first_by(df: DataFrame, keys: list[str], order: list, cols: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the columns of the row least by ``order``."""
    cols = cols or [c for c in df.columns if c not in keys]
    return _pick(df, keys, order, cols, F.min_by)


def dedup_keep_last(
    df: DataFrame, keys: list[str], order: list[str], tie: list | None = None
) -> DataFrame:
    """The last whole row per key by ``order`` then ``tie``; NULL values in that row win."""
    return last_by(df, keys, [*order, *(tie or [])])


def dedup_keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first whole row per key by ``order``."""
    return first_by(df, keys, order)


def latest_valid(df: DataFrame, keys: list[str], value: str, date: str = "date") -> DataFrame:
    """Per key, the row with the latest date whose value is a number (zero counts);
    several values on that date give the greatest. Keys without any value give no row."""
    v = F.col(value)
    valid = df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
    return last_by(valid, keys, [date, value], [date, value])


def last_close(bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Per ticker, the close of the row latest by (UTC date, loaded_at), even when NULL.

    NaN is read as NULL; rows tied on both take the greater close, NULL lowest.
    """
    rows = bars.select(
        key,
        utc_date("ts").alias("date"),
        "loaded_at",
        F.when(~F.isnan("close"), F.col("close")).alias("close"),
    )
    return last_by(rows, [key], ["date", "loaded_at", "close"], ["date", "close"])


def series_extent(df: DataFrame, keys: list[str], date: str = "date") -> DataFrame:
    """Row count (repeats and NULL values included) and first and last date per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def last_n_periods(df: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    """Newest ``n`` rows per key with their 1-based ``rank`` in ``order``.

    The ``row_number() <= n`` filter plans a group limit on both sides of the shuffle,
    so a key holding most rows sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n)


def sort_by_date(df: DataFrame, keys: list[str], order: list, date: str = "date") -> DataFrame:
    """0-based ``position`` per key in ``order`` (which must start with ``date``).

    Positions are computed in two levels so a large key is never ranked in one task:
    row counts per (key, date) give each date's offset (a window over at most one row
    per calendar day), and rows are ranked within (key, date) only. Rows without a key form
    a series of their own; those without a date come last.
    """
    counts = df.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("_n"))
    by_date = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(date)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_of_{c}") for c in [*keys, date]],
        F.coalesce(F.sum("_n").over(by_date), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*keys, date).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(within))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, date]]
    return ranked.join(offsets, same).select(
        *df.columns, (F.col("_offset") + F.col("_rn") - 1).cast("long").alias("position")
    )
