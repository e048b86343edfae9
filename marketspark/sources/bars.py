"""Downloaded daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.dates import utc_date
from marketspark.operators.dedup import last_by

# Series names of the tickers the panels and premiums use; other tickers keep their text.
SERIES_NAMES = {
    "^TCX": "nasdaq",
    "^BRD": "sp500",
    "^VLT": "volatility",
    "GLD=F": "gold_usd",
    "KRW=X": "usd_krw",
}


def bar_closes(bars: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """One close per ``(ticker, date)``: the row with the latest ``loaded_at``, ties to
    the greater close (NULL lowest). ``date`` is the UTC date of ``ts``; NaN is NULL.

    With ``tickers`` the filter reaches the Parquet scan.
    """
    if tickers is not None:
        bars = bars.where(F.col("ticker").isin(tickers))
    rows = bars.select(
        "ticker",
        utc_date("ts").alias("date"),
        "loaded_at",
        F.when(~F.isnan("close"), F.col("close")).alias("close"),
    )
    return last_by(rows, ["ticker", "date"], ["loaded_at", "close"], ["close", "loaded_at"])


def decode_close_bars(
    bars: DataFrame, names: dict[str, str] | None = None, tickers: list[str] | None = None
) -> DataFrame:
    """``(series, date, close)``: daily closes named by ``names``; weekend rows stay."""
    names = names or SERIES_NAMES
    mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    closes = bar_closes(bars, tickers)
    return closes.select(
        F.coalesce(F.try_element_at(mapping, F.col("ticker")), F.col("ticker")).alias("series"),
        "date",
        "close",
    )
