"""Assembly of paged requests.

A paged request ``(source, series, request_date)`` lands one response per page. The
pages to keep run from page 1 up to the first stop: a failed, empty or absent page
stops before itself; a short page (fewer elements than the page size) or one reaching
back before ``start`` stops after itself. Where a page landed more than once, the
latest fetch by ``(fetched_at, fetch_id)`` stands.

Each response is decoded once, to a page that carries its elements with their count and
earliest date. A fetch without decoded elements (failed status, unreadable or empty body)
stops before itself. No shuffle touches a response body.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.sources.html import rate_table_rows
from marketspark.sources.payloads import META, first_per_date, kline_elements

# Page size of each paged source.
PAGE_SIZES = {"klines": 1000, "fx_table": 10}

REQUEST = ["source", "series", "request_date"]


def decoded_pages(payloads: DataFrame, source: str) -> DataFrame:
    """One row per landed page of ``source``: its metadata, its elements ``els``, their
    number ``n`` and earliest date ``min_date``. Candles keep the first element of a date.
    The last three are NULL when the status is not 200 or nothing decodes."""
    decode = {"klines": kline_elements, "fx_table": rate_table_rows}[source]
    good = F.when(F.col("status") == 200, F.col("body")).alias("body")
    pages = payloads.where(F.col("source") == source).select(*META, good).select(*META, decode("body").alias("els"))
    if source == "klines":
        pages = pages.withColumn("els", first_per_date("els"))
    filled = lambda value: F.when(F.size("els") > 0, value)
    return pages.select(
        *META,
        filled(F.size("els")).alias("n"),
        filled(F.array_min(F.transform("els", lambda e: e["date"]))).alias("min_date"),
        filled(F.col("els")).alias("els"),
    )


def kept_pages(pages: DataFrame, page_size: int, start: dt.date = dt.date(2017, 1, 1)) -> DataFrame:
    """The rows of ``pages`` (as from ``decoded_pages``, one source) that are kept. Copies
    of a page fetch collapse in the partial aggregation that picks each page's standing
    fetch."""
    rest = [c for c in pages.columns if c not in (*REQUEST, "page")]
    standing = pages.groupBy(*REQUEST, "page").agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "fetch_id")).alias("s")
    ).select(*REQUEST, "page", "s.*")
    stop_before = F.col("n").isNull()
    stop_after = (F.col("n") < page_size) | (F.col("min_date") < F.lit(start))
    by_page = Window.partitionBy(*REQUEST).orderBy("page")
    earlier = by_page.rowsBetween(Window.unboundedPreceding, -1)
    flagged = standing.withColumns({
        "stopped": F.coalesce(
            F.max((stop_before | F.coalesce(stop_after, F.lit(False))).cast("int")).over(earlier), F.lit(0)
        ),
        "contiguous": F.row_number().over(by_page) == F.col("page"),
    })
    return flagged.where(~stop_before & (F.col("stopped") == 0) & F.col("contiguous")).select(*pages.columns)


def assemble_pages(
    payloads: DataFrame, start: dt.date = dt.date(2017, 1, 1), page_sizes: dict[str, int] | None = None
) -> DataFrame:
    """Kept pages ``(source, series, request_date, page, fetch_id)`` of every paged source."""
    page_sizes = page_sizes or PAGE_SIZES
    parts = [
        kept_pages(decoded_pages(payloads, source).drop("els"), size, start).select(*REQUEST, "page", "fetch_id")
        for source, size in page_sizes.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
