"""Extraction from landed HTML pages with regular expressions, no DOM.

Three fixed page shapes are read: a dated rate table, a header cell labelled with a
text and followed by its value cell, and a price paragraph whose number may be split
over nested tags. Element matching is on exact class tokens, so ``rate_grid`` does not
match ``rate_grid_summary``. Nested tables, omitted closing tags and character
entities are outside what these patterns read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.cache import per_context

from marketspark.functions.dates import parse_date
from marketspark.functions.numbers import first_number, parse_amount
from marketspark.sources.payloads import META, landed

_TAG = r"<[^>]+>"


def _class_token(css_class: str) -> str:
    token = re.escape(css_class)
    return rf"""\bclass\s*=\s*["'](?:[^"']*\s)?{token}(?:\s[^"']*)?["']"""


def _element_pattern(tag: str, css_class: str) -> str:
    t = re.escape(tag)
    return rf"(?is)<{t}\b[^>]*{_class_token(css_class)}[^>]*>(.*?)</{t}\s*>"


def element_text(html: Column, tag: str, css_class: str) -> Column:
    """Inner HTML of the first ``tag`` element with the class token, or NULL."""
    inner = F.regexp_extract(html, _element_pattern(tag, css_class), 1)
    found = html.rlike(_element_pattern(tag, css_class))
    return F.when(found, inner)


def strip_tags(html: Column) -> Column:
    """Text of an HTML fragment with all tags removed and pieces joined without spaces."""
    return F.regexp_replace(html, _TAG, "")


def _trim(text: Column) -> Column:
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


@per_context
def rate_table_rows(html: Column | str, css_class: str = "rate_grid") -> Column:
    """Rows of the first rate table: array<struct<position, date, rate>>.

    Only ``tr`` rows with two or more ``td`` cells count, position from 0 among them.
    Cell 0 is a year.month.day date, cell 1 an amount; rows where either fails to read
    are skipped (their position still counts).
    """
    html = F.col(html) if isinstance(html, str) else html
    table = element_text(html, "table", css_class)
    rows = F.regexp_extract_all(table, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), F.lit(1))
    cells = F.transform(
        rows, lambda r: F.regexp_extract_all(r, F.lit(r"(?is)<td\b[^>]*>(.*?)</td\s*>"), F.lit(1))
    )
    data_rows = F.filter(cells, lambda c: F.size(c) >= 2)
    typed = F.transform(
        data_rows,
        lambda c, i: F.struct(
            i.alias("position"),
            parse_date(_trim(strip_tags(F.get(c, 0))), "dotted").alias("date"),
            parse_amount(_trim(strip_tags(F.get(c, 1)))).alias("rate"),
        ),
    )
    return F.filter(typed, lambda r: r["date"].isNotNull() & r["rate"].isNotNull())


def extract_html_rate_table(
    payloads: DataFrame, css_class: str = "rate_grid", dedupe: bool = True
) -> DataFrame:
    """Dated rates from the first rate table of each ``fx_table`` page."""
    rows = landed(payloads, ["fx_table"]).select(*META, F.explode(rate_table_rows("body", css_class)).alias("r"))
    out = rows.select(
        "fetch_id", "series", "request_date", "page", "fetched_at", "r.position", "r.date", "r.rate"
    )
    return out.dropDuplicates(["fetch_id", "position"]) if dedupe else out


def _header_places(html: Column, label: str) -> Column:
    """For each part of a page that ends at a ``</th>``: whether that header's text, without its
    tags, has ``label``."""
    parts = F.split(html, r"(?i)</th\s*>")
    closed = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(closed, lambda p: F.contains(strip_tags(F.regexp_extract(p, r"(?is)^.*<th\b[^>]*>(.*)$", 1)), F.lit(label)))


@per_context
def labelled_value(html: Column | str, label: str) -> Column:
    """Amount in the ``td`` right after the first ``th`` whose text contains ``label``."""
    html = F.col(html) if isinstance(html, str) else html
    place = F.array_position(_header_places(html, label), True).cast("int")
    after = F.when(place > 0, F.get(F.split(html, r"(?i)</th\s*>"), place))
    td = r"(?is)^\s*<td\b[^>]*>(.*?)</td\s*>"
    cell = F.when(after.rlike(td), F.regexp_extract(after, td, 1))
    return parse_amount(_trim(strip_tags(cell)))


def extract_html_labelled_value(
    payloads: DataFrame, label: str = "기준 환율", dedupe: bool = True
) -> DataFrame:
    """One ``(fetch_id, series, request_date, fetched_at, value)`` row per ``fx_label`` page."""
    rows = landed(payloads, ["fx_label"]).select(
        "fetch_id", "series", "request_date", "fetched_at",
        labelled_value("body", label).alias("value"),
    ).where(F.col("value").isNotNull())
    return rows.dropDuplicates(["fetch_id"]) if dedupe else rows


@per_context
def html_price(html: Column | str, tag: str = "p", css_class: str = "px_now") -> Column:
    """First number in the text of the first ``tag.css_class`` element."""
    html = F.col(html) if isinstance(html, str) else html
    return first_number(strip_tags(element_text(html, tag, css_class)))


def extract_html_price(
    payloads: DataFrame, tag: str = "p", css_class: str = "px_now", dedupe: bool = True
) -> DataFrame:
    """One ``(fetch_id, series, request_date, fetched_at, price)`` row per ``gold_page``."""
    rows = landed(payloads, ["gold_page"]).select(
        "fetch_id", "series", "request_date", "fetched_at",
        html_price("body", tag, css_class).alias("price"),
    ).where(F.col("price").isNotNull())
    return rows.dropDuplicates(["fetch_id"]) if dedupe else rows


def has_element(html: Column | str, tag: str, css_class: str) -> Column:
    html = F.col(html) if isinstance(html, str) else html
    return F.coalesce(html.rlike(_element_pattern(tag, css_class)), F.lit(False))


def has_labelled_header(html: Column | str, label: str) -> Column:
    html = F.col(html) if isinstance(html, str) else html
    return F.coalesce(F.array_contains(_header_places(html, label), True), F.lit(False))
