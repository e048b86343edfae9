"""Maintenance of stored panels: consolidation of exports and schema migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.dates import parse_date
from marketspark.functions.numbers import parse_stored
from marketspark.operators.columns import drop_present, rename_present, select_present
from marketspark.operators.dedup import last_by
from marketspark.sources.csv import book_of, file_name, scan_csv_lenient

# Export file, CSV field, panel column and its type.
EXPORT_COLUMNS = [
    ("axc_price.csv", "price", "axc", "double"),
    ("brn_price.csv", "price", "brn", "double"),
    ("cyl_price.csv", "price", "cyl", "double"),
    ("dmt_price.csv", "price", "dmt", "double"),
    ("crypto_fear_greed.csv", "fear_greed_value", "crypto_fear_greed", "int"),
    ("crypto_fear_greed.csv", "classification", "classification", "string"),
]

STOCK_EXPORT_COLUMNS = [
    ("tcx_index.csv", "close_price", "nasdaq", "double"),
    ("brd_index.csv", "close_price", "sp500", "double"),
    ("stock_fear_greed.csv", "fear_greed_value", "fear_greed", "double"),
]

# Old coin-panel column names and their current names.
LEGACY_RENAMES = {
    "fear_greed_value": "crypto_fear_greed_value",
    "price_axc_price": "axc",
    "price_brn_price": "brn",
    "price_cyl_price": "cyl",
    "price_dmt_price": "dmt",
}
CURRENT_LAYOUT = ["book", "date", "crypto_fear_greed_value", "axc", "brn", "cyl", "dmt"]


def consolidate_panels(lines: DataFrame, columns: list[tuple[str, str, str, str]] = EXPORT_COLUMNS) -> DataFrame:
    """One wide panel per book from its one-series CSV exports, a coin panel by default.

    ``book``, ``date`` and the panel columns named in ``columns``: one row per book and date present in any export; an absent or header-only file gives a
    NULL column. Within a file a date seen twice keeps its later line.
    """
    rows = scan_csv_lenient(lines)
    spec = F.create_map(*[F.lit(x) for f, fld, col, _ in columns for x in (f"{f}|{fld}", col)])
    cells = rows.select(
        book_of("file").alias("book"),
        F.try_element_at(spec, F.concat_ws("|", file_name("file"), F.col("field"))).alias("series"),
        "line_no",
        parse_date("date_text", "iso").alias("date"),
        "value_text",
    ).where(F.col("book").isNotNull() & F.col("series").isNotNull() & F.col("date").isNotNull())
    latest = last_by(cells, ["book", "series", "date"], ["line_no"], ["value_text"])
    text = F.col("value_text")
    parsers = {
        "double": parse_stored(text),
        "int": F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int")),
        "string": text,
    }
    aggs = [
        F.max(F.when(F.col("series") == col, parsers[kind])).alias(col)
        for _, _, col, kind in columns
    ]
    return latest.groupBy("book", "date").agg(*aggs)


def migrate_legacy_panel(panel: DataFrame, renames: dict[str, str] | None = None,
                         layout: list[str] | None = None) -> DataFrame:
    """Rename legacy coin-panel columns; only when at least one matched, also reorder
    and prune to the current layout. Running it on its own output changes nothing."""
    renames = renames or LEGACY_RENAMES
    layout = layout or CURRENT_LAYOUT
    matched = any(old in panel.columns for old in renames)
    renamed = rename_present(panel, renames)
    return select_present(renamed, layout) if matched else renamed


def drop_classification(panel: DataFrame) -> DataFrame:
    """The panel without its classification column, if it has one."""
    return drop_present(panel, ["classification"])
