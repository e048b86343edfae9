"""Schema-tolerant projections: rename, drop, select and unpivot what is present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_present(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the mapped columns that exist; others keep their names and positions."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the listed columns that exist; a table without them is returned unchanged."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def select_present(df: DataFrame, order: list[str]) -> DataFrame:
    """Keep the listed columns that exist, in the listed order, and discard the rest."""
    return df.select(*[c for c in order if c in df.columns])


def select_series(
    panel: DataFrame, on: list[str], ids: list[str], name: str = "series", value: str = "value"
) -> DataFrame:
    """Wide panel to long rows ``(*ids, series, value)`` for the switched-on columns.

    Missing values stay as NULL rows; repeated input rows give repeated output rows.
    """
    present = [c for c in on if c in panel.columns]
    wide = panel.select(*ids, *[F.col(c).cast("double").alias(c) for c in present])
    return wide.unpivot(ids, present, name, value)
