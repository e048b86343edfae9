"""Union of batches and upsert of keyed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.dedup import last_by


def append_batches(frames: list[DataFrame]) -> DataFrame:
    """Union all by column name; a column a batch lacks is NULL in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: list[str],
    incoming_order: list | None = None,
    existing_order: list | None = None,
) -> DataFrame:
    """Incoming rows replace stored rows of the same key, whole (NULLs included); other
    stored rows stay.

    Each side is first reduced to one row per key: the greatest by its ``order`` (all
    value columns when no order is given, which makes exact repeats count once). The
    result is then ``existing`` anti-joined with the incoming keys, plus incoming.
    Applying the same incoming rows again changes nothing. NULL keys are equal to each other.
    """
    value_cols = [c for c in existing.columns if c not in keys]
    inc = last_by(incoming.select(*existing.columns), keys, incoming_order or value_cols)
    old = last_by(existing, keys, existing_order or value_cols)
    new = inc.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
    kept = old.join(new, same, "left_anti")
    return kept.unionByName(inc).select(*existing.columns)
