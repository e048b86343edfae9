"""Sentiment bands of a 0-100 fear and greed score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band upper bounds (inclusive), English label, Korean label and display colour.
# Scores above the last bound are Extreme Greed; scores are not clamped.
BANDS = [
    (24, "Extreme Fear", "극도의 공포", "#dc2626"),
    (44, "Fear", "공포", "#ea580c"),
    (55, "Neutral", "중립", "#ca8a04"),
    (75, "Greed", "탐욕", "#16a34a"),
    (None, "Extreme Greed", "극도의 탐욕", "#15803d"),
]


def sentiment_band(score: Column | str) -> Column:
    """Struct(label, label_ko, color) for a score; NULL score (or NaN) gives NULL fields."""
    s = F.col(score) if isinstance(score, str) else score
    known = s.isNotNull() & ~F.isnan(s.cast("double"))
    fields = []
    for i, name in enumerate(("label", "label_ko", "color")):
        expr = None
        for bound, *values in BANDS:
            cond = known if bound is None else known & (s <= bound)
            expr = F.when(cond, values[i]) if expr is None else expr.when(cond, values[i])
        fields.append(expr.alias(name))
    return F.struct(*fields)
