"""Column expressions: dates, numbers and sentiment bands."""

from marketspark.functions.dates import (
    date_to_epoch_ms,
    epoch_to_date,
    format_date,
    parse_date,
    utc_date,
)
from marketspark.functions.numbers import (
    first_number,
    parse_amount,
    parse_decimal,
    parse_prefix_number,
    premium_percent,
    price_per_gram,
    round_exact,
    round_scaled,
)
from marketspark.functions.bands import sentiment_band

__all__ = [
    "date_to_epoch_ms",
    "epoch_to_date",
    "format_date",
    "parse_date",
    "utc_date",
    "first_number",
    "parse_amount",
    "parse_decimal",
    "parse_prefix_number",
    "premium_percent",
    "price_per_gram",
    "round_exact",
    "round_scaled",
    "sentiment_band",
]
