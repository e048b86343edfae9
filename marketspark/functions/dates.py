"""Date expressions that never depend on the session time zone.

Timestamps are instants; a day is always the UTC calendar day. Working from epoch
micro- or milliseconds keeps results identical whatever ``spark.sql.session.timeZone``
the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000
_SECONDS_PER_DAY = 86_400
#: 0001-01-01 and 9999-12-31 as days from 1970-01-01.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
_DOTTED_DATE = r"^\d{4}\.\d{1,2}\.\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, floored (times before 1970 go to the earlier day)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def epoch_to_date(value: Column | str, unit: str = "ms") -> Column:
    """UTC day of an epoch number in ``'ms'`` or ``'s'``; fractions are floored.

    NULL for NaN and for days outside the years 1 to 9999, which no date can hold.
    """
    per_day = {"ms": _MILLIS_PER_DAY, "s": _SECONDS_PER_DAY}[unit]
    # Within an array the number is read once, however costly its expression.
    date = lambda days: F.when(
        (days >= _FIRST_DAY) & (days < _LAST_DAY + 1), F.date_from_unix_date(F.floor(days).cast("int")))
    return F.transform(F.array(_col(value) / F.lit(per_day)), date)[0]


def parse_date(text: Column | str, style: str = "any") -> Column:
    """Strict date parsing after trimming spaces, tabs and carriage returns.

    ``style`` is ``'iso'`` (yyyy-MM-dd), ``'iso_timestamp'`` (yyyy-MM-ddTHH:mm:ss, date
    part taken), ``'dotted'`` (year.month.day, padded or not) or ``'any'`` for the first
    of these that reads. Impossible dates such as 2024-02-30 give NULL.
    """
    t = F.regexp_replace(_col(text), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    iso = F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    iso_ts = F.when(
        t.rlike(_ISO_TIMESTAMP), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    )
    dotted = F.when(t.rlike(_DOTTED_DATE), F.try_to_date(t, "yyyy.M.d"))
    styles = {"iso": iso, "iso_timestamp": iso_ts, "dotted": dotted}
    if style == "any":
        return F.coalesce(iso, iso_ts, dotted)
    return styles[style]


def date_to_epoch_ms(d: Column | str) -> Column:
    """Milliseconds from 1970-01-01 to the UTC midnight of a date, as a 64-bit integer."""
    return F.unix_date(_col(d)).cast("long") * F.lit(_MILLIS_PER_DAY).cast("long")


def format_date(d: Column | str, style: str = "iso") -> Column:
    """Render a date as ``'iso'`` (yyyy-MM-dd), ``'compact'`` (yyyyMMdd) or ``'epoch_ms'``."""
    if style == "epoch_ms":
        return date_to_epoch_ms(d)
    pattern = {"iso": "yyyy-MM-dd", "compact": "yyyyMMdd"}[style]
    return F.date_format(_col(d), pattern)
