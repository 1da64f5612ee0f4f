"""Text and type cleanup expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c, placeholder: str) -> Column:
    """NULL where the value equals ``placeholder`` exactly (case and spaces count)."""
    return F.nullif(_col(c), F.lit(placeholder))


def strip_text(c, text: str) -> Column:
    """Remove every occurrence of ``text`` (literal, case-sensitive) from the value."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def empty_to_null(c) -> Column:
    """NULL where a text value is the empty string; white space is kept."""
    return F.nullif(_col(c), F.lit(""))


def to_int32(c) -> Column:
    """Narrow to a 32-bit integer; values outside the range become NULL, never wrap."""
    return _col(c).try_cast("int")


_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
