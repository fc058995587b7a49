"""Text normalisation for category values and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_code(c: Column | str) -> Column:
    """Trimmed, upper-cased category text; empty text becomes NULL."""
    v = F.upper(F.trim(_col(c)))
    return F.when(v != "", v)


def lower_code(c: Column | str) -> Column:
    """Trimmed, lower-cased category text; empty text becomes NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v != "", v)


def channel_code(c: Column | str, unknown: str = "UNKNOWN") -> Column:
    """Sales channel, trimmed and upper-cased; NULL or empty becomes ``unknown``."""
    return F.coalesce(upper_code(c), F.lit(unknown))


def phone_digits(c: Column | str) -> Column:
    """The digits of a phone number only (spaces, dashes and ``+`` removed); empty is NULL."""
    v = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(v != "", v)
