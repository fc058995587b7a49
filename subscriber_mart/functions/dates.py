"""Date helpers: day keys, formatted days, expected days and the daily cutoff."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text styles a day is written in: ISO for exports and folders, compact for keys and file names.
DAY_STYLES = {"iso": "yyyy-MM-dd", "compact": "yyyyMMdd"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_day(c: Column | str, style: str = "iso") -> Column:
    """Date as ``YYYY-MM-DD`` (``iso``) or ``YYYYMMDD`` (``compact``) text."""
    return F.date_format(_col(c), DAY_STYLES[style])


def parse_day_key(c: Column | str) -> Column:
    """A ``YYYYMMDD`` key (integer or text) as a date, NULL unless it is a real calendar day.

    Only eight digits that format back to themselves count, so ``0``, ``20260931`` and the
    seven digit ``2026101`` are all NULL.
    """
    text = _col(c).cast("string")
    day = F.try_to_date(text, "yyyyMMdd")
    ok = text.rlike("^[0-9]{8}$") & (F.date_format(day, "yyyyMMdd") == text)
    return F.when(ok, day)


def parse_day(c: Column | str) -> Column:
    """A day key or ISO day text as a date; anything else, such as ``0000-00-00``, is NULL."""
    text = F.trim(_col(c).cast("string"))
    iso = F.try_to_date(text, "yyyy-MM-dd")
    iso_ok = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(iso, "yyyy-MM-dd") == text)
    return F.coalesce(parse_day_key(text), F.when(iso_ok, iso))


def default_watermark(c: Column | str, default: Column | str | _dt.date | None = None) -> Column:
    """A NULL watermark replaced by ``default`` (a day, or sentinel text such as ``0000-00-00``)."""
    if default is None:
        return _col(c)
    if isinstance(default, _dt.date):
        default = F.lit(default)
    elif isinstance(default, str):
        return F.coalesce(_col(c).cast("string"), F.lit(default))
    return F.coalesce(_col(c), default)


def expected_day(as_of: Column | _dt.date, lag_days: Column | int) -> Column:
    """The day whose data should have arrived by ``as_of``."""
    as_of_c = F.lit(as_of) if isinstance(as_of, _dt.date) else as_of
    lag_c = F.lit(lag_days) if isinstance(lag_days, int) else lag_days
    return F.date_sub(as_of_c, lag_c)


def past_cutoff(ts: Column | str, hhmm: str) -> Column:
    """True when ``ts`` is strictly after ``HH:MM`` on its own calendar day.

    ``15:00:00`` is not past ``15:00``, ``15:00:00.000001`` is, and ``00:00`` the next day is not.
    """
    hour, minute = (int(p) for p in hhmm.split(":"))
    t = _col(ts).cast("timestamp_ntz")
    cutoff = F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.lit(hour), F.lit(minute), F.lit(0)
    )
    return t > cutoff


def cutoff_on(day: Column, hhmm: str) -> Column:
    """The ``HH:MM`` cutoff on ``day`` as a timestamp without zone."""
    hour, minute = (int(p) for p in hhmm.split(":"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(minute), F.lit(0))
