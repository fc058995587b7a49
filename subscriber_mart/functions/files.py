"""Delivery paths and file names.

Feed files are written ``<feed>_YYYYMMDD.csv``, inside a ``dt=YYYY-MM-DD`` folder or flat.
Offer drops are written ``<prefix>_YYYYMMDD_HHMM.csv``.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key

# Name patterns of delivered files: feed files and timed offer drops.
FEED_NAME = r"^(.+)_([0-9]{8})\.csv$"
DROP_NAME = r"^(.+)_([0-9]{8})_([0-9]{4})\.csv$"


def delivery_path(root: str, feed: str, day: _dt.date, layout: str = "dated") -> str:
    """Path of one feed delivery: ``root/dt=YYYY-MM-DD/feed_YYYYMMDD.csv`` or ``root/feed_YYYYMMDD.csv``."""
    name = f"{feed}_{day:%Y%m%d}.csv"
    if layout == "dated":
        return posixpath.join(root, f"dt={day:%Y-%m-%d}", name)
    if layout == "flat":
        return posixpath.join(root, name)
    raise ValueError(f"unknown layout {layout!r}")


def delivery_name(feed: str, day: _dt.date) -> str:
    """File name of a feed delivery for ``day``."""
    return f"{feed}_{day:%Y%m%d}.csv"


def _group(name: Column, pattern: str, idx: int) -> Column:
    v = F.regexp_extract(name, pattern, idx)
    return F.when(v != "", v)


def parse_feed_name(name: Column) -> tuple[Column, Column]:
    """``(prefix, day)`` of a ``<feed>_YYYYMMDD.csv`` name; NULLs when it does not parse."""
    return _group(name, FEED_NAME, 1), parse_day_key(_group(name, FEED_NAME, 2))


def parse_drop_name(name: Column) -> tuple[Column, Column, Column]:
    """``(prefix, day, HHMM)`` of a ``<prefix>_YYYYMMDD_HHMM.csv`` name; NULLs when it does not parse."""
    return (
        _group(name, DROP_NAME, 1),
        parse_day_key(_group(name, DROP_NAME, 2)),
        _group(name, DROP_NAME, 3),
    )
