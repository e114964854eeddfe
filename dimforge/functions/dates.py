"""Calendar keys and parts of wall-clock timestamps.

Source timestamps are ``timestamp_ntz`` (wall-clock, no zone), so the day a
timestamp falls on does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: ColumnOrName) -> Column:
    """The calendar day of a timestamp, as a DATE."""
    return F.to_date(_col(ts))


def date_key_text(ts: ColumnOrName) -> Column:
    """The calendar day of a timestamp as zero-padded ``YYYY-MM-DD`` text."""
    return F.date_format(F.to_date(_col(ts)), "yyyy-MM-dd")


def date_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Quarter (1-4, January to March is 1), year, month (1-12) and day of month."""
    c = _col(ts)
    return {
        "quarter": F.quarter(c),
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
    }
