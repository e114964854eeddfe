"""Name formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space, exactly as stored.

    Nothing is trimmed or normalized, so a trailing space on the first name
    gives two spaces and Unicode forms are kept.  The result is NULL when
    either part is NULL (``concat`` semantics; ``concat_ws`` would skip the
    NULL part and invent a name).
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)
