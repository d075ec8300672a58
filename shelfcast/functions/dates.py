"""Strict parsing of dates given as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted text forms: an ISO day, optionally followed by a midnight time.
ISO_DAY_PATTERN = r"^(\d{4}-\d{2}-\d{2})( 00:00:00)?$"


def parse_iso_day(text: str | Column) -> Column:
    """Date of ``yyyy-MM-dd`` text (optionally `` 00:00:00``), else null.

    Impossible days such as 2014-02-30 give null rather than rolling over,
    and other layouts (``31.01.2014``, ``n/a``, empty) give null as well.
    """
    c = F.col(text) if isinstance(text, str) else text
    day = F.regexp_extract(c, ISO_DAY_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))
