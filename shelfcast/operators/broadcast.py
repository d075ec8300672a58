"""Broadcast hints behind a measured size bound.

A dimension table is broadcast only after counting it: below the row limit it
is shipped to every executor and the join avoids shuffling the fact; above it
the plan is left alone and Spark shuffles both sides (with adaptive skew-join
splitting).  Dimension tables grow with the business, so the check is made
on every run rather than assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of dimension rows shipped to every executor.  A few million
#: narrow rows stay well below the default 8 GB broadcast limit.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction.

    Used for tables whose row count is fixed by a parameter rather than by
    the data, such as a top-k family list or seven weekdays per store.
    """
    return F.broadcast(df)
