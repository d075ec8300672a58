"""Cleaning rules for sales values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip_returns(col: str | Column, lower: float = 0.0) -> Column:
    """Negative sales (returns) become ``lower``; null stays null.

    ``greatest`` is not used on purpose: it would turn a null into ``lower``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < lower, F.lit(float(lower))).otherwise(c)


def false_if_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))
