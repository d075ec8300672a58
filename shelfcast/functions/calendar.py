"""Calendar parts of a sales date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weekday(date: str | Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(F.col(date) if isinstance(date, str) else date)


def is_weekend(date: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (weekday(date) >= 5).cast("int")


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``year``, ``month``, ``weekday`` (Monday 0) and ``is_weekend``."""
    return df.withColumns(
        {
            "year": F.year(date),
            "month": F.month(date),
            "weekday": weekday(date),
            "is_weekend": is_weekend(date),
        }
    )
