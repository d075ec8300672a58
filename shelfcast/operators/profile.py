"""Profiling aggregates: shape, nulls, distributions, coverage and effects.

Everything here is a grouped aggregate, so Spark computes partial results
per partition before the shuffle: a hot store or family adds rows to a
partial aggregate, never to a single task's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import weekday
from shelfcast.operators import quantiles


def profile_table(df: DataFrame, date: str = "date", key: str | None = "id") -> DataFrame:
    """Rows, columns, first/last date, inclusive span and distinct keys."""
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    ]
    if key:
        aggs.append(F.count_distinct(key).alias("n_distinct_ids"))
    out = df.agg(*aggs)
    out = out.withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("int"))
    cols = ["n_rows", "n_columns", "first_date", "last_date", "span_days"]
    return out.select(*cols, *(["n_distinct_ids"] if key else []))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NaN counts as missing), in one pass."""
    columns = list(columns or df.columns)
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(c: str):
        cond = F.col(c).isNull()
        if c in numeric:
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(c)

    wide = df.agg(F.count(F.lit(1)).alias("__n"), *[missing(c) for c in columns])
    stacked = wide.unpivot(["__n"], columns, "column_name", "n_null")
    return stacked.select("column_name", F.col("n_null").cast("long"), F.col("__n").alias("n_rows"))


def describe_numeric(
    df: DataFrame,
    col: str,
    approx: bool = False,
    accuracy: int = 10000,
    extra: Sequence = (),
    method: str = "auto",
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of one column.

    Nulls are ignored.  Exact quartiles interpolate linearly at position
    q*(n-1) (the pandas and NumPy default).  Small columns are summarised in
    one aggregate; past the buffer limit of
    :mod:`shelfcast.operators.quantiles` the quartiles are found by
    position after a distributed sort.  ``approx=True`` uses a bounded-memory
    quantile sketch instead, whose result is a value of the data within
    ``1/accuracy`` of the requested rank.  ``extra`` aggregates (named
    columns) are computed in the same pass and appended.
    """
    c = F.col(col)
    probs = [0.25, 0.5, 0.75]
    if not approx and method == "auto":
        method = "buffer" if quantiles.largest_group(df, col, []) <= quantiles.BUFFER_LIMIT else "positional"
    base = [F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max")]
    if approx or method == "buffer":
        qs = F.percentile_approx(c, probs, accuracy) if approx else F.percentile(c, probs)
        out = df.agg(*base, qs.alias("_q"), *extra)
        q_cols = [F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["q25", "median", "q75"])]
    else:
        stats = df.agg(*base, *extra).withColumn("_k", F.lit(0))
        qv = quantiles.exact_quantiles(df, col, probs, method=method).withColumn("_k", F.lit(0))
        out = stats.join(qv, "_k", "left")
        q_cols = [F.col(quantiles.quantile_name(q)).alias(n) for q, n in zip(probs, ["q25", "median", "q75"])]
    return out.select(
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        *q_cols,
        "max",
        *[name for name in out.columns if name not in ("count", "mean", "std", "min", "_q", "max", "_k") and not name.startswith("q_")],
    )


def value_counts(df: DataFrame, col: str, name: str = "n_rows") -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(*by, col).distinct()


def series_coverage(df: DataFrame, keys: Sequence[str] = ("store_nbr", "item_nbr"), date: str = "date") -> DataFrame:
    """Distinct dates, first and last date of every series."""
    return df.groupBy(*keys).agg(
        F.count_distinct(date).alias("n_days"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )


def gap_report(df: DataFrame, keys: Sequence[str] = ("store_nbr", "item_nbr"), date: str = "date") -> DataFrame:
    """Missing days between each series' own first and last date."""
    cov = series_coverage(df, keys, date)
    return cov.select(
        *keys,
        (F.datediff("last_date", "first_date") + 1).cast("int").alias("expected_days"),
        F.col("n_days").alias("present_days"),
        ((F.datediff("last_date", "first_date") + 1) - F.col("n_days")).cast("long").alias("missing_days"),
    )


def sum_or_zero(col: str) -> "F.Column":
    """Sum of non-null values; 0 (not null) when every value is null."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def daily_totals(df: DataFrame, by: Sequence[str] = (), value: str = "unit_sales", date: str = "date") -> DataFrame:
    """Total of ``value`` and row count per date (and optional keys)."""
    return df.groupBy(date, *by).agg(
        sum_or_zero(value).alias("total_sales"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def weekday_totals(df: DataFrame, value: str = "unit_sales", date: str = "date") -> DataFrame:
    """Total of ``value`` and row count per weekday (Monday 0)."""
    return df.groupBy(weekday(date).alias("weekday")).agg(
        sum_or_zero(value).alias("total_sales"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def mean_by(df: DataFrame, keys: Sequence, value: str = "unit_sales") -> DataFrame:
    """Mean of non-null ``value`` (null if none) and row count per group."""
    return df.groupBy(*keys).agg(F.avg(value).alias("mean_sales"), F.count(F.lit(1)).alias("n_rows"))


def promo_effect(df: DataFrame) -> DataFrame:
    return mean_by(df, ["onpromotion"])


def promo_by_weekday(df: DataFrame) -> DataFrame:
    return mean_by(df, [weekday("date").alias("weekday"), "onpromotion"])


def promo_by_family(df: DataFrame) -> DataFrame:
    return mean_by(df, ["family", "onpromotion"])
