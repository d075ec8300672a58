"""Forecast evaluation: residuals, error measures and forecast summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import EPS, metric_columns
from shelfcast.operators import quantiles


def residuals(df: DataFrame, actual: str = "y_true", pred: str = "y_pred", out: str = "error") -> DataFrame:
    """Signed error ``pred - actual`` (positive means over-forecast)."""
    return df.withColumn(out, F.col(pred) - F.col(actual))


def regression_metrics(
    df: DataFrame,
    actual: str = "y_true",
    pred: str = "y_pred",
    by: Sequence[str] = (),
    eps: float = EPS,
    approx: bool = False,
    accuracy: int = 10000,
    count_name: str | None = "n_rows",
    method: str = "auto",
) -> DataFrame:
    """MAE, RMSE, BIAS, MAD, rMAD and MAPE over rows with a known actual.

    Grouped by ``by`` when given.  Exact medians come from one aggregate
    while every group fits the buffer limit of
    :mod:`shelfcast.operators.quantiles`, and by position after a
    distributed sort beyond it; ``approx=True`` uses a quantile sketch
    (within ``1/accuracy`` of the true rank) instead.
    """
    rows = df.where(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    by = list(by)
    if not approx and method == "auto":
        method = "buffer" if quantiles.largest_group(rows, actual, by) <= quantiles.BUFFER_LIMIT else "positional"
    count = [F.count(F.lit(1)).alias(count_name)] if count_name else []
    if approx or method == "buffer":
        return rows.groupBy(*by).agg(*count, *metric_columns(actual, pred, eps, approx, accuracy))
    y = F.col(actual)
    e = F.col(pred) - y
    sums = rows.groupBy(*by).agg(
        *count,
        F.avg(F.abs(e)).alias("MAE"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        F.avg(e).alias("BIAS"),
        (F.lit(100.0) * F.avg(F.abs(e) / (F.abs(y) + F.lit(eps)))).alias("MAPE"),
    )
    stacked = rows.select(*by, F.explode(F.array(
        F.struct(F.lit("abs_error").alias("_which"), F.abs(e).alias("_x")),
        F.struct(F.lit("abs_actual").alias("_which"), F.abs(y).alias("_x")),
    )).alias("_s")).select(*by, "_s._which", "_s._x")
    med = quantiles.exact_quantiles(stacked, "_x", [0.5], [*by, "_which"], method=method)
    med = med.groupBy(*by).agg(
        F.first(F.when(F.col("_which") == "abs_error", F.col(quantiles.quantile_name(0.5))), ignorenulls=True).alias("MAD"),
        F.first(F.when(F.col("_which") == "abs_actual", F.col(quantiles.quantile_name(0.5))), ignorenulls=True).alias("_med_y"),
    )
    keys = by or ["_k"]
    if not by:
        sums, med = sums.withColumn("_k", F.lit(0)), med.withColumn("_k", F.lit(0))
    out = sums.join(med, keys, "left").withColumn("rMAD", F.col("MAD") / (F.col("_med_y") + F.lit(eps)))
    return out.select(*by, *([count_name] if count_name else []), "MAE", "RMSE", "BIAS", "MAD", "rMAD", "MAPE")


def daily_error(df: DataFrame, error: str = "error", date: str = "date") -> DataFrame:
    """Mean signed error per date over rows with a known error."""
    return (
        df.where(F.col(error).isNotNull())
        .groupBy(date)
        .agg(F.avg(error).alias("mean_error"), F.count(F.lit(1)).alias("n_rows"))
    )


def forecast_summary(df: DataFrame, by: Sequence[str] = (), pred: str = "y_pred") -> DataFrame:
    """Total forecast truncated toward zero, mean rounded half-to-even to
    two places, and the number of rows."""
    return df.groupBy(*by).agg(
        F.sum(pred).cast("long").alias("total_pred"),
        F.bround(F.avg(pred), 2).alias("mean_pred"),
        F.count(F.lit(1)).alias("n_days"),
    )
