"""Simple forecasts: the value k rows back, the store x weekday mean, and Croston's method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import weekday
from shelfcast.functions.cleaning import clip_returns
from shelfcast.operators.broadcast import sized_broadcast
from shelfcast.operators.series import add_row_lags, block_row_lag


def lag_forecast(
    df: DataFrame,
    keys: Sequence[str] = ("store_nbr", "item_nbr"),
    order: Sequence[str] = ("date", "id"),
    value: str = "unit_sales",
    lag: int = 7,
    out: str = "y_pred",
) -> DataFrame:
    """Predict each row by the value ``lag`` rows earlier in its series
    (0 when there is none or it is null).  Keys must bound a series."""
    return add_row_lags(df, keys, order, value, [lag], prefix="_lag").withColumnRenamed(f"_lag{lag}", out)


def store_lag_forecast(
    df: DataFrame,
    lag: int = 7,
    value: str = "unit_sales",
    out: str = "y_pred",
    store: str = "store_nbr",
    date: str = "date",
    within_day: Sequence[str] = ("item_nbr", "id"),
) -> DataFrame:
    """The value ``lag`` rows earlier in the store, rows ordered by date and
    then ``within_day``; safe for stores holding a large share of rows."""
    return block_row_lag(df, [store], date, list(within_day), value, lag, out)


def weekday_means(df: DataFrame, keys: Sequence[str] = ("store_nbr",), value: str = "unit_sales", date: str = "date") -> DataFrame:
    """Mean of non-null ``value`` (null if none) and row count per key and weekday."""
    return df.groupBy(*keys, weekday(date).alias("weekday")).agg(
        F.avg(value).alias("mean_sales"), F.count(F.lit(1)).alias("n_rows")
    )


def weekday_mean_forecast(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str] = ("store_nbr",),
    value: str = "unit_sales",
    date: str = "date",
    out: str = "y_pred",
    means: DataFrame | None = None,
) -> DataFrame:
    """Predict each test row by the training mean of its key and weekday;
    0 when that pair has no training value.  The means table has seven rows
    per key, and is broadcast after a size check."""
    table = means if means is not None else weekday_means(train, keys, value, date)
    table = table.select(*keys, "weekday", F.col("mean_sales").alias("_mean"))
    return (
        test.withColumn("weekday", weekday(date))
        .join(sized_broadcast(table), [*keys, "weekday"], "left")
        .withColumn(out, F.coalesce(F.col("_mean"), F.lit(0.0)))
        .drop("_mean")
    )


def demand_days(df: DataFrame, keys: Sequence[str] = ("store_nbr", "item_nbr"), value: str = "unit_sales", date: str = "date") -> DataFrame:
    """One row per series with ``first_date``, that of its first row, and ``days``: date and total of every day with sales above 0, in order.

    Returns count as 0 and nulls are ignored.  The days of a series are bounded
    by the calendar, and one shuffle by series serves both groupings.
    """
    totals = df.repartition(*keys).groupBy(*keys, date).agg(F.sum(clip_returns(value)).alias("total"))
    one = F.struct(F.col(date).alias("date"), "total")
    sold = F.sort_array(F.collect_list(F.when(F.col("total") > 0, one)))
    return totals.groupBy(*keys).agg(F.min(date).alias("first_date"), sold.alias("days"))


def croston(days: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Smoothed demand size and interval of every row of :func:`demand_days`, and the daily demand that follows.

    The first demand starts the size and the first gap the interval; each later
    one moves them by ``smoothing`` of the difference.  A single demand has no
    interval and so no forecast; a series without demand has neither.
    """
    first = F.struct(
        F.get("days", 0)["total"].alias("size"), F.lit(None).cast("double").alias("interval"), F.get("days", 0)["date"].alias("last")
    )

    def step(state, day):
        gap = F.datediff(day["date"], state["last"]).cast("double")
        return F.struct(
            (state["size"] + F.lit(smoothing) * (day["total"] - state["size"])).alias("size"),
            F.coalesce(state["interval"] + F.lit(smoothing) * (gap - state["interval"]), gap).alias("interval"),
            day["date"].alias("last"),
        )

    folded = days.withColumn("_state", F.aggregate(F.slice("days", 2, F.greatest(F.size("days"), F.lit(1))), first, step))
    return folded.select(
        *[c for c in days.columns if c not in ("first_date", "days")],
        F.size("days").cast("long").alias("n_demand_days"),
        F.col("_state.size").alias("demand_size"),
        F.col("_state.interval").alias("demand_interval"),
        (F.col("_state.size") / F.col("_state.interval")).alias("daily_forecast"),
    )
