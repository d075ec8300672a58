"""Choose for every series the simple forecast that has erred least lately.

The daily totals of many series are laid out as one array of days by series, so
that each step works on all of them at once.  A task holds a bounded number of
these cells at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
#: In order of their names, by which ties are broken.
METHODS = ("croston", "lag7", "weekday_mean")
#: Days times series that are held at a time.
CELLS = 2_000_000


def croston_by_day(totals: np.ndarray, smoothing: float) -> np.ndarray:
    """Croston's daily demand as known after each day; 0 until there are two days with sales."""
    found = np.zeros_like(totals)
    size, interval, last = (np.full(totals.shape[1], np.nan) for _ in range(3))
    with np.errstate(invalid="ignore"):
        for day, total in enumerate(totals):
            sold, gap = total > 0, day - last
            size = np.where(sold, np.where(np.isnan(size), total, size + smoothing * (total - size)), size)
            interval = np.where(sold, np.where(np.isnan(interval), gap, interval + smoothing * (gap - interval)), interval)
            last = np.where(sold, day, last)
            found[day] = np.nan_to_num(size / interval)
    return found


def weekday_means_by_day(totals: np.ndarray, begun: np.ndarray) -> np.ndarray:
    """Mean of all days with the same weekday up to each day, since the series has begun; 0 without any."""
    weeks = (-1, WEEK, totals.shape[1])
    sums, days = (a.reshape(weeks).cumsum(axis=0).reshape(totals.shape) for a in (totals, begun.astype(float)))
    return np.divide(sums, days, out=np.zeros_like(sums), where=days > 0)


def judge(totals: np.ndarray, begun: np.ndarray, tested: int, smoothing: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best method, its mean absolute error over the last ``tested`` days, and its forecast of the next seven, per series.

    Every day is forecast from what was known a week before it.
    """
    known = np.stack([croston_by_day(totals, smoothing), totals, weekday_means_by_day(totals, begun)])
    coming = known[:, -WEEK:].copy()
    coming[0] = known[0, -1]
    days = slice(len(totals) - tested, len(totals))
    misses = np.abs(known[:, days.start - WEEK : days.stop - WEEK] - totals[days]) * begun[days]
    n = begun[days].sum(axis=0)
    errors = np.divide(misses.sum(axis=1), n, out=np.full((len(METHODS), totals.shape[1]), np.nan), where=n > 0)
    best, each = errors.round(6).argmin(axis=0), np.arange(totals.shape[1])
    return best, errors[best, each], coming[best, :, each]


def choose_forecast(days: DataFrame, last_day: dt.date, test_start: dt.date, smoothing: float = 0.1) -> DataFrame:
    """One row per row of :func:`~shelfcast.operators.baselines.demand_days` and day of the week after ``last_day``.

    Adds ``date``, ``method``, ``mae`` and ``y_pred``.  The days from
    ``test_start`` to ``last_day`` are forecast in hindsight by the same weekday's
    total a week earlier, the weekday's mean and Croston's method.  Without such
    days ``mae`` is null and Croston's method is taken.
    """
    keys = [c for c in days.columns if c not in ("days", "first_date")]
    end, tested = (last_day - dt.date(1970, 1, 1)).days, max(0, (last_day - test_start).days + 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.asarray(batch.column("first"))
            height = max(end - int(first.min()) + 1, tested) + WEEK if len(first) else WEEK
            height += -height % WEEK
            step = max(1, CELLS // height)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                sold = part.column("sold")
                totals = np.zeros((height, len(sold)))
                rows = np.repeat(np.arange(len(sold)), np.diff(np.asarray(sold.offsets)))
                date, total = (np.asarray(column) for column in sold.flatten().flatten())
                totals[date - end - 1, rows] = total
                begun = np.arange(end - height + 1, end + 1)[:, None] >= np.asarray(part.column("first"))
                best, error, coming = judge(totals, begun, tested, smoothing)
                found = [pa.array(np.array(METHODS)[best]), pa.array(error, from_pandas=True), pa.array(list(coming), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keys), *found], [*keys, "method", "mae", "coming"])

    sold = F.transform("days", lambda d: F.struct(F.unix_date(d["date"]).alias("date"), d["total"].alias("total")))
    rows = days.select(*keys, F.unix_date("first_date").alias("first"), sold.alias("sold"))
    schema = ", ".join(f"`{k}` {days.schema[k].dataType.simpleString()}" for k in keys)
    chosen = rows.mapInArrow(choose, f"{schema}, method string, mae double, coming array<double>")
    laid_out = chosen.select(*keys, "method", "mae", F.posexplode("coming").alias("_ahead", "y_pred"))
    return laid_out.select(*keys, F.date_add(F.lit(last_day), F.col("_ahead") + 1).alias("date"), "method", "mae", "y_pred")
