"""Forecasts beyond the last delivered day.

Each future day's features need the days before it, so the days are forecast one
after the other, every series at once.  All that a series needs for the next day
is its last seven values.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import is_weekend, weekday
from shelfcast.operators import models, prepare
from shelfcast.plans.outputs import output_path, write_table
from shelfcast.plans.training import REGION_TABLES, history_with_family, week3_model

#: Rows of a series that the features of its next row are made from.
MEMORY = 7


def recent_values(history: DataFrame) -> DataFrame:
    """Per store x item series its family and ``recent``: the sales of its last rows, oldest first, nulls kept."""
    newest = Window.partitionBy("store_nbr", "item_nbr").orderBy(F.desc("date"), F.desc("id"))
    last = history.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") <= MEMORY)
    values = F.sort_array(F.collect_list(F.struct((-F.col("_back")).alias("at"), "unit_sales")))
    return last.groupBy("store_nbr", "item_nbr").agg(F.first("family").alias("family"), values["unit_sales"].alias("recent"))


def next_row_features(series: DataFrame, day: dt.date, families: list[str]) -> DataFrame:
    """Model features of one further row per series, dated ``day`` and without promotion."""
    back = [F.get("recent", F.size("recent") - k) for k in (1, MEMORY)]
    full = (F.size("recent") == MEMORY) & ~F.exists("recent", lambda v: v.isNull())
    total = F.aggregate("recent", F.lit(0.0), lambda a, v: a + v)
    row = series.withColumns({"date": F.lit(day), "onpromotion": F.lit(False)}).withColumns({
        "weekday": weekday("date"), "month": F.month("date"), "is_weekend": is_weekend("date"),
        "lag_1": F.coalesce(back[0], F.lit(0.0)), "lag_7": F.coalesce(back[1], F.lit(0.0)),
        "roll_mean_7": F.when(full, total / MEMORY).otherwise(0.0),
    })
    return prepare.one_hot(row, "family", families)


def forecast_days(model: PipelineModel, series: DataFrame, last_day: dt.date, days: int, path: str) -> DataFrame:
    """Forecast ``days`` days after ``last_day`` for every row of :func:`recent_values`.

    Each forecast counts as the sales of its day for the days after it.  A day's
    results are stored under ``path`` before the next day starts from them.
    """
    found = []
    for position in range(1, days + 1):
        day = last_day + dt.timedelta(days=position)
        features = next_row_features(series, day, models.model_families(model))
        scored = models.score(model, features, ["store_nbr", "item_nbr", "family", "recent", "date"])
        longer = F.concat("recent", F.array("y_pred"))
        scored = scored.withColumns({"position": F.lit(position), "recent": F.slice(longer, F.greatest(F.size(longer) - MEMORY + 1, F.lit(1)), MEMORY)})
        stored = write_table(scored, f"{path}/{position}")
        series = stored.select("store_nbr", "item_nbr", "family", "recent")
        found.append(stored.select("store_nbr", "item_nbr", "position", "date", "y_pred"))
    return reduce(DataFrame.unionByName, found)


def forecast_next_days(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """The days after the last delivered one, for every store x item series,
    with the stored model; the forecasts are written as a table."""
    model = week3_model(spark, data_dir)
    history = history_with_family(spark, data_dir)
    base = output_path(spark, "next_days", data_dir, REGION_TABLES, {"days": days})
    last_day = history.agg(F.max("date")).first()[0] or dt.date.min  # without sales there is no series either
    return write_table(forecast_days(model, recent_values(history), last_day, days, base + "/days"), base + "/forecast")
