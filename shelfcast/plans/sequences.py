"""Sequence-model jobs: one next-day model per family or per item series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.evaluate import regression_metrics
from shelfcast.operators.sequence import sequence_forecasts
from shelfcast.operators.series import make_sequences
from shelfcast.plans import datasets
from shelfcast.plans.features import densify_item_series, family_sequences, split_sequences
from shelfcast.plans.outputs import output_path, write_table

REGION_TABLES = ["store_item_sales", "stores", "products"]


def family_sequence_forecast(spark: SparkSession, data_dir: str, epochs: int = 30, batch: int = 16, seed: int = 42) -> DataFrame:
    """Per family: fit on the January-February windows, forecast every March
    day one step ahead; MAE and RMSE per family are written."""
    windows = family_sequences(spark, data_dir)
    base = output_path(spark, "family_sequence_model", data_dir, REGION_TABLES, {"epochs": epochs, "batch": batch, "seed": seed})
    pred = write_table(sequence_forecasts(windows, ["family"], epochs, batch, seed), base + "/forecasts")
    write_table(
        regression_metrics(pred, by=["family"]).select("family", "n_rows", "MAE", "RMSE"), base + "/metrics"
    )
    return pred.select("family", "date", "y_true", "y_pred")


def item_windows(spark: SparkSession, data_dir: str, window: int = 14) -> DataFrame:
    """14-day windows of every gap-filled store x item series of the quarter."""
    dense = densify_item_series(spark, data_dir)
    seqs = make_sequences(dense, ["store_nbr", "item_nbr"], "unit_sales", window)
    return split_sequences(seqs, datasets.TEST_START)


def sequence_forecast_all_series(
    spark: SparkSession, data_dir: str, epochs: int = 30, batch: int = 16, seed: int = 42
) -> DataFrame:
    """One model per gap-filled store x item series, every March day
    forecast one step ahead, all series in one batch; MAE per series is
    written."""
    windows = item_windows(spark, data_dir)
    base = output_path(spark, "item_sequence_models", data_dir, REGION_TABLES, {"epochs": epochs, "batch": batch, "seed": seed})
    pred = write_table(sequence_forecasts(windows, ["store_nbr", "item_nbr"], epochs, batch, seed), base + "/forecasts")
    per_series = pred.groupBy("store_nbr", "item_nbr").agg(
        F.avg(F.abs(F.col("y_pred") - F.col("y_true"))).alias("MAE"), F.count(F.lit(1)).alias("n_days")
    )
    write_table(per_series, base + "/mae")
    return pred.select("store_nbr", "item_nbr", "date", "y_true", "y_pred")
