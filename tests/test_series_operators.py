"""Hand-computed cases and brute-force equivalence for series operators."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import profile
from shelfcast.operators.evaluate import forecast_summary, regression_metrics
from shelfcast.operators.series import (
    add_rolling_mean,
    add_row_lags,
    autocorrelation,
    block_row_lag,
    densify,
    difference,
    first_rows_from,
    make_sequences,
    ordered_positions,
)

DAYS = [1, 2, 3, 5, 6, 7, 8, 9, 12]


def gap_series(spark):
    rows = [(i + 1, dt.date(2014, 1, d), 1, 100, float(i + 1)) for i, d in enumerate(DAYS)]
    return spark.createDataFrame(rows, "id long, date date, store_nbr long, item_nbr long, unit_sales double")


def test_row_lags_count_rows_not_days(spark):
    out = add_row_lags(gap_series(spark)).orderBy("date").collect()
    assert [r["lag_1"] for r in out] == [0.0] + [float(v) for v in range(1, 9)]
    assert [r["lag_7"] for r in out] == [0.0] * 7 + [1.0, 2.0]


def test_rolling_mean_needs_seven_known_rows(spark):
    out = add_rolling_mean(gap_series(spark)).orderBy("date").collect()
    assert [r["roll_mean_7"] for r in out] == [0.0] * 7 + [4.0, 5.0]
    with_null = gap_series(spark).withColumn("unit_sales", F.when(F.col("id") == 3, None).otherwise(F.col("unit_sales")))
    out = add_rolling_mean(with_null).orderBy("date").collect()
    assert [r["roll_mean_7"] for r in out] == [0.0] * 9


def test_changing_a_row_never_changes_earlier_features(spark):
    base = add_row_lags(add_rolling_mean(gap_series(spark))).orderBy("date").collect()
    changed = gap_series(spark).withColumn("unit_sales", F.when(F.col("id") == 6, 100.0).otherwise(F.col("unit_sales")))
    after = add_row_lags(add_rolling_mean(changed)).orderBy("date").collect()
    for a, b in zip(base[:6], after[:6]):
        assert (a["lag_1"], a["lag_7"], a["roll_mean_7"]) == (b["lag_1"], b["lag_7"], b["roll_mean_7"])


def test_densify_fills_calendar_and_keeps_total(spark):
    out = densify(gap_series(spark), ["store_nbr", "item_nbr"], "2014-01-01", "2014-01-12").collect()
    assert len(out) == 12
    assert sum(r["unit_sales"] for r in out) == 45.0
    assert sum(r["filled"] for r in out) == 3


def test_gap_report_example(spark):
    r = profile.gap_report(gap_series(spark)).first()
    assert (r["expected_days"], r["present_days"], r["missing_days"]) == (12, 9, 3)


def test_autocorrelation_example(spark):
    rows = [(dt.date(2014, 1, i + 1), float(i + 1)) for i in range(5)]
    df = spark.createDataFrame(rows, "date date, x double")
    out = {r["lag"]: r for r in autocorrelation(df, [], ["date"], "x", 6).collect()}
    assert [round(out[k]["acf"], 6) for k in range(5)] == [1.0, 0.4, -0.1, -0.4, -0.4]
    assert out[5]["acf"] == 0.0 and out[6]["acf"] == 0.0
    assert out[0]["band"] == 0.0
    assert round(out[1]["band"], 6) == 0.876523


def test_autocorrelation_constant_series_is_null(spark):
    rows = [(dt.date(2014, 1, i + 1), 3.0) for i in range(5)]
    out = autocorrelation(spark.createDataFrame(rows, "date date, x double"), [], ["date"], "x", 3).collect()
    assert all(r["acf"] is None for r in out)
    assert [r["band"] and round(r["band"], 6) for r in sorted(out, key=lambda r: r["lag"])] == [0.0, 0.876523, None, None]


def test_difference_drops_first_row(spark):
    rows = [(dt.date(2014, 1, d), float(v)) for d, v in [(1, 5), (2, 7), (4, 4)]]
    out = difference(spark.createDataFrame(rows, "date date, v double"), [], ["date"], "v").orderBy("date").collect()
    assert [(r["date"].day, r["diff"]) for r in out] == [(2, 2.0), (4, -3.0)]


def test_sequences_are_oldest_first(spark):
    rows = [("A", dt.date(2014, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "family string, date date, unit_sales double")
    out = make_sequences(df, ["family"], window=14).orderBy("date").collect()
    assert len(out) == 6
    assert out[0]["x"] == [float(i) for i in range(14)] and out[0]["y"] == 14.0


def test_metrics_example(spark):
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 2.0), (5.0, 5.0), (10.0, 14.0)], "y_true double, y_pred double")
    r = regression_metrics(df).first()
    assert r["n_rows"] == 4
    assert (r["MAE"], round(r["RMSE"], 6), r["BIAS"], r["MAD"]) == (1.75, 2.291288, 0.75, 1.5)
    assert round(r["rMAD"], 6) == 0.333333
    assert round(r["MAPE"], 6) == 35.0


def test_mape_with_zero_actual_is_huge_but_finite(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 2.0)], "y_true double, y_pred double")
    r = regression_metrics(df).first()
    assert r["MAPE"] > 1e9


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = profile.describe_numeric(df, "v").first()
    assert (r["count"], r["q25"], r["median"], r["q75"]) == (4, 1.75, 2.5, 3.25)
    one = profile.describe_numeric(spark.createDataFrame([(1.0,)], "v double"), "v").first()
    assert one["std"] is None


def test_forecast_summary_example(spark):
    df = spark.createDataFrame([(1, 1.4), (1, 1.4), (1, 0.1)], "request_id long, y_pred double")
    r = forecast_summary(df, ["request_id"]).first()
    assert (r["total_pred"], r["mean_pred"], r["n_days"]) == (2, 0.97, 3)


def test_first_rows_from_skips_gaps(spark):
    out = first_rows_from(gap_series(spark), ["store_nbr", "item_nbr"], ["date", "id"], "2014-01-06", 3).orderBy("position").collect()
    assert [(r["position"], r["date"].day) for r in out] == [(1, 6), (2, 7), (3, 8)]


def skewed_rows(spark, n=4000, seed=7):
    """Made-up rows: store 3 holds a third of them, some days hold a single
    row, values include nulls, and rows share a store and day."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        store = 3 if i % 3 == 0 else rng.randint(1, 6)
        day = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 40 if store != 5 else 400))
        value = None if rng.random() < 0.05 else float(rng.randint(0, 50))
        rows.append((i, day, store, rng.randint(1, 30), value))
    return spark.createDataFrame(rows, "id long, date date, store_nbr long, item_nbr long, unit_sales double")


@pytest.mark.parametrize("k", [1, 7, 25])
def test_block_row_lag_equals_store_window(spark, k):
    df = skewed_rows(spark)
    w = Window.partitionBy("store_nbr").orderBy("date", "item_nbr", "id")
    expected = {r["id"]: r["e"] for r in df.select("id", F.coalesce(F.lag("unit_sales", k).over(w), F.lit(0.0)).alias("e")).collect()}
    got = {r["id"]: r["lagged"] for r in block_row_lag(df, ["store_nbr"], "date", ["item_nbr", "id"], "unit_sales", k, "lagged").collect()}
    assert got == expected


def test_ordered_positions_match_a_sort(spark):
    df = skewed_rows(spark, 1500).repartition(5)
    pos = ordered_positions(df, ["store_nbr", "item_nbr", "date", "id"]).select("id", "position").collect()
    expected = [r["id"] for r in df.orderBy("store_nbr", "item_nbr", "date", "id").select("id").collect()]
    got = [r["id"] for r in sorted(pos, key=lambda r: r["position"])]
    assert got == expected
    assert sorted(r["position"] for r in pos) == list(range(len(expected)))


def test_positional_quantiles_match_buffered(spark):
    from shelfcast.operators import quantiles

    df = skewed_rows(spark, 3000).withColumn("v", F.col("unit_sales") + F.col("id") / 10000.0)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    a = {r["store_nbr"]: r for r in quantiles.exact_quantiles(df, "v", probs, ["store_nbr"], method="buffer").collect()}
    b = {r["store_nbr"]: r for r in quantiles.exact_quantiles(df, "v", probs, ["store_nbr"], method="positional").collect()}
    assert a.keys() == b.keys()
    for k in a:
        for q in probs:
            name = quantiles.quantile_name(q)
            assert abs(a[k][name] - b[k][name]) < 1e-9
    whole_a = quantiles.exact_quantiles(df, "v", probs, method="buffer").first()
    whole_b = quantiles.exact_quantiles(df, "v", probs, method="positional").first()
    names = [quantiles.quantile_name(q) for q in probs]
    assert all(abs(whole_a[n] - whole_b[n]) < 1e-9 for n in names)


def test_metrics_positional_medians_match(spark):
    df = spark.createDataFrame(
        [("a", 2.0, 3.0), ("a", 4.0, 2.0), ("a", 5.0, 5.0), ("a", 10.0, 14.0), ("b", 1.0, 1.5), ("b", None, 2.0)],
        "g string, y_true double, y_pred double",
    )
    a = sorted(regression_metrics(df, by=["g"], method="buffer").collect())
    b = sorted(regression_metrics(df, by=["g"], method="positional").collect())
    assert [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in a] == [
        tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in b
    ]
    c = regression_metrics(df.where("g = 'a'"), method="positional").first()
    assert (c["MAD"], round(c["rMAD"], 6)) == (1.5, 0.333333)


def test_rank_within_positional_matches_window(spark):
    from shelfcast.operators.series import ordered_positions, rank_within

    df = skewed_rows(spark, 2000)
    order = [F.desc("unit_sales"), F.col("id")]
    a = {r["id"]: r["rank"] for r in rank_within(df, ["store_nbr"], order).collect()}
    b = {r["id"]: r["position"] + 1 for r in ordered_positions(df, order, group=["store_nbr"]).collect()}
    assert a == b
