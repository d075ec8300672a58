"""Models on data with a planted signal, storage round trips, sequence fits."""

from __future__ import annotations

import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from shelfcast.operators import sequence
from shelfcast.operators.sequence import LSTMStack, fit_predict, sequence_forecasts


def planted(spark, n=600, seed=3):
    """Made-up rows: the label is 5*a - 3*b plus noise; c is noise only."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, c = rng.random(), rng.random(), rng.random()
        rows.append((i, a, b, c, 5 * a - 3 * b + rng.gauss(0, 0.1), "train" if i < n * 0.7 else "test"))
    return spark.createDataFrame(rows, "id long, a double, b double, c double, unit_sales double, split string")


def odd_rows(rows):
    return rows.where("id >= 1000").orderBy("id").collect()


SMALL = {"n_trees": 15, "max_depth": 3, "learning_rate": 0.3, "subsample": 1.0, "feature_subsample": 1.0, "seed": 42}


def test_lstm_gradients_match_finite_differences():
    m = LSTMStack(2, hidden=4, dense=3, seed=1)
    rng = np.random.default_rng(0)
    for k in m.params:
        m.params[k] = m.params[k] + rng.normal(0, 0.1, size=m.params[k].shape)
    x, y = rng.normal(size=(2, 5, 6)), rng.normal(size=(2, 5))
    _, grads = m.gradients(x, y)
    for name, p in m.params.items():
        for series in (0, 1):
            g = grads[name][series]
            idx = (series,) + np.unravel_index(np.argmax(np.abs(g)), g.shape)
            old = p[idx]
            p[idx] = old + 1e-6
            up, _ = m.gradients(x, y)
            p[idx] = old - 1e-6
            down, _ = m.gradients(x, y)
            p[idx] = old
            numeric = (up[series] - down[series]) / 2e-6
            assert abs(numeric - grads[name][idx]) < 1e-5 * max(1.0, abs(grads[name][idx]))


def weekly_windows(n_days=90, window=14, seed=0):
    rng = np.random.default_rng(seed)
    series = 100 + 30 * np.sin(2 * np.pi * np.arange(n_days) / 7) + rng.normal(0, 2, n_days)
    x = np.stack([series[t - window : t] for t in range(window, n_days)])
    y = series[window:]
    return x, y


def test_lstm_beats_constant_on_weekly_signal():
    x, y = weekly_windows()
    pred = fit_predict(x[None, :45], y[None, :45], x[None, 45:], epochs=60)[0]
    mae = np.mean(np.abs(pred - y[45:]))
    const = np.mean(np.abs(np.mean(y[:45]) - y[45:]))
    assert np.all(np.isfinite(pred)) and mae < const


def test_series_trained_together_stay_independent():
    x1, y1 = weekly_windows(seed=1)
    x2, y2 = weekly_windows(seed=2)
    alone = fit_predict(x1[None, :45], y1[None, :45], x1[None, 45:], epochs=3)[0]
    together = fit_predict(np.stack([x1[:45], x2[:45] * 10]), np.stack([y1[:45], y2[:45] * 10]), np.stack([x1[45:], x2[45:] * 10]), epochs=3)[0]
    assert np.allclose(alone, together, rtol=1e-9, atol=1e-9)


def test_large_stacks_are_fitted_in_parts(monkeypatch):
    x, y = zip(*(weekly_windows(seed=n) for n in range(5)))
    x, y = np.stack(x), np.stack(y)
    whole = fit_predict(x[:, :45], y[:, :45], x[:, 45:], epochs=2)
    sizes, make = [], LSTMStack.__init__
    monkeypatch.setattr(sequence, "SERIES_PER_STACK", 2)
    monkeypatch.setattr(LSTMStack, "__init__", lambda self, n, **kw: sizes.append(n) or make(self, n, **kw))
    assert np.allclose(whole, fit_predict(x[:, :45], y[:, :45], x[:, 45:], epochs=2), rtol=1e-6) and sizes == [2, 2, 1]


def test_sequence_forecasts_one_model_per_series(spark):
    x, y = weekly_windows()
    rows = []
    for key in ("A", "B"):
        for t in range(len(y)):
            rows.append((key, t, [float(v) for v in x[t]], float(y[t]), "train" if t < 45 else "test"))
    df = spark.createDataFrame(rows, "family string, t int, x array<double>, y double, split string")
    df = df.withColumn("date", F.date_add(F.lit("2014-01-15").cast("date"), F.col("t")))
    out = sequence_forecasts(df, ["family"], epochs=5, series_per_bucket=1)
    res = out.collect()
    assert len(res) == 2 * (len(y) - 45)
    a = sorted((r["date"], r["y_pred"]) for r in res if r["family"] == "A")
    b = sorted((r["date"], r["y_pred"]) for r in res if r["family"] == "B")
    assert a == b
