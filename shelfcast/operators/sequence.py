"""Next-day sequence models, one per series, fitted inside Spark tasks.

MLlib has no recurrent regressor, so each series' model is a small LSTM
(32 units, then a 16-unit ReLU layer and a linear output) fitted with Adam on
that series' own 14-day windows.  Series are hashed into buckets and Spark
hands each bucket to ``applyInPandas``; inside a bucket the independent
models of all its series are trained together with batched NumPy operations
(every weight has a leading series axis), which pays the Python overhead once
per bucket rather than once per series.  A bucket holds a bounded number of
series, each bounded by the calendar, so every task stays small and the
buckets spread over the cluster.

Inputs are standardised with the series' training mean and deviation and
predictions are mapped back, which keeps the recurrent gates out of
saturation for large totals.  Every fit uses a fixed seed, so the same input
gives the same predictions.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-bucket fit runs in Python workers, which may not have this package
# installed; its functions are therefore shipped with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Series trained together in one task.
SERIES_PER_BUCKET = 64

#: Series whose models are fitted at once, few enough for their arrays to stay in a core's cache.
SERIES_PER_STACK = 16


def _t(a: np.ndarray) -> np.ndarray:
    """Transpose the last two axes (one matrix per series)."""
    return np.swapaxes(a, -1, -2)


class LSTMStack:
    """``n`` independent LSTM(hidden) -> Dense(dense, ReLU) -> Dense(1)
    regressors with squared error, trained side by side.

    Every parameter has a leading axis of length ``n``; series never share
    weights, gradients or optimizer state.  All steps' gates and inputs are kept in
    one array each, so a pass takes few NumPy calls on large arrays.
    """

    def __init__(self, n: int, hidden: int = 32, dense: int = 16, seed: int = 42, dtype: type = np.float64):
        rng = np.random.default_rng(seed)
        h = hidden

        def glorot(n_in, n_out):
            lim = np.sqrt(6.0 / (n_in + n_out))
            one = rng.uniform(-lim, lim, size=(n_in, n_out))
            return np.repeat(one[None], n, axis=0)

        q, _ = np.linalg.qr(rng.normal(size=(4 * h, h)))
        self.params = {
            "Wx": glorot(1, 4 * h),
            "Wh": np.repeat(q.T[None], n, axis=0),
            "b": np.repeat(np.concatenate([np.zeros(h), np.ones(h), np.zeros(2 * h)])[None], n, axis=0),
            "W1": glorot(h, dense),
            "b1": np.zeros((n, dense)),
            "W2": glorot(dense, 1),
            "b2": np.zeros((n, 1)),
        }
        self.params = {k: v.astype(dtype) for k, v in self.params.items()}
        self.hidden = h
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh serves all gates; the third is a plain tanh
        self.half = np.repeat(np.array([0.5, 0.5, 1.0, 0.5], dtype), h)

    def forward(self, x: np.ndarray):
        """x: (series, batch, steps). Returns (series, batch) predictions."""
        p, h = self.params, self.hidden
        s, n, steps = x.shape
        weights = np.concatenate([p["Wh"], p["Wx"], p["b"][:, None, :]], axis=1)
        inputs = np.ones((steps, s, n, h + 2), weights.dtype)  # hidden state, the step's value and 1 for the bias
        inputs[0, ..., :h] = 0.0
        inputs[..., h] = np.moveaxis(x, -1, 0)
        cells = np.zeros((steps + 1, s, n, h), weights.dtype)
        tanhs = np.empty((steps, s, n, h), weights.dtype)
        gates = np.empty((steps, s, n, 4 * h), weights.dtype)
        for t in range(steps):
            a = np.matmul(inputs[t], weights, out=gates[t])
            a *= self.half
            np.tanh(a, out=a)
            a *= self.half
            a += 1.0 - self.half
            np.multiply(a[..., h : 2 * h], cells[t], out=cells[t + 1])
            cells[t + 1] += a[..., :h] * a[..., 2 * h : 3 * h]
            np.tanh(cells[t + 1], out=tanhs[t])
            last = a[..., 3 * h :] * tanhs[t]
            if t + 1 < steps:
                inputs[t + 1, ..., :h] = last
        z1 = last @ p["W1"] + p["b1"][:, None, :]
        a1 = np.maximum(z1, 0.0)
        out = (a1 @ p["W2"] + p["b2"][:, None, :])[..., 0]
        return out, (inputs, cells, tanhs, gates, last, z1, a1)

    def gradients(self, x: np.ndarray, y: np.ndarray):
        """Per-series mean squared error (series,) and gradients."""
        p, h = self.params, self.hidden
        out, (inputs, cells, tanhs, gates, last, z1, a1) = self.forward(x)
        s, n, steps = x.shape
        diff = out - y
        loss = np.mean(diff**2, axis=1)
        dout = (2.0 / n) * diff[..., None]
        grads = {"W2": _t(a1) @ dout, "b2": dout.sum(axis=1)}
        dz1 = dout @ _t(p["W2"]) * (z1 > 0)
        grads["W1"] = _t(last) @ dz1
        grads["b1"] = dz1.sum(axis=1)
        dh = dz1 @ _t(p["W1"])
        dc = np.zeros_like(dh)
        dz = np.empty_like(gates[0])
        back = np.ascontiguousarray(_t(p["Wh"]))
        dw = np.zeros((s, h + 2, 4 * h), gates.dtype)
        for t in reversed(range(steps)):
            a, tc = gates[t], tanhs[t]
            i, f, g, o = (a[..., k * h : (k + 1) * h] for k in range(4))
            dc += dh * o * (1.0 - tc * tc)
            np.multiply(dc, g, out=dz[..., :h])
            np.multiply(dc, cells[t], out=dz[..., h : 2 * h])
            np.multiply(dc, i, out=dz[..., 2 * h : 3 * h])
            np.multiply(dh, tc, out=dz[..., 3 * h :])
            slope = a * a
            np.subtract(a, slope, out=slope)
            np.subtract(1.0, g * g, out=slope[..., 2 * h : 3 * h])
            dz *= slope
            dc *= f
            dw += _t(inputs[t]) @ dz
            dh = dz @ back
        return loss, grads | {"Wh": dw[:, :h], "Wx": dw[:, h : h + 1], "b": dw[:, h + 1]}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 16, lr: float = 1e-3, seed: int = 42):
        """Adam with mini-batches in a seeded shuffled order each epoch."""
        rng = np.random.default_rng(seed)
        m = {k: np.zeros_like(v) for k, v in self.params.items()}
        v = {k: np.zeros_like(w) for k, w in self.params.items()}
        b1, b2, eps = 0.9, 0.999, 1e-7
        step = 0
        n = x.shape[1]
        for _ in range(epochs):
            order = rng.permutation(n)
            for start in range(0, n, batch):
                idx = order[start : start + batch]
                _, grads = self.gradients(x[:, idx], y[:, idx])
                step += 1
                rate, unbias = lr / (1 - b1**step), 1 / np.sqrt(1 - b2**step)
                for k, gk in grads.items():
                    m[k] += (1 - b1) * (gk - m[k])
                    v[k] += (1 - b2) * (gk * gk - v[k])
                    self.params[k] -= float(rate) * m[k] / (np.sqrt(v[k]) * float(unbias) + eps)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.forward(x)[0]


def fit_predict(
    train_x: np.ndarray,
    train_y: np.ndarray,
    test_x: np.ndarray,
    epochs: int = 30,
    batch: int = 16,
    seed: int = 42,
) -> np.ndarray:
    """One model per series on standardised windows.

    Shapes: train_x (series, n_train, window), train_y (series, n_train),
    test_x (series, n_test, window).  Without training windows a series is
    forecast by its last observed value.  Models are fitted in single precision,
    which is ample for standardised values and takes half the time.
    """
    s = train_x.shape[0]
    if train_x.shape[1] == 0:
        return test_x[:, :, -1].astype(float)
    if s > SERIES_PER_STACK:
        parts = [slice(i, i + SERIES_PER_STACK) for i in range(0, s, SERIES_PER_STACK)]
        return np.concatenate([fit_predict(train_x[p], train_y[p], test_x[p], epochs, batch, seed) for p in parts])
    both = np.concatenate([train_x.reshape(s, -1), train_y], axis=1)
    mu = both.mean(axis=1)
    sd = both.std(axis=1)
    sd = np.where(sd > 0, sd, 1.0)

    def scaled(x: np.ndarray) -> np.ndarray:
        shape = (s,) + (1,) * (x.ndim - 1)
        return ((x - mu.reshape(shape)) / sd.reshape(shape)).astype(np.float32)

    model = LSTMStack(s, seed=seed, dtype=np.float32)
    model.fit(scaled(train_x), scaled(train_y), epochs, batch, seed=seed)
    pred = model.predict(scaled(test_x)).astype(float) * sd[:, None] + mu[:, None]
    return np.where(np.isfinite(pred), pred, mu[:, None])


def _bucket_forecasts(pdf: pd.DataFrame, keys: list[str], date: str, epochs: int, batch: int, seed: int) -> pd.DataFrame:
    """Fit every series of one bucket; series with the same number of
    training and test windows are stacked into one batched fit."""
    out = []
    pdf = pdf.sort_values(keys + [date])
    series = {k: g for k, g in pdf.groupby(keys, sort=True, dropna=False)}
    by_shape: dict[tuple[int, int], list] = {}
    for k, g in series.items():
        shape = (int((g["split"] == "train").sum()), int((g["split"] == "test").sum()))
        by_shape.setdefault(shape, []).append(g)
    for (n_train, n_test), groups in sorted(by_shape.items()):
        if n_test == 0:
            continue
        window = len(groups[0]["x"].iloc[0])
        tx = np.zeros((len(groups), n_train, window))
        ty = np.zeros((len(groups), n_train))
        sx = np.zeros((len(groups), n_test, window))
        for j, g in enumerate(groups):
            train = g[g["split"] == "train"]
            test = g[g["split"] == "test"]
            if n_train:
                tx[j] = np.stack(train["x"].to_numpy()).astype(float)
                ty[j] = train["y"].to_numpy(dtype=float)
            sx[j] = np.stack(test["x"].to_numpy()).astype(float)
        pred = fit_predict(tx, ty, sx, epochs, batch, seed)
        for j, g in enumerate(groups):
            test = g[g["split"] == "test"]
            rows = test[keys + [date]].copy()
            rows["y_true"] = test["y"].to_numpy(dtype=float)
            rows["y_pred"] = pred[j].astype(float)
            out.append(rows)
    if not out:
        return pd.DataFrame(columns=keys + [date, "y_true", "y_pred"])
    return pd.concat(out, ignore_index=True)


def sequence_forecasts(
    windows: DataFrame,
    keys: Sequence[str],
    epochs: int = 30,
    batch: int = 16,
    seed: int = 42,
    date: str = "date",
    series_per_bucket: int = SERIES_PER_BUCKET,
) -> DataFrame:
    """One model per series: (keys, date, x, y, split) -> test-day forecasts.

    Output columns: keys, date, y_true (the window's target) and y_pred.
    Series are hashed into buckets of at most about ``series_per_bucket``
    series (and at least as many buckets as task slots, while there are
    series); the bucket count follows the number of series, so the work
    spreads over the cluster at any size.  The explicit repartition keeps
    adaptive execution from merging these small but compute-heavy groups
    into one task.
    """
    keys = list(keys)
    n_series = windows.select(*keys).distinct().count()
    slots = windows.sparkSession.sparkContext.defaultParallelism * 2
    n_buckets = max(1, -(-n_series // series_per_bucket), min(n_series, slots))
    bucketed = windows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets))).repartition(n_buckets, "_bucket")
    schema = T.StructType(
        [windows.schema[k] for k in keys]
        + [
            T.StructField(date, T.DateType()),
            T.StructField("y_true", T.DoubleType()),
            T.StructField("y_pred", T.DoubleType()),
        ]
    )

    def per_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        return _bucket_forecasts(pdf.drop(columns=["_bucket"]), keys, date, epochs, batch, seed)

    return bucketed.groupBy("_bucket").applyInPandas(per_bucket, schema)
