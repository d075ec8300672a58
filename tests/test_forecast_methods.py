"""As-of prices and Croston's method on small series."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from shelfcast.operators.baselines import croston, demand_days
from shelfcast.operators.method_choice import choose_forecast
from shelfcast.operators.series import recent_share


def day(n, month=1):
    return dt.date(2014, month, n)


def test_croston_smooths_sizes_and_intervals(spark):
    """Made-up series: an item with three demands and a return, one with a single demand, one with none."""
    rows = [(1, day(1), 3.0), (1, day(1), 1.0), (1, day(3), 6.0), (1, day(5), -2.0), (1, day(6), None), (1, day(7), 2.0)]
    rows += [(2, day(4), 9.0), (3, day(4), None), (3, day(5), -1.0)]
    df = spark.createDataFrame([(1, *r) for r in rows], "store_nbr long, item_nbr long, date date, unit_sales double")
    found = {r["item_nbr"]: tuple(r)[2:] for r in croston(demand_days(df)).collect()}
    assert [round(v, 6) for v in found[1]] == [3, 3.98, 2.2, 1.809091]
    assert found[2] == (1, 9.0, None, None)
    assert found[3] == (0, None, None, None)


def plain_forecast(method, sold, first, known, day):
    """Forecast of ``day`` by ``method`` from the totals in ``sold`` up to the day ``known``."""
    if method == "lag7":
        return sold.get(day - dt.timedelta(7), 0.0)
    if method == "weekday_mean":
        span = [first + dt.timedelta(n) for n in range((known - first).days + 1)]
        same = [sold.get(d, 0.0) for d in span if d.weekday() == day.weekday()]
        return sum(same) / len(same) if same else 0.0
    size = interval = last = None
    for d in sorted(d for d in sold if sold[d] > 0 and d <= known):
        size = sold[d] if size is None else size + 0.1 * (sold[d] - size)
        if last:
            interval = (d - last).days if interval is None else interval + 0.1 * ((d - last).days - interval)
        last = d
    return size / interval if interval else 0.0


@pytest.mark.parametrize("test_start", [dt.date(2014, 2, 10), dt.date(2014, 4, 1)])
def test_best_recent_forecast_matches_plain_loops(spark, monkeypatch, test_start):
    """Made-up series: daily, weekly and rare sales, returns, unknown values, a late start, a single row and none sold."""
    monkeypatch.setattr("shelfcast.operators.method_choice.CELLS", 200)
    rng, week, end = random.Random(3), dt.timedelta(7), dt.date(2014, 3, 5)
    rows = [(item, end - dt.timedelta(n), float(rng.randrange(-2, 9))) for item, share in ((1, 0.9), (2, 0.1), (3, 0.4)) for n in range(60) if rng.random() < share]
    rows += [(4, end - week * n, 5.0 + n) for n in range(8)] + [(5, end - dt.timedelta(2), 3.0), (6, end - dt.timedelta(30), None), (7, end, 4.0), (7, end, 2.0)]
    frame = spark.createDataFrame([(1, *r) for r in rows], "store_nbr long, item_nbr long, date date, unit_sales double")
    found = choose_forecast(demand_days(frame), end, test_start).collect()
    assert len(found) == 7 * 7 and {r["date"] for r in found} == {end + dt.timedelta(n) for n in range(1, 8)}
    for row in found:
        mine = [r for r in rows if r[0] == row["item_nbr"]]
        first, sold = min(r[1] for r in mine), {}
        for _, date, value in mine:
            sold[date] = sold.get(date, 0.0) + max(value or 0.0, 0.0)
        days = [test_start + dt.timedelta(n) for n in range((end - test_start).days + 1) if test_start + dt.timedelta(n) >= first]
        errors = {m: sum(abs(plain_forecast(m, sold, first, d - week, d) - sold.get(d, 0.0)) for d in days) / len(days) for m in ("croston", "lag7", "weekday_mean") if days}
        best = min(errors, key=lambda m: (round(errors[m], 6), m)) if days else "croston"
        assert row["method"] == best and row["mae"] == (pytest.approx(errors[best]) if days else None)
        assert row["y_pred"] == pytest.approx(plain_forecast(best, sold, first, end, row["date"]))
    assert choose_forecast(demand_days(frame.limit(0)), end, test_start).count() == 0


def test_recent_share_counts_the_days_before(spark):
    """Four rows on the 1st, one of them flagged, and a flagged one on the 2nd; the same without a family."""
    rows = [(family, day(n), flag) for family in ("DAIRY", None) for n, flag in [(1, True), (1, False), (1, False), (1, False), (2, True), (3, False), (9, False), (20, True)]]
    frame = spark.createDataFrame(rows, "family string, date date, promoted boolean")
    found = recent_share(frame, ["family"], frame["promoted"], "share").collect()
    assert len(found) == len(rows)
    assert {(r["family"], r["date"].day, r["share"]) for r in found} == {(f, *s) for f in ("DAIRY", None) for s in [(1, 0.0), (2, 0.25), (3, 0.4), (9, 0.5), (20, 0.0)]}


def test_recent_share_joins_no_rows(spark, capsys):
    frame = spark.range(100).selectExpr("id", "id % 3 as family", "date_add(date'2014-01-01', cast(id % 9 as int)) as date", "id % 2 = 0 as promoted")
    shares = recent_share(frame, ["family"], frame["promoted"], "share")
    assert shares.columns == [*frame.columns, "share"] and shares.count() == 100
    shares.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan
