"""Repeated monthly runs, refitted models and callers' own models, on small invented tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from shelfcast.operators import feedback
from shelfcast.plans import modeling
from shelfcast.plans.storage import TableStore
from tests.builders import SCHEMAS, features, forecast

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))
at = lambda month, day: dt.datetime(2025, month, day)

STORED = [forecast(1, 1, 1, JAN, 9.0), forecast(2, 1, 1, dt.date(2024, 12, 1), 5.0, 4.0, 77.0), forecast(3, 2, 1, MAR, 8.0, 1.0, 7.0)]
FEATURES = [features(1, 1, JAN, 10.0), features(1, 1, JAN, 10.0), features(2, 1, FEB, 20.0), features(1, 1, MAR, 1.0), features(None, 1, MAR, 1.0)]
TARGETS = [
    (1, 1, JAN, 6.0, at(2, 3)), (1, 1, JAN, float("nan"), at(3, 3)),  # withdrawn after February's run had used it
    (2, 1, FEB, 3.0, at(1, 20)),  # known before its month is published
    (1, 1, dt.date(2024, 12, 1), 2.0, at(1, 5)), (1, 1, dt.date(2024, 12, 1), None, at(2, 5)),  # the stored value returns
    (2, 1, MAR, 4.0, at(4, 2)),
]
# January: published twice over, its actual withdrawn; February: one row; March: rejected, so its stored row stays and gets the actual
AFTER = sorted([(1, JAN, 5.95, None, None)] * 2 + [(2, FEB, 11.95, 3.0, 8.95), (1, dt.date(2024, 12, 1), 5.0, 4.0, 77.0), (2, MAR, 8.0, 4.0, 4.0)],
               key=str)


def start(spark, root):
    store = TableStore(spark, root)
    store.create_tables(["forecasts"])
    store.seed_once("forecasts", spark.createDataFrame(STORED, SCHEMAS["forecasts"]))
    return store, (spark.createDataFrame(FEATURES, SCHEMAS["feature_rows"]), spark.createDataFrame(TARGETS, SCHEMAS["target_rows"]),
                   spark.createDataFrame([(1,), (2,)], "item_id long"), spark.createDataFrame([(1,)], "shop_id long"))


def table(store):
    rounded = lambda x: None if x is None else round(x, 9)
    return sorted([(r.item_id, r.month, *map(rounded, (r.predicted, r.actual, r.abs_error))) for r in store.read("forecasts").collect()], key=str)


def test_backtest_sees_earlier_months_only(spark):
    draw = random.Random(4)
    rows, targets, stored = [], [], []
    for m in range(1, 6):
        for item in range(30):
            lag, mean = draw.uniform(0, 9), draw.uniform(0, 9)
            month = dt.date(2025, m, 1)
            # from May on everything is different, which only a model that looks ahead could know
            units = 2 * lag + mean + 1 if m < 5 else 1000.0
            rows.append(features(item, 1, month, lag1=lag, item_mean=mean))
            targets.append((item, 1, month, units, at(m + 1, 1)))
            stored += [forecast(100 * m + item, item, 1, month, units + 3), forecast(9000 + 100 * m + item, item, 1, month, units - 2)]
    frames = [spark.createDataFrame(r, SCHEMAS[n]) for r, n in ((rows, "feature_rows"), (targets, "target_rows"), (stored, "forecasts"))]
    got = {r.month.month: r for r in modeling.backtest(*frames, dt.date(2025, 4, 1)).collect()}
    assert sorted(got) == [4, 5] and got[4].n == 30
    assert got[4].model_rmse == pytest.approx(0, abs=1e-6) and got[4].stored_rmse == pytest.approx(2)
    assert got[5].model_rmse > 900


def test_least_squares_equals_a_direct_fit():
    rng = np.random.default_rng(1)
    x = np.c_[np.ones(50), rng.normal(size=(50, 2)) * [1, 1e4], np.zeros(50)]
    y = x @ [3, -1, 0.002, 0] + rng.normal(size=50)
    full = np.c_[x, y]
    np.testing.assert_allclose(modeling.least_squares(full.T @ full), np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-6, atol=1e-12)


def test_own_model_from_a_file(spark, scratch):
    store, (rows, *_) = start(spark, f"{scratch}/c")
    path = f"{scratch}/factor-{scratch.rsplit('-', 1)[-1]}.txt"
    store.fs.touch(path, "-3")
    names = rows.columns[3:]

    def load(local_path):
        class Factor:
            def predict(self, frame):
                assert list(frame.columns) == names
                with open(local_path) as file:
                    return 30 + float(file.read()) * frame["units_lag_1"]
        return Factor()

    got = modeling.score_with_loader(rows, path, load)
    assert sorted(r.predicted for r in got.collect()) == [0.0, 0.0, 0.0, 27.0, 27.0]
    with pytest.raises(Exception, match="no-such-file"):
        modeling.score_with_loader(rows, f"{scratch}/no-such-file", load)


def test_rows_without_a_forecast_stop_the_run(spark, scratch):
    store, (rows, *_) = start(spark, f"{scratch}/d")
    path = f"{scratch}/empty-{scratch.rsplit('-', 1)[-1]}.txt"
    store.fs.touch(path, "")

    def load(_):
        class Gaps:
            def predict(self, frame):
                return frame["units_lag_1"].where(frame["units_lag_1"] > 5)
        return Gaps()

    with pytest.raises(ValueError, match="2 rows have no forecast"):
        modeling.score_with_loader(rows, path, load, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/missing").count() == 2


def test_distribution_under_each_status(spark):
    problems = [(1, 1, 1, None, "open", None), (2, 2, 1, None, "open", None), (3, 3, 1, None, "Open", None), (4, 1, 2, None, None, None)]
    items = spark.createDataFrame([(1, "a", "A"), (2, "b", None), (3, "c", "A")], "item_id long, item_name string, category_name string")
    shops = spark.createDataFrame([(1, "s"), (2, "t")], "shop_id long, shop_name string")
    stored = spark.createDataFrame([forecast(k, 1, 1, JAN, 1.0) for k in range(3)], SCHEMAS["forecasts"])
    got = feedback.problem_distribution_by_status(spark.createDataFrame(problems, SCHEMAS["problem_log"]), items, shops, stored)
    assert {tuple(r) for r in got.collect()} == {
        ("open", "A", 3, 0.75), ("open", None, 1, 0.25), (None, "A", 5, 5 / 6), (None, None, 1, 1 / 6)}
