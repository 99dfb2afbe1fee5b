"""Features, their drift, forecasts ahead and accuracy over time, on small invented tables with answers worked out by hand."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest

from shelfcast.operators import errors, outlook
from shelfcast.operators import features as ft
from shelfcast.plans import features as feature_jobs
from shelfcast.plans import outlook as outlook_jobs
from tests.builders import features, forecast, frame, write_tables

month = lambda y, m: dt.date(y, m, 1)
JAN, FEB, MAR, APR = (month(2025, m) for m in (1, 2, 3, 4))
at = lambda m, day, hour=0: dt.datetime(2025, m, day, hour)
NAN = float("nan")


def test_features_look_back_on_known_units(spark, scratch):
    targets = [
        (1, 1, JAN, 4.0, at(2, 1)), (1, 1, JAN, 6.0, at(2, 2)),  # restated
        (1, 1, FEB, NAN, at(3, 1)),  # a row, but unknown
        (2, 1, FEB, 3.0, at(3, 1)), (2, 1, FEB, 5.0, at(3, 1)),  # loaded at once: the larger counts
        (2, 9, FEB, 1.0, at(3, 1)),
        (3, 1, month(2016, 6), 7.0, at(1, 1)), (3, 1, month(2024, 12), 8.0, at(1, 1)),
    ]
    built = feature_jobs.build_features(spark, write_tables(spark, scratch, {"target_rows": targets}), f"{scratch}/out")
    rows = {(r.item_id, r.shop_id, r.month): tuple(r)[3:] for r in built.collect()}
    of = lambda item, shop: sorted(m for i, s, m in rows if (i, s) == (item, shop))
    assert of(1, 1) == [FEB, MAR] and of(2, 1) == [MAR]
    assert of(3, 1) == [*(month(2016, m) for m in range(7, 13)), *(month(2017, m) for m in range(1, 7)), JAN, FEB, MAR]
    # lags 1, 2, 3, 6, 12, mean of the shop, mean of the item, months on sale
    assert rows[1, 1, FEB] == (6.0, None, None, None, None, 6.0, 6.0, 1)
    assert rows[1, 1, MAR] == (None, 6.0, None, None, None, 5.0, None, 2)
    assert rows[2, 1, MAR] == (5.0, None, None, None, None, 5.0, 3.0, 1)
    assert rows[3, 1, MAR] == (None, None, 8.0, None, None, 5.0, None, 99)
    assert rows[3, 1, month(2016, 12)] == (None, None, None, 7.0, None, None, None, 6)


@pytest.mark.parametrize("ranges", [64, 3])
def test_drift_is_the_largest_gap_between_shares(spark, monkeypatch, ranges):
    monkeypatch.setattr(ft, "RANGES", ranges)
    draw = random.Random(7)
    values = {JAN: [draw.choice([1.0, 2.0, draw.gauss(0, 3)]) for _ in range(300)] + [None, NAN],
              FEB: [draw.choice([2.0, draw.gauss(1, 3)]) for _ in range(170)], MAR: [None], APR: [1.0, 1.0],
              month(2025, 7): [5.0, 0.5]}
    rows = [(m, x, None if x is None else 3 * x) for m, column in values.items() for x in column]
    got = {(r.feature, r.month): (r.n_rows, r.n_missing, r.distance)
           for r in ft.feature_drift(spark.createDataFrame(rows, "month date, a double, b double"), ["a", "b"]).collect()}
    jan, feb = (sorted(x for x in values[m] if x is not None and x == x) for m in (JAN, FEB))
    expected = max(abs(bisect.bisect_right(jan, x) / len(jan) - bisect.bisect_right(feb, x) / len(feb)) for x in jan + feb)
    for name in "ab":
        assert got[name, JAN] == (302, 2, None) and got[name, MAR] == (1, 1, None) and got[name, APR] == (2, 0, None)
        assert got[name, FEB][2] == pytest.approx(expected, abs=1e-12)
        assert got[name, month(2025, 7)] == (2, 0, 0.5)


def test_accuracy_counts_what_was_known(spark):
    stored = [forecast(1, 1, 1, JAN, 10.0), forecast(2, 1, 1, JAN, 12.0), forecast(3, 2, 1, JAN, 5.0), forecast(4, 2, 1, JAN, NAN)]
    targets = [(1, 1, JAN, 8.0, at(2, 1)),  # at midnight: not known on the day itself
               (1, 1, JAN, 9.0, at(3, 20)), (2, 1, JAN, 5.0, at(2, 10)), (2, 1, JAN, None, at(4, 30))]
    got = [tuple(r) for r in errors.accuracy_as_known(frame(spark, "forecasts", stored), frame(spark, "target_rows", targets)).orderBy("as_of").collect()]
    rounded = [(*r[:4], round(r[4], 9), round(r[5] ** 2, 9)) for r in got]
    assert rounded == [(JAN, MAR, 3, 3, 2.0, round(20 / 3, 9)), (JAN, APR, 3, 2, round(4 / 3, 9), round(10 / 3, 9)),
                       (JAN, month(2025, 5), 2, 0, 2.0, 5.0)]


def test_the_best_method_wins_and_ties_go_to_the_earlier(spark):
    row = lambda name, lags, label: (1, 1, name, *lags, None, label)
    past = [row("a", (4.0, 1.0, 1.0, 9.0), 9.0),  # last year's units were right
            row("b", (3.0, 3.0, 3.0, 3.0), 3.0),  # three rules are right
            row(None, (6.0, 0.0, 0.0, NAN), 2.0), row("c", (1.0, 1.0, 1.0, 1.0), None)]
    shape = ("item_id long, shop_id long, category_name string, units_lag_1 double, units_lag_2 double, units_lag_3 double, "
             "units_lag_12 double, item_mean_lag_1 double, label double")
    rows = spark.createDataFrame(past, shape)
    winners = outlook.champions(outlook.method_errors(rows))
    assert {tuple(r) for r in winners.collect()} == {("a", "last_year"), ("b", "last_month"), (None, "mean_3")}
    got = {r.category_name: (r.method, round(r.predicted, 9)) for r in outlook.forecast_with_champions(rows, winners).collect()}
    assert got["a"] == ("last_year", 9.0) and got["b"] == ("last_month", 3.0) and got["c"] == ("model", 0.85)


def test_later_months_look_back_on_forecasts(spark, scratch):
    first = month(2025, 12)
    rows = [features(1, 1, first, 10.0, 5.0, None, 4.0), features(1, 2, first, 0.0, 0.0, 0.0, 0.0),
            features(None, 1, first, 2.0), features(None, 1, first, 2.0), features(1, 1, JAN, 99.0)]
    folder = write_tables(spark, scratch, {"feature_rows": rows})
    run = lambda months: sorted(((r.item_id or 0, r.shop_id, r.month, round(r.predicted, 9))
                                 for r in outlook_jobs.forecast_horizon(spark, folder, first, months).collect()))
    # 0.6*10 + 0.2*5 + 0.1*4 - 0.05 = 7.35; then 0.6*7.35 + 0.2*10 + 0.1*5 + 0.1*(7.35 + 0)/2 - 0.05
    expected = [(0, 1, first, 1.15), (0, 1, first, 1.15), (0, 1, month(2026, 1), 1.155), (0, 1, month(2026, 1), 1.155),
                (1, 1, first, 7.35), (1, 1, month(2026, 1), 7.2275), (1, 2, first, 0.0), (1, 2, month(2026, 1), 0.3175)]
    assert run(2) == expected
    assert [r for r in run(3) if r[2] < month(2026, 2)] == expected
