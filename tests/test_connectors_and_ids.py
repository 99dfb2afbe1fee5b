"""Values that databases can't store, the finance report's full order, and row ids after stopped writes."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfcast.plans import reports
from shelfcast.plans.storage import TableStore
from tests.builders import SCHEMAS, forecast, write_tables

MONTH = dt.date(2025, 12, 1)
NAN = float("nan")


def test_finance_report_keeps_its_last_sort_keys(spark, scratch):
    rows = [forecast(i, 1, shop, MONTH, float(i)) for i, shop in enumerate([2, 1, 2, 1, 0, 2, 0])]
    folder = write_tables(spark, f"{scratch}/t", {
        "shop_feed": [("same name", s) for s in range(3)], "item_feed": [(1, "n", None)], "item_categories": [], "forecasts": rows})
    out = reports.finance_report(spark, folder).collect()
    assert [r.forecast_units for r in out] == [4.0, 6.0, 1.0, 3.0, 0.0, 2.0, 5.0]


def test_next_id_is_above_all_stored_ids(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    store.create_tables(["forecasts", "problems"])
    assert store.next_id("forecasts") == store.next_id("problems") == 0
    store.seed("forecasts", spark.createDataFrame([forecast(41, 1, 1, MONTH, 2.0)], SCHEMAS["forecasts"]))
    problem = lambda i: spark.createDataFrame([(i, 1, 1, None, None, None)], SCHEMAS["problem_log"])
    store.append("problems", problem(7))
    assert (store.next_id("forecasts"), store.next_id("problems")) == (42, 8)
    # the rows are written, but the run stops before it notes their ids
    touch = store.fs.touch
    monkeypatch.setattr(store.fs, "touch", lambda path, text="": 1 / 0 if path.endswith("/90") else touch(path, text))
    with pytest.raises(ZeroDivisionError):
        store.append("problems", problem(90))
    assert TableStore(spark, scratch).next_id("problems") == 91
