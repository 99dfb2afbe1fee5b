"""Report pages under every filter, exports with clashing names, and error histories, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from shelfcast.operators import errors, pages
from tests.builders import SCHEMAS, forecast

M = [dt.date(2025, m, 1) for m in range(1, 13)]


def test_pages_equal_filtering_row_by_row(spark):
    items = [(i, f"item {i % 5}", [None, "A", "B "][i % 3]) for i in range(9)]
    shops = [(s, f"shop {s}") for s in range(3)]
    # shop 0 holds most rows, and one item in it most of these
    rows = [forecast(k, 1 if k % 2 else k % 9, 0 if k % 5 else k % 3, M[k * 7 % 12], float(k), float(k) if k % 3 else None,
                     [None, float("nan"), float(k)][k % 3]) for k in range(300)]
    found = pages.page_rows(spark.createDataFrame(rows, SCHEMAS["forecasts"]),
                            spark.createDataFrame(items, "item_id long, item_name string, category_name string"),
                            spark.createDataFrame(shops, "shop_id long, shop_name string"), limit=20)
    shown = pages.filtered_pages(found, limit=20)
    expected = defaultdict(list)
    for row in sorted(rows, key=lambda r: (-r[3].toordinal(), r[1], r[2], r[0])):
        category = items[row[1]][2]
        for key in {(s, c) for s in (None, row[2]) for c in (None, category)}:
            if len(expected[key]) < 20:
                expected[key].append(row)
    got = defaultdict(list)
    for r in shown.collect():
        got[r.shop, r.category].append(r.predicted)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(r[4] for r in v) for k, v in expected.items()}
    kpis = {(r.shop_id, r.category_name): r for r in pages.page_kpis(shown).collect()}
    assert set(kpis) == set(expected)
    for key, page in expected.items():
        known = [r[6] for r in page if r[6] is not None and r[6] == r[6]]
        assert (kpis[key].n_rows, kpis[key].n_items, kpis[key].n_months) == \
            (len(page), len({items[r[1]][1] for r in page}), len({r[3] for r in page}))
        assert kpis[key].mean_abs_error == (pytest.approx(sum(known) / len(known)) if known else None)
    assert pages.page_series(shown).count() == 2 * shown.count()


@pytest.fixture
def history(spark):
    rows = [forecast(1, 1, 1, M[0], 5.0, 3.0, 99.0), forecast(2, 1, 1, M[1], 5.0, 1.0), forecast(3, 1, 1, M[1], 5.0, 5.0),
            forecast(4, 1, 1, M[1], 5.0), forecast(5, 1, 1, M[2], 5.0, float("nan")), forecast(6, 1, 1, M[0], 5.0),
            forecast(7, 1, 1, M[4], 1.0, 11.0), forecast(8, 2, 1, M[3], 4.0), forecast(9, 3, 1, M[3], 4.0, 4.5)]
    return spark.createDataFrame(rows, SCHEMAS["forecasts"])


def test_expected_errors_look_back_only(history):
    got = {r.id: (r.n_past, r.expected_error) for r in errors.expected_errors(history).collect()}
    assert got == {4: (1, 2.0), 5: (3, 2.0), 6: (0, None), 8: (0, None)}


def test_errors_before_and_after_a_report(spark, history):
    at = lambda month, day: dt.datetime(2025, month, day, 23, 30)
    problems = spark.createDataFrame(
        [(1, 1, 1, None, "open", at(2, 1)), (2, 1, 1, None, None, at(1, 31)), (3, 1, 1, None, "x", None), (4, 2, 1, None, "x", at(1, 1))],
        SCHEMAS["problem_log"])
    got = {r.id: tuple(r)[4:] for r in errors.errors_before_after(problems, history).collect()}
    assert got == {1: (3, 2.0, 1, 10.0), 2: (1, 2.0, 3, pytest.approx(14 / 3)), 3: (0, None, 0, None), 4: (0, None, 0, None)}


def test_trend_ignores_a_constant(spark, history):
    got = {r.item_id: tuple(r)[2:] for r in errors.error_trends(history).collect()}
    assert got == {1: (4, 3, pytest.approx(2.2222222)), 3: (1, 1, None)}
    # every error grows by 7: the forecasts lie 7 further from actuals that are all on the same side
    flat = [forecast(i, 1, 1, M[i], 7.0 + 0.1, 0.0) for i in range(5)]
    assert errors.error_trends(spark.createDataFrame(flat, SCHEMAS["forecasts"])).first().slope == 0.0
    rising = [forecast(i, 1, 1, M[i], float(i * i), 0.0) for i in range(5)]
    shifted = [(*r[:4], r[4] + 7.0, *r[5:]) for r in rising]
    slopes = [errors.error_trends(spark.createDataFrame(r, SCHEMAS["forecasts"])).first().slope for r in (rising, shifted)]
    assert slopes == [pytest.approx(4.0), pytest.approx(4.0)]
