"""Physical plans: filters reach the scan, months prune, top-k stays a top-k."""

from __future__ import annotations

import datetime as dt


from shelfcast.operators import reports as rp
from shelfcast.plans import evaluation, reports
from shelfcast.plans.storage import TableStore
from shelfcast.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_explorer_uses_a_top_k_not_a_full_sort(spark, sf001):
    text = plan(reports.forecast_explorer(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_month_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan(reports.report_preview(spark, sf001))
    assert "PushedFilters: [IsNotNull(month), EqualTo(month," in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(evaluation.global_rmse(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<predicted:double,actual:double>" in scan


def test_finance_rows_prune_stored_month_partitions(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = TableStore(spark, scratch)
    store.create_tables(["forecasts"])
    store.seed("forecasts", t.forecasts())
    report = rp.finance_report(store.read("forecasts"), t.items(), t.shops(), dt.date(2025, 12, 1))
    text = plan(report)
    assert "PartitionFilters: [isnotnull(month" in text and "= 2025-12-01" in text


def test_catalogue_first_row_is_a_partial_aggregate(spark, sf001):
    text = plan(Tables(spark, sf001).items())
    assert "partial_min_by" in text and "Window" not in text


def test_approximate_counts_do_not_expand(spark, sf001):
    text = plan(reports.approx_forecast_kpis(spark, sf001))
    assert "Expand" not in text and "partial_approx_count_distinct" in text


def test_small_catalogues_are_broadcast_and_the_fact_streams(spark, sf001):
    text = plan(evaluation.category_metrics(spark, sf001))
    assert "BroadcastHashJoin [item_id" in text and "BuildRight" in text


def test_large_catalogue_is_not_forced_to_broadcast(spark, sf001, monkeypatch):
    import shelfcast.sources.tables as tables
    monkeypatch.setattr(tables, "ITEM_BROADCAST_MAX_ROWS", 10)
    items = Tables(spark, sf001).items()
    assert "ResolvedHint" not in items._jdf.queryExecution().analyzed().toString()


def test_recent_first_explorer_equals_full_explorer(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = TableStore(spark, scratch)
    store.create_tables(["forecasts"])
    store.seed("forecasts", t.forecasts())
    months = [dt.date.fromisoformat(m) for m in store.partition_values("forecasts")]
    months.sort(reverse=True)
    stored = store.read("forecasts")
    for shop_id, category, limit in [(None, None, 500), (0, None, 500), (None, None, 5000)]:
        full = rp.explorer_rows(stored, t.items(), t.shops(), shop_id, category, limit)
        fast = rp.explorer_rows_recent_first(stored, t.items(), t.shops(), months, shop_id,
                                             category, limit)
        assert [r.id for r in fast.collect()] == [r.id for r in full.collect()]


def test_naive_comparison_joins_names_to_sums(spark, sf001):
    """Names aren't carried through the join of every forecast with the month before."""
    text = evaluation.naive_baseline_comparison(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    depth = {line.index("Join"): line for line in text.splitlines() if "Join Inner" in line}
    assert "shop_id" not in depth[min(depth)]
