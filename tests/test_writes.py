"""Writing jobs: reruns insert nothing, months are replaced whole, bad batches change nothing."""

from __future__ import annotations

import pytest

from shelfcast import schemas
from shelfcast.plans import catalog, feedback, refresh
from shelfcast.plans.storage import TableStore
from shelfcast.sources.tables import Tables
from tests.builders import D, T, features, forecast, write_tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def tiny(spark, scratch):
    """Two shops, three items, stored forecasts for two months, features for two more."""
    return write_tables(spark, f"{scratch}/tables", {
        "shop_feed": [("Quelmar Centro", 0), (None, 1), ("Brisalta Sur", 1), ("Dup", 0)],
        "item_categories": [(1, "Bebidas"), (2, "bebidas")],
        "item_feed": [(1, "Coca", 1), (2, "Pan", 2), (3, "x" * 501, 1), (3, "Leche", None)],
        "forecasts": [forecast(1, 1, 0, D(2025, 1, 1), 2.0, 3.0, 1.0),
                      forecast(2, 2, 1, D(2025, 1, 1), 2.0),
                      forecast(3, 1, 0, D(2025, 2, 1), 5.0)],
        "feature_rows": [features(1, 0, D(2025, 2, 1), 10.0, 5.0, 0.0, 1.0),
                         features(2, 1, D(2025, 2, 1), -20.0),
                         features(1, 0, D(2025, 3, 1), 1.0),
                         features(9, 0, D(2025, 3, 1), 1.0)],
        "target_rows": [(1, 0, D(2025, 2, 1), 6.0, T(2025, 3, 2)),
                        (1, 0, D(2025, 2, 1), 8.0, T(2025, 4, 2)),
                        (2, 1, D(2025, 1, 1), float("nan"), T(2025, 2, 2))],
        # Made-up feedback posts for the test; post 2 is delivered twice.
        "feedback_posts": [(1, 1, 0, "ana", " ", True, T(2025, 1, 1), T(2025, 1, 1)),
                           (2, 1, 0, "bo", "later", True, T(2025, 1, 1), T(2025, 1, 2)),
                           (2, 1, 0, "bo", "later", True, T(2025, 1, 1), T(2025, 1, 3)),
                           (3, 2, 1, "", "no author", True, T(2025, 1, 1), T(2025, 1, 1)),
                           (4, 2, 1, "cy", "flag", True, T(2025, 1, 1), T(2025, 1, 4))],
        "problem_log": [(7, 2, 1, "stored", "resuelto", T(2024, 12, 1))],
    })


def test_load_shops_rerun_inserts_nothing(spark, tiny, scratch):
    root = f"{scratch}/store"
    first = rows(catalog.load_shops(spark, tiny, store_root=root), "shop_id", "shop_name", "city")
    assert first == [(0, "Quelmar Centro", "Quelmar"), (1, "Brisalta Sur", "Brisalta")]
    again = rows(catalog.load_shops(spark, tiny, store_root=root), "shop_id", "shop_name", "city")
    assert again == first


def test_setup_catalogues_counts_and_rerun(spark, tiny, scratch):
    root = f"{scratch}/store"
    got = rows(catalog.setup_catalogues(spark, tiny, store_root=root),
               "table_name", "rows_read", "rows_rejected", "rows_inserted")
    assert got == [("items", 4, 1, 3), ("shops", 4, 1, 2)]
    again = rows(catalog.setup_catalogues(spark, tiny, store_root=root),
                 "table_name", "rows_read", "rows_rejected", "rows_inserted")
    assert again == [("items", 4, 1, 0), ("shops", 4, 1, 0)]
    items = TableStore(spark, root).read("items")
    assert rows(items, "item_id", "category_name") == [(1, "Bebidas"), (2, "bebidas"), (3, None)]


def test_empty_accepted_batch_clears_the_month(spark, tiny, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.create_tables(["forecasts"])
    store.seed("forecasts", Tables(spark, tiny).forecasts())
    empty = spark.createDataFrame([], schemas.FORECASTS)
    assert store.replace_month(empty, D(2025, 1, 1)) == 2
    left = rows(store.read("forecasts"), "id", "month")
    assert left == [(3, D(2025, 2, 1))]


def test_feedback_write_path_and_rerun(spark, tiny, scratch):
    root = f"{scratch}/store"
    counts = feedback.process_feedback_form(spark, tiny, store_root=root).first()
    assert (counts.rows_read, counts.submissions, counts.accepted, counts.rejected,
            counts.problems_opened) == (5, 4, 3, 1, 1)
    store = TableStore(spark, root)
    fb_rows = store.read("feedback").orderBy("id").collect()
    assert [r.post_id for r in fb_rows] == [1, 2, 4]
    assert fb_rows[1].created_at == T(2025, 1, 2) and fb_rows[0].comment == " "
    problems = rows(store.read("problems"), "item_id", "shop_id", "reason", "status")
    assert problems == [(1, 0, " ", "pendiente"), (2, 1, "stored", "resuelto")]
    again = feedback.process_feedback_form(spark, tiny, store_root=root).first()
    assert again.problems_opened == 0
    assert store.read("feedback").count() == 3
    assert rows(store.read("quarantine"), "post_id", "reason") == [(3, "empty_author")]


def test_nightly_refresh_resumes_to_the_same_tables(spark, tiny, scratch):
    whole = {r.table_name: r.n_rows for r in
             refresh.nightly_refresh(spark, tiny, store_root=f"{scratch}/a").collect()}
    store = TableStore(spark, f"{scratch}/b")
    t = Tables(spark, tiny)
    for step in refresh.STEPS:
        refresh.run_refresh(store, t, stop_after=step)
        refresh.run_refresh(store, t, stop_after=step)
    assert {r.table_name: r.n_rows for r in refresh.table_counts(store).collect()} == whole
    assert whole == {"shops": 2, "items": 3, "forecasts": 4, "feedback": 3, "problems": 2}


def test_finance_report_single_file_has_the_export_name(spark, tiny, scratch):
    from shelfcast.plans import reports
    out = reports.finance_report(spark, tiny, month="2025-01-01", out_dir=scratch,
                                 single_file=True)
    assert [(r.item_id, r.forecast_units) for r in out.collect()] == [(1, 2.0), (2, 2.0)]
    with open(f"{scratch}/pronostico_2025-01-01_Todo_el_catálogo.csv".replace("file:", ""),
              encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ("item_id,item_name,category_name,shop_name,month,forecast_units,"
                        "estimated_error")
    assert len(lines) == 3


def test_repair_stale_errors_in_place_and_rerun(spark, scratch):
    from shelfcast.plans import quality
    folder = write_tables(spark, f"{scratch}/tables", {"forecasts": [
        forecast(1, 1, 0, D(2025, 1, 1), 3.0, 1.0, 5.0),
        forecast(2, 1, 0, D(2025, 2, 1), 3.0, 1.0, 2.0),
        forecast(3, 1, 0, D(2025, 2, 1), 3.0, None, 7.0)]})
    root = f"{scratch}/store"
    out = {r.id: r.abs_error for r in quality.repair_stale_errors(spark, folder, store_root=root).collect()}
    assert out == {1: 2.0, 2: 2.0, 3: 7.0}
    assert quality.repair_stale_errors_into(TableStore(spark, root)) == 0


def test_pair_history_needs_both_ids(spark, odd):
    from shelfcast.plans import reports
    with pytest.raises(ValueError):
        reports.pair_history(spark, odd, item_id=1)
