"""Hand-derived answers on small tables the tests build."""

from __future__ import annotations

import math

import pytest

from shelfcast.operators import catalog as cat
from shelfcast.operators import evaluation as ev
from shelfcast.operators import feedback as fb
from shelfcast.operators import quality as qa
from tests.builders import D, T, forecast, frame, positioned


@pytest.fixture
def golden(spark):
    """Three forecasts of 2024-01 in two categories that differ only by case."""
    items = spark.createDataFrame(
        [(1, "Té Nubora", 1, "Infusiones"), (2, "Galletas Trevi", 2, "Repostería"),
         (3, "Mate Sorbel", 1, "infusiones")],
        "item_id bigint, item_name string, category_id bigint, category_name string")
    rows = [forecast(1, 1, 1, D(2024, 1, 1), 40.0, 28.0, 12.0),
            forecast(2, 2, 1, D(2024, 1, 1), 33.0, 30.0, 3.0),
            forecast(3, 3, 2, D(2024, 1, 1), 61.0, 70.0, 9.0)]
    return frame(spark, "forecasts", rows), items


def test_category_metrics_golden(golden):
    fc, items = golden
    got = {r.category_name: r for r in ev.category_metrics(fc, items).collect()}
    assert set(got) == {"Infusiones", "infusiones", "Repostería"}
    assert got["Infusiones"].mae == 12 and got["infusiones"].avg_row_error == 9
    assert got["Repostería"].rmse == 3 and all(r.n_forecasts == 1 for r in got.values())


def test_evaluation_kpis_and_global_rmse_golden(golden):
    fc, items = golden
    kpis = ev.evaluation_kpis(ev.category_metrics(fc, items)).first()
    assert math.isclose(kpis.macro_mae, 8) and kpis.n_categories == 3
    assert math.isclose(ev.global_rmse(fc).first().rmse, math.sqrt(78))
    assert ev.scatter_extent(fc, items).first().max_value == 70


def test_macro_and_pooled_errors_differ(spark):
    items = spark.createDataFrame([(1, "a", 1, "A"), (2, "b", 2, "B")],
                                  "item_id bigint, item_name string, category_id bigint, category_name string")
    rows = [forecast(1, 1, 1, D(2024, 1, 1), 10.0, 0.0, 10.0)] + [
        forecast(i, 2, 1, D(2024, 1, 1), 2.0, 0.0, 2.0) for i in (2, 3, 4)]
    fc = frame(spark, "forecasts", rows)
    assert ev.evaluation_kpis(ev.category_metrics(fc, items)).first().macro_mae == 6
    pooled = ev.global_rmse(fc).first()
    assert pooled.mae == 4 and math.isclose(pooled.rmse, math.sqrt(28))
    assert pooled.rmse >= pooled.mae


def test_nan_and_null_actuals_leave_the_metrics(spark):
    items = spark.createDataFrame([(1, "a", 1, None)],
                                  "item_id bigint, item_name string, category_id bigint, category_name string")
    rows = [forecast(1, 1, 1, D(2024, 1, 1), 3.0, 1.0, 2.0),
            forecast(2, 1, 1, D(2024, 1, 1), 3.0, float("nan"), None),
            forecast(3, 1, 1, D(2024, 1, 1), 3.0, None, None)]
    got = ev.category_metrics(frame(spark, "forecasts", rows), items).collect()
    assert len(got) == 1 and got[0].category_name is None and got[0].n_forecasts == 1
    assert ev.global_rmse(frame(spark, "forecasts", rows[1:])).first().n == 0


def test_loaded_catalogue_first_valid_row_wins(spark):
    feed = positioned(spark, "shop_feed", [
        (None, 5), ("x" * 201, 6), ("Quelmar Centro", 5), ("Quelmar centro", 5),
        ("!Brisalta \"Mega\", 2", 6), ("Tienda en línea", 0), ("Tienda en línea", 7)])
    shops = {r.shop_id: r for r in cat.loaded_shops(feed).collect()}
    assert shops[5].shop_name == "Quelmar Centro" and shops[5].city == "Quelmar"
    assert shops[6].shop_name == "!Brisalta \"Mega\", 2" and shops[6].city == "!Brisalta"
    assert shops[0].shop_name == shops[7].shop_name == "Tienda en línea"
    rejected = cat.rejected_shop_rows(feed).count()
    assert rejected == 2


def test_items_keep_category_spelling_and_null(spark):
    feed = positioned(spark, "item_feed", [
        (1, " Café  molido ", 4), (2, "Disco", 8), (3, "Disco", None), (1, "Later", 5)])
    cats = frame(spark, "item_categories", [(4, "Juegos - Coleccionista "), (5, "x")])
    items = {r.item_id: r for r in cat.loaded_items(feed, cats).collect()}
    assert items[1].item_name == " Café  molido " and items[1].category_name == "Juegos - Coleccionista "
    assert items[2].category_name is None and items[3].category_id is None
    collisions = cat.item_name_collisions(cat.loaded_items(feed, cats)).collect()
    assert [(r.item_name, r.item_ids, r.kept_id) for r in collisions] == [("Disco", [2, 3], 3)]


def test_category_name_variants(spark):
    cats = frame(spark, "item_categories", [(4, "Libros - Importado"), (41, "libros - importado"),
                                            (7, "Juegos"), (42, "Juegos "), (9, None), (10, "x")])
    got = {r.normal_name: (r.n_names, r.names, r.category_ids)
           for r in cat.category_name_variants(cats).collect()}
    assert got == {"libros - importado": (2, ["Libros - Importado", "libros - importado"], [4, 41]),
                   "juegos": (2, ["Juegos", "Juegos "], [7, 42])}


def test_feedback_rules_in_order(spark):
    items = spark.createDataFrame([(1, "a", None, None)], "item_id bigint, item_name string, category_id bigint, category_name string")
    shops = spark.createDataFrame([(1, "s", "s")], "shop_id bigint, shop_name string, city string")
    t0 = T(2025, 1, 1)
    # Made-up submissions for the test, including a redelivery of post 1.
    posts = frame(spark, "feedback_posts", [
        (1, 1, 1, "ana", "   ", True, t0, T(2025, 1, 2)),
        (1, 1, 1, "ana", "   ", True, t0, T(2025, 1, 5)),
        (2, 1, 1, "", "", False, t0, t0),
        (3, 1, 1, None, "ok", False, t0, t0),
        (4, 1, 1, "b", None, False, t0, t0),
        (5, 1, 1, "x" * 201, "ok", False, t0, t0),
        (6, 9, 1, "b", "ok", False, t0, t0),
        (7, 1, 9, "b", "ok", False, t0, t0)])
    got = {r.post_id: (r.accepted, r.reason)
           for r in fb.validate_feedback(posts, items, shops).collect()}
    assert got == {1: (True, None), 2: (False, "empty_author"), 3: (False, "empty_author"),
                   4: (False, "empty_comment"), 5: (False, "author_too_long"),
                   6: (False, "unknown_item"), 7: (False, "unknown_shop")}
    accepted = fb.accepted_submissions(posts, items, shops).collect()
    assert len(accepted) == 1 and accepted[0].received_at == T(2025, 1, 2)


def test_new_problem_first_reason_and_existing_kept(spark):
    t0 = T(2025, 1, 1)
    accepted = frame(spark, "feedback_posts", [
        (10, 1, 1, "a", "y" * 300, True, t0, T(2025, 1, 3)),
        (11, 1, 1, "a", "second", True, t0, T(2025, 1, 4)),
        (12, 2, 1, "a", "known", True, t0, T(2025, 1, 2)),
        (13, 3, 1, "a", "not flagged", False, t0, T(2025, 1, 2))])
    problems = frame(spark, "problem_log", [(1, 2, 1, "old", "resuelto", t0)])
    fresh = fb.new_problems(accepted, problems).collect()
    assert len(fresh) == 1 and fresh[0].reason == "y" * 200 and fresh[0].status == "pendiente"
    assert fresh[0].reported_at == T(2025, 1, 3)


def test_problem_report_fans_out(spark):
    items = spark.createDataFrame([(1, "a", 1, "C"), (2, "b", 1, "C")], "item_id bigint, item_name string, category_id bigint, category_name string")
    shops = spark.createDataFrame([(1, "s", "s")], "shop_id bigint, shop_name string, city string")
    problems = frame(spark, "problem_log", [(1, 1, 1, "r", "pendiente", T(2025, 1, 1)),
                                            (2, 2, 1, "r", None, T(2025, 1, 2))])
    fc = frame(spark, "forecasts", [forecast(i, 1, 1, D(2025, m, 1), 1.0, 2.0, 1.0)
                                    for i, m in ((1, 1), (2, 2), (3, 3))])
    report = fb.problem_report(problems, items, shops, fc).collect()
    assert len(report) == 4 and report[0].id == 2 and report[0].abs_error is None
    assert fb.problem_report(problems, items, shops, fc, status="pendiente").count() == 3
    assert fb.problem_report(problems, items, shops, fc, status="x").count() == 0
    dist = fb.problem_distribution(problems, items, shops, fc).first()
    assert dist.n_rows == 4 and dist.share == 1.0
    latest = {r.id: r for r in fb.problem_report_latest(problems, items, shops, fc).collect()}
    assert latest[1].latest_month == D(2025, 3, 1) and latest[2].latest_month is None


def test_constraint_violations_rules(spark):
    items = spark.createDataFrame([(1, "a", None, None)], "item_id bigint, item_name string, category_id bigint, category_name string")
    shops = spark.createDataFrame([(1, "s", "s")], "shop_id bigint, shop_name string, city string")
    fc = frame(spark, "forecasts", [
        forecast(1, 1, 1, D(2025, 1, 1), -1.0), forecast(2, 9, 1, D(2025, 1, 1), float("nan")),
        forecast(3, 1, 1, D(2025, 1, 1), 1.0, version="v" * 51),
        forecast(4, 1, 1, D(2025, 1, 1), 1.0)])
    problems = frame(spark, "problem_log", [(7, 1, 8, None, "x" * 51, T(2025, 1, 1))])
    got = sorted((r.table_name, r.row_id, r.rule) for r in
                 qa.constraint_violations(fc, problems, items, shops).collect())
    assert got == [("forecasts", 1, "negative"), ("forecasts", 2, "item_fk"),
                   ("forecasts", 2, "nan"), ("forecasts", 3, "too_long"),
                   ("problems", 7, "shop_fk"), ("problems", 7, "too_long")]


def test_latest_forecast_null_time_is_oldest(spark):
    fc = frame(spark, "forecasts", [
        (5, 1, 1, D(2025, 1, 1), 1.0, None, None, "v0.9", None),
        (4, 1, 1, D(2025, 1, 1), 2.0, None, None, "v1.0", T(2024, 12, 1)),
        (6, 2, 1, D(2025, 1, 1), 3.0, None, None, "v1.0", T(2024, 12, 1)),
        (7, 2, 1, D(2025, 1, 1), 4.0, None, None, "v1.1", T(2024, 12, 1))])
    got = sorted(r.id for r in qa.latest_forecast_per_key(fc).collect())
    assert got == [4, 7]


def test_results_do_not_depend_on_partitioning(golden):
    fc, items = golden
    a = sorted(map(tuple, ev.category_metrics(fc, items).collect()))
    b = sorted(map(tuple, ev.category_metrics(fc.repartition(7), items.repartition(3)).collect()))
    assert a == b


def test_forecast_month_change_needs_the_calendar_month_before(spark):
    items = spark.createDataFrame([(1, "a", 1, "C")], "item_id bigint, item_name string, category_id bigint, category_name string")
    fc = frame(spark, "forecasts", [forecast(1, 1, 1, D(2025, 1, 1), 2.0),
                                    forecast(2, 1, 1, D(2025, 3, 1), 5.0),
                                    forecast(3, 1, 1, D(2025, 4, 1), 7.0),
                                    forecast(4, 1, 1, D(2025, 4, 15), 9.0)])
    got = {r.month: (r.units, r.prev_units, r.change)
           for r in ev.forecast_month_change(fc, items).collect()}
    assert got == {D(2025, 1, 1): (2.0, None, None), D(2025, 3, 1): (5.0, None, None),
                   D(2025, 4, 1): (7.0, 5.0, 2.0)}


def test_status_variants_group_spellings(spark):
    problems = frame(spark, "problem_log", [
        (1, 1, 1, None, "pendiente", T(2025, 1, 1)), (2, 1, 2, None, "Pendiente ", T(2025, 1, 1)),
        (3, 1, 3, None, "pendiente", T(2025, 1, 1)), (4, 1, 4, None, "resuelto", T(2025, 1, 1)),
        (5, 1, 5, None, None, T(2025, 1, 1))])
    got = [(r.normal_status, r.n_spellings, r.spellings, r.n_rows)
           for r in qa.status_variants(problems).collect()]
    assert got == [("pendiente", 2, ["Pendiente ", "pendiente"], 3)]


def test_stale_errors_lists_only_wrong_stored_errors(spark):
    fc = frame(spark, "forecasts", [forecast(1, 1, 1, D(2025, 1, 1), 3.0, 1.0, 2.0),
                                    forecast(2, 1, 1, D(2025, 1, 1), 3.0, 1.0, 5.0),
                                    forecast(3, 1, 1, D(2025, 1, 1), 3.0, None, 5.0)])
    got = [(r.id, r.stored_error, r.expected_error) for r in qa.stale_errors(fc).collect()]
    assert got == [(2, 5.0, 2.0)]


def test_check_constraints_rules(spark):
    problems = frame(spark, "problem_log", [
        (1, 1, 1, "ok", "pendiente", T(2025, 1, 1)), (2, 1, 1, "dup pair", "x" * 51, T(2025, 1, 1)),
        (3, None, 2, None, None, T(2025, 1, 1)), (4, 5, 9, None, None, T(2025, 1, 1))])
    shops = spark.createDataFrame([(1,), (2,)], "shop_id bigint")
    got = sorted((r.id, r.rule, r.column) for r in qa.check_constraints(
        problems, "id", not_null=["item_id"], max_length={"status": 50},
        unique=[["item_id", "shop_id"]], parents={"shop_id": shops}).collect())
    assert got == [(1, "unique", "item_id,shop_id"), (2, "too_long", "status"),
                   (2, "unique", "item_id,shop_id"), (3, "not_null", "item_id"),
                   (4, "foreign_key", "shop_id")]


def test_append_rows_fills_defaults(spark, scratch):
    from shelfcast.plans.storage import TableStore
    store = TableStore(spark, scratch)
    store.create_tables(["problems"])
    store.append_rows("problems", spark.createDataFrame([(3, 4, "r")], "item_id bigint, shop_id bigint, reason string"),
                      now=T(2025, 5, 1))
    store.append_rows("problems", spark.createDataFrame([(5, 6, "s")], "item_id bigint, shop_id bigint, reason string"),
                      now=T(2025, 5, 2))
    got = sorted((r.id, r.item_id, r.status, r.reported_at) for r in store.read("problems").collect())
    assert got[0][1:] == (3, "pendiente", T(2025, 5, 1)) and got[1][1:] == (5, "pendiente", T(2025, 5, 2))
    assert got[0][0] < got[1][0]
