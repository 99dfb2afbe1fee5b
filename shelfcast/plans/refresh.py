"""The nightly refresh: every stored table brought up to date in one resumable run.

Steps, in order, each recorded by a marker under the store once finished:

1. create the tables and load the shop and item catalogues;
2. start forecasts and problems from the stored snapshots;
3. backfill every feature month (each month all or nothing, own markers);
4. merge late actuals into the forecasts;
5. process feedback: quarantine, append comments, open problems.

Each run keeps markers of its own: the next night starts a new one, which
publishes the months that have come in since. A run stopped anywhere and
started again over the same store skips the finished steps; the unfinished one is idempotent (inserts skip stored keys,
published months are skipped, the merge rewrites only what still differs), so
the tables end as after one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import DEFAULT_MODEL_VERSION
from shelfcast.operators import feedback as fb
from shelfcast.plans.catalog import load_items_into, load_shops_into
from shelfcast.plans.common import (
    ACCEPTED_CTE, EFFECTIVE_TARGETS_CTE, LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, with_ctes,
)
from shelfcast.plans.feedback import (
    NEW_PROBLEMS_CTE, append_feedback, open_problems, quarantine_rejected, seed_problems,
)
from shelfcast.plans.publishing import (
    STAND_IN_SCORES_CTE, backfill_into, merge_late_actuals_into,
)
from shelfcast.plans.storage import TableStore
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import Tables

REPORTED_TABLES = ["shops", "items", "forecasts", "feedback", "problems"]
REFRESH_TABLES = REPORTED_TABLES + ["quarantine"]
STEPS = ["catalogues", "snapshots", "backfill", "late_actuals", "feedback"]


def run_refresh(store: TableStore, t: Tables, model_version: str = DEFAULT_MODEL_VERSION,
                model=None, stop_after: str | None = None) -> list[str]:
    """Run the unfinished steps; ``stop_after`` ends the run early (for drills)."""
    ran, run = [], 0
    while store.done("refresh", str(run), STEPS[-1]):
        run += 1
    for step in STEPS:
        if store.done("refresh", str(run), step):
            continue
        if step == "catalogues":
            store.create_tables(REFRESH_TABLES)
            load_shops_into(store, t.shop_feed())
            load_items_into(store, t.item_feed(), t.item_categories())
        elif step == "snapshots":
            store.seed_once("forecasts", t.forecasts())
            seed_problems(store, t.problem_log())
        elif step == "backfill":
            backfill_into(store, t.feature_rows(), t.target_rows(), store.read("items"),
                          store.read("shops"), model_version, model, retry_rejected=True)
        elif step == "late_actuals":
            merge_late_actuals_into(store, t.target_rows())
        elif step == "feedback":
            judged = store.stage_frame("verdicts", fb.with_verdict(
                fb.submissions(t.feedback_posts()), store.read("items"), store.read("shops")))
            accepted = judged.where("accepted").select(*fb.POST_COLUMNS)
            quarantine_rejected(store, judged)
            append_feedback(store, accepted)
            open_problems(store, accepted)
        store.release_staging()
        store.mark_done("refresh", str(run), step)
        ran.append(step)
        if step == stop_after:
            break
    return ran


def table_counts(store: TableStore) -> DataFrame:
    rows = [(name, store.count(name)) for name in REPORTED_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, n_rows bigint")


def nightly_refresh(spark: SparkSession, folder: str, store_root: str | None = None,
                    model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Run (or resume) the whole cycle and report rows per stored table."""
    store = TableStore(spark, store_root or new_work_dir(spark, "nightly_refresh"))
    run_refresh(store, Tables(spark, folder), model_version)
    return table_counts(store)


NIGHTLY_REFRESH_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, EFFECTIVE_TARGETS_CTE,
                                STAND_IN_SCORES_CTE, ACCEPTED_CTE, NEW_PROBLEMS_CTE, body="""
, good_months AS (
  SELECT DISTINCT month FROM feature_rows EXCEPT SELECT month FROM bad_months
), published AS (
  SELECT month FROM forecasts WHERE month NOT IN (SELECT month FROM good_months)
  UNION ALL
  SELECT month FROM batch WHERE month IN (SELECT month FROM good_months)
)
SELECT 'shops' AS table_name, (SELECT count(*) FROM loaded_shops) AS n_rows
UNION ALL SELECT 'items', (SELECT count(*) FROM loaded_items)
UNION ALL SELECT 'forecasts', (SELECT count(*) FROM published)
UNION ALL SELECT 'feedback', (SELECT count(*) FROM accepted)
UNION ALL SELECT 'problems', (SELECT count(*) FROM problem_log) + (SELECT count(*) FROM firsts)
""")
