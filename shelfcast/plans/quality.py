"""Data-quality and deduplication jobs over the stored and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import quality as qa
from shelfcast.operators import targets as tg
from shelfcast.plans.common import (
    EFFECTIVE_TARGETS_CTE, LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, with_ctes,
)
from shelfcast.plans.storage import TableStore
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import Tables


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecast and problem rows breaking the stored tables' rules."""
    t = Tables(spark, folder)
    return qa.constraint_violations(t.forecasts(), t.problem_log(), t.items(), t.shops())


CONSTRAINT_VIOLATIONS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, body="""
, checks AS (
  SELECT 'forecasts' AS table_name, f.id AS row_id, r.rule, r.broken
  FROM forecasts f
  LEFT JOIN (SELECT item_id, true AS ok FROM loaded_items) li ON li.item_id = f.item_id
  LEFT JOIN (SELECT shop_id, true AS ok FROM loaded_shops) ls ON ls.shop_id = f.shop_id,
  LATERAL (VALUES
    ('null', f.item_id IS NULL OR f.shop_id IS NULL OR f.month IS NULL OR f.predicted IS NULL),
    ('item_fk', li.ok IS NULL),
    ('shop_fk', ls.ok IS NULL),
    ('nan', coalesce(isnan(f.predicted), false) OR coalesce(isnan(f.actual), false)
            OR coalesce(isnan(f.abs_error), false)),
    ('too_long', coalesce(length(f.model_version) > 50, false)),
    ('negative', coalesce(f.predicted < 0, false))
  ) r(rule, broken)
  UNION ALL
  SELECT 'problems', p.id, r.rule, r.broken
  FROM problem_log p
  LEFT JOIN (SELECT item_id, true AS ok FROM loaded_items) li ON li.item_id = p.item_id
  LEFT JOIN (SELECT shop_id, true AS ok FROM loaded_shops) ls ON ls.shop_id = p.shop_id,
  LATERAL (VALUES
    ('null', p.item_id IS NULL OR p.shop_id IS NULL),
    ('item_fk', li.ok IS NULL),
    ('shop_fk', ls.ok IS NULL),
    ('too_long', coalesce(length(p.status) > 50, false))
  ) r(rule, broken)
)
SELECT DISTINCT table_name, row_id, rule FROM checks WHERE broken
""")


def duplicate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast keys stored more than once and how far their forecasts disagree."""
    return qa.duplicate_forecasts(Tables(spark, folder).forecasts())


DUPLICATE_FORECASTS_SQL = """
SELECT item_id, shop_id, month, count(*) AS n_rows, min(predicted) AS min_predicted,
       max(predicted) AS max_predicted, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT model_version) AS n_versions
FROM forecasts GROUP BY item_id, shop_id, month HAVING count(*) >= 2
"""


def latest_forecast_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated forecasts: the most recently loaded row per key."""
    return qa.latest_forecast_per_key(Tables(spark, folder).forecasts())


LATEST_FORECAST_PER_KEY_SQL = """
SELECT id, item_id, shop_id, month, predicted, actual, abs_error, model_version, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id, shop_id, month
                               ORDER BY created_at DESC NULLS LAST, id DESC) AS k
  FROM forecasts
) r WHERE k = 1
"""


def actuals_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: forecasts lacking an actual, how many a target could fill, stale errors."""
    t = Tables(spark, folder)
    return tg.actuals_coverage(t.forecasts(), t.target_rows())


ACTUALS_COVERAGE_SQL = """
WITH fill AS (
  SELECT DISTINCT item_id, shop_id, month FROM target_rows
  WHERE units IS NOT NULL AND NOT isnan(units)
), f AS (
  SELECT f.*, (f.actual IS NULL OR isnan(f.actual)) AS missing, k.item_id IS NOT NULL AS fillable
  FROM forecasts f LEFT JOIN fill k USING (item_id, shop_id, month)
)
SELECT month, count(*) AS n_forecasts, count(*) FILTER (WHERE missing) AS n_missing,
       count(*) FILTER (WHERE missing AND fillable) AS n_fillable,
       count(*) FILTER (WHERE actual IS NOT NULL AND abs_error IS NOT NULL
                          AND abs(abs_error - abs(predicted - actual)) > 1e-6) AS n_stale
FROM f GROUP BY month
"""


def effective_targets(spark: SparkSession, folder: str) -> DataFrame:
    """One resolved actual per (item, shop, month) from late and restated target rows."""
    return tg.effective_targets(Tables(spark, folder).target_rows())


EFFECTIVE_TARGETS_SQL = with_ctes(EFFECTIVE_TARGETS_CTE, body="""
, stats AS (
  SELECT item_id, shop_id, month, count(*) AS n_rows,
         count(DISTINCT u) + max(CASE WHEN u IS NULL THEN 1 ELSE 0 END) > 1 AS restated
  FROM clean_targets GROUP BY 1, 2, 3
)
SELECT e.item_id, e.shop_id, e.month, e.units, e.loaded_at, s.n_rows, s.restated
FROM effective e JOIN stats s USING (item_id, shop_id, month)
""")


def feature_batch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature month: rows that would make the publishing run reject the batch."""
    t = Tables(spark, folder)
    return qa.feature_batch_check(t.feature_rows(), t.items(), t.shops())


FEATURE_BATCH_CHECK_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, body="""
, f AS (
  SELECT fr.month, fr.item_id IS NULL AS null_item,
         fr.item_id IS NOT NULL AND li.item_id IS NULL AS unknown_item,
         ls.shop_id IS NULL AS unknown_shop
  FROM feature_rows fr
  LEFT JOIN loaded_items li ON li.item_id = fr.item_id
  LEFT JOIN loaded_shops ls ON ls.shop_id = fr.shop_id
), per_month AS (
  SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE null_item) AS n_null_item,
         count(*) FILTER (WHERE unknown_item) AS n_unknown_item,
         count(*) FILTER (WHERE unknown_shop) AS n_unknown_shop
  FROM f GROUP BY month
), copies AS (
  SELECT month, sum(c - 1) AS n_repeated FROM (
    SELECT month, count(*) AS c FROM feature_rows
    GROUP BY item_id, shop_id, month, date_block_num, item_price, units_lag_1, units_lag_2,
             units_lag_3, units_lag_6, units_lag_12, shop_mean_lag_1, item_mean_lag_1,
             months_on_sale, is_new_item
  ) g GROUP BY month
)
SELECT p.month, p.n_rows, p.n_null_item, p.n_unknown_item, p.n_unknown_shop,
       coalesce(c.n_repeated, 0) AS n_repeated,
       p.n_null_item + p.n_unknown_item + p.n_unknown_shop > 0 AS rejected
FROM per_month p LEFT JOIN copies c USING (month)
""")


def status_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Problem statuses that differ only by case or surrounding spaces."""
    return qa.status_variants(Tables(spark, folder).problem_log())


def stale_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecast rows whose absolute error is stale, for repair."""
    return qa.stale_errors(Tables(spark, folder).forecasts())


STALE_ERRORS_SQL = """
SELECT id, item_id, shop_id, month, predicted, actual, abs_error AS stored_error,
       abs(predicted - actual) AS expected_error
FROM forecasts
WHERE actual IS NOT NULL AND abs_error IS NOT NULL
  AND abs(abs_error - abs(predicted - actual)) > 1e-6
"""


def repair_stale_errors_into(store: TableStore, tolerance: float = 1e-6) -> int:
    """Recompute stale stored errors in place; only months with a stale row are rewritten.

    Returns the rows repaired; a second run finds none and writes nothing.
    """
    table = store.read("forecasts")
    expected = F.abs(F.col("predicted") - F.col("actual"))
    stale = (F.col("actual").isNotNull() & F.col("abs_error").isNotNull()
             & (F.abs(F.col("abs_error") - expected) > F.lit(tolerance)))
    per_month = table.where(stale).groupBy("month").count().collect()
    if not per_month:
        return 0
    months = [r.month for r in per_month]
    fixed = table.where(F.col("month").isin(months)).withColumn(
        "abs_error", F.when(stale, expected).otherwise(F.col("abs_error")))
    store.overwrite_partitions("forecasts", fixed)
    return sum(r["count"] for r in per_month)


def repair_stale_errors(spark: SparkSession, folder: str, store_root: str | None = None
                        ) -> DataFrame:
    """Repair stale stored errors in a copy of the stored forecasts; returns the table after."""
    store = TableStore(spark, store_root or new_work_dir(spark, "repair_stale_errors"))
    store.create_tables(["forecasts"])
    store.seed_once("forecasts", Tables(spark, folder).forecasts())
    repair_stale_errors_into(store)
    return store.read("forecasts")


REPAIR_STALE_ERRORS_SQL = """
SELECT id, item_id, shop_id, month, predicted, actual,
       CASE WHEN actual IS NOT NULL AND abs_error IS NOT NULL
                 AND abs(abs_error - abs(predicted - actual)) > 1e-6
            THEN abs(predicted - actual) ELSE abs_error END AS abs_error,
       model_version, created_at
FROM forecasts
"""


def publish_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-grid pairs per month and shop that have no stored forecast that month."""
    t = Tables(spark, folder)
    return qa.publish_gaps(t.feature_rows(), t.forecasts())


PUBLISH_GAPS_SQL = """
WITH grid AS (
  SELECT DISTINCT item_id, shop_id, month FROM feature_rows WHERE item_id IS NOT NULL
), stored AS (
  SELECT DISTINCT item_id, shop_id, month FROM forecasts
), per AS (
  SELECT g.month, g.shop_id, count(*) AS n_pairs,
         count(*) FILTER (WHERE s.item_id IS NULL) AS n_unpublished
  FROM grid g LEFT JOIN stored s USING (item_id, shop_id, month)
  GROUP BY g.month, g.shop_id
)
SELECT month, shop_id, n_pairs, n_unpublished FROM per WHERE n_unpublished > 0
"""
