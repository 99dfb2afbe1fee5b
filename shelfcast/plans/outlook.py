"""Jobs that forecast with the best rule per category, or several months ahead."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import outlook
from shelfcast.plans.common import EFFECTIVE_TARGETS_CTE, LOADED_ITEMS_CTE, as_date, with_ctes
from shelfcast.plans.modeling import labelled_features
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import Tables

COMING_MONTH = dt.date(2026, 1, 1)


def champion_forecasts(spark: SparkSession, folder: str, month=COMING_MONTH, report_dir: str | None = None) -> DataFrame:
    """Forecast ``month`` per category with the method that has erred least before it.

    Every method's mean error per category is written to ``<report_dir>/errors``.
    """
    t, month = Tables(spark, folder), as_date(month)
    report = f"{report_dir or new_work_dir(spark, 'champions')}/errors"
    named = lambda rows: rows.join(t.items().select("item_id", "category_name"), "item_id", "left")
    past = t.feature_rows().where(F.col("month") < F.lit(month))
    errors = outlook.method_errors(named(labelled_features(past, t.target_rows())))
    errors.write.parquet(report)
    winners = outlook.champions(spark.read.schema(errors.schema).parquet(report))
    return outlook.forecast_with_champions(named(t.feature_rows().where(F.col("month") == F.lit(month))), winners)


CHAMPION_FORECASTS_SQL = with_ctes(LOADED_ITEMS_CTE, EFFECTIVE_TARGETS_CTE, body="""
, clean AS (
  SELECT item_id, shop_id, month, category_name,
         coalesce(CASE WHEN NOT isnan(units_lag_1) THEN units_lag_1 END, 0) AS a,
         coalesce(CASE WHEN NOT isnan(units_lag_2) THEN units_lag_2 END, 0) AS b,
         coalesce(CASE WHEN NOT isnan(units_lag_3) THEN units_lag_3 END, 0) AS c,
         coalesce(CASE WHEN NOT isnan(units_lag_12) THEN units_lag_12 END, 0) AS y,
         coalesce(CASE WHEN NOT isnan(item_mean_lag_1) THEN item_mean_lag_1 END, 0) AS m
  FROM feature_rows LEFT JOIN loaded_items USING (item_id)
), rules AS (
  SELECT item_id, shop_id, month, category_name, unnest([
    {'place': 1, 'method': 'model', 'predicted': greatest(0, 0.6 * a + 0.2 * b + 0.1 * c + 0.1 * m - 0.05)},
    {'place': 2, 'method': 'last_month', 'predicted': greatest(0, a)},
    {'place': 3, 'method': 'last_year', 'predicted': greatest(0, y)},
    {'place': 4, 'method': 'mean_3', 'predicted': greatest(0, (a + b + c) / 3)}], recursive := true)
  FROM clean
), errors AS (
  SELECT category_name, place, method, avg(abs(predicted - units)) AS error
  FROM rules JOIN effective USING (item_id, shop_id, month)
  WHERE month < DATE '2026-01-01' AND units IS NOT NULL
  GROUP BY ALL
), winners AS (
  SELECT category_name, min(place) AS place
  FROM (SELECT *, min(error) OVER (PARTITION BY category_name) AS least FROM errors)
  WHERE error - least < 1e-9 GROUP BY category_name
)
SELECT r.item_id, r.shop_id, r.category_name, r.method, r.predicted
FROM rules r LEFT JOIN winners w ON w.category_name IS NOT DISTINCT FROM r.category_name
WHERE r.month = DATE '2026-01-01' AND r.place = coalesce(w.place, 1)
""")


def forecast_horizon(spark: SparkSession, folder: str, first_month=COMING_MONTH, months: int = 6,
                     out_dir: str | None = None) -> DataFrame:
    """Forecast several months from the features of the first: each month's forecasts are the next one's past sales.

    Every month is written before the next one starts, so a lost executor
    costs one month, and a plan never holds more than one.
    """
    first, out = as_date(first_month), out_dir or new_work_dir(spark, "horizon")
    rows = outlook.first_step(Tables(spark, folder).feature_rows().where(F.col("month") == F.lit(first)))
    done = []
    for i in range(months):
        month = dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1)
        step = outlook.forecast_step(rows)
        step.write.parquet(f"{out}/{month}")
        step = spark.read.schema(step.schema).parquet(f"{out}/{month}")
        done.append(step.select("item_id", "shop_id", F.lit(month).alias("month"), "predicted"))
        rows = outlook.next_step(step)
    return reduce(DataFrame.union, done)


FORECAST_HORIZON_SQL = """
WITH RECURSIVE clean AS (
  SELECT item_id, shop_id,
         coalesce(CASE WHEN NOT isnan(units_lag_1) THEN units_lag_1 END, 0) AS u1,
         coalesce(CASE WHEN NOT isnan(units_lag_2) THEN units_lag_2 END, 0) AS u2,
         coalesce(CASE WHEN NOT isnan(units_lag_3) THEN units_lag_3 END, 0) AS u3,
         coalesce(CASE WHEN NOT isnan(item_mean_lag_1) THEN item_mean_lag_1 END, 0) AS m
  FROM feature_rows WHERE month = DATE '2026-01-01'
), steps AS (
  SELECT 0 AS k, item_id, shop_id, u1, u2, 0.6 * u1 + 0.2 * u2 + 0.1 * u3 + 0.1 * m - 0.05 AS raw FROM clean
  UNION ALL
  SELECT k + 1, item_id, shop_id, p, u1,
         0.6 * p + 0.2 * u1 + 0.1 * u2 + 0.1 * avg(p) OVER (PARTITION BY item_id) - 0.05
  FROM (SELECT *, CASE WHEN raw < 1e-9 THEN 0 ELSE raw END AS p FROM steps WHERE k < 5)
)
SELECT item_id, shop_id, (DATE '2026-01-01' + to_months(k))::DATE AS month, CASE WHEN raw < 1e-9 THEN 0 ELSE raw END AS predicted
FROM steps
"""
