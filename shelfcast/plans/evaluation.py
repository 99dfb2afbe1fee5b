"""Accuracy jobs over the stored forecasts of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation as ev
from shelfcast.plans.common import EVALUATED_CTE, LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, with_ctes
from shelfcast.sources.tables import Tables


def category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Which categories does the model forecast worst? Errors per category name."""
    t = Tables(spark, folder)
    return ev.category_metrics(t.forecasts(), t.items())


CATEGORY_METRICS_SQL = with_ctes(LOADED_ITEMS_CTE, EVALUATED_CTE, body="""
SELECT i.category_name, count(*) AS n_forecasts, avg(e.abs_error) AS avg_row_error,
       avg(abs(e.predicted - e.actual)) AS mae,
       sqrt(avg((e.predicted - e.actual) * (e.predicted - e.actual))) AS rmse
FROM evaluated e JOIN loaded_items i USING (item_id)
GROUP BY i.category_name
ORDER BY avg_row_error DESC NULLS LAST
""")


def evaluation_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Macro (unweighted) means of the per-category errors and the category count."""
    return ev.evaluation_kpis(category_metrics(spark, folder))


EVALUATION_KPIS_SQL = with_ctes(LOADED_ITEMS_CTE, EVALUATED_CTE, body="""
SELECT avg(avg_row_error) AS macro_avg_row_error, avg(mae) AS macro_mae,
       count(*) AS n_categories
FROM (
  SELECT i.category_name, avg(e.abs_error) AS avg_row_error,
         avg(abs(e.predicted - e.actual)) AS mae
  FROM evaluated e JOIN loaded_items i USING (item_id)
  GROUP BY i.category_name
) m
""")


def global_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled count, MAE and RMSE of every evaluated stored forecast."""
    return ev.global_rmse(Tables(spark, folder).forecasts())


GLOBAL_RMSE_SQL = """
SELECT count(*) AS n, avg(abs(predicted - actual)) AS mae,
       sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse
FROM forecasts
WHERE actual IS NOT NULL AND NOT isnan(actual) AND NOT isnan(predicted)
"""


def shop_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per shop, to find the shops the model serves worst."""
    t = Tables(spark, folder)
    return ev.shop_metrics(t.forecasts(), t.shops())


SHOP_METRICS_SQL = with_ctes(LOADED_SHOPS_CTE, EVALUATED_CTE, body="""
SELECT s.shop_id, s.shop_name, count(*) AS n_forecasts, avg(e.abs_error) AS avg_row_error,
       avg(abs(e.predicted - e.actual)) AS mae,
       sqrt(avg((e.predicted - e.actual) * (e.predicted - e.actual))) AS rmse
FROM evaluated e JOIN loaded_shops s USING (shop_id)
GROUP BY s.shop_id, s.shop_name
""")


def category_month_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per category and forecast month."""
    t = Tables(spark, folder)
    return ev.category_month_metrics(t.forecasts(), t.items())


CATEGORY_MONTH_METRICS_SQL = with_ctes(LOADED_ITEMS_CTE, EVALUATED_CTE, body="""
SELECT i.category_name, e.month, count(*) AS n_forecasts,
       avg(abs(e.predicted - e.actual)) AS mae,
       sqrt(avg((e.predicted - e.actual) * (e.predicted - e.actual))) AS rmse,
       sum(e.predicted) AS total_predicted, sum(e.actual) AS total_actual
FROM evaluated e JOIN loaded_items i USING (item_id)
GROUP BY i.category_name, e.month
""")


def monthly_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled accuracy and bias per month, with how many rows have an actual."""
    return ev.monthly_accuracy(Tables(spark, folder).forecasts())


MONTHLY_ACCURACY_SQL = """
WITH f AS (
  SELECT month, CASE WHEN actual IS NOT NULL AND NOT isnan(actual)
                      AND predicted IS NOT NULL AND NOT isnan(predicted)
                     THEN predicted - actual END AS d
  FROM forecasts
)
SELECT month, count(*) AS n_forecasts, count(d) AS n_evaluated, avg(abs(d)) AS mae,
       sqrt(avg(d * d)) AS rmse, avg(d) AS bias
FROM f GROUP BY month
"""


def model_version_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Stored model versions side by side: rows, months, MAE, RMSE and bias."""
    return ev.model_version_comparison(Tables(spark, folder).forecasts())


MODEL_VERSION_COMPARISON_SQL = """
WITH f AS (
  SELECT *, CASE WHEN actual IS NOT NULL AND NOT isnan(actual) THEN predicted - actual END AS d
  FROM forecasts
)
SELECT model_version, count(*) AS n_forecasts, count(DISTINCT month) AS n_months,
       min(month) AS first_month, max(month) AS last_month, avg(abs(d)) AS mae,
       sqrt(avg(d * d)) AS rmse, avg(d) AS bias
FROM f GROUP BY model_version
"""


def forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: does the model over- or under-forecast?"""
    t = Tables(spark, folder)
    return ev.forecast_bias(t.forecasts(), t.items())


FORECAST_BIAS_SQL = with_ctes(LOADED_ITEMS_CTE, EVALUATED_CTE, body="""
SELECT i.category_name, count(*) AS n_forecasts, avg(e.predicted - e.actual) AS bias,
       avg(CASE WHEN e.predicted > e.actual THEN 1.0 ELSE 0.0 END) AS share_over,
       avg(CASE WHEN e.predicted < e.actual THEN 1.0 ELSE 0.0 END) AS share_under
FROM evaluated e JOIN loaded_items i USING (item_id)
GROUP BY i.category_name
""")


def scatter_extent(spark: SparkSession, folder: str) -> DataFrame:
    """End of the diagonal line of the predicted-versus-actual chart."""
    t = Tables(spark, folder)
    return ev.scatter_extent(t.forecasts(), t.items())


SCATTER_EXTENT_SQL = with_ctes(LOADED_ITEMS_CTE, EVALUATED_CTE, body="""
SELECT greatest(max(e.predicted), max(e.actual)) AS max_value
FROM evaluated e JOIN loaded_items i USING (item_id)
""")


def scatter_sample(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """A fixed, repeatable sample of evaluated forecasts for the scatter chart."""
    t = Tables(spark, folder)
    return ev.scatter_sample(t.forecasts(), t.items(), n)


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of the absolute error per category."""
    t = Tables(spark, folder)
    return ev.approx_error_quantiles(t.forecasts(), t.items())


def naive_baseline_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: is the model better than repeating last month's actual?"""
    t = Tables(spark, folder)
    return ev.naive_baseline_comparison(t.forecasts(), t.items())


NAIVE_BASELINE_COMPARISON_SQL = with_ctes(LOADED_ITEMS_CTE, EVALUATED_CTE, body="""
, rows AS (
  SELECT e.*, i.category_name FROM evaluated e JOIN loaded_items i USING (item_id)
), prev AS (
  SELECT item_id, shop_id, month, avg(actual) AS naive FROM rows GROUP BY 1, 2, 3
)
SELECT r.category_name, count(*) AS n, avg(abs(r.predicted - r.actual)) AS model_mae,
       avg(abs(p.naive - r.actual)) AS naive_mae,
       avg(abs(r.predicted - r.actual)) < avg(abs(p.naive - r.actual)) AS model_better
FROM rows r JOIN prev p
  ON p.item_id = r.item_id AND p.shop_id = r.shop_id
 AND p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)
 AND day(CAST(r.month - INTERVAL 1 MONTH AS DATE)) = day(r.month)
GROUP BY r.category_name
""")


def forecast_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: forecast units per month next to the previous month's."""
    t = Tables(spark, folder)
    return ev.forecast_month_change(t.forecasts(), t.items())


FORECAST_MONTH_CHANGE_SQL = with_ctes(LOADED_ITEMS_CTE, body="""
, monthly AS (
  SELECT i.category_name, f.month, sum(f.predicted) AS units
  FROM forecasts f JOIN loaded_items i USING (item_id)
  WHERE day(f.month) = 1
  GROUP BY i.category_name, f.month
)
SELECT a.category_name, a.month, a.units, b.units AS prev_units, a.units - b.units AS change
FROM monthly a LEFT JOIN monthly b
  ON a.category_name IS NOT DISTINCT FROM b.category_name
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
""")
