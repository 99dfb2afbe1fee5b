"""Jobs on how the forecast errors of an item in a shop develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import errors
from shelfcast.plans.common import EVALUATED_CTE, with_ctes
from shelfcast.sources.tables import Tables


def expected_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """What error to expect of each forecast that has no actual yet; the finance export leaves it empty."""
    return errors.expected_errors(Tables(spark, folder).forecasts())


EXPECTED_FORECAST_ERRORS_SQL = with_ctes(EVALUATED_CTE, body="""
SELECT f.id, f.item_id, f.shop_id, f.month, f.predicted, count(e.id) AS n_past,
       avg(abs(e.predicted - e.actual)) AS expected_error
FROM forecasts f
LEFT JOIN evaluated e ON e.item_id = f.item_id AND e.shop_id = f.shop_id AND e.month < f.month
WHERE f.actual IS NULL OR isnan(f.actual)
GROUP BY ALL
""")


def problem_error_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Which reported problems have gone away: mean errors before and after the report."""
    t = Tables(spark, folder)
    return errors.errors_before_after(t.problem_log(), t.forecasts())


PROBLEM_ERROR_BEFORE_AFTER_SQL = with_ctes(EVALUATED_CTE, body="""
, sides AS (
  SELECT p.id, p.item_id, p.shop_id, p.status, abs(e.predicted - e.actual) AS error,
         e.month <= CAST(p.reported_at AS DATE) AS earlier
  FROM problem_log p LEFT JOIN evaluated e USING (item_id, shop_id)
)
SELECT id, item_id, shop_id, status,
       count(error) FILTER (WHERE earlier) AS n_before, avg(error) FILTER (WHERE earlier) AS mae_before,
       count(error) FILTER (WHERE NOT earlier) AS n_after, avg(error) FILTER (WHERE NOT earlier) AS mae_after
FROM sides GROUP BY id, item_id, shop_id, status
""")


def pair_error_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Items in shops whose forecasts are getting worse, by the slope of their errors."""
    return errors.error_trends(Tables(spark, folder).forecasts())


PAIR_ERROR_TREND_SQL = with_ctes(EVALUATED_CTE, body="""
, points AS (
  SELECT item_id, shop_id, abs(predicted - actual) AS error, year(month) * 12 + month(month) AS t
  FROM evaluated WHERE NOT isnan(predicted)
), centred AS (
  SELECT *, t - avg(t) OVER (PARTITION BY item_id, shop_id) AS x FROM points
), sums AS (
  SELECT item_id, shop_id, count(*) AS n_forecasts, count(DISTINCT t) AS n_months,
         sum(x * error) / nullif(sum(x * x), 0) AS slope
  FROM centred GROUP BY item_id, shop_id
)
SELECT item_id, shop_id, n_forecasts, n_months,
       CASE WHEN n_months = 1 THEN NULL WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope
FROM sums
""")


def accuracy_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """How a month's accuracy changed while late and corrected actuals came in, to tell when it is final."""
    t = Tables(spark, folder)
    return errors.accuracy_as_known(t.forecasts(), t.target_rows())


ACCURACY_AS_KNOWN_SQL = """
WITH moments AS (
  SELECT DISTINCT month, (date_trunc('month', month) + to_months(k::INT))::DATE AS as_of, k
  FROM forecasts, range(0, 13) r(k)
), known AS (
  SELECT t.item_id, t.shop_id, m.month, m.as_of, m.k, CASE WHEN isnan(t.units) THEN NULL ELSE t.units END AS u
  FROM moments m JOIN target_rows t ON t.month = m.month AND t.loaded_at < m.as_of
  QUALIFY row_number() OVER (PARTITION BY t.item_id, t.shop_id, m.month, m.as_of ORDER BY t.loaded_at DESC, u DESC NULLS LAST) = 1
), seen AS (
  SELECT f.month, n.as_of, f.predicted - n.u AS error, n.u IS DISTINCT FROM b.u AS changed
  FROM forecasts f JOIN known n USING (item_id, shop_id, month)
  LEFT JOIN known b ON (b.item_id, b.shop_id, b.month, b.k) = (n.item_id, n.shop_id, n.month, n.k - 1)
  WHERE n.k > 0 AND n.u IS NOT NULL AND NOT isnan(f.predicted)
    AND n.as_of <= (SELECT date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH FROM target_rows)
)
SELECT month, as_of, count(*) AS n, count(*) FILTER (WHERE changed) AS n_changed, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM seen GROUP BY month, as_of
"""
