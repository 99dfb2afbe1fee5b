"""Jobs that build the features of the monthly run and check them before they are scored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features as ft
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import Tables


def build_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build every month's sales features, the coming month's too, as a table that scoring reads month by month.

    The table is partitioned by month; a month with very many rows is written by several tasks.
    """
    out = f"{out_dir or new_work_dir(spark, 'features')}/features"
    built = ft.sales_features(Tables(spark, folder).target_rows())
    built.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(out)
    return spark.read.schema(built.schema).parquet(out).select(built.columns)


BUILD_FEATURES_SQL = """
WITH units AS (
  SELECT item_id, shop_id, date_trunc('month', month)::DATE AS sold,
         CASE WHEN isnan(units) THEN NULL ELSE units END AS u, loaded_at
  FROM target_rows
  QUALIFY row_number() OVER (PARTITION BY item_id, shop_id, date_trunc('month', month)
                             ORDER BY loaded_at DESC, CASE WHEN isnan(units) THEN NULL ELSE units END DESC NULLS LAST) = 1
), months AS (
  SELECT DISTINCT item_id, shop_id, (sold + to_months(k::INT))::DATE AS month
  FROM units, range(1, 13) r(k)
  WHERE sold + to_months(k::INT) <= (SELECT max(sold) + INTERVAL 1 MONTH FROM units)
), firsts AS (
  SELECT item_id, shop_id, min(sold) AS first FROM units GROUP BY ALL
), shops AS (
  SELECT shop_id, sold, avg(u) AS mean FROM units GROUP BY ALL
), items AS (
  SELECT item_id, sold, avg(u) AS mean FROM units GROUP BY ALL
)
SELECT m.item_id, m.shop_id, m.month, a.u AS units_lag_1, b.u AS units_lag_2, c.u AS units_lag_3, d.u AS units_lag_6,
       e.u AS units_lag_12, s.mean AS shop_mean_lag_1, i.mean AS item_mean_lag_1,
       least(99, date_diff('month', f.first, m.month)) AS months_on_sale
FROM months m
JOIN firsts f USING (item_id, shop_id)
LEFT JOIN units a ON (a.item_id, a.shop_id, a.sold) = (m.item_id, m.shop_id, m.month - INTERVAL 1 MONTH)
LEFT JOIN units b ON (b.item_id, b.shop_id, b.sold) = (m.item_id, m.shop_id, m.month - INTERVAL 2 MONTH)
LEFT JOIN units c ON (c.item_id, c.shop_id, c.sold) = (m.item_id, m.shop_id, m.month - INTERVAL 3 MONTH)
LEFT JOIN units d ON (d.item_id, d.shop_id, d.sold) = (m.item_id, m.shop_id, m.month - INTERVAL 6 MONTH)
LEFT JOIN units e ON (e.item_id, e.shop_id, e.sold) = (m.item_id, m.shop_id, m.month - INTERVAL 12 MONTH)
LEFT JOIN shops s ON (s.shop_id, s.sold) = (m.shop_id, m.month - INTERVAL 1 MONTH)
LEFT JOIN items i ON (i.item_id, i.sold) = (m.item_id, m.month - INTERVAL 1 MONTH)
"""


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Has a feature's distribution jumped since the month before? Catches a broken file before it is scored."""
    rows = Tables(spark, folder).feature_rows()
    return ft.feature_drift(rows, rows.columns[rows.columns.index("date_block_num") + 1:])


FEATURE_DRIFT_SQL = """
WITH long AS (
  SELECT month, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (SELECT month, COLUMNS(* EXCLUDE (item_id, shop_id, month, date_block_num))::DOUBLE FROM feature_rows)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (month)))
), months AS (
  SELECT feature, month, count(*) AS n_rows, count(*) - count(value) AS n_missing, count(value) AS n,
         lag(month) OVER (PARTITION BY feature ORDER BY month) AS previous,
         lag(count(value)) OVER (PARTITION BY feature ORDER BY month) AS n_previous
  FROM long GROUP BY feature, month
), shares AS (
  SELECT m.feature, m.month,
         sum(CASE WHEN l.month = m.month THEN 1 ELSE 0 END) OVER up_to / m.n AS share,
         sum(CASE WHEN l.month = m.month THEN 0 ELSE 1 END) OVER up_to / m.n_previous AS share_before
  FROM months m JOIN long l ON l.feature = m.feature AND l.month IN (m.month, m.previous)
  WHERE l.value IS NOT NULL AND m.n > 0 AND m.n_previous > 0
  WINDOW up_to AS (PARTITION BY m.feature, m.month ORDER BY l.value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), distances AS (
  SELECT feature, month, max(abs(share - share_before)) AS distance FROM shares GROUP BY ALL
)
SELECT feature, month, n_rows, n_missing, distance FROM months LEFT JOIN distances USING (feature, month)
"""
