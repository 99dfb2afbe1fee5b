"""Explorer, finance and review jobs over the stored forecasts of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import export_file_name_text
from shelfcast.operators import reports as rp
from shelfcast.operators import targets as tg
from shelfcast.plans.common import (
    EFFECTIVE_TARGETS_CTE, EVALUATED_CTE, LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, as_date, with_ctes,
)
from shelfcast.plans.storage import FileSystem
from shelfcast.session import new_work_dir
from shelfcast.sources.csv import csv_export, csv_scan
from shelfcast.sources.tables import FILE_COL, ROW_COL, Tables, file_order

# The newest first-of-month month the stored forecasts hold.
DEFAULT_REPORT_MONTH = dt.date(2025, 12, 1)
# The online shop, the default shop of the parameterised read.
DEFAULT_SHOP_NAME = "Tienda en línea"

EXPLORER_PAGE_SQL = """page AS (
  SELECT f.*, i.item_name, i.category_name, s.shop_name
  FROM forecasts f JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
  ORDER BY f.month DESC, f.item_id, f.shop_id, f.id
  LIMIT 500
)"""


def forecast_explorer(spark: SparkSession, folder: str, shop_id: int | None = None,
                      category: str | None = None, limit: int | None = 500) -> DataFrame:
    """Newest stored forecasts with names, under optional shop and category filters."""
    t = Tables(spark, folder)
    return rp.forecast_explorer(t.forecasts(), t.items(), t.shops(), shop_id, category, limit)


FORECAST_EXPLORER_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, EXPLORER_PAGE_SQL, body="""
SELECT item_name, shop_name, month, predicted, actual, abs_error FROM page
""")


def _page(spark, folder):
    t = Tables(spark, folder)
    return rp.explorer_rows(t.forecasts(), t.items(), t.shops())


def forecast_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the unfiltered explorer page."""
    return rp.forecast_kpis(_page(spark, folder))


FORECAST_KPIS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, EXPLORER_PAGE_SQL, body="""
SELECT count(DISTINCT item_name) AS n_items, avg(abs_error) AS mean_abs_error,
       count(DISTINCT month) AS n_months
FROM page
""")


def forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    """The unfiltered explorer page in long form for the line chart."""
    return rp.forecast_series(_page(spark, folder))


FORECAST_SERIES_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, EXPLORER_PAGE_SQL, body="""
SELECT month, 'predicted' AS series, predicted AS units FROM page
UNION ALL
SELECT month, 'actual' AS series, actual AS units FROM page
""")


def approx_forecast_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Explorer figures over all stored forecasts, with approximate distinct counts."""
    t = Tables(spark, folder)
    return rp.approx_forecast_kpis(t.forecasts(), t.items(), t.shops())


FINANCE_ROWS_SQL = """report AS (
  SELECT f.item_id, i.item_name, i.category_name, s.shop_name, f.month,
         f.predicted AS forecast_units, f.abs_error AS estimated_error, f.shop_id, f.id
  FROM forecasts f JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
  WHERE f.month = DATE '2025-12-01'
)"""


def finance_report(spark: SparkSession, folder: str, month=DEFAULT_REPORT_MONTH,
                   category: str | None = None, out_dir: str | None = None,
                   single_file: bool = False) -> DataFrame:
    """Finance export of one month, written as CSV and read back in report order.

    By default the export is a folder named after the file,
    ``pronostico_<yyyy-MM-dd>_<label>.csv``, holding part files in sort
    order (each with a header), written by all executors in parallel. With
    ``single_file`` the sorted rows go through one task into exactly one file
    of that name, for a download; use it for reports known to be small.
    """
    t = Tables(spark, folder)
    month = as_date(month)
    report = rp.finance_report(t.forecasts(), t.items(), t.shops(), month, category)
    name = export_file_name_text(month, category)
    base = out_dir or new_work_dir(spark, "finance_report")
    target = f"{base}/{name}"
    if single_file:
        parts = f"{base}/_parts-{name}"
        csv_export(report, parts, single_file=True)
        fs = FileSystem(spark)
        data = [f for f in fs.list_files(parts) if f.rsplit("/", 1)[-1].startswith("part-")]
        fs.rename(data[0], target)
        fs.delete_own(parts)
    else:
        csv_export(report, target)
    # the order of the rows in the files, since the report has no column for its last sort keys
    return csv_scan(spark, target, report.schema, positioned=True).orderBy(*file_order()).drop(FILE_COL, ROW_COL)


def report_preview(spark: SparkSession, folder: str, month=DEFAULT_REPORT_MONTH) -> DataFrame:
    """First 50 rows of the finance export in its order."""
    t = Tables(spark, folder)
    return rp.report_preview(rp.finance_report(t.forecasts(), t.items(), t.shops(), as_date(month)))


REPORT_PREVIEW_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, FINANCE_ROWS_SQL, body="""
SELECT item_id, item_name, category_name, shop_name, month, forecast_units, estimated_error
FROM report
ORDER BY category_name NULLS LAST, item_name, item_id, shop_id, id
LIMIT 50
""")

FINANCE_REPORT_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, FINANCE_ROWS_SQL, body="""
SELECT item_id, item_name, category_name, shop_name, month, forecast_units, estimated_error
FROM report
""")


def finance_category_totals(spark: SparkSession, folder: str,
                            month=DEFAULT_REPORT_MONTH) -> DataFrame:
    """Finance summary of one month per category."""
    t = Tables(spark, folder)
    return rp.finance_category_totals(t.forecasts(), t.items(), t.shops(), as_date(month))


FINANCE_CATEGORY_TOTALS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, FINANCE_ROWS_SQL,
                                        body="""
SELECT category_name, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       count(DISTINCT shop_id) AS n_shops, sum(forecast_units) AS forecast_units,
       coalesce(sum(estimated_error), 0) AS estimated_error
FROM report GROUP BY category_name
""")


def latest_months(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve newest distinct forecast months, for the export menu."""
    return rp.latest_months(Tables(spark, folder).forecasts())


LATEST_MONTHS_SQL = """
SELECT DISTINCT month FROM forecasts ORDER BY month DESC LIMIT 12
"""


def export_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """File name of every finance export on offer: recent months by category label."""
    t = Tables(spark, folder)
    months = [r.month for r in rp.latest_months(t.forecasts()).collect()]
    return rp.export_file_names(months, t.items())


EXPORT_FILE_NAMES_SQL = with_ctes(LOADED_ITEMS_CTE, body="""
, months AS (SELECT DISTINCT month FROM forecasts ORDER BY month DESC LIMIT 12),
labels AS (
  SELECT DISTINCT category_name FROM loaded_items WHERE category_name IS NOT NULL
  UNION ALL SELECT NULL
)
SELECT m.month, l.category_name,
       'pronostico_' || strftime(m.month, '%Y-%m-%d') || '_'
       || replace(replace(replace(coalesce(l.category_name, 'Todo el catálogo'), ' ', '_'),
                          '/', ''), '\\', '') || '.csv' AS file_name
FROM months m, labels l
""")


def worst_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred evaluated forecasts with the largest absolute error, for review."""
    t = Tables(spark, folder)
    return rp.worst_forecasts(t.forecasts(), t.items(), t.shops())


WORST_FORECASTS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, EVALUATED_CTE, body="""
SELECT e.id, i.item_name, s.shop_name, e.month, e.predicted, e.actual,
       abs(e.predicted - e.actual) AS error
FROM evaluated e JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
ORDER BY error DESC, e.id LIMIT 100
""")

# Parameterised read: the markers are bound as values by Spark, never pasted in.
SHOP_MONTH_RANGE_QUERY = """
SELECT f.id, i.item_name, s.shop_name, f.month, f.predicted, f.actual
FROM {forecasts} f
JOIN {items} i ON i.item_id = f.item_id
JOIN {shops} s ON s.shop_id = f.shop_id
WHERE s.shop_name = :shop_name AND f.month BETWEEN :from_month AND :to_month
"""


def sql_query(spark: SparkSession, sql_text: str, args: dict, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames with values bound to named ``:markers``."""
    return spark.sql(sql_text, args=args, **frames)


def parameterized_forecast_query(spark: SparkSession, folder: str,
                                 shop_name: str = DEFAULT_SHOP_NAME,
                                 from_month="2025-01-01", to_month="2025-06-01") -> DataFrame:
    """Forecasts of one shop over a month range, with names; parameters bound safely."""
    t = Tables(spark, folder)
    args = {"shop_name": shop_name, "from_month": as_date(from_month),
            "to_month": as_date(to_month)}
    return sql_query(spark, SHOP_MONTH_RANGE_QUERY, args,
                     forecasts=t.forecasts(), items=t.items(), shops=t.shops())


PARAMETERIZED_FORECAST_QUERY_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, body="""
SELECT f.id, i.item_name, s.shop_name, f.month, f.predicted, f.actual
FROM forecasts f JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
WHERE s.shop_name = 'Tienda en línea'
  AND f.month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
""")


def pair_history(spark: SparkSession, folder: str, item_id: int | None = None,
                 shop_id: int | None = None) -> DataFrame:
    """Monthly history of one item in one shop; by default the most forecast pair."""
    if (item_id is None) != (shop_id is None):
        raise ValueError("a pair needs both item_id and shop_id")
    t = Tables(spark, folder)
    if item_id is None:
        top = tg.busiest_pair(t.forecasts()).first()
        if top is None:
            item_id, shop_id = -1, -1
        else:
            item_id, shop_id = int(top.item_id), int(top.shop_id)
    return tg.pair_history(t.forecasts(), t.feature_rows(positioned=True), t.target_rows(),
                           item_id, shop_id)


PAIR_HISTORY_SQL = with_ctes(EFFECTIVE_TARGETS_CTE, body="""
, pair AS (
  SELECT item_id, shop_id FROM forecasts GROUP BY 1, 2
  ORDER BY count(*) DESC, item_id, shop_id LIMIT 1
), stored AS (
  SELECT month, count(*) AS n_stored,
         arg_max(predicted, id) AS predicted, max_by(actual, id) AS stored_actual
  FROM forecasts WHERE (item_id, shop_id) = (SELECT (item_id, shop_id) FROM pair)
  GROUP BY month
), feats AS (
  SELECT month, units_lag_1 FROM (
    SELECT month, units_lag_1, row_number() OVER (PARTITION BY month ORDER BY rn) AS k
    FROM (SELECT *, row_number() OVER () AS rn FROM feature_rows) p
    WHERE (item_id, shop_id) = (SELECT (item_id, shop_id) FROM pair)
  ) x WHERE k = 1
), tgt AS (
  SELECT month, units AS target_units FROM effective
  WHERE (item_id, shop_id) = (SELECT (item_id, shop_id) FROM pair)
), months AS (
  SELECT month FROM stored UNION SELECT month FROM feats UNION SELECT month FROM tgt
)
SELECT m.month, coalesce(s.n_stored, 0) AS n_stored, s.predicted, s.stored_actual,
       f.units_lag_1, t.target_units
FROM months m LEFT JOIN stored s USING (month) LEFT JOIN feats f USING (month)
LEFT JOIN tgt t USING (month)
""")
