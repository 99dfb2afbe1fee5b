"""Jobs that prepare the report pages and exports for every choice a user can make."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import pages as pg
from shelfcast.operators import reports as rp
from shelfcast.plans.common import LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, with_ctes
from shelfcast.plans.storage import FileSystem
from shelfcast.session import new_work_dir
from shelfcast.sources.csv import WRITE_OPTIONS, csv_scan
from shelfcast.sources.tables import Tables

EXPORT_FILE = ("item_id bigint, item_name string, category_name string, shop_name string, month date, "
               "forecast_units double, estimated_error double")


def explorer_kpis_by_filter(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Headline figures of the explorer page for every shop and category filter.

    The chart data of every page is written to ``<out_dir>/series``: the filter,
    month, series (predicted or actual) and units.
    """
    t, out = Tables(spark, folder), out_dir or new_work_dir(spark, "explorer_kpis")
    pg.page_rows(t.forecasts(), t.items(), t.shops()).write.parquet(f"{out}/rows")
    pg.filtered_pages(spark.read.parquet(f"{out}/rows")).write.parquet(f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")
    pg.page_series(pages).write.parquet(f"{out}/series")
    return pg.page_kpis(pages)


EXPLORER_KPIS_BY_FILTER_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, body="""
, rows AS (
  SELECT f.*, i.item_name, i.category_name
  FROM forecasts f JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
), filters AS (
  SELECT NULL::BIGINT AS by_shop, NULL::VARCHAR AS by_category
  UNION SELECT shop_id, NULL FROM rows
  UNION SELECT NULL, category_name FROM rows
  UNION SELECT shop_id, category_name FROM rows
), matching AS (
  SELECT *, row_number() OVER (PARTITION BY by_shop, by_category
                               ORDER BY month DESC, item_id, shop_id, id) AS place
  FROM filters JOIN rows ON (by_shop IS NULL OR by_shop = shop_id)
                        AND (by_category IS NULL OR by_category = category_name)
)
SELECT by_shop AS shop_id, by_category AS category_name, count(*) AS n_rows,
       count(DISTINCT item_name) AS n_items, avg(abs_error) FILTER (WHERE NOT isnan(abs_error)) AS mean_abs_error,
       count(DISTINCT month) AS n_months
FROM matching WHERE place <= 500 GROUP BY by_shop, by_category
""")


def write_finance_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the finance export of each recent month for the whole catalogue and for every category.

    All exports come from one pass over the rows, sorted by export and report
    order. An export is a folder of CSV parts in order, each with a header:
    ``<out_dir>/exports/<month>/<file name>``. Where the names of several
    categories give the same file name, the second goes to the folder ``2`` of
    its month, and so on in the order of the categories. The first rows of each
    export are kept in ``<out_dir>/previews``.
    """
    t, out = Tables(spark, folder), (out_dir or new_work_dir(spark, "finance_exports")).rstrip("/")
    months = [r.month for r in rp.latest_months(t.forecasts()).collect()]
    recent = t.forecasts().where(F.col("month").isin(months))
    pg.export_rows(recent, t.items(), t.shops()).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    pg.export_previews(rows).write.parquet(f"{out}/previews")

    order = [F.asc("in_month"), F.asc("export"), *rp.finance_order()]
    # partition columns that are numbers or dates keep Spark from sorting again by them alone
    (rows.withColumn("in_month", F.col("month")).repartitionByRange(*order).sortWithinPartitions(*order)
     .select("item_id", "item_name", "category_name", "shop_name", "month", "forecast_units", "estimated_error", "in_month", "export")
     .write.partitionBy("in_month", "export").options(**WRITE_OPTIONS).csv(f"{out}/written"))
    written = csv_scan(spark, f"{out}/written", f"{EXPORT_FILE}, in_month date, export bigint")
    pg.export_list(written).write.parquet(f"{out}/list")
    exports = spark.read.parquet(f"{out}/list")

    files, named, moves = FileSystem(spark), Counter(), {}
    for export in exports.orderBy("month", F.asc_nulls_first("category_name")).toLocalIterator():
        named[export.month, export.file_name] += 1
        turn = named[export.month, export.file_name]
        place = f"{out}/exports/{export.month}" + (f"/{turn}" if turn > 1 else "")
        moves[f"{out}/written/in_month={export.month}/export={export.export}"] = (place, export.file_name)
    for place in {place for place, _ in moves.values()}:
        files.mkdirs(place)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda move: files.rename(move[0], "/".join(move[1])), moves.items()))
    return exports.select("month", "category_name", "file_name", "n_rows", "forecast_units")


WRITE_FINANCE_EXPORTS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, body="""
, months AS (SELECT DISTINCT month FROM forecasts ORDER BY month DESC LIMIT 12),
rows AS (
  SELECT f.month, f.predicted, i.category_name
  FROM forecasts f JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
  WHERE f.month IN (SELECT month FROM months)
), exports AS (
  SELECT month, NULL AS category_name, count(*) AS n_rows, sum(predicted) AS forecast_units FROM rows GROUP BY month
  UNION ALL
  SELECT month, category_name, count(*), sum(predicted) FROM rows WHERE category_name IS NOT NULL GROUP BY ALL
)
SELECT month, category_name,
       'pronostico_' || strftime(month, '%Y-%m-%d') || '_'
       || replace(replace(replace(coalesce(category_name, 'Todo el catálogo'), ' ', '_'), '/', ''), '\\', '')
       || '.csv' AS file_name, n_rows, forecast_units
FROM exports
""")
