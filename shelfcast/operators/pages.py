"""What the report pages show under every filter, and every export on offer.

Each choice of filters is a group of rows, and a row belongs to several. Pages
hold few rows, so groups are cut to a page before they are combined into larger
ones, and no group is ever sorted as a whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import export_file_name, nan_to_null
from shelfcast.operators.reports import EXPLORER_LIMIT, PREVIEW_ROWS, explorer_order, finance_order, join_items_shops

#: A group is first cut in this many parts by itself, so that a hot one is no single task.
PARTS = 64


def first_rows(rows: DataFrame, keys: list, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each group. Spark cuts each group before the shuffle, too."""
    for by in ([*keys, F.pmod(F.xxhash64("id"), F.lit(PARTS))], keys):
        place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        rows = rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")
    return rows


def page_rows(forecasts: DataFrame, items: DataFrame, shops: DataFrame, limit: int = EXPLORER_LIMIT) -> DataFrame:
    """The rows that any page can show: the first of every shop and category."""
    rows = join_items_shops(forecasts, items, shops).select(
        "id", "item_id", "shop_id", "category_name", "item_name", "month", "predicted", "actual", "abs_error")
    return first_rows(rows, ["shop_id", "category_name"], explorer_order(), limit)


def filtered_pages(rows: DataFrame, limit: int = EXPLORER_LIMIT) -> DataFrame:
    """The page of every filter, from ``page_rows``.

    ``shop`` and ``category`` name the filter, null meaning any. A row without
    a category shows only under any category.
    """
    named = rows.where(F.col("category_name").isNotNull())
    any_shop, any_category = F.lit(None).cast("long"), F.lit(None).cast("string")
    pages = [(named, F.col("shop_id"), F.col("category_name")),
             (first_rows(rows, ["shop_id"], explorer_order(), limit), F.col("shop_id"), any_category),
             (first_rows(named, ["category_name"], explorer_order(), limit), any_shop, F.col("category_name")),
             (rows.orderBy(*explorer_order()).limit(limit), any_shop, any_category)]
    shown = [page.select(shop.alias("shop"), category.alias("category"), "item_name", "month", "predicted", "actual", "abs_error")
             for page, shop, category in pages]
    return shown[0].union(shown[1]).union(shown[2]).union(shown[3])


def page_kpis(pages: DataFrame) -> DataFrame:
    """Headline figures per page; missing errors don't count."""
    distinct = lambda c: F.size(F.collect_set(c)).cast("long")  # of a page's rows at most
    return (pages.groupBy("shop", "category")
            .agg(F.count(F.lit(1)).alias("n_rows"), distinct("item_name").alias("n_items"),
                 F.avg(nan_to_null("abs_error")).alias("mean_abs_error"), distinct("month").alias("n_months"))
            .select(F.col("shop").alias("shop_id"), F.col("category").alias("category_name"),
                    "n_rows", "n_items", "mean_abs_error", "n_months"))


def page_series(pages: DataFrame) -> DataFrame:
    """Chart data per page: one row per page row and series."""
    return pages.select("shop", "category", "month", "predicted", "actual").unpivot(
        ["shop", "category", "month"], ["predicted", "actual"], "series", "units")


def export_rows(forecasts: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Every row of every finance export: each forecast once for its category and once for the whole catalogue.

    ``export`` is the same number for the same category in every month; 0 is the whole catalogue.
    """
    category = F.when(F.col("category_name").isNotNull(), F.xxhash64("category_name"))
    both = F.array_compact(F.array(F.lit(0).cast("long"), category))
    return (join_items_shops(forecasts, items, shops).withColumn("export", F.explode(both))
            .select("month", "export", "item_id", "item_name", "category_name", "shop_name", "shop_id", "id",
                    F.col("predicted").alias("forecast_units"), F.col("abs_error").alias("estimated_error")))


def export_previews(rows: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of every export, in its order."""
    return first_rows(rows, ["month", "export"], finance_order(), n)


def export_list(rows: DataFrame) -> DataFrame:
    """One row per export with its file name, number of rows and summed forecast."""
    category = F.when(F.col("export") != 0, F.col("category_name"))
    return (rows.groupBy("month", "export", category.alias("category_name"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("forecast_units").alias("forecast_units"))
            .withColumn("file_name", export_file_name("month", "category_name")))
