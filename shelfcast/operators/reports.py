"""Explorer, finance and review reports over stored forecasts.

Reports join the forecast fact table to the small loaded catalogues. The
catalogue side is an aggregate, so AQE sees its real size at run time and
broadcasts it when it fits the broadcast threshold, falling back to a
sort-merge join (with skew splitting) when it does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import abs_error, export_file_name
from shelfcast.operators.evaluation import filter_evaluated

EXPLORER_LIMIT = 500
PREVIEW_ROWS = 50
MONTH_MENU_SIZE = 12
WORST_LIMIT = 100


def join_items_shops(fact: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Inner joins adding item name, category and shop name; keys come from the fact."""
    return (fact.join(items.select("item_id", "item_name", "category_name"), "item_id")
            .join(shops.select("shop_id", "shop_name"), "shop_id"))


def project_columns(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Select and rename in one step: ``{source: output}`` or a list of names to keep."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def filter_shop_category(df: DataFrame, shop_id: int | None = None,
                         category: str | None = None) -> DataFrame:
    """AND of the given equality tests; an omitted argument means "all".

    ``shop_id`` 0 is a real shop, so arguments are tested with ``is None``.
    The category test never matches NULL.
    """
    if shop_id is not None:
        df = df.where(F.col("shop_id") == F.lit(shop_id))
    if category is not None:
        df = df.where(F.col("category_name") == F.lit(category))
    return df


def filter_month_category(df: DataFrame, month: dt.date, category: str | None = None
                          ) -> DataFrame:
    """Exact month match (prunes month partitions) and an optional exact category."""
    return filter_shop_category(df.where(F.col("month") == F.lit(month)), None, category)


def top_k_recent(df: DataFrame, column: str, n: int, ties: list[str]) -> DataFrame:
    """Newest ``n`` rows by ``column`` (NULL first, as newest-first menus show them),
    ties broken by ``ties`` ascending; planned as a per-partition top-k."""
    order = [F.desc_nulls_first(column)] + [F.asc(c) for c in ties]
    return df.orderBy(*order).limit(n)


def sort_rows(df: DataFrame, keys: list) -> DataFrame:
    """Full sort with NULL order stated per key (``asc_nulls_last`` and so on)."""
    return df.orderBy(*keys)


def explorer_order() -> list:
    return [F.desc("month"), F.asc("item_id"), F.asc("shop_id"), F.asc("id")]


def explorer_rows(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                  shop_id: int | None = None, category: str | None = None,
                  limit: int | None = EXPLORER_LIMIT) -> DataFrame:
    """Newest forecasts with names under optional filters (all columns kept).

    ``shop_id`` filters the forecast's own shop (0 is a real shop); the
    category matches exactly and never matches NULL. The limit runs as a
    per-partition top-k (``TakeOrderedAndProject``), not a full sort.
    """
    fact = filter_shop_category(forecasts, shop_id)
    rows = filter_shop_category(join_items_shops(fact, items, shops), None, category)
    rows = sort_rows(rows, explorer_order())
    return rows.limit(limit) if limit is not None else rows


def explorer_rows_recent_first(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                               months_desc: list, shop_id: int | None = None,
                               category: str | None = None,
                               limit: int = EXPLORER_LIMIT) -> DataFrame:
    """The explorer page, reading the newest months first.

    Month descending is the page's first sort key, so once the newest ``k``
    months hold ``limit`` matching rows, no older month can enter the page.
    ``k`` doubles until that holds (or all months are taken); on a table
    partitioned by month each probe reads only those partitions. Gives the
    same rows as ``explorer_rows``. ``months_desc`` lists every month value
    of ``forecasts``, newest first (e.g. from the partition folders).
    """
    k = 1
    while True:
        chosen = months_desc[:k]
        window = forecasts.where(F.col("month").isin(chosen))
        if k >= len(months_desc):
            break
        matching = explorer_rows(window, items, shops, shop_id, category, limit=None)
        if matching.limit(limit).count() >= limit:
            break
        k *= 2
    return explorer_rows(window, items, shops, shop_id, category, limit)


def forecast_explorer(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                      shop_id: int | None = None, category: str | None = None,
                      limit: int | None = EXPLORER_LIMIT) -> DataFrame:
    page = explorer_rows(forecasts, items, shops, shop_id, category, limit)
    return page.select("item_name", "shop_name", "month", "predicted", "actual", "abs_error")


def forecast_kpis(page: DataFrame) -> DataFrame:
    """Headline figures of an explorer page: distinct item names, mean error, months."""
    return page.agg(F.count_distinct("item_name").alias("n_items"),
                    F.avg("abs_error").alias("mean_abs_error"),
                    F.count_distinct("month").alias("n_months"))


def forecast_series(page: DataFrame) -> DataFrame:
    """Long form for the line chart: one row per page row and series; NULL kept."""
    return page.select("month", "predicted", "actual").unpivot(
        ["month"], ["predicted", "actual"], "series", "units")


def approx_forecast_kpis(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                         rsd: float = 0.01) -> DataFrame:
    """Explorer figures over every stored forecast, with HyperLogLog distinct counts."""
    rows = join_items_shops(forecasts, items, shops)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("item_name", rsd).alias("n_item_names"),
        F.approx_count_distinct(F.xxhash64("item_id", "shop_id"), rsd).alias("n_pairs"),
        F.avg("abs_error").alias("mean_abs_error"),
        # Months are few at any scale; a set avoids the Expand that an exact
        # distinct count would add next to the sketches.
        F.size(F.collect_set("month")).cast("bigint").alias("n_months"))


def finance_order() -> list:
    return [F.asc_nulls_last("category_name"), F.asc("item_name"), F.asc("item_id"),
            F.asc("shop_id"), F.asc("id")]


def finance_rows(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                 month: dt.date, category: str | None = None) -> DataFrame:
    """One month's forecasts with names, unaggregated; month filter prunes partitions."""
    fact = forecasts.where(F.col("month") == F.lit(month))
    return filter_month_category(join_items_shops(fact, items, shops), month, category)


def finance_report(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                   month: dt.date, category: str | None = None) -> DataFrame:
    """The finance export: sorted by category (NULL last), item name, ids."""
    rows = sort_rows(finance_rows(forecasts, items, shops, month, category), finance_order())
    return rows.select("item_id", "item_name", "category_name", "shop_name", "month",
                       F.col("predicted").alias("forecast_units"),
                       F.col("abs_error").alias("estimated_error"))


def report_preview(report: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` rows of a sorted report."""
    return report.limit(n)


def finance_category_totals(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                            month: dt.date) -> DataFrame:
    """Per category of one month: rows, distinct items and shops, units, summed error."""
    rows = finance_rows(forecasts, items, shops, month)
    return rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("shop_id").alias("n_shops"),
        F.sum("predicted").alias("forecast_units"),
        F.coalesce(F.sum("abs_error"), F.lit(0.0)).alias("estimated_error"))


def latest_months(forecasts: DataFrame, n: int = MONTH_MENU_SIZE) -> DataFrame:
    """The ``n`` newest distinct month values (exact dates)."""
    return top_k_recent(forecasts.select("month").distinct(), "month", n, [])


def row_count(df: DataFrame) -> int:
    """Rows in ``df`` (an action); use ``isEmpty`` when only emptiness matters."""
    return df.count()


def export_file_names(months: list, items: DataFrame) -> DataFrame:
    """Every (month, label) export a user can request, with its file name.

    ``months`` is the short month menu (at most a dozen dates); each label row
    is expanded over it with ``explode``, so no join is needed.
    """
    labels = (items.where(F.col("category_name").isNotNull())
              .select("category_name").distinct()
              .unionByName(items.sparkSession.range(1).select(
                  F.lit(None).cast("string").alias("category_name"))))
    month_array = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")
    expanded = labels.select(F.explode(month_array).alias("month"), "category_name")
    return expanded.select("month", "category_name",
                           export_file_name("month", "category_name").alias("file_name"))


def worst_forecasts(forecasts: DataFrame, items: DataFrame, shops: DataFrame,
                    n: int = WORST_LIMIT) -> DataFrame:
    """The ``n`` evaluated forecasts with the largest computed absolute error."""
    rows = join_items_shops(filter_evaluated(forecasts), items, shops)
    rows = rows.withColumn("error", abs_error())
    return (rows.orderBy(F.desc("error"), F.asc("id")).limit(n)
            .select("id", "item_name", "shop_name", "month", "predicted", "actual", "error"))
