"""Forecast accuracy: per-group and pooled error metrics.

All metrics are algebraic (sums and counts), so Spark combines them map-side
before the shuffle and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import abs_error, is_evaluated


def filter_evaluated(forecasts: DataFrame) -> DataFrame:
    """Forecasts that have a usable actual (non-null, not NaN)."""
    return forecasts.where(is_evaluated("actual"))


def join_items(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join adding item name and category; the item key comes from the fact."""
    return forecasts.join(items.select("item_id", "item_name", "category_name"), "item_id")


def _diff():
    return F.col("predicted") - F.col("actual")


def error_aggs(with_row_error: bool = True) -> list:
    """count, mean stored error, MAE and true RMSE over the current group."""
    aggs = [F.count(F.lit(1)).alias("n_forecasts")]
    if with_row_error:
        aggs.append(F.avg("abs_error").alias("avg_row_error"))
    aggs += [F.avg(abs_error()).alias("mae"),
             F.sqrt(F.avg(_diff() * _diff())).alias("rmse")]
    return aggs


def category_metrics(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Per category name (NULL one group): evaluated rows and their errors, worst first."""
    rows = join_items(filter_evaluated(forecasts), items)
    return (rows.groupBy("category_name").agg(*error_aggs())
            .orderBy(F.desc_nulls_last("avg_row_error"), F.asc_nulls_last("category_name")))


def evaluation_kpis(metrics: DataFrame) -> DataFrame:
    """Unweighted (macro) means of per-category errors, and the group count."""
    return metrics.agg(F.avg("avg_row_error").alias("macro_avg_row_error"),
                       F.avg("mae").alias("macro_mae"),
                       F.count(F.lit(1)).alias("n_categories"))


def global_rmse(forecasts: DataFrame) -> DataFrame:
    """Pooled count, MAE and RMSE from predicted and actual (not the stored error)."""
    rows = forecasts.where(is_evaluated("actual") & ~F.isnan("predicted"))
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(abs_error()).alias("mae"),
                    F.sqrt(F.avg(_diff() * _diff())).alias("rmse"))


def shop_metrics(forecasts: DataFrame, shops: DataFrame) -> DataFrame:
    """Per shop: evaluated rows, mean stored error, MAE and RMSE."""
    rows = filter_evaluated(forecasts).join(shops.select("shop_id", "shop_name"), "shop_id")
    return rows.groupBy("shop_id", "shop_name").agg(*error_aggs())


def category_month_metrics(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Per (category, month): rows, MAE, RMSE and the predicted and actual totals."""
    rows = join_items(filter_evaluated(forecasts), items)
    return rows.groupBy("category_name", "month").agg(
        *error_aggs(with_row_error=False),
        F.sum("predicted").alias("total_predicted"), F.sum("actual").alias("total_actual"))


def monthly_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per month: all rows, evaluated rows, and pooled MAE, RMSE and bias."""
    ok = is_evaluated("actual") & is_evaluated("predicted")
    diff = F.when(ok, _diff())
    return forecasts.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count(F.when(ok, F.lit(1))).alias("n_evaluated"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(diff).alias("bias"))


def model_version_comparison(forecasts: DataFrame) -> DataFrame:
    """Per model version: rows, months covered, and MAE, RMSE and bias of evaluated rows."""
    diff = F.when(is_evaluated("actual"), _diff())
    return forecasts.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_distinct("month").alias("n_months"),
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.avg(F.abs(diff)).alias("mae"), F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(diff).alias("bias"))


def forecast_bias(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Per category: mean signed error and the shares of over- and under-forecasts."""
    rows = join_items(filter_evaluated(forecasts), items)
    return rows.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg(_diff()).alias("bias"),
        F.avg(F.when(F.col("predicted") > F.col("actual"), 1.0).otherwise(0.0)).alias("share_over"),
        F.avg(F.when(F.col("predicted") < F.col("actual"), 1.0).otherwise(0.0)).alias("share_under"))


def scatter_extent(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Largest predicted or actual value over all evaluated forecasts of loaded items."""
    rows = filter_evaluated(forecasts).join(items.select("item_id"), "item_id")
    return rows.agg(F.greatest(F.max("predicted"), F.max("actual")).alias("max_value"))


def scatter_sample(forecasts: DataFrame, items: DataFrame, n: int = 2000) -> DataFrame:
    """Up to ``n`` evaluated forecasts, chosen by a hash of the row id.

    The hash order is fixed for a given input, so reruns pick the same rows,
    and the top-n runs as a per-partition top-k, never a full sort.
    """
    rows = forecasts.where(F.col("actual").isNotNull()).join(
        items.select("item_id", "category_name"), "item_id")
    return (rows.orderBy(F.xxhash64("id"), "id").limit(n)
            .select("id", "predicted", "actual", "category_name"))


def approx_error_quantiles(forecasts: DataFrame, items: DataFrame,
                           accuracy: int = 10000) -> DataFrame:
    """Per category: exact row count and approximate p50 and p90 of the absolute error.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged map-side like any other aggregate.
    """
    rows = join_items(filter_evaluated(forecasts), items).withColumn("error", abs_error())
    q = F.percentile_approx("error", [0.5, 0.9], accuracy)
    return rows.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def naive_baseline_comparison(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Per category: model MAE against a forecast that repeats last month's actual.

    The naive value of a row is the mean actual of the same item and shop one
    calendar month earlier (same day of month); rows without one are left out.
    """
    rows = filter_evaluated(forecasts).select("item_id", "shop_id", "month", "predicted", "actual")
    previous = (rows.groupBy("item_id", "shop_id", "month")
                .agg(F.avg("actual").alias("naive"))
                .withColumnRenamed("month", "prev_month"))
    month_before = F.add_months("month", -1)
    keyed = rows.withColumn("prev_month", F.when(
        F.dayofmonth(month_before) == F.dayofmonth("month"), month_before))
    paired = keyed.join(previous, ["item_id", "shop_id", "prev_month"])
    # categories join sums per item, so that no name travels with every row
    per_item = paired.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(abs_error()).alias("model"),
        F.sum(F.abs(F.col("naive") - F.col("actual"))).alias("naive"))
    grouped = join_items(per_item, items).groupBy("category_name").agg(
        F.sum("n").alias("n"), (F.sum("model") / F.sum("n")).alias("model_mae"),
        (F.sum("naive") / F.sum("n")).alias("naive_mae"))
    return grouped.withColumn("model_better", F.col("model_mae") < F.col("naive_mae"))


def forecast_month_change(forecasts: DataFrame, items: DataFrame) -> DataFrame:
    """Per category and month: forecast units next to the previous calendar month's.

    Only first-of-month rows count. The window runs over the already
    aggregated (category, month) rows, which are few at any data size.
    """
    rows = forecasts.where(F.dayofmonth("month") == 1).join(
        items.select("item_id", "category_name"), "item_id")
    monthly = rows.groupBy("category_name", "month").agg(F.sum("predicted").alias("units"))
    w = Window.partitionBy("category_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_units = F.lag("units").over(w)
    out = monthly.withColumn("prev_units", F.when(
        prev_month == F.add_months("month", -1), prev_units))
    return out.withColumn("change", F.col("units") - F.col("prev_units"))
