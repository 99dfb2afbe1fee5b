"""Small tables built by the tests, written as a folder the jobs can read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

D = dt.date
T = dt.datetime

SCHEMAS = {
    "shop_feed": "shop_name string, shop_id bigint",
    "item_categories": "category_id bigint, category_name string",
    "item_feed": "item_id bigint, item_name string, item_category_id bigint",
    "forecasts": ("id bigint, item_id bigint, shop_id bigint, month date, predicted double, "
                  "actual double, abs_error double, model_version string, "
                  "created_at timestamp_ntz"),
    "feature_rows": ("item_id bigint, shop_id bigint, month date, date_block_num int, "
                     "item_price double, units_lag_1 double, units_lag_2 double, "
                     "units_lag_3 double, units_lag_6 double, units_lag_12 double, "
                     "shop_mean_lag_1 double, item_mean_lag_1 double, months_on_sale int, "
                     "is_new_item int"),
    "target_rows": "item_id bigint, shop_id bigint, month date, units double, loaded_at timestamp_ntz",
    "feedback_posts": ("post_id bigint, item_id bigint, shop_id bigint, author string, "
                       "comment string, flag_problem boolean, posted_at timestamp_ntz, "
                       "received_at timestamp_ntz"),
    "problem_log": ("id bigint, item_id bigint, shop_id bigint, reason string, status string, "
                    "reported_at timestamp_ntz"),
}


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write each ``name -> rows`` as ``<folder>/<name>.parquet``, one file in row order."""
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("errorifexists").parquet(
            f"{folder}/{name}.parquet")
    return folder


def positioned(spark, name, rows):
    """A raw feed with file-order columns, as ``Tables`` would read it."""
    df = frame(spark, name, rows)
    indexed = spark.createDataFrame(
        [(*r, i) for i, r in enumerate(rows)], SCHEMAS[name] + ", _row bigint")
    return indexed.withColumn("_file", F.lit("part-0.parquet")) if rows else \
        df.withColumn("_row", F.lit(0).cast("bigint")).withColumn("_file", F.lit("x"))


def forecast(id_, item, shop, month, predicted, actual=None, abs_error=None,
             version="v1.0", created=None):
    return (id_, item, shop, month, predicted, actual, abs_error, version,
            created or T(2024, 1, 1))


def features(item, shop, month, lag1=None, lag2=None, lag3=None, item_mean=None):
    return (item, shop, month, 0, 1.0, lag1, lag2, lag3, None, None, None, item_mean, 1, 0)
