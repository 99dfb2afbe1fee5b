"""Schemas of the stored tables written by the library."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SHOPS = _s(("shop_id", LongType()), ("shop_name", StringType()), ("city", StringType()))

ITEMS = _s(("item_id", LongType()), ("item_name", StringType()), ("category_id", LongType()),
           ("category_name", StringType()))

FORECASTS = _s(("id", LongType()), ("item_id", LongType()), ("shop_id", LongType()),
               ("month", DateType()), ("predicted", DoubleType()), ("actual", DoubleType()),
               ("abs_error", DoubleType()), ("model_version", StringType()),
               ("created_at", TimestampNTZType()))

# The feedback table keeps the source post id so a rerun can skip posts
# already appended; reports project it away.
FEEDBACK = _s(("id", LongType()), ("post_id", LongType()), ("item_id", LongType()),
              ("shop_id", LongType()), ("author", StringType()), ("comment", StringType()),
              ("created_at", TimestampNTZType()))

PROBLEMS = _s(("id", LongType()), ("item_id", LongType()), ("shop_id", LongType()),
              ("reason", StringType()), ("status", StringType()),
              ("reported_at", TimestampNTZType()))

QUARANTINE = _s(("post_id", LongType()), ("item_id", LongType()), ("shop_id", LongType()),
                ("author", StringType()), ("comment", StringType()),
                ("flag_problem", BooleanType()), ("posted_at", TimestampNTZType()),
                ("received_at", TimestampNTZType()), ("reason", StringType()))

# Effective target per key seen so far by the streaming late-actual merge.
TARGET_STATE = _s(("item_id", LongType()), ("shop_id", LongType()), ("month", DateType()),
                  ("loaded_at", TimestampNTZType()), ("units", DoubleType()))

# What a forecast stored as actual and error before a streamed target changed them.
FIRST_ACTUALS = _s(("forecast_id", LongType()), ("month", DateType()), ("actual", DoubleType()),
                   ("abs_error", DoubleType()))

# Posts that the problem stream has judged (first delivery wins).
FLAG_POSTS = _s(("post_id", LongType()))

# Verdict per post seen by the streaming daily counts (first delivery wins).
POST_VERDICTS = _s(("post_id", LongType()), ("day", DateType()), ("accepted", BooleanType()),
                   ("flagged", BooleanType()), ("month", DateType()))

DAILY_FEEDBACK = _s(("day", DateType()), ("n_submissions", LongType()),
                    ("n_accepted", LongType()), ("n_flagged", LongType()))

# Columns of the raw catalogue and feature files that arrive as CSV.
SHOP_FILE = "shop_name string, shop_id bigint"
ITEM_FILE = "item_id bigint, item_name string, item_category_id bigint"
FEATURE_FILE = ("item_id bigint, shop_id bigint, month date, date_block_num int, item_price double, "
                "units_lag_1 double, units_lag_2 double, units_lag_3 double, units_lag_6 double, "
                "units_lag_12 double, shop_mean_lag_1 double, item_mean_lag_1 double, "
                "months_on_sale int, is_new_item int")

STORED_TABLES = {
    "shops": SHOPS,
    "items": ITEMS,
    "forecasts": FORECASTS,
    "feedback": FEEDBACK,
    "problems": PROBLEMS,
    "quarantine": QUARANTINE,
    "target_state": TARGET_STATE,
    "first_actuals": FIRST_ACTUALS,
    "flag_posts": FLAG_POSTS,
    "daily_feedback": DAILY_FEEDBACK,
    "post_verdicts": POST_VERDICTS,
}

# Tables written partitioned, and by which column.
PARTITION_COLUMNS = {"forecasts": "month", "target_state": "month", "first_actuals": "month",
                     "post_verdicts": "month"}
