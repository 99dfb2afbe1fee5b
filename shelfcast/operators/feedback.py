"""Feedback submissions and problem products.

Submissions arrive as posts; a post may be delivered twice (same post_id,
later ``received_at``). The earliest delivery stands for the post. A post is
accepted when author and comment are present and non-empty (white space
passes), the author fits in 200 characters, and the item and shop are
loaded. Accepted flagged posts open one pending problem per (item, shop);
existing problems are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import PENDING_STATUS, truncate_reason
from shelfcast.operators.joins import left_join_fanout

AUTHOR_MAX = 200
RECENT_LIMIT = 50
POST_COLUMNS = ["post_id", "item_id", "shop_id", "author", "comment", "flag_problem",
                "posted_at", "received_at"]
# Rejection reasons, in the order the rules are checked.
REASONS = ["empty_author", "empty_comment", "author_too_long", "unknown_item", "unknown_shop"]


def submissions(posts: DataFrame) -> DataFrame:
    """One row per post_id: its earliest delivery (redeliveries dropped).

    ``min`` over a struct led by ``received_at`` picks the first delivery;
    the aggregate combines map-side, so a post delivered many times is cheap.
    """
    payload = [c for c in POST_COLUMNS if c not in ("post_id", "received_at")]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in payload])).alias("_p")
    return posts.groupBy("post_id").agg(first).select("post_id", "_p.*").select(*POST_COLUMNS)


def _non_empty(c: str):
    return F.col(c).isNotNull() & (F.length(c) > 0)


def with_verdict(subs: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``accepted`` and ``reason`` (first failing rule, NULL when accepted)."""
    known_items = items.select("item_id", F.lit(True).alias("_item_ok"))
    known_shops = shops.select("shop_id", F.lit(True).alias("_shop_ok"))
    rows = subs.join(known_items, "item_id", "left").join(known_shops, "shop_id", "left")
    reason = (F.when(~_non_empty("author"), F.lit(REASONS[0]))
              .when(~_non_empty("comment"), F.lit(REASONS[1]))
              .when(F.char_length("author") > AUTHOR_MAX, F.lit(REASONS[2]))
              .when(F.col("_item_ok").isNull(), F.lit(REASONS[3]))
              .when(F.col("_shop_ok").isNull(), F.lit(REASONS[4])))
    return (rows.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_item_ok", "_shop_ok"))


def validate_feedback(posts: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Verdict per post: ``post_id, accepted, reason``."""
    return with_verdict(submissions(posts), items, shops).select("post_id", "accepted", "reason")


def accepted_submissions(posts: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Accepted posts, one row each, with all post columns."""
    judged = with_verdict(submissions(posts), items, shops)
    return judged.where("accepted").select(*POST_COLUMNS)


def as_feedback_rows(accepted: DataFrame) -> DataFrame:
    """Feedback table rows (without ids): text as sent, created at first arrival."""
    return accepted.select("post_id", "item_id", "shop_id", "author", "comment",
                           F.col("received_at").alias("created_at"))


def first_flag_per_pair(accepted: DataFrame) -> DataFrame:
    """Per flagged (item, shop), the earliest accepted post by arrival, then post_id."""
    flagged = accepted.where(F.col("flag_problem"))
    first = F.min(F.struct("received_at", "post_id", "comment")).alias("_f")
    return (flagged.groupBy("item_id", "shop_id").agg(first)
            .select("item_id", "shop_id",
                    truncate_reason("_f.comment").alias("reason"),
                    F.lit(PENDING_STATUS).alias("status"),
                    F.col("_f.received_at").alias("reported_at"),
                    F.col("_f.post_id").alias("post_id")))


def new_problems(accepted: DataFrame, problems: DataFrame) -> DataFrame:
    """Problems to open: flagged pairs absent from the stored problems (no ids yet)."""
    pairs = problems.select("item_id", "shop_id")
    return first_flag_per_pair(accepted).join(pairs, ["item_id", "shop_id"], "left_anti")


def recent_feedback(accepted: DataFrame, items: DataFrame, shops: DataFrame,
                    n: int = RECENT_LIMIT) -> DataFrame:
    """The ``n`` newest accepted comments with item and shop names."""
    rows = (accepted.join(items.select("item_id", "item_name"), "item_id")
            .join(shops.select("shop_id", "shop_name"), "shop_id"))
    return (rows.orderBy(F.desc_nulls_first("received_at"), F.desc("post_id")).limit(n)
            .select("item_name", "shop_name", "author", "comment",
                    F.col("received_at").alias("created_at")))


def feedback_activity(accepted: DataFrame) -> DataFrame:
    """Per (month posted, author): comments, flagged comments and pairs touched."""
    rows = accepted.withColumn("month", F.trunc("posted_at", "month"))
    return rows.groupBy("month", "author").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(F.col("flag_problem"), F.lit(1))).alias("n_flagged"),
        F.count_distinct("item_id", "shop_id").alias("n_pairs"))


def named_problems(problems: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Problems whose item and shop are loaded, with names and category."""
    return (problems.join(items.select("item_id", "item_name", "category_name"), "item_id")
            .join(shops.select("shop_id", "shop_name"), "shop_id"))


def filter_status(df: DataFrame, status: str | None = None) -> DataFrame:
    """Optional exact status test; NULL never matches."""
    return df if status is None else df.where(F.col("status") == F.lit(status))


def join_problem_errors(problems: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Problems left-joined to every forecast of their (item, shop), any month.

    Adds ``forecast_id`` and ``abs_error``; a problem without forecasts keeps
    one row with NULLs. Built skew-safe (inner join plus anti-join).
    """
    errors = forecasts.select("item_id", "shop_id", F.col("id").alias("forecast_id"),
                              "abs_error")
    return left_join_fanout(problems, errors, ["item_id", "shop_id"])


def problem_report(problems: DataFrame, items: DataFrame, shops: DataFrame,
                   forecasts: DataFrame, status: str | None = None) -> DataFrame:
    """Problems with every matching forecast's stored error (any month).

    A problem with no forecast gives one row with a NULL error; one with
    three gives three. Newest report first. The status filter is exact and
    never matches NULL.
    """
    named = filter_status(named_problems(problems, items, shops), status)
    rows = join_problem_errors(named, forecasts)
    return (rows.orderBy(F.desc("reported_at"), F.asc("id"), F.asc_nulls_first("forecast_id"))
            .select("id", "item_name", "shop_name", "category_name", "reason", "status",
                    "reported_at", "abs_error"))


def problem_report_latest(problems: DataFrame, items: DataFrame, shops: DataFrame,
                          forecasts: DataFrame) -> DataFrame:
    """One row per named problem with the error of its pair's newest stored forecast.

    Forecasts are first cut to the problem pairs (semi-join), then reduced to
    one row per pair with ``max`` over (month, id), so no pair's history is
    ever gathered in one place.
    """
    named = named_problems(problems, items, shops)
    pairs = named.select("item_id", "shop_id")
    relevant = forecasts.join(pairs, ["item_id", "shop_id"], "left_semi")
    newest = relevant.groupBy("item_id", "shop_id").agg(
        F.max(F.struct("month", "id", "abs_error")).alias("_n"))
    rows = named.join(newest, ["item_id", "shop_id"], "left")
    return rows.select("id", "item_name", "shop_name", "category_name", "reason", "status",
                       "reported_at", F.col("_n.month").alias("latest_month"),
                       F.col("_n.abs_error").alias("abs_error"))


def distinct_statuses(problems: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Distinct statuses (NULL one value) with their newest report time, newest first."""
    named = named_problems(problems, items, shops)
    return (named.groupBy("status").agg(F.max("reported_at").alias("last_reported_at"))
            .orderBy(F.desc_nulls_last("last_reported_at"), F.asc_nulls_last("status")))


def _report_rows_per_problem(problems: DataFrame, items: DataFrame, shops: DataFrame,
                             forecasts: DataFrame) -> DataFrame:
    """Named problems with ``_r``, their rows in the problem report, without building the report.

    A problem contributes one row per matching forecast, or one when none
    match, so forecasts are only counted per pair (a partial aggregate).
    """
    named = named_problems(problems, items, shops)
    pairs = named.select("item_id", "shop_id").distinct()
    counts = (forecasts.join(pairs, ["item_id", "shop_id"], "left_semi")
              .groupBy("item_id", "shop_id").agg(F.count(F.lit(1)).alias("_m")))
    return named.join(counts, ["item_id", "shop_id"], "left").withColumn(
        "_r", F.greatest(F.coalesce("_m", F.lit(0)), F.lit(1)))


def problem_distribution(problems: DataFrame, items: DataFrame, shops: DataFrame,
                         forecasts: DataFrame) -> DataFrame:
    """Problem-report rows per category and their share."""
    rows = _report_rows_per_problem(problems, items, shops, forecasts)
    per_category = rows.groupBy("category_name").agg(F.sum("_r").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return per_category.withColumn("share", F.col("n_rows") / total)


def problem_distribution_by_status(problems: DataFrame, items: DataFrame, shops: DataFrame,
                                   forecasts: DataFrame) -> DataFrame:
    """The same under every choice of the status filter; a null status stands for all rows.

    Rows without a status count under all rows only. A choice with a single
    report row has no chart and gives nothing.
    """
    rows = _report_rows_per_problem(problems, items, shops, forecasts)
    counts = rows.groupBy("status", "category_name").agg(F.sum("_r").alias("n_rows"))
    every = counts.groupBy("category_name").agg(F.sum("n_rows").alias("n_rows")).withColumn("status", F.lit(None).cast("string"))
    total = F.sum("n_rows").over(Window.partitionBy("status"))
    return (counts.where(F.col("status").isNotNull()).unionByName(every).withColumn("_total", total)
            .where(F.col("_total") > 1)
            .select("status", "category_name", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")))


def problem_feedback_summary(problems: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per stored problem: accepted comments on its pair, flagged ones, first and last."""
    per_pair = accepted.groupBy("item_id", "shop_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(F.col("flag_problem"), F.lit(1))).alias("n_flagged"),
        F.min("posted_at").alias("first_comment_at"),
        F.max("posted_at").alias("last_comment_at"))
    rows = problems.select("id", "item_id", "shop_id").join(
        per_pair, ["item_id", "shop_id"], "left")
    return rows.select("id", "item_id", "shop_id",
                       F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
                       F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged"),
                       "first_comment_at", "last_comment_at")
