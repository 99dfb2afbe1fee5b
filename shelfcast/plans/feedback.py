"""Feedback jobs: validation, the write path, and the problem reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import feedback as fb
from shelfcast.plans.common import ACCEPTED_CTE, LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, with_ctes
from shelfcast.plans.storage import TableStore
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import Tables


def _accepted(t: Tables) -> DataFrame:
    return fb.accepted_submissions(t.feedback_posts(), t.items(), t.shops())


def quarantine_rejected(store: TableStore, judged: DataFrame) -> int:
    """Append rejected submissions with their reason, once per post; returns rows added."""
    rejected = judged.where(~F.col("accepted")).select(*fb.POST_COLUMNS, "reason")
    return store.insert_if_absent("quarantine", rejected, ["post_id"])


def validate_feedback(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Verdict per submission, rejected ones quarantined with their reason."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "validate_feedback"))
    store.create_tables(["quarantine"])
    judged = fb.with_verdict(fb.submissions(t.feedback_posts()), t.items(), t.shops())
    staged = store.stage_frame("verdicts", judged)
    quarantine_rejected(store, staged)
    return staged.select("post_id", "accepted", "reason")


VALIDATE_FEEDBACK_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE, body="""
, judged AS (
  SELECT post_id, CASE
    WHEN author IS NULL OR length(author) = 0 THEN 'empty_author'
    WHEN comment IS NULL OR length(comment) = 0 THEN 'empty_comment'
    WHEN length(author) > 200 THEN 'author_too_long'
    WHEN item_id NOT IN (SELECT item_id FROM loaded_items) OR item_id IS NULL THEN 'unknown_item'
    WHEN shop_id NOT IN (SELECT shop_id FROM loaded_shops) OR shop_id IS NULL THEN 'unknown_shop'
  END AS reason
  FROM submissions
)
SELECT post_id, reason IS NULL AS accepted, reason FROM judged
""")


def append_feedback(store: TableStore, accepted: DataFrame) -> int:
    """Append accepted submissions not yet stored (by post id); ids rise with arrival."""
    rows = fb.as_feedback_rows(accepted)
    return store.insert_if_absent("feedback", rows, ["post_id"],
                                  id_order=["created_at", "post_id"])


def open_problems(store: TableStore, accepted: DataFrame) -> int:
    """Open one pending problem per newly flagged pair; existing problems stay."""
    fresh = fb.new_problems(accepted, store.read("problems"))
    return store.insert_if_absent("problems", fresh.drop("post_id"), ["item_id", "shop_id"],
                                  id_order=["reported_at", "item_id", "shop_id"])


def submit_feedback(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Append accepted submissions to the feedback table and return the table."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "submit_feedback"))
    store.create_tables(["feedback", "quarantine"])
    judged = store.stage_frame(
        "verdicts", fb.with_verdict(fb.submissions(t.feedback_posts()), t.items(), t.shops()))
    quarantine_rejected(store, judged)
    append_feedback(store, judged.where("accepted").select(*fb.POST_COLUMNS))
    store.release_staging()
    return store.read("feedback").drop("post_id")


SUBMIT_FEEDBACK_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE, body="""
SELECT item_id, shop_id, author, comment, received_at AS created_at FROM accepted
""")


def seed_problems(store: TableStore, problem_log: DataFrame) -> None:
    """Start the problems table from the stored problem log, unchanged."""
    if store.count("problems") == 0:
        store.append("problems", problem_log)


def flag_problems(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Open pending problems for flagged pairs; return the problems table after."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "flag_problems"))
    store.create_tables(["problems"])
    seed_problems(store, t.problem_log())
    open_problems(store, store.stage_frame("accepted", _accepted(t)))
    store.release_staging()
    return store.read("problems")


NEW_PROBLEMS_CTE = """firsts AS (
  SELECT item_id, shop_id, substr(comment, 1, 200) AS reason, 'pendiente' AS status,
         received_at AS reported_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, shop_id
                                 ORDER BY received_at, post_id) AS k
    FROM accepted WHERE flag_problem
  ) r
  WHERE k = 1
    AND NOT EXISTS (SELECT 1 FROM problem_log p
                    WHERE p.item_id = r.item_id AND p.shop_id = r.shop_id)
)"""

FLAG_PROBLEMS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE, NEW_PROBLEMS_CTE,
                              body="""
SELECT item_id, shop_id, reason, status, reported_at FROM problem_log
UNION ALL
SELECT item_id, shop_id, reason, status, reported_at FROM firsts
""")


def process_feedback_form(spark: SparkSession, folder: str,
                          store_root: str | None = None) -> DataFrame:
    """The whole write path over a batch of submissions, with its counts."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "process_feedback_form"))
    store.create_tables(["feedback", "problems", "quarantine"])
    seed_problems(store, t.problem_log())
    posts = t.feedback_posts()
    judged = store.stage_frame(
        "verdicts", fb.with_verdict(fb.submissions(posts), t.items(), t.shops()))
    accepted = judged.where("accepted").select(*fb.POST_COLUMNS)
    quarantine_rejected(store, judged)
    append_feedback(store, accepted)
    opened = open_problems(store, accepted)
    counts = judged.agg(F.count(F.lit(1)).alias("submissions"),
                        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted")).first()
    rows_read = posts.count()
    store.release_staging()
    schema = ("rows_read bigint, submissions bigint, accepted bigint, rejected bigint, "
              "problems_opened bigint")
    return spark.createDataFrame(
        [(rows_read, counts.submissions, counts.accepted,
          counts.submissions - counts.accepted, opened)], schema)


PROCESS_FEEDBACK_FORM_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE,
                                      NEW_PROBLEMS_CTE, body="""
SELECT (SELECT count(*) FROM feedback_posts) AS rows_read,
       (SELECT count(*) FROM submissions) AS submissions,
       (SELECT count(*) FROM accepted) AS accepted,
       (SELECT count(*) FROM submissions) - (SELECT count(*) FROM accepted) AS rejected,
       (SELECT count(*) FROM firsts) AS problems_opened
""")


def recent_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty newest accepted comments with names."""
    t = Tables(spark, folder)
    return fb.recent_feedback(_accepted(t), t.items(), t.shops())


RECENT_FEEDBACK_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE, body="""
SELECT i.item_name, s.shop_name, a.author, a.comment, a.received_at AS created_at
FROM accepted a JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
ORDER BY a.received_at DESC, a.post_id DESC LIMIT 50
""")


def feedback_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feedback per month posted and author."""
    return fb.feedback_activity(_accepted(Tables(spark, folder)))


FEEDBACK_ACTIVITY_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE, body="""
SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, author, count(*) AS n_comments,
       count(*) FILTER (WHERE flag_problem) AS n_flagged,
       count(DISTINCT (item_id, shop_id)) AS n_pairs
FROM accepted GROUP BY 1, 2
""")

PROBLEM_ROWS_CTE = """named AS (
  SELECT p.*, i.item_name, i.category_name, s.shop_name
  FROM problem_log p JOIN loaded_items i USING (item_id) JOIN loaded_shops s USING (shop_id)
)"""


def problem_report(spark: SparkSession, folder: str, status: str | None = None) -> DataFrame:
    """Stored problems with names and every matching forecast error, newest first."""
    t = Tables(spark, folder)
    return fb.problem_report(t.problem_log(), t.items(), t.shops(), t.forecasts(), status)


PROBLEM_REPORT_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, PROBLEM_ROWS_CTE, body="""
SELECT n.id, n.item_name, n.shop_name, n.category_name, n.reason, n.status, n.reported_at,
       f.abs_error
FROM named n LEFT JOIN forecasts f USING (item_id, shop_id)
ORDER BY n.reported_at DESC, n.id, f.id NULLS FIRST
""")


def problem_report_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per problem with the error of its pair's newest stored forecast."""
    t = Tables(spark, folder)
    return fb.problem_report_latest(t.problem_log(), t.items(), t.shops(), t.forecasts())


PROBLEM_REPORT_LATEST_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, PROBLEM_ROWS_CTE,
                                      body="""
, newest AS (
  SELECT item_id, shop_id, month, abs_error FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, shop_id ORDER BY month DESC, id DESC) k
    FROM forecasts
  ) r WHERE k = 1
)
SELECT n.id, n.item_name, n.shop_name, n.category_name, n.reason, n.status, n.reported_at,
       w.month AS latest_month, w.abs_error
FROM named n LEFT JOIN newest w USING (item_id, shop_id)
""")


def distinct_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses in the problem report, newest first, for the filter menu."""
    t = Tables(spark, folder)
    return fb.distinct_statuses(t.problem_log(), t.items(), t.shops())


DISTINCT_STATUSES_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, PROBLEM_ROWS_CTE, body="""
SELECT status, max(reported_at) AS last_reported_at FROM named GROUP BY status
ORDER BY last_reported_at DESC
""")


def problem_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Problem report rows per category and their share (the pie chart's data)."""
    t = Tables(spark, folder)
    return fb.problem_distribution(t.problem_log(), t.items(), t.shops(), t.forecasts())


PROBLEM_DISTRIBUTION_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, PROBLEM_ROWS_CTE,
                                     body="""
, report AS (SELECT n.category_name FROM named n LEFT JOIN forecasts f USING (item_id, shop_id))
SELECT category_name, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM report GROUP BY category_name
""")


def problem_distribution_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Problem report rows per category under each choice of the status filter (the filtered pie chart's data)."""
    t = Tables(spark, folder)
    return fb.problem_distribution_by_status(t.problem_log(), t.items(), t.shops(), t.forecasts())


PROBLEM_DISTRIBUTION_BY_STATUS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, PROBLEM_ROWS_CTE, body="""
, report AS (SELECT n.status, n.category_name FROM named n LEFT JOIN forecasts f USING (item_id, shop_id)),
choices AS (
  SELECT status, category_name FROM report WHERE status IS NOT NULL
  UNION ALL SELECT NULL, category_name FROM report
)
SELECT status, category_name, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
FROM choices GROUP BY status, category_name
QUALIFY sum(count(*)) OVER (PARTITION BY status) > 1
""")


def problem_feedback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored problem: accepted feedback on its pair and when it came."""
    t = Tables(spark, folder)
    return fb.problem_feedback_summary(t.problem_log(), _accepted(t))


PROBLEM_FEEDBACK_SUMMARY_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE, body="""
, per_pair AS (
  SELECT item_id, shop_id, count(*) AS n_comments,
         count(*) FILTER (WHERE flag_problem) AS n_flagged,
         min(posted_at) AS first_comment_at, max(posted_at) AS last_comment_at
  FROM accepted GROUP BY 1, 2
)
SELECT p.id, p.item_id, p.shop_id, coalesce(a.n_comments, 0) AS n_comments,
       coalesce(a.n_flagged, 0) AS n_flagged, a.first_comment_at, a.last_comment_at
FROM problem_log p LEFT JOIN per_pair a USING (item_id, shop_id)
""")
