"""Streaming jobs: feedback ingest, problem flags, late actuals, scoring, daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import feedback as fb
from shelfcast.operators import scoring as sc
from shelfcast.plans.common import ACCEPTED_CTE, LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, with_ctes
from shelfcast.plans.feedback import (
    FLAG_PROBLEMS_SQL, SUBMIT_FEEDBACK_SQL, append_feedback, open_problems, quarantine_rejected,
    seed_problems,
)
from shelfcast.plans.modeling import SCORE_WITH_MODEL_FILE_SQL
from shelfcast.plans.publishing import MERGE_LATE_ACTUALS_SQL, merge_arrivals
from shelfcast.plans.storage import TableStore
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import Tables
from shelfcast.streaming.sources import run_to_end, stream_table


def _catalogues(store: TableStore, t: Tables) -> tuple[DataFrame, DataFrame]:
    """The store's items and shops, after adding those that are new in the feeds."""
    store.create_tables(["items", "shops"])
    store.insert_if_absent("items", t.items(), ["item_id"])
    store.insert_if_absent("shops", t.shops(), ["shop_id"])
    return store.read("items"), store.read("shops")


def _unseen(batch: DataFrame, *judged: DataFrame) -> DataFrame:
    """Submissions of a micro-batch that no earlier one judged: the first delivery's verdict stands."""
    posts = fb.submissions(batch)
    for earlier in judged:
        seen = earlier.select("post_id").join(posts.select("post_id"), "post_id", "left_semi")
        posts = posts.join(seen, "post_id", "left_anti")
    return posts


def feedback_ingest_into(store: TableStore, t: Tables, max_files_per_trigger=None) -> None:
    """Stream posts into the feedback table, quarantining rejected ones."""
    store.create_tables(["feedback", "quarantine"])
    items, shops = _catalogues(store, t)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        posts = _unseen(batch, store.read("feedback"), store.read("quarantine"))
        judged = store.stage_frame("verdicts", fb.with_verdict(posts, items, shops))
        quarantine_rejected(store, judged)
        append_feedback(store, judged.where("accepted").select(*fb.POST_COLUMNS))
        store.release_staging()

    posts = stream_table(store.spark, t.folder, "feedback_posts", max_files_per_trigger)
    run_to_end(posts.writeStream.foreachBatch(each_batch),
               store.marker("checkpoints", "feedback_ingest"))


def stream_feedback_ingest(spark: SparkSession, folder: str, store_root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest feedback posts as a stream; returns the feedback table."""
    store = TableStore(spark, store_root or new_work_dir(spark, "stream_feedback_ingest"))
    feedback_ingest_into(store, Tables(spark, folder), max_files_per_trigger)
    return store.read("feedback").drop("post_id")


def problem_flags_into(store: TableStore, t: Tables, max_files_per_trigger=None) -> None:
    """Stream posts and open problems for newly flagged pairs (first arrival wins)."""
    store.create_tables(["problems", "flag_posts"])
    seed_problems(store, t.problem_log())
    items, shops = _catalogues(store, t)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        posts = _unseen(batch, store.read("flag_posts"))
        judged = store.stage_frame("verdicts", fb.with_verdict(posts, items, shops))
        open_problems(store, judged.where("accepted").select(*fb.POST_COLUMNS))
        # last, so that a batch that stops before this is judged again as a whole
        store.insert_if_absent("flag_posts", judged.select("post_id"), ["post_id"])
        store.release_staging()

    posts = stream_table(store.spark, t.folder, "feedback_posts", max_files_per_trigger)
    run_to_end(posts.writeStream.foreachBatch(each_batch),
               store.marker("checkpoints", "problem_flags"))


def stream_problem_flags(spark: SparkSession, folder: str, store_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Open problems from flagged posts as they stream in; returns the problems table."""
    store = TableStore(spark, store_root or new_work_dir(spark, "stream_problem_flags"))
    problem_flags_into(store, Tables(spark, folder), max_files_per_trigger)
    return store.read("problems")


def late_actuals_into(store: TableStore, t: Tables, max_files_per_trigger=None) -> None:
    """Stream target rows and merge them into the stored forecasts of the months they touch."""
    store.create_tables(["forecasts", "target_state", "first_actuals"])
    store.seed_once("forecasts", t.forecasts())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_arrivals(store, batch)

    targets = stream_table(store.spark, t.folder, "target_rows", max_files_per_trigger)
    run_to_end(targets.writeStream.foreachBatch(each_batch),
               store.marker("checkpoints", "late_actuals"))


def stream_late_actuals(spark: SparkSession, folder: str, store_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply streamed target rows to a copy of the stored forecasts; returns the table."""
    store = TableStore(spark, store_root or new_work_dir(spark, "stream_late_actuals"))
    late_actuals_into(store, Tables(spark, folder), max_files_per_trigger)
    return store.read("forecasts")


def stream_score_features(spark: SparkSession, folder: str, store_root: str | None = None,
                          max_files_per_trigger: int | None = None, model=None) -> DataFrame:
    """Score feature rows as they arrive and append them to a Parquet sink.

    The file sink's commit log gives exactly-once output across restarts;
    the result is the sink read back.
    """
    store = TableStore(spark, store_root or new_work_dir(spark, "stream_score_features"))
    model = model or sc.stand_in_model()
    feats = stream_table(spark, folder, "feature_rows", max_files_per_trigger)
    scored = sc.predict_column(feats, model).select("item_id", "shop_id", "month", "predicted")
    sink = store.path("scored")
    run_to_end(scored.writeStream.format("parquet").option("path", sink).outputMode("append"),
               store.marker("checkpoints", "score_features"))
    return spark.read.parquet(sink)


def daily_feedback_counts_into(store: TableStore, t: Tables, max_files_per_trigger=None) -> None:
    """Running counts per posted day; redeliveries count once, late posts on their own day.

    Each micro-batch keeps the first delivery of every new post (its verdict
    is appended to a table partitioned by month, skipping posts already seen),
    then recounts only the days that batch touched and rewrites their rows
    of the small per-day table. Lateness has no bound, so the seen-post
    table is the state; it is a plain table, not a streaming state store.
    """
    store.create_tables(["post_verdicts", "daily_feedback"])
    items, shops = _catalogues(store, t)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        judged = fb.with_verdict(fb.submissions(batch), items, shops).select(
            "post_id", F.to_date("posted_at").alias("day"), "accepted",
            (F.col("accepted") & F.col("flag_problem")).alias("flagged"),
            F.trunc("posted_at", "month").alias("month"))
        staged = store.stage_frame("verdicts", judged)
        store.insert_if_absent("post_verdicts", staged, ["post_id"])
        touched = staged.select("month", "day").distinct().collect()
        if not touched:
            store.release_staging()
            return
        days = [r.day for r in touched]
        months = sorted({r.month for r in touched})
        recount = (store.read("post_verdicts").where(F.col("month").isin(months))
                   .where(F.col("day").isin(days))
                   .groupBy("day").agg(
                       F.count(F.lit(1)).alias("n_submissions"),
                       F.count(F.when(F.col("accepted"), F.lit(1))).alias("n_accepted"),
                       F.count(F.when(F.col("flagged"), F.lit(1))).alias("n_flagged")))
        kept = store.read("daily_feedback").where(~F.col("day").isin(days))
        store.seed("daily_feedback", kept.unionByName(recount))
        store.release_staging()

    posts = stream_table(store.spark, t.folder, "feedback_posts", max_files_per_trigger)
    run_to_end(posts.writeStream.foreachBatch(each_batch),
               store.marker("checkpoints", "daily_feedback"))


def stream_daily_feedback_counts(spark: SparkSession, folder: str, store_root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted feedback counted per day posted, kept current as posts stream in."""
    store = TableStore(spark, store_root or new_work_dir(spark, "stream_daily_feedback_counts"))
    daily_feedback_counts_into(store, Tables(spark, folder), max_files_per_trigger)
    return store.read("daily_feedback")


# What each stream must add up to once every row has arrived.
STREAM_FEEDBACK_INGEST_SQL = SUBMIT_FEEDBACK_SQL
STREAM_PROBLEM_FLAGS_SQL = FLAG_PROBLEMS_SQL
STREAM_LATE_ACTUALS_SQL = MERGE_LATE_ACTUALS_SQL
STREAM_SCORE_FEATURES_SQL = SCORE_WITH_MODEL_FILE_SQL
STREAM_DAILY_FEEDBACK_COUNTS_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, ACCEPTED_CTE,
                                             body="""
SELECT CAST(s.posted_at AS DATE) AS day, count(*) AS n_submissions,
       count(a.post_id) AS n_accepted, count(a.post_id) FILTER (WHERE a.flag_problem) AS n_flagged
FROM submissions s LEFT JOIN accepted a USING (post_id)
GROUP BY 1
""")
