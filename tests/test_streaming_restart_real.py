"""Streams over the small dirty tables, stopped after part of the input and resumed.

The source table is split into three files in arrival order; the first run
sees two of them, the second run the third. The final tables must equal the
batch answer over the whole table.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.streaming import jobs
from tests.oracle import compare, duckdb_over

OTHER_TABLES = ["shop_feed", "item_feed", "item_categories", "forecasts", "problem_log",
                "feature_rows", "target_rows", "feedback_posts"]


def split_copy(spark, odd, folder, table, order_col):
    """Copy the tables; write ``table`` as three files in ``order_col`` order."""
    for name in OTHER_TABLES:
        if name != table:
            spark.read.parquet(os.path.join(odd, f"{name}.parquet")).coalesce(1).write.parquet(
                f"{folder}/{name}.parquet")
    rows = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
    # The test table is small; a global ordering is fine here.
    ranked = rows.withColumn("_b", F.ntile(3).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_b") == b).drop("_b") for b in (1, 2, 3)]


@pytest.mark.parametrize("job,table,order_col", [
    ("stream_feedback_ingest", "feedback_posts", "received_at"),
    ("stream_late_actuals", "target_rows", "loaded_at"),
])
def test_stream_resumed_equals_batch(spark, odd, scratch, job, table, order_col):
    folder = f"{scratch}/tables"
    parts = split_copy(spark, odd, folder, table, order_col)
    target = f"{folder}/{table}.parquet"
    run = getattr(jobs, job)
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(target)
    run(spark, folder, store_root=f"{scratch}/store", max_files_per_trigger=1)
    parts[2].coalesce(1).write.mode("append").parquet(target)
    out = run(spark, folder, store_root=f"{scratch}/store", max_files_per_trigger=1)
    sql = getattr(jobs, job.upper() + "_SQL")
    columns = [c for c in out.columns if c not in ("id", "created_at")] \
        if job == "stream_feedback_ingest" else out.columns
    ok, message = compare(out, duckdb_over(odd), sql, columns=columns)
    assert ok, message
