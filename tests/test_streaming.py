"""Streaming jobs: stopping and restarting gives the batch answer, nothing twice.

The stream sources here are folders the tests fill file by file; each run
processes what has arrived and stops, and the next run resumes from the
checkpoint in the store.
"""

from __future__ import annotations

import pytest

from shelfcast.plans.storage import TableStore
from shelfcast.streaming import jobs
from tests.builders import D, T, features, forecast, frame, write_tables

POSTS = [
    # Made-up feedback posts for the test: post 2 is redelivered in a later file,
    # post 5 arrives late for an early posted day.
    (1, 1, 0, "ana", "flag one", True, T(2025, 1, 1, 9), T(2025, 1, 1, 10)),
    (2, 1, 0, "bo", "flag two", True, T(2025, 1, 1, 11), T(2025, 1, 1, 12)),
    (3, 2, 0, "", "rejected", False, T(2025, 1, 2), T(2025, 1, 2, 1)),
    (2, 1, 0, "bo", "flag two", True, T(2025, 1, 1, 11), T(2025, 1, 3)),
    (4, 2, 0, "cy", "new pair", True, T(2025, 1, 3), T(2025, 1, 3, 1)),
    (5, 2, 0, "di", "late", False, T(2025, 1, 1), T(2025, 1, 9)),
]


@pytest.fixture
def stream_folder(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables", {
        "shop_feed": [("Quelmar Centro", 0)],
        "item_categories": [(1, "Bebidas")],
        "item_feed": [(1, "Coca", 1), (2, "Pan", 1)],
        "problem_log": [(7, 2, 0, "stored", "resuelto", T(2024, 12, 1))],
        "forecasts": [forecast(1, 1, 0, D(2025, 1, 1), 4.0), forecast(2, 2, 0, D(2025, 1, 1), 4.0)],
    })
    return folder


def arrive(spark, folder: str, table: str, rows, part: int) -> None:
    """Add one file of rows to a streamed table folder."""
    frame(spark, table, rows).coalesce(1).write.mode("append").parquet(
        f"{folder}/{table}.parquet")


def test_feedback_ingest_restart(spark, stream_folder, scratch):
    root = f"{scratch}/store"
    arrive(spark, stream_folder, "feedback_posts", POSTS[:3], 0)
    first = jobs.stream_feedback_ingest(spark, stream_folder, store_root=root)
    assert sorted(r.author for r in first.collect()) == ["ana", "bo"]
    arrive(spark, stream_folder, "feedback_posts", POSTS[3:], 1)
    out = jobs.stream_feedback_ingest(spark, stream_folder, store_root=root)
    got = sorted((r.author, r.created_at) for r in out.collect())
    assert got == [("ana", T(2025, 1, 1, 10)), ("bo", T(2025, 1, 1, 12)),
                   ("cy", T(2025, 1, 3, 1)), ("di", T(2025, 1, 9))]
    assert len({r.id for r in out.collect()}) == 4
    quarantine = TableStore(spark, root).read("quarantine").collect()
    assert [(r.post_id, r.reason) for r in quarantine] == [(3, "empty_author")]


def test_problem_flags_first_arrival_wins(spark, stream_folder, scratch):
    root = f"{scratch}/store"
    arrive(spark, stream_folder, "feedback_posts", POSTS[:2], 0)
    jobs.stream_problem_flags(spark, stream_folder, store_root=root)
    arrive(spark, stream_folder, "feedback_posts", POSTS[2:], 1)
    out = jobs.stream_problem_flags(spark, stream_folder, store_root=root)
    got = sorted((r.item_id, r.reason, r.status) for r in out.collect())
    assert got == [(1, "flag one", "pendiente"), (2, "stored", "resuelto")]


def test_daily_counts_count_redeliveries_once(spark, stream_folder, scratch):
    root = f"{scratch}/store"
    for part, chunk in enumerate([POSTS[:2], POSTS[2:4], POSTS[4:]]):
        arrive(spark, stream_folder, "feedback_posts", chunk, part)
        out = jobs.stream_daily_feedback_counts(spark, stream_folder, store_root=root)
    got = sorted(tuple(r) for r in out.select("day", "n_submissions", "n_accepted",
                                              "n_flagged").collect())
    assert got == [(D(2025, 1, 1), 3, 3, 2), (D(2025, 1, 2), 1, 0, 0), (D(2025, 1, 3), 1, 1, 1)]


def test_late_actuals_restatement_replaces_earlier_value(spark, stream_folder, scratch):
    root = f"{scratch}/store"
    arrive(spark, stream_folder, "target_rows",
           [(1, 0, D(2025, 1, 1), 6.0, T(2025, 2, 1)), (2, 0, D(2025, 1, 1), 1.0, T(2025, 2, 1))], 0)
    first = {r.id: r.actual for r in jobs.stream_late_actuals(spark, stream_folder, store_root=root).collect()}
    assert first == {1: 6.0, 2: 1.0}
    arrive(spark, stream_folder, "target_rows",
           [(1, 0, D(2025, 1, 1), 5.0, T(2025, 3, 1)), (2, 0, D(2025, 1, 1), None, T(2025, 3, 1))], 1)
    out = {r.id: (r.actual, r.abs_error) for r in
           jobs.stream_late_actuals(spark, stream_folder, store_root=root).collect()}
    assert out == {1: (5.0, 1.0), 2: (None, None)}


def test_score_stream_restart_neither_loses_nor_repeats(spark, stream_folder, scratch):
    root = f"{scratch}/store"
    rows = [features(1, 0, D(2025, 1, 1), 1.0), features(1, 0, D(2025, 1, 1), 1.0),
            features(None, 0, D(2025, 1, 1), None)]
    arrive(spark, stream_folder, "feature_rows", rows[:2], 0)
    jobs.stream_score_features(spark, stream_folder, store_root=root)
    arrive(spark, stream_folder, "feature_rows", rows[2:], 1)
    out = jobs.stream_score_features(spark, stream_folder, store_root=root)
    got = sorted((r.item_id is None, r.predicted) for r in out.collect())
    assert [g[0] for g in got] == [False, False, True]
    assert [g[1] for g in got] == pytest.approx([0.55, 0.55, 0.0])


def test_a_redelivered_post_is_not_judged_again(spark, stream_folder, scratch):
    # Made-up posts for the test: the first delivery lacks its author, the second has one.
    first = (9, 1, 0, "", "flag", True, T(2025, 1, 1), T(2025, 1, 1))
    again = (9, 1, 0, "eva", "flag", True, T(2025, 1, 1), T(2025, 1, 5))
    for part, post in enumerate([first, again]):
        arrive(spark, stream_folder, "feedback_posts", [post], part)
        comments = jobs.stream_feedback_ingest(spark, stream_folder, store_root=f"{scratch}/a")
        problems = jobs.stream_problem_flags(spark, stream_folder, store_root=f"{scratch}/b")
    assert comments.count() == 0
    assert [r.reason for r in problems.collect()] == ["stored"]


def test_late_actuals_keep_published_rows(spark, stream_folder, scratch):
    root = f"{scratch}/store"
    store = TableStore(spark, root)
    store.create_tables(["forecasts"])
    store.seed("forecasts", frame(spark, "forecasts", [forecast(50, 1, 0, D(2025, 1, 1), 9.0, 2.0, 7.0)]))
    for part, units in enumerate([6.0, None]):
        arrive(spark, stream_folder, "target_rows", [(1, 0, D(2025, 1, 1), units, T(2025, 2 + part, 1))], part)
        out = jobs.stream_late_actuals(spark, stream_folder, store_root=root).collect()
        assert [(r.id, r.actual, r.abs_error) for r in out] == [(50, *((6.0, 3.0) if units else (2.0, 7.0)))]
