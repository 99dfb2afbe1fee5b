"""Repeated ids, missing ids and huge values, on invented rows."""

from __future__ import annotations

import pytest

from shelfcast.llm import phrase_dedup, suffix_dedup, vector_search

LINE = " ".join(f"w{i}" for i in range(70))


@pytest.fixture(params=[10_000, 1])
def batches(spark, request):
    """Rows that meet in one batch, and in several."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, request.param)
    yield
    spark.conf.set(size, before)


def test_texts_with_one_id_are_cut_each_by_itself(spark, batches):
    long = "z " * 30 + "".join(f"q{i} " for i in range(200)) + LINE
    rows = [(1, LINE), (2, long), (2, "short"), (2, "y " + LINE + " x"), (3, "other"), (None, LINE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    words = sorted((r.doc_id or 0, r.kept) for r in phrase_dedup.remove_passages(docs).collect())
    assert words == sorted([(0, LINE), (1, LINE), (2, long[:-len(LINE)].strip()), (2, "short"), (2, "y x"), (3, "other")])
    kept = {(r.doc_id, r.n_bytes): bytes(r.kept).decode() for r in suffix_dedup.remove_strings(docs).collect()}
    assert kept[1, len(LINE)] == kept[None, len(LINE)] == LINE and kept[2, 5] == "short"
    # a space before the line stands in both texts of id 2, so one of them loses it too
    assert kept[2, len(long)].strip() == long[:-len(LINE)].strip() and kept[2, len(LINE) + 4].split() == ["y", "x"]


def test_search_takes_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1e300, 1.0]), (2, [-1e300, 0.0]), (3, [0.5, 0.5]), (3, [0.25, 0.0]), (None, [9.0, 9.0])]
    grid = vector_search.grid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 64.0)
    got = [tuple(r) for r in vector_search.top_k(grid.where("id = 0"), grid, 9).orderBy("rank").collect()]
    most = 2**63 - 1
    assert got == [(0, 1, 1, most), (0, 2, 3, 64 * 32), (0, 3, 3, 64 * 16), (0, 4, 2, -most)]
    assert vector_search.top_k(grid.where("id = 1"), grid, 1).collect()[0][2:] == (0, most)
