"""Finding benchmark passages in small invented texts, against a plain Python version."""

from __future__ import annotations

import re

import pytest

from shelfcast.llm import decontamination

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEM = " ".join(f"q{i}" for i in range(14))
# invented items: one repeated, short ones, one without words, one without an id, one with letters beyond ASCII
ITEMS = [(1, ITEM), (1, ITEM), (2, "Short, ÉTÉ item"), (3, None), (4, "..."), (None, " ".join(f"r{i}" for i in range(11))),
         (10, " ".join(f"q{i}" for i in range(12)) + " end")]
TEXTS = [None, "", "?!", "nothing to see here", ITEM, "before " + ITEM.upper().replace(" ", ", ") + "; after",
         "q0 q1 q2 q3 q4 q5 q6 q7 q8 x q9 q10", "a short ÉTÉ item, and short été item", "x " * 30 + ITEM[3:] + " y" * 30,
         " ".join(f"r{i}" for i in range(10)) + " gap " + ITEM, ITEM + " " + ITEM]


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, length):
    words, ids = words_of(text), set()
    hit = [False] * len(words)
    for item, content in ITEMS:
        own = words_of(content)
        size = min(length, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in windows:
                hit[i:i + size] = [True] * size
                ids.add(item)
    return len(words), sum(hit), sorted(str(i) for i in ids if i is not None), [w for w, h in zip(words, hit) if not h]


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_BYTES, 200])  # one broadcast, and several
@pytest.mark.parametrize("piece", [decontamination.PIECE, 5])  # texts hashed in one piece, and in many
def test_shared_passages(spark, monkeypatch, limit, piece):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(decontamination, "PIECE", piece)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, found string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontamination.find_benchmark(docs, items).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        n_words, n_hit, ids, rest = expected(row.doc.text, 10)
        assert (row.found.n_words, row.found.n_hit, row.found.item_ids) == (n_words, n_hit, ids)
        assert sum(s.end - s.start for s in row.found.spans) == n_hit
        clean = row.doc.text if row.found.clean is None else row.found.clean
        assert words_of(clean) == rest and row.doc.found == "own"


def test_spans_or_documents_are_removed(spark):
    docs = spark.createDataFrame([(1, f"Keep this: {ITEM}! And this."), (2, "All clean."), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    spans = decontamination.remove_benchmark(docs, items)
    assert spans.columns == docs.columns
    assert sorted(spans.collect(), key=str) == sorted([(1, "Keep this: ! And this."), (2, "All clean."), (2, None)], key=str)
    whole = decontamination.remove_benchmark(docs, items, whole_documents=True)
    assert sorted(whole.collect(), key=str) == sorted([(2, "All clean."), (2, None)], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.find_benchmark(docs.limit(0), items).collect() == []
    assert decontamination.remove_benchmark(docs, items.limit(0)).collect() == docs.collect()
