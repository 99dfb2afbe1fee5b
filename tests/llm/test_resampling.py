"""Importance resampling on small invented texts, against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from shelfcast.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# invented texts: null, empty and signs only, short and long ones, letters beyond ASCII, copies
TEXTS = [None, "", " .,; ", "Too short", "Été ÉTÉ 12½ don't " * 6,
         *[" ".join(f"w{(i * k) % 37}" for k in range(i)) for i in range(15, 60)], "same words here " * 8, "same words here " * 8]
TARGET = ["w1 w2 w3 w5 w8 w13 W21 w34", None, "same words"]


def expected(rows, target, percent, least, longest, buckets):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(features(text)[1])
    for text in target:
        t.update(features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    out, open_ = {}, []
    for doc_id, text in rows:
        n_words, held = features(text)
        weight = sum(map(gain, held)) // len(held) if held else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(held), weight, score, None]
        if n_words >= least:
            open_.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(open_)[:percent * len(open_) // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.mark.parametrize("percent,longest,buckets", [(10, 1, 10_000), (50, 2, 64), (100, 1, 1), (0, 1, 50)])
def test_draw(spark, percent, longest, buckets):
    rows = [(3 * i, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, rank string, score int").repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resampling.resample(docs, target, percent, 20, 7, longest, buckets).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == \
        expected(rows, TARGET, percent, 20, longest, buckets)


def test_rows_without_or_with_repeated_ids(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, text), (2, "")], "doc_id long, text string")
    got = resampling.resample(docs, spark.createDataFrame([], "text string"), 34).collect()
    assert sorted((r.doc_id is None, r.rank is None) for r in got) == [(False, False), (False, True), (False, True), (False, True), (True, True)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, docs.select("text")).collect() == []


def test_threshold_counts_exactly(spark):
    values = [5, -3, 5, 5, 9, 1 << 62, -(1 << 62), 0]
    numbers = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in range(1, len(values) + 1):
        assert resampling.threshold(numbers, wanted) == sorted(values)[wanted - 1]
