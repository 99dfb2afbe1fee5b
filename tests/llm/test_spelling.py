"""Spelling variants of small invented vocabularies, against a plain Python version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import spelling


def near(word, words):
    letters = {c for w in words for c in w}
    edited = {word[:i] + word[i + 1:] for i in range(len(word))}
    edited |= {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for c in letters for k in (0, 1)}
    return edited & words - {word}


def most_frequent_near(word, counts):
    close = near(word, set(counts))
    return [len(close), min(close, key=lambda w: (-counts[w], w), default=None)]


def expected(counts, ratio):
    out = {}
    for word, n in counts.items():
        n_near, best = most_frequent_near(word, counts)
        out[word] = [n, n_near, best if best and counts[best] >= ratio * n else None]
    for word in out:
        root = word
        while out[root][2]:
            root = out[root][2]
        out[word].append(root)
    return out


def vocabulary(seed, letters="abc", longest=6):
    draw = random.Random(seed)
    return {"".join(draw.choice(letters) for _ in range(draw.randint(1, longest))): draw.choice([1, 2, 2, 5, 12, 30]) for _ in range(90)}


@pytest.mark.parametrize("seed", range(30))
def test_composition_finds_every_near_word(seed):
    counts = vocabulary(seed)
    words = sorted(counts)
    n_near, best = spelling.near_words(words, np.array([counts[w] for w in words]))
    got = [[int(k), words[b] if b >= 0 else None] for k, b in zip(n_near, best)]
    assert got == [most_frequent_near(w, counts) for w in words]


@pytest.mark.parametrize("group", [20_000, 4])  # words split by their first letter, and by more
def test_forms_and_roots(spark, group):
    counts = vocabulary(5, "abcÉ") | {"governement": 3, "government": 40, "governments": 9, "z" * 150: 4, "z" * 151: 9}
    draw = random.Random(2)
    words = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    texts = [None, "", "12 ?", *[", ".join(w.upper() if i % 2 and w.isascii() else w for w in words[i::20]) for i in range(20)]]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = {r.word: r for r in spelling.spelling_forms(docs, 2, 2, 2, group).collect()}
    want = expected({w: n for w, n in Counter(words).items() if len(w) >= 2 and n >= 2}, 2)
    assert {w: [r.n, r.n_near, r.form, r.root] for w, r in got.items()} == want
    assert all(r.form_n == (counts[r.form] if r.form else None) for r in got.values())


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
