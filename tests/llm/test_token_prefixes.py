"""Token counts of prefixes against the published tokenizer, on invented runs of odd characters."""

from __future__ import annotations

import random

import pytest
import regex
from tokenizers import Tokenizer

from shelfcast.llm import token_counts
from shelfcast.llm.common import tokenizer_file

PARTS = ["a", "the", "Don't", "'", "'re", "'LL", "!", "12", "é", "é", "Σ", "İ", "\U0001F600", "中文", "각", "각",
         "কা", "́", "½", "ﬁ", "Å", "̈́", "-", "ing"]


@pytest.fixture(scope="module")
def counter():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        return token_counts.PrefixCounter(file.read())


def test_every_prefix_has_the_tokenizers_count(counter):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    choice = random.Random(4)
    for _ in range(400):
        run = "".join(choice.choices(PARTS, k=choice.randint(1, 9)))
        got = counter.run_prefix_counts(run)
        assert got == [(n, size(run[:n])) for n in (m.end() for m in regex.finditer(r"\X", run))], ascii(run)
        text, limit = f"of {run} <|endoftext|>{run}", choice.randint(0, 20)
        total, fits = counter.measure(text, limit)
        assert total == size(text) and size(text[:fits]) <= limit


def test_long_runs_take_one_pass(counter):
    choice = random.Random(5)
    text = "".join(chr(choice.randint(0x4E00, 0x9FA5)) for _ in range(20_000))
    total, fits = counter.measure(text, 2048)
    assert total > 2048 and counter.count(text[:fits]) <= 2048 < counter.count(text[:fits + 1])
