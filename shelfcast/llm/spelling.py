"""Grouping spelling variants: which words of a corpus are one edit apart.

The vocabulary is an automaton that accepts its words. Composed with a
transducer that inserts, deletes or replaces one character, and with the
automaton again, it accepts exactly the pairs of near words. The composition
starts with both sides reading the same characters, so it splits by a word's
first characters: each task minimises the automaton of the words that begin
alike and runs the composition from there. Where the edit lies within these
first characters, the rests of both words are equal, and a grouping by the rest
finds the pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import checkpoint
from shelfcast.session import ship_library

#: A run of basic Latin letters and the characters from U+00C0 to U+00FF.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Most words that one automaton holds; more words with the same beginning are split by a longer one.
GROUP = 20_000
#: Ranges of pairs that are gathered before they are counted.
RANGES = 100_000


def lower_ascii(word: str) -> str:
    """A-Z as a-z; other letters stay as they are."""
    return word.encode().lower().decode()


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n``: words of the text column that are long and frequent enough, A-Z as a-z."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled, found = Counter(), Counter()
            for text in batch.column(0).to_pylist():
                spelled.update(WORD.findall(text or ""))
            for word, n in spelled.items():
                if len(word) >= least_length:
                    found[lower_ascii(word)] += n
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    ship_library(docs.sparkSession)
    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class Acceptor:
    """Minimal acyclic automaton of distinct words in code-point order.

    A state is its arcs, ``{character: (words that sort before, next state)}``;
    adding up what the arcs say gives each word its place in the order.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, [], ""]]  # states along the last word: final, arcs, character read to get there

        def close(depth: int) -> None:
            while len(path) > depth:
                final, arcs, read = path.pop()
                key = (final, *arcs)
                if key not in known:
                    known[key] = len(self.arcs)
                    self._add(final, arcs)
                if path:
                    path[-1][1].append((read, known[key]))
                else:
                    self.start = known[key]

        last = ""
        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            close(same + 1)
            path.extend([False, [], c] for c in word[same:])
            path[-1][0] = True
            last = word
        close(0)

    def _add(self, final: bool, arcs: list[tuple[str, int]]) -> None:
        before, numbered = int(final), {}
        for read, state in arcs:
            numbered[read] = (before, state)
            before += self.size[state]
        self.arcs.append(numbered)
        self.final.append(final)
        self.size.append(before)

    def near_pairs(self) -> Iterator[tuple[int, int, int]]:
        """Places ``(a, b, n)``: words a and b, a + 1 and b + 1, ... up to n pairs are one edit apart.

        Every pair comes up once, from the first character in which its words differ.
        """
        same = [(self.start, 0)]
        while same:
            state, at = same.pop()
            arcs = [(c, at + before, after) for c, (before, after) in self.arcs[state].items()]
            for i, (read, a, after) in enumerate(arcs):
                same.append((after, a))
                for _, b, other in arcs[i + 1:]:  # replaced
                    yield from self._equal_rests(after, a, other, b)
                # deleted: the other word goes on from here, with another character than the one left out
                if self.final[after] and self.final[state]:
                    yield a, at, 1
                for c, b, other in arcs:
                    if c != read and c in self.arcs[after]:
                        before, to = self.arcs[after][c]
                        yield from self._equal_rests(to, a + before, other, b)

    def _equal_rests(self, p: int, a: int, q: int, b: int) -> Iterator[tuple[int, int, int]]:
        """Pairs of words that go on alike from two states."""
        stack = [(p, a, q, b)]
        while stack:
            p, a, q, b = stack.pop()
            if p == q:  # the same rests follow: minimising has merged them
                yield a, b, self.size[p]
                continue
            if self.final[p] and self.final[q]:
                yield a, b, 1
            others = self.arcs[q]
            for read, (before, after) in self.arcs[p].items():
                if read in others:
                    further, to = others[read]
                    stack.append((after, a + before, to, b + further))


def near_words(words: list[str], n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted words with their counts: how many are near, and the place of the most frequent near one (or -1)."""
    order = np.lexsort([np.arange(len(n)), -n])
    rank = np.empty(len(n), np.int64)
    rank[order] = np.arange(len(n))
    near, best = np.zeros(len(n), np.int64), np.full(len(n), len(n), np.int64)

    def count(ranges: list[tuple[int, int, int]]) -> None:
        for start in range(0, len(ranges), RANGES):
            a, b, size = np.array(ranges[start:start + RANGES], np.int64).T
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            a, b = np.repeat(a, size) + step, np.repeat(b, size) + step
            for one, other in ((a, b), (b, a)):
                near[:] += np.bincount(one, minlength=len(n))
                np.minimum.at(best, one, rank[other])

    held = []
    for pair in Acceptor(words).near_pairs():
        held.append(pair)
        if len(held) == RANGES:
            count(held)
            held = []
    count(held)
    return near, np.where(best < len(n), order[np.minimum(best, len(n) - 1)], -1)


def _start_length(words: DataFrame, most: int) -> int:
    """How many first characters split the words into groups of at most ``most``."""
    length = 1
    while (words.groupBy(F.substring("word", 1, length)).count().agg(F.max("count")).first()[0] or 0) > most:
        length += 1
    return length


def near_word_counts(words: DataFrame, group: int = GROUP) -> DataFrame:
    """``word, n_near, best``: words (word, n) with near ones, and the most frequent of these as (-n, word)."""
    shared = _start_length(words, group)
    best = "struct<n:bigint,word:string>"

    def compose(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("word")
        near, form = near_words(rows["word"].to_pylist(), rows["n"].to_numpy())
        held = np.flatnonzero(near)
        to = pa.array(form[held])
        found = pa.StructArray.from_arrays([pa.array(-rows["n"].to_numpy()[form[held]]), rows["word"].take(to).combine_chunks()], ["n", "word"])
        return pa.table([rows["word"].take(pa.array(held)), pa.array(near[held]), found], ["word", "n_near", "best"])

    later = (words.groupBy(F.substring("word", 1, shared).alias("start"))
             .applyInArrow(compose, f"word string, n_near long, best {best}"))

    # A word stands at place i for itself and for itself without its character i. Members with equal
    # rests are near, unless the character that tells them apart is the same: then they differ further on.
    def member(place: int, rest) -> F.Column:
        return F.struct(F.lit(place).alias("place"), rest.alias("rest"), F.substring("word", place + 1, 1).alias("read"))

    word = F.col("word")
    members = [member(i, rest) for i in range(shared)
               for rest in (word, F.concat(F.substring(word, 1, i), F.substring(word, i + 2, 1 << 30)))]
    differs = F.filter("members", lambda m: m.read != F.col("own.read"))
    earlier = (words.select("word", "n", F.inline(F.array_distinct(F.array(*members)))).where(F.length("word") >= F.col("place"))
               .groupBy("place", "rest").agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "word", "read"))).alias("members"))
               .where(F.size("members") > 1)
               .select("members", F.explode("members").alias("own"))
               .select(F.col("own.word").alias("word"), differs.alias("near")).where(F.size("near") > 0)
               .select("word", F.size("near").cast("long").alias("n_near"),
                       F.struct(F.col("near")[0].n.alias("n"), F.col("near")[0].word.alias("word")).alias("best")))
    return later.unionByName(earlier).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that each word's forms lead to; every round doubles the steps taken."""
    links = checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpoint(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return links
        links = moved.select("word", "root")


def spelling_forms(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2, group: int = GROUP) -> DataFrame:
    """The usual spelling of each word in the text column of ``docs``.

    Returns ``word, form, root, n, n_near, form_n`` for every word with at least
    ``least_length`` characters and ``least_count`` occurrences. ``form`` is the
    most frequent word that one inserted, deleted or replaced character away
    (ties: first in code-point order), if it occurs ``ratio`` times as often or
    more, else null; ``root`` is where following the forms ends.

    Null and empty texts have no words; repeated rows count again; other
    columns play no part. An empty table has no words.
    """
    words = checkpoint(word_counts(docs, least_length, least_count))
    near = F.coalesce("n_near", F.lit(0)).cast("long")
    usual = -F.col("best.n") >= ratio * F.col("n")
    forms = checkpoint(words.join(near_word_counts(words, group), "word", "left")
                       .select("word", "n", near.alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
                               F.when(usual, -F.col("best.n")).alias("form_n")))
    return (forms.join(_roots(forms.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
