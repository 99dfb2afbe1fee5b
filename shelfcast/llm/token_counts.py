"""Exact token counts of documents and of every prefix of them, without re-encoding.

A prefix's encoding ends with one token, and what precedes it is itself the
encoding of a shorter prefix. So one pass over a word stores, for each of its
prefixes, the last token and the count: the last token is the one vocabulary
entry that ends the prefix and stays next to the token stored before it when
both are encoded together. Words never share tokens, so the counts of a
document's runs add up, and where a text must be cut to fit a token budget is
read from the stored counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import END, WordBPE, _Cache, loaded, read_spec
from shelfcast.llm.common import documents, tokenizer_file
from shelfcast.session import ship_library


class PrefixCounter(WordBPE):
    """Token counts of every prefix under one vocabulary."""

    def __init__(self, spec: bytes, cache_size: int = 600_000):
        super().__init__(spec, cache_size)
        self.longest = max(map(len, self.vocab))
        self.pairs = _Cache(self._stay_apart, cache_size)
        self.words = _Cache(self.count_word, cache_size)
        self.cache = _Cache(self.count_run, cache_size)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens side by side are the encoding of their joint text."""
        text = pair[0] + pair[1]
        closed = text.endswith(END)
        parts = self.merge(text[:-1] if closed else text, closed)
        return parts == [x for x in pair if x]

    def _closed(self, word: str, end: int, last: list[str], count: list[int]) -> int:
        """Tokens of ``word[:end]`` as a whole word."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + END
            if token in self.vocab and self.pairs[last[start], token]:
                return count[start] + 1
        raise ValueError(f"no encoding ends at {end} in {word!r}")

    def open_prefixes(self, word: str) -> tuple[list[str], list[int]]:
        """Last token and count of each prefix of a word that goes on after it."""
        last, count = [""], [0]
        vocab, pairs, longest = self.vocab, self.pairs, self.longest
        for end in range(1, len(word)):
            for start in range(end - longest if end > longest else 0, end):
                token = word[start:end]
                if token in vocab and pairs[last[start], token]:
                    break
            last.append(token)
            count.append(count[start] + 1)
        return last, count

    def count_word(self, word: str) -> int:
        """Tokens of a whole word."""
        return self._closed(word, len(word), *self.open_prefixes(word))

    def word_prefix_counts(self, word: str) -> list[int]:
        """Tokens of ``word[:1]``, ``word[:2]``, ... each taken as a whole word."""
        stored = self.open_prefixes(word)
        return [self._closed(word, end, *stored) for end in range(1, len(word) + 1)]

    def count_run(self, run: str) -> int:
        """Tokens of a run without white space."""
        return 1 if run in self.special else sum(map(self.words.__getitem__, self.split_pieces(run)))

    def count(self, text: str | None) -> int:
        return sum(map(self.cache.__getitem__, self.split_runs(text))) if text else 0

    def measure(self, text: str | None, limit: int) -> tuple[int, int]:
        """Tokens of a text, and characters of its longest prefix with at most ``limit`` tokens.

        The prefix ends in its last token, and never between a character and
        the marks that combine with it. Whole runs come from the stored
        counts; inside the run that crosses the limit, the prefixes of its
        words do.
        """
        total = at = fits = 0
        crossing = None
        for run in self.split_runs(text or ""):
            n = self.cache[run]
            if crossing is None:
                start = text.index(run, at)
                if total + n > limit:
                    crossing = run, start, total
                else:
                    fits = at = start + len(run)
            total += n
        if total <= limit:
            return total, len(text or "")
        if crossing:
            run, start, used = crossing
            fits = max([fits, *(start + n for n, c in self.run_prefix_counts(run) if used + c <= limit)])
        return total, fits

    def run_prefix_counts(self, run: str) -> list[tuple[int, int]]:
        """(characters, tokens) of the prefixes of a run without white space that end with a whole character.

        Such a prefix normalises to a prefix of the normalised run, so its
        count is stored with the word it ends in.
        """
        if run in self.special:
            return [(len(run), 1)]
        counts = [0]  # by bytes of the normalised run
        for piece in self.split_pieces(run):
            before = counts[-1]
            if piece[0] == "'" and len(piece) > 1:  # a contraction: cut short, it's a sign and letters
                own = [sum(map(self.words.__getitem__, self.pieces.findall(piece[:n]))) for n in range(1, len(piece) + 1)]
            else:
                own = self.word_prefix_counts(piece)
            counts += [before + c for c in own]
        out, chars, size = [], 0, 0
        for character in [run[i] for i in range(len(run))] if run.isascii() else regex.findall(r"\X", run):
            chars += len(character)
            size += sum(map(len, self.split_pieces(character)))
            out.append((chars, counts[size]))
        return out


def count_column(spark: SparkSession, tokenizer: str, text: Column, limit: int) -> Column:
    """Struct of a text column: ``n_tokens`` and ``fits``.

    ``fits`` is how many characters of the text can stay for it to have at most
    ``limit`` tokens. Null and empty texts have no tokens.
    """
    ship_library(spark)
    spec = read_spec(spark, tokenizer)

    @F.arrow_udf("n_tokens long, fits long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = loaded(PrefixCounter, spec.value)
        for texts in batches:
            found = [counter.measure(t, limit) for t in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["n_tokens", "fits"])

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Per document: bytes, tokens, whether it exceeds ``limit`` tokens, and where to cut it then."""
    counts = count_column(spark, tokenizer_file("word_bpe_49k.json"), F.col("text"), limit)
    return (documents(spark, folder)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    counts.alias("counts"))
            .select("doc_id", "n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > limit).alias("over_limit"),
                    F.col("counts.fits").alias("chars_within_limit")))
