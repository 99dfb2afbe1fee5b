"""Byte-pair encoding and decoding of whole documents with a published vocabulary.

The vocabulary marks word ends (``</w>``), lower-cases and drops white space.
Each short word is merged over one contiguous array of adjacent-pair ranks:
find the smallest rank, delete that part boundary, refresh the two neighbouring
ranks, until no pair has a rank. White space never lies inside a token, so a
document is encoded run by run; bounded caches hold the ids of words and runs seen.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import documents, tokenizer_file
from shelfcast.session import ship_library

WORD_END = "</w>"
END = "\0"  # stands for WORD_END inside this module; no byte symbol is written so
NO_RANK = 1 << 60
#: Longer words are merged with a heap: the scan for the minimum is quadratic.
SHORT_WORD = 256
#: Control characters that str.split() takes for white space and the vocabulary's pattern doesn't.
NOT_SPACE = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others get the
    characters from U+0100 on, in byte order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(other)) for b in range(256)]


SYMBOLS = byte_symbols()


class WordBPE:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, spec: bytes, cache_size: int = 600_000):
        data = json.loads(spec)
        own = lambda token: token[: -len(WORD_END)] + END if token.endswith(WORD_END) else token
        self.vocab = {own(token): i for token, i in data["model"]["vocab"].items()}
        self.ranks = {(own(a), own(b)): i for i, (a, b) in enumerate(data["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        by_id = {i: token for token, i in [*data["model"]["vocab"].items(), *self.special.items()]}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)])
        self.pieces = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words = _Cache(self._word_ids, cache_size)
        self.cache = _Cache(self._run_ids, cache_size)

    def split_runs(self, text: str) -> list[str]:
        """The text's runs without white space; a special token is a run of its own."""
        for token in self.special:
            if token in text:
                text = text.replace(token, f" {token} ")
        return text.split() if not NOT_SPACE.search(text) else regex.findall(r"\S+", text)

    def split_pieces(self, run: str) -> list[str]:
        """The words and signs of one run, as byte symbols."""
        if not run.isascii():
            # each character is lower-cased alone: no final sigma
            run = unicodedata.normalize("NFC", run).replace("Σ", "σ")
        return ["".join([SYMBOLS[b] for b in piece.encode()])
                for piece in self.pieces.findall(run.lower())]

    def merge(self, word: str, closed: bool = True) -> list[str]:
        """Tokens of one word of byte symbols, with the word-end mark if ``closed``."""
        if len(word) > SHORT_WORD:
            return self._merge_long(word, closed)
        ranks = self.ranks
        cuts = list(range(len(word) + 1))
        if closed:
            word += END
            cuts[-1] += 1
        first = list(word) if not closed else [*word[:-2], word[-2:]]
        part = [ranks.get(pair, NO_RANK) for pair in zip(first, first[1:])]
        while part and (least := min(part)) != NO_RANK:
            i = part.index(least)  # the pair around boundary i + 1
            del part[i], cuts[i + 1]
            if i:
                part[i - 1] = ranks.get((word[cuts[i - 1]:cuts[i]], word[cuts[i]:cuts[i + 1]]), NO_RANK)
            if i < len(part):
                part[i] = ranks.get((word[cuts[i]:cuts[i + 1]], word[cuts[i + 1]:cuts[i + 2]]), NO_RANK)
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, word: str, closed: bool) -> list[str]:
        """The same merges in the same order, with a heap of ranked pairs."""
        parts: list[str | None] = list(word)
        if closed:
            parts[-1] += END
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (r := self.ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one side has been merged since
            parts[i], parts[j], after[i] = a + b, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and \
                        (r := self.ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p is not None]

    def _run_ids(self, run: str) -> bytes:
        if run in self.special:
            return array("i", [self.special[run]]).tobytes()
        return b"".join(map(self.words.__getitem__, self.split_pieces(run)))

    def _word_ids(self, word: str) -> bytes:
        return array("i", map(self.vocab.__getitem__, self.merge(word))).tobytes()

    def encode(self, texts: Iterable[str | None]) -> pa.ListArray:
        """Token ids of whole texts; a null text has none."""
        ids, ends = bytearray(), [0]
        for text in texts:
            if text:
                ids += b"".join(map(self.cache.__getitem__, self.split_runs(text)))
            ends.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list joined by one space; their word-end marks stay."""
        lists = pc.coalesce(ids, pa.scalar([], ids.type))
        tokens = self.tokens.take(lists.flatten())
        ends = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")


class _Cache(dict):
    """Results by key; emptied when full, so memory stays bounded."""

    def __init__(self, make, size: int):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self.make(key)
        if len(key) <= SHORT_WORD:
            self[key] = value
        return value


_LOADED: dict[tuple, object] = {}


def loaded(kind, spec: bytes):
    """``kind(spec)``, made once per Python worker and file content."""
    key = (kind, hashlib.sha256(spec).digest())
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = kind(spec)
    return _LOADED[key]


def read_spec(spark: SparkSession, path: str):
    """Broadcast a tokenizer file read by the driver (a few MB at most)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(spark: SparkSession, tokenizer: str, text: Column) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts have none."""
    ship_library(spark)
    spec = read_spec(spark, tokenizer)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(WordBPE, spec.value)
        for texts in batches:
            yield bpe.encode(t.as_py() for t in texts)
        # the worker lives on: what later tasks do needs the room
        bpe.words.clear()
        bpe.cache.clear()

    return encode(text)


def decode_column(spark: SparkSession, tokenizer: str, ids: Column) -> Column:
    """Text of an array<int> column of token ids; null and empty arrays give an empty text."""
    ship_library(spark)
    spec = read_spec(spark, tokenizer)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(WordBPE, spec.value)
        for lists in batches:
            yield bpe.decode(lists)

    return decode(ids)


def round_trip_column(spark: SparkSession, tokenizer: str, text: Column) -> Column:
    """Token ids of a text column and the text decoded from them, as ``struct<ids, text>``.

    One step does both, so that a task loads the vocabulary once. Null and
    empty texts have no ids and decode to an empty text.
    """
    ship_library(spark)
    spec = read_spec(spark, tokenizer)

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = loaded(WordBPE, spec.value)
        for texts in batches:
            ids = bpe.encode(t.as_py() for t in texts)
            yield pa.StructArray.from_arrays([ids, bpe.decode(ids)], ["ids", "text"])

    return both(text)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them.

    Two corpora, or two releases of a vocabulary, encode alike exactly where
    these digests agree. Every whole text counts; a null text is empty.
    """
    tokenizer = tokenizer_file("word_bpe_49k.json")
    coded = documents(spark, folder).select("doc_id", round_trip_column(spark, tokenizer, F.col("text")).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))
