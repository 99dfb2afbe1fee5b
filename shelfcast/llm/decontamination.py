"""Finding and removing benchmark passages in training documents.

Every run of ten words of a benchmark item is a window. The windows of the
whole benchmark are a set of hashes that fits in a broadcast; the documents are
scanned once, all their windows looked up in it, and each hit is confirmed by a
digest of its words. Windows are the same whatever the letter case (A-Z) and
the signs between words.

A benchmark too large for one broadcast is split into parts of bounded size,
and the documents are scanned once for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import rolling
from shelfcast.llm.common import checkpoint, documents
from shelfcast.session import ship_library
from shelfcast.sources.tables import read_table

WINDOW = 10
#: Bytes of windows and item ids that one broadcast holds.
BROADCAST_BYTES = 64 << 20
#: Bytes of a window besides its item id: hash, digest and length.
WINDOW_BYTES = 28
#: Texts are hashed in pieces of about this many bytes, which bounds the memory of the arrays.
PIECE = 1 << 20

#: Lower-cases A-Z and blanks what is neither an ASCII letter or digit nor beyond ASCII.
NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
               for b in range(256))
FOUND = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>, clean string"


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of normalised text, computed piece by piece."""
    values, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = end if end >= 0 else len(data)
        value, start = rolling.words(np.frombuffer(data, np.uint8, end - at, at))
        values.append(value)
        starts.append(start + at)
        at = end
    return np.concatenate(values), np.concatenate(starts)


def digest(data: bytes, starts: np.ndarray, first: int, length: int) -> bytes:
    """Digest of ``length`` words of normalised text from word ``first`` on."""
    end = int(starts[first + length]) if first + length < len(starts) else len(data)
    return hashlib.md5(b" ".join(data[int(starts[first]):end].split())).digest()


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``mark, digest, length, item_id``: each distinct window of each item; a shorter item is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode().translate(NORMAL)
                values, starts = hashed_words(data)
                size = min(length, len(values))
                marks = rolling.sequences(values, size) if size else values
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks.view(np.int64)), pa.array([digest(data, starts, i, size) for i in range(len(marks))], pa.binary()),
                     pa.array([size] * len(marks), pa.int32()), pa.array([item] * len(marks), pa.string())],
                    ["mark", "digest", "length", "item_id"])

    ship_library(benchmark.sparkSession)
    return (benchmark.select(F.col("item_id").cast("string"), "text")
            .mapInArrow(cut, "mark long, digest binary, length int, item_id string").distinct())


class WindowSet:
    """Windows by hash, each with the items that hold it."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("mark", "ascending"), ("digest", "ascending")])
        marks = rows["mark"].to_numpy()
        digests = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(-1, 2)
        new = np.concatenate([[True], (marks[1:] != marks[:-1]) | (digests[1:] != digests[:-1]).any(axis=1)]) if len(marks) else []
        first = np.flatnonzero(new)
        self.marks, self.digests = marks[first], digests[first]
        self.items, self.starts = rows["item_id"].combine_chunks(), np.append(first, len(marks))
        self.lengths = sorted(set(rows["length"].to_pylist()))
        # most windows of a text are in no benchmark: one look at a table of bits settles that
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.marks & 0x3FFFFF] = True

    def window(self, mark: int, own: bytes) -> int:
        """Number of the window with this hash and digest, or -1."""
        at = int(np.searchsorted(self.marks, mark))
        while at < len(self.marks) and self.marks[at] == mark:
            if self.digests[at].tobytes() == own:
                return at
            at += 1
        return -1

    def hits(self, data: bytes, values: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """First word, length and number of each benchmark window in a text."""
        for length in self.lengths:
            marks = rolling.sequences(values, length).view(np.int64)
            likely = np.flatnonzero(self.seen[marks & 0x3FFFFF])
            for i in likely[np.isin(marks[likely], self.marks)] if len(likely) else likely:
                if (known := self.window(int(marks[i]), digest(data, starts, int(i), length))) >= 0:
                    yield int(i), length, known

    def items_of(self, windows: set[int]) -> set[str]:
        """Ids of all items that hold one of the windows; items without an id have none to give."""
        ids: set[str] = set()
        for w in windows:
            ids.update(self.items.slice(self.starts[w], self.starts[w + 1] - self.starts[w]).to_pylist())
        return ids - {None}


def without_words(data: bytes, plain: bytes, starts: np.ndarray, gone: np.ndarray) -> str:
    """The text ``data`` without the marked words and what stands between two of them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(data[at:starts[first]])
        end = plain.find(b" ", starts[after - 1])
        at = end if end >= 0 else len(data)
    return b"".join([*kept, data[at:]]).decode()


def _scan(windows) -> Column:
    """Column function: adds one part's hits to what earlier parts found in a text."""
    @F.arrow_udf(f"struct<{FOUND}>")
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        known, rows = windows.value, []
        for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
            data = (text or "").encode()
            plain = data.translate(NORMAL)
            values, starts = hashed_words(plain)
            gone, held = np.zeros(len(values), bool), set()
            for first, length, window in known.hits(plain, values, starts):
                gone[first:first + length] = True
                held.add(window)
            ids = known.items_of(held)
            if before:
                ids.update(before["item_ids"])
                for span in before["spans"]:
                    gone[span["start"]:span["end"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
            rows.append({"n_words": len(values), "n_hit": int(gone.sum()), "item_ids": sorted(ids),
                         "spans": [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])],
                         "clean": without_words(data, plain, starts, gone) if edges else None})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
                                         ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                         ("clean", pa.string())]))

    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """What each document shares with the items of ``benchmark`` (item_id, text).

    Returns one row per row of ``docs``: ``doc`` (all its columns) and ``found``:
    number of words, words inside a shared window, ids of the items (as sorted
    text), word ranges, and the text without these words (null where nothing
    was found).

    Null and empty texts have no words and no hits; such items have no windows.
    Repeated items count once. Words shared with an item that has no id are
    hits, but add no id. Repeated documents are treated alike, each by itself.
    """
    spark = docs.sparkSession
    windows = checkpoint(benchmark_windows(benchmark, length))
    size = windows.agg(F.sum(F.coalesce(F.octet_length("item_id"), F.lit(0)) + WINDOW_BYTES)).first()[0] or 0
    parts = size // BROADCAST_BYTES + 1
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    for part in range(parts):
        # a window that very many items hold is spread over the parts as well
        held = windows.where(F.pmod(F.xxhash64("mark", "item_id"), F.lit(parts)) == part)
        scan = _scan(spark.sparkContext.broadcast(WindowSet(held.toArrow())))
        rows = (checkpoint(rows) if part else rows).select("doc", scan("doc.text", "found").alias("found"))
    return rows


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, whole_documents: bool = False) -> DataFrame:
    """``docs`` without benchmark passages, or without every document that holds one."""
    found = find_benchmark(docs, benchmark, length)
    if whole_documents:
        return found.where("found.n_hit = 0").select("doc.*")
    clean = F.coalesce("found.clean", "doc.text")
    return found.select(*[clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words shared with the benchmark, and a digest of the items they come from."""
    found = find_benchmark(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))
