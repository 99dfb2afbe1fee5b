"""Removing passages that an earlier document already has, with phrase automata.

Documents are dealt into parts. First, a shuffle confirms which phrases recur
in different documents; it says only which parts hold them, not where. Each
part's recurring phrases are then compiled into an Aho-Corasick automaton, and
all texts of the part stream through it, which locates every occurrence. Around
each occurrence the passages are compared across documents to the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import rolling
from shelfcast.llm.common import documents, shuffle_partitions
from shelfcast.llm.repeats import cover_mask, covered, packed, unpacked, versioned, with_spans
from shelfcast.session import ship_library

PHRASE = 10  # words
CODE = np.uint16  # automata read each word as two characters, the first bits of its hash
CODE_BYTES = PHRASE * np.dtype(CODE).itemsize


def split_words(text: str | None) -> list[bytes]:
    return [w for w in (text or "").encode().translate(_SPACES).split(b" ") if w]


_SPACES = bytes(0x20 if 0x09 <= b <= 0x0D else b for b in range(256))


def word_codes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(CODE)


def recurring_phrases(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """``part, phrases``: per part, the codes of its anchor phrases that also stand in another document.

    ``docs`` has doc_id, text and part. A phrase goes out once per batch and
    part, so one that a third of all documents hold stays small.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, codes = [], []
            for text in batch.column(1).to_pylist():
                hashes = rolling.words(rolling.as_bytes(text))[0]
                phrases = rolling.sequences(hashes, PHRASE)
                places = np.unique(rolling.anchors(phrases, width))
                marks.append(phrases[places])
                if len(places):
                    codes.append(np.lib.stride_tricks.sliding_window_view(word_codes(hashes), PHRASE)[places])
            if not codes:
                continue
            mark, n = np.concatenate(marks), [len(x) for x in marks]
            doc_id, part = (np.repeat(batch.column(i).to_numpy(), n) for i in (0, 2))
            _, first, which = np.unique(rolling.mixed(mark + part.astype(np.uint64)), return_index=True, return_inverse=True)
            several = np.zeros(len(first), bool)
            several[which[doc_id != doc_id[first][which]]] = True
            yield packed({"marks": mark[first], "ids": doc_id[first], "parts": part[first], "several": several,
                          "codes": np.concatenate(codes)[first]}, mark[first], buckets)

    def confirm(group: pa.Table) -> pa.Table:
        mark, doc_id = unpacked(group, "marks", np.uint64), unpacked(group, "ids", np.int64)
        _, first, which = np.unique(mark, return_index=True, return_inverse=True)
        again = np.zeros(len(first), bool)
        again[which[unpacked(group, "several", bool) | (doc_id != doc_id[first][which])]] = True
        held = np.flatnonzero(again[which])
        part = unpacked(group, "parts", np.int64)[held]
        order = np.argsort(part, kind="stable")
        parts, start = np.unique(part[order], return_index=True)
        codes = unpacked(group, "codes", CODE).reshape(-1, PHRASE)[held[order]]
        return pa.table([pa.array(parts), pa.array([x.tobytes() for x in np.split(codes, start[1:])][:len(parts)], pa.binary())],
                        ["part", "phrases"])

    return (docs.select("doc_id", "text", "part")
            .mapInArrow(find, "bucket long, marks binary, ids binary, parts binary, several binary, codes binary")
            .groupBy("bucket").applyInArrow(confirm, "part long, phrases binary"))


def occurrences(automaton: ahocorasick.Automaton, hashes: np.ndarray) -> np.ndarray:
    """For each word of a text, whether a phrase of the automaton starts there."""
    codes = word_codes(hashes).tobytes().decode("latin-1")
    ends = np.fromiter((end for end, _ in automaton.iter(codes)), np.int64) + 1
    found = np.zeros(len(hashes), bool)
    found[(ends[ends % 2 == 0] - CODE_BYTES) // 2] = True
    return found


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, spans``: word ranges covered by passages that also start in a smaller doc_id.

    A passage is ``length`` consecutive words, unchanged. Null and short texts
    have none; rows without a doc_id take no part. Different texts with one
    doc_id remove nothing from each other; ``version`` tells them apart (see
    ``repeats.versioned``).
    """
    spark = docs.sparkSession
    ship_library(spark)
    buckets = 4 * shuffle_partitions(spark)
    width = length - PHRASE + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton, ready = None, None, False
        for batch in batches:
            marks, ids, versions, starts, counts, windows = [], [], [], [], [], []
            for part, doc_id, version, text, phrases in zip(*(c.to_pylist() for c in batch.columns)):
                if phrases is not None:  # a part's phrases come before its documents
                    if part != current:
                        current, automaton, ready = part, ahocorasick.Automaton(ahocorasick.STORE_LENGTH), False
                    for i in range(0, len(phrases), CODE_BYTES):
                        automaton.add_word(phrases[i:i + CODE_BYTES].decode("latin-1"))
                    continue
                if part != current:
                    continue  # nothing in this part recurs
                if not ready:
                    automaton.make_automaton()
                    ready = True
                hashes = rolling.words(rolling.as_bytes(text))[0]
                if len(hashes) < length:
                    continue
                phrase = rolling.sequences(hashes, PHRASE)
                anchor = rolling.anchors(phrase, width)
                own = np.flatnonzero(occurrences(automaton, hashes)[anchor])
                place, first, n = np.unique(anchor[own], return_index=True, return_counts=True)
                marks.append(phrase[place])
                ids.append(np.full(len(place), doc_id, np.int64))
                versions.append(np.full(len(place), version, np.int64))
                starts.append(own[first].astype(np.int32))
                counts.append(n)
                windows.append(rolling.sequences(hashes, length)[own])
            if not sum(map(len, marks)):
                continue
            mark, doc_id, version, start, n, window = map(np.concatenate, (marks, ids, versions, starts, counts, windows))
            # where a smaller doc_id of this batch has all of an occurrence's passages, no other document is needed
            owner = np.repeat(np.arange(len(n)), n)
            open_ = np.bincount(owner[~_elsewhere(window, doc_id[owner])], minlength=len(n)) > 0
            end = np.where(open_, 0, start + n - 1 + length).astype(np.int32)
            mark = np.where(open_, mark, rolling.mixed(version.astype(np.uint64)))
            n = np.where(open_, n, 0)
            window = window[open_[owner]]
            order = np.argsort((mark >> np.uint64(40)) % np.uint64(buckets), kind="stable")
            begin = np.cumsum(n) - n
            moved = np.repeat(begin[order] - (np.cumsum(n[order]) - n[order]), n[order]) + np.arange(len(window))
            sent = packed({"ids": doc_id, "versions": version, "starts": start, "ends": end, "counts": n.astype(np.uint8)}, mark, buckets)
            sizes = [int(np.frombuffer(x, np.uint8).sum()) for x in sent.column("counts").to_pylist()]
            hashed = [x.tobytes() for x in np.split(window[moved], np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(hashed, pa.binary())], [*sent.schema.names, "windows"])

    def compare(group: pa.Table) -> pa.Table:
        n = unpacked(group, "counts", np.uint8).astype(np.int64)
        ids, starts = unpacked(group, "ids", np.int64), unpacked(group, "starts", np.int32)
        version, ends = unpacked(group, "versions", np.int64), unpacked(group, "ends", np.int32).copy()
        owner = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        again = np.flatnonzero(_elsewhere(unpacked(group, "windows", np.uint64), ids[owner]))
        # a row per occurrence: its passages all contain it, so together they are one range
        held, first, count = np.unique(owner[again], return_index=True, return_counts=True)
        ends[held] = starts[held] + offset[again[first + count - 1]] + length
        low = starts.copy()
        low[held] += offset[again[first]].astype(np.int32)
        found = ends > 0
        return pa.table([pa.array(x[found]) for x in (ids, version, low, ends)], ["doc_id", "version", "start", "end"])

    known = versioned(docs).where("doc_id is not null and text is not null") \
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "version"), F.lit(buckets)).cast("long"))
    phrases = recurring_phrases(known, width, buckets)
    rows = known.select("part", "doc_id", "version", "text", F.lit(None).cast("binary").alias("phrases")).unionByName(
        phrases, allowMissingColumns=True)
    return covered(rows.repartition("part").sortWithinPartitions("part", F.asc_nulls_first("doc_id"))
                   .mapInArrow(search, "bucket long, ids binary, versions binary, starts binary, ends binary, counts binary, windows binary")
                   .groupBy("bucket").applyInArrow(compare, "doc_id long, version long, start int, end int"))


def _elsewhere(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which passages also belong to a smaller id."""
    distinct, which = np.unique(windows, return_inverse=True)
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, ids)
    return smallest[which] < ids


def remove_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every document without its repeated passages."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = split_words(text)
                gone = cover_mask(len(words), spans)
                n.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, x in zip(words, gone) if not x] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return (with_spans(docs, repeated_passages(docs, length))
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words in passages of 50 that an earlier document has, and a digest of the rest."""
    return remove_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
