"""Removing byte strings that occur earlier in the corpus, with a distributed suffix sort.

Every string of the given length has one anchor (see ``repeats``), so the
suffixes that start at repeated anchors are all that must be sorted. Each task
sorts its own suffixes and sends them as front-coded runs: only what differs
from the suffix before is written. The runs that share an anchor's bytes are
merged with a loser tree that carries the known common prefixes, so no two
suffixes are compared on bytes already known to agree. The common prefixes of
the merged order, with the bytes before the anchors, tell which strings are
equal, and so which of them start earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import rolling
from shelfcast.llm.common import documents, shuffle_partitions
from shelfcast.llm.repeats import cover_mask, covered, repeated_anchors, versioned, with_spans
from shelfcast.session import ship_library

GRAM = 32


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in ``known`` bytes at least."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Common prefix with the one before, remaining length, and remaining bytes of sorted suffixes."""
    shared = [0, *map(common_prefix, suffixes, suffixes[1:])]
    tails = [s[n:] for s, n in zip(suffixes, shared)]
    return bytes(shared), bytes(map(len, tails)), b"".join(tails)


def decoded(shared: bytes, lengths: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    at, suffix = 0, b""
    for same, length in zip(shared, lengths):
        suffix = suffix[:same] + tails[at:at + length]
        at += length
        yield same, suffix


def _play(a: list, b: list) -> tuple[list, list]:
    """Winner and loser of two heads [prefix shared with the last output, suffix, run]; ended runs lose."""
    if b[1] is None:
        return a, b
    if a[1] is None:
        return b, a
    if a[0] != b[0]:  # the one that agrees with the last output for longer comes first
        return (a, b) if a[0] > b[0] else (b, a)
    same = common_prefix(a[1], b[1], a[0])
    first, second = (a, b) if (a[1][same:same + 1], a[2]) <= (b[1][same:same + 1], b[2]) else (b, a)
    second[0] = same
    return first, second


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """(run, prefix shared with the suffix before) in sorted order of all suffixes."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [[0, None, i] for i in range(size)]
    for head, run in zip(heads, runs):
        head[1] = next(run, (0, None))[1]
    losers: list = [None] * size
    level = dict(enumerate(heads, size))
    for node in range(size - 1, 0, -1):
        level[node], losers[node] = _play(level.pop(2 * node), level.pop(2 * node + 1))
    winner = level[1]
    while winner[1] is not None:
        yield winner[2], winner[0]
        run = winner[2]
        same, suffix = next(runs[run], (0, None))
        winner = [same, suffix, run]
        node = (size + run) // 2
        while node:
            winner, losers[node] = _play(winner, losers[node])
            node //= 2


def repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, spans``: byte ranges covered by strings of ``length`` bytes that also start earlier.

    Earlier means in a smaller doc_id, or before in the same document. A row
    that repeats another's doc_id and text holds the same occurrences, not
    later ones. Different texts with one doc_id are documents of their own,
    ordered by ``version`` (see ``repeats.versioned``). Null and shorter texts have none; rows without a doc_id take
    no part.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = versioned(docs)
    buckets = 4 * shuffle_partitions(spark)
    width = length - GRAM + 1

    def located(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        grams = rolling.sequences(rolling.VALUES[rolling.as_bytes(text)], GRAM)
        return grams, rolling.anchors(grams, width)

    def locate(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        grams, anchor = located(text)
        places = np.unique(anchor)
        return grams[places], places

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[int, dict] = {}
            settled: dict[int, list] = {}
            ids = zip(batch.column(0).to_pylist(), batch.column(3).to_pylist())
            rows = sorted((d, v, i) for i, (d, v) in enumerate(ids) if batch.column(2)[i].is_valid)
            for doc_id, version, i in rows:
                text = batch.column(1)[i].as_py()
                data = text.encode()
                grams, anchor = located(text)
                place, first, n = np.unique(anchor, return_index=True, return_counts=True)
                keep = np.isin(place, batch.column(2)[i].values.to_numpy())
                place = place[keep]
                bucket = (grams[place] >> np.uint64(40)) % np.uint64(buckets)
                for at, low, count, b in zip(place.tolist(), first[keep].tolist(), n[keep].tolist(), bucket.tolist()):
                    high = low + count - 1 + length
                    key = (data[at:high], data[low:at])
                    held = parts.setdefault(b, {})
                    owner = held.setdefault(key, (doc_id, version, at, count))
                    if owner[:3] != (doc_id, version, at):  # the same strings, all of which start earlier there
                        settled.setdefault(b, []).append((doc_id, version, low, high))
            if not parts:
                continue
            out = []
            for b, held in parts.items():
                keys = sorted(held)
                lefts = [k[1] for k in keys]
                out.append((b, *front_coded([k[0] for k in keys]), bytes(map(len, lefts)), b"".join(lefts),
                            np.array([held[k] for k in keys], np.int64).T.tobytes(),
                            np.array(settled.get(b, []), np.int64).reshape(-1, 4).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64() if i == 0 else pa.binary()) for i, x in enumerate(zip(*out))], names)

    names = ["bucket", "shared", "lengths", "tails", "left_lengths", "lefts", "owners", "settled"]

    def merge(group: pa.Table) -> pa.Table:
        runs = group.to_pylist()
        owners = [np.frombuffer(r["owners"], np.int64).reshape(4, -1) for r in runs]
        offset = np.cumsum([0, *(o.shape[1] for o in owners)])
        merged = np.array(list(merge_runs([decoded(r["shared"], r["lengths"], r["tails"]) for r in runs])), np.int64)
        run, shared = merged[:, 0], merged[:, 1]
        nth = np.empty(len(run), np.int64)
        by_run = np.argsort(run, kind="stable")
        nth[by_run] = np.arange(len(run))  # runs come out in their own order
        doc_id, version, place, count = np.concatenate(owners, axis=1)[:, nth]

        # hashes of the last 1, 2, ... bytes before each anchor
        size = np.frombuffer(b"".join(r["left_lengths"] for r in runs), np.uint8).astype(np.int64)
        left = np.frombuffer(b"".join(r["lefts"] for r in runs), np.uint8)
        end = np.cumsum(size)
        back = np.arange(width)
        at = end[nth][:, None] - 1 - back
        known = back < size[nth][:, None]
        terms = np.where(known, rolling.VALUES[left[np.where(known, at, 0)]] if len(left) else np.uint64(0), np.uint64(0))
        before = np.cumsum(terms * rolling.powers(rolling.BASE, width), axis=1, dtype=np.uint64)

        most = size[nth]  # strings start most, ..., most - count + 1 bytes before the anchor
        low, high = np.full(len(run), -1), np.full(len(run), -1)
        order = np.lexsort([place, version, doc_id])
        for ahead in range(width):
            own = order[(ahead <= most[order]) & (ahead > most[order] - count[order])]
            if not len(own):
                continue
            equal = np.cumsum(shared < length - ahead)[own].astype(np.uint64)  # same bytes from the anchor on
            key = rolling.mixed(equal * np.uint64(rolling.INVERSE) + (before[own, ahead - 1] if ahead else np.uint64(0)))
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            earliest = own[first[which]]
            again = own[(doc_id[own] != doc_id[earliest]) | (version[own] != version[earliest]) | (place[own] != place[earliest])]
            low[again] = np.where(low[again] < 0, ahead, low[again])
            high[again] = ahead
        found = np.flatnonzero(high >= 0)
        start, end = place[found] - high[found], place[found] - low[found] + length
        spans = np.concatenate([np.column_stack([doc_id[found], version[found], start, end]),
                                *(np.frombuffer(r["settled"], np.int64).reshape(-1, 4) for r in runs)])
        return pa.table([pa.array(spans[:, 0]), pa.array(spans[:, 1]), pa.array(spans[:, 2].astype(np.int32)),
                         pa.array(spans[:, 3].astype(np.int32))], ["doc_id", "version", "start", "end"])

    places = repeated_anchors(docs.where("doc_id is not null"), locate, buckets)
    return covered(docs.join(places, "doc_id", "left").select("doc_id", "text", "places", "version")
                   .mapInArrow(sort, "bucket long, " + ", ".join(f"{n} binary" for n in names[1:]))
                   .groupBy("bucket").applyInArrow(merge, "doc_id long, version long, start int, end int"))


def remove_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (binary): every text without its repeated strings."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = rolling.as_bytes(text)
                gone = cover_mask(len(data), spans)
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64() if i < 3 else pa.binary()) for i, x in enumerate(zip(*rows)))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (with_spans(docs, repeated_strings(docs, length))
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def deduplicated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes in 100-byte strings that occur earlier, and a digest of the rest."""
    return remove_strings(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
