"""Passages that occur more than once in a corpus: what the exact deduplicators share.

A passage of fixed length contains many short grams; the one with the smallest
hash is its anchor. Equal passages have equal anchors at the same place, so
only anchors (a few per cent of all positions) are compared across documents,
and only passages around repeated anchors need a closer look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(columns: dict[str, np.ndarray], mark: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket of ``mark``, each column's values for it as bytes."""
    bucket = (mark >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    held, start = np.unique(bucket[order], return_index=True)
    arrays = [pa.array([x.tobytes() for x in np.split(values[order], start[1:])][:len(held)], pa.binary())
              for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(held.astype(np.int64)), *arrays], ["bucket", *columns])


def unpacked(group: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(group[column].to_pylist()), kind)


def repeated_anchors(docs: DataFrame, locate: Callable[[str | None], tuple[np.ndarray, np.ndarray]],
                     buckets: int) -> DataFrame:
    """``doc_id, places``: where documents (doc_id, text) have anchors that occur elsewhere too.

    ``locate`` gives the hashes and places of a text's anchors. An anchor that
    a batch holds many times is sent on once, so a passage in a third of all
    documents stays small.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [locate(t) for t in batch.column(1).to_pylist()]
            mark = np.concatenate([x[0] for x in found])
            place = np.concatenate([x[1] for x in found]).astype(np.int32)
            doc_id = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x[0]) for x in found]).astype(np.int64)
            _, first, which, n = np.unique(mark, return_index=True, return_inverse=True, return_counts=True)
            state = (n[which] > 1).astype(np.uint8)  # 1: known to be repeated
            state[(first[which] != np.arange(len(mark)))] = 2  # and not needed to find others
            yield packed({"marks": mark, "ids": doc_id, "places": place, "states": state}, mark, buckets)

    def meet(group: pa.Table) -> pa.Table:
        mark, state = unpacked(group, "marks", np.uint64), unpacked(group, "states", np.uint8)
        own = np.flatnonzero(state < 2)
        _, which, n = np.unique(mark[own], return_inverse=True, return_counts=True)
        again = state > 0
        again[own] |= n[which] > 1
        return pa.table([pa.array(unpacked(group, "ids", np.int64)[again]),
                         pa.array(unpacked(group, "places", np.int32)[again])], ["doc_id", "place"])

    return (docs.mapInArrow(find, "bucket long, marks binary, ids binary, places binary, states binary")
            .groupBy("bucket").applyInArrow(meet, "doc_id long, place int")
            .groupBy("doc_id").agg(F.collect_list("place").alias("places")))


def versioned(docs: DataFrame) -> DataFrame:
    """``doc_id, text, version``: rows that share a doc_id but not their text differ in ``version``."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version"))


def covered(spans: DataFrame) -> DataFrame:
    """``doc_id, spans`` from rows of doc_id, version, start, end."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` for every row of ``docs``, each with the spans of its own version.

    The join is by doc_id alone, so that texts already dealt by it aren't shuffled again.
    """
    own = F.filter("spans", lambda s: s.version == F.col("version"))
    return versioned(docs).join(spans, "doc_id", "left").select("doc_id", "text", own.alias("spans"))


def cover_mask(length: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``length`` positions lie in a span."""
    change = np.zeros(length + 1, np.int32)
    if spans:
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["end"] for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
