"""Drawing documents that look like a target collection (importance resampling).

Words and short word runs are hashed into a fixed number of buckets. How much
more often a bucket occurs in the target than in the corpus is its gain; a
document's weight is the mean gain of its features. Adding a random number of
the right distribution (Gumbel) to every weight and keeping the highest sums
draws without replacement, in proportion to the exponentials of the weights.

The cut between drawn and left-out documents comes from counting how many lie
beyond a few thresholds at a time, over the written scores; only the drawn rows
are sorted, by ranges, to number them.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import checkpoint, documents
from shelfcast.session import ship_library
from shelfcast.sources.tables import read_table

#: A word of a lower-cased text in UTF-8: ASCII digits and letters, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10_000
#: Thresholds that one job counts: it narrows the search as much as four halvings.
SECTIONS = 16
#: Bits of ``monotonically_increasing_id`` that number the rows of one partition.
ROW_BITS = 33


def text_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """A text's number of words, and the bucket of each run of up to ``longest`` words."""
    words = WORD.findall((text or "").encode().lower())  # bytes lower-case A-Z only
    runs = list(words)
    for length in range(2, longest + 1):
        runs += [b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (column text) fall into each bucket."""
    ship_library(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(text_buckets(text, longest, buckets)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus, one added to every count."""
    s, t, size = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def threshold(numbers: DataFrame, wanted: int) -> int:
    """The smallest number that at least ``wanted`` of the long column ``v`` do not exceed."""
    low, high = numbers.agg(F.min("v"), F.max("v")).first()
    while low < high:
        points = list(range(low, high, max(1, (high - low) // SECTIONS)))
        counts = numbers.agg(*[F.count_if(F.col("v") <= p) for p in points]).first()
        short = sum(n < wanted for n in counts)
        low, high = (points[short - 1] + 1 if short else low), (points[short] if short < len(points) else high)
    return low


def numbered(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with their place in ``order`` (from 1) as ``rank``: sorted by ranges, never in one task."""
    ranges = checkpoint(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", ROW_BITS)
    before, starts = 0, []  # one entry per partition
    for p, n in sorted((r[0], r[1]) for r in ranges.groupBy(part).count().collect()):
        starts.append((p, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(starts, "_part long, _before long")
    return (ranges.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND((1 << ROW_BITS) - 1) + 1)
            .drop("_part", "_before", "_at"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             longest: int = 1, buckets: int = BUCKETS, with_text: bool = False) -> DataFrame:
    """Draw ``percent`` per cent of the documents, those like the texts of ``target`` more likely.

    Returns ``doc_id, n_features, weight, score, rank`` (and ``text`` if asked
    for) for every row of ``docs``; other columns play no part. Rank 1 is the
    highest score, ties go to the smaller doc_id, and documents not drawn have
    none. The same seed gives the same draw on any cluster.

    A null or empty text has no features and weight 0. Documents with fewer
    than ``least_words`` words are scored but never drawn. Rows without a
    doc_id have no score and are not drawn either. A repeated doc_id gets the
    same random number again, and each of its rows its own rank. An empty
    target makes all gains alike up to the corpus's own shares.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest, buckets),
                                                      bucket_counts(target, longest, buckets)))

    @F.arrow_udf("struct<n_words long, n_features long, weight long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                n_words, held = text_buckets(text, longest, buckets)
                rows.append((n_words, len(held), int(gains.value[held].sum()) // len(held) if len(held) else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = checkpoint(
        docs.withColumn("w", weigh("text"))
        .select("doc_id", *(["text"] if with_text else []), "w.*", F.monotonically_increasing_id().alias("_row"),
                (F.col("w.weight") + F.floor(-1000.0 * F.log(-F.log(uniform)))).alias("score")))
    result = ["doc_id", "n_features", "weight", "score", "rank", *(["text"] if with_text else [])]
    undrawn = F.lit(None).cast("long")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    wanted = scored.where(eligible).count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", undrawn).select(result)
    lowest = -threshold(scored.where(eligible).select((-F.col("score")).alias("v")), wanted)
    above = scored.where(eligible & (F.col("score") > lowest)).count()
    last_id = threshold(scored.where(eligible & (F.col("score") == lowest)).select(F.col("doc_id").alias("v")), wanted - above)
    drawn = eligible & ((F.col("score") > lowest) | (F.col("score") == lowest) & (F.col("doc_id") <= last_id))
    ranked = numbered(scored.where(drawn), [F.desc("score"), F.asc("doc_id"), F.asc("_row")])
    # rows that share the last doc_id and its score may go beyond the number wanted
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(result).unionByName(
        scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", undrawn).select(result))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the texts of the benchmark table, with everyone's score."""
    return resample(documents(spark, folder), read_table(spark, folder, "benchmark"))
