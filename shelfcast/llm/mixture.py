"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among all ways of repeating or
leaving out documents that meet the targets, the one closest to "every
document once" (in relative entropy) takes document d of source s at rate
``exp(lambda_s * words_d)``, at most ``most`` times. The multipliers solve a
convex dual problem; Newton steps find them from sums that Spark aggregates
over the distinct (source, size) pairs. The rates are then rounded into whole
copies along the documents sorted by size, so that each source's words stay
within about one document of its target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import checkpoint, documents, word_count

#: A (source, size) group is counted through in this many parts, so that a hot one is no single task.
PARTS = 64
#: Sum of words within this share of the target ends the Newton steps.
TOLERANCE = 1e-6
SATURATED = 1e12


def source_targets(sizes: dict, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> dict:
    """Target words per source: ``share`` of all words, dealt by weight.

    Weights repeat along the sources in code-point order, null last. No target
    exceeds ``most`` times its source's words; what is above is dealt again by
    weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        targets |= {s: most * sizes[s] for s in full} if full else {s: unit * weight[s] for s in open_}
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def _multipliers(groups: DataFrame, sizes: dict, targets: dict, most: float) -> dict:
    """Newton iterations on the dual: one multiplier per source, over (source, size, n) groups."""
    spark = groups.sparkSession
    tilt = {s: SATURATED if targets[s] >= most * sizes[s] * (1 - TOLERANCE) else 0.0 for s in sizes}
    low, high = dict.fromkeys(sizes, -math.inf), dict.fromkeys(sizes, math.inf)
    open_ = [s for s in sizes if sizes[s] and tilt[s] != SATURATED]
    for _ in range(100):
        if not open_:
            break
        rates = spark.createDataFrame([(s, tilt[s]) for s in open_], "s string, tilt double")
        words = F.col("size") * F.col("n")
        rate = F.exp(F.col("tilt") * F.col("size"))
        sums = (groups.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("s")))
                .groupBy("source").agg(F.sum(words * F.least(rate, F.lit(most))).alias("taken"),
                                       F.sum(F.when(rate < most, words * F.col("size") * rate).otherwise(0.0))
                                       .alias("slope")).collect())
        for source, taken, slope in sums:
            gap = taken - targets[source]
            if abs(gap) <= TOLERANCE * targets[source]:
                open_.remove(source)
                continue
            (high if gap > 0 else low)[source] = tilt[source]
            # the logarithm of the sum is closer to a line than the sum itself
            step = tilt[source] - math.log(taken / targets[source]) * taken / slope if slope and taken else math.nan
            if not low[source] < step < high[source]:
                a, b = low[source], high[source]
                step = (a + b) / 2 if math.isfinite(a + b) else 2 * tilt[source] + (1e-4 if a > -math.inf else -1e-4)
            if step == tilt[source]:
                open_.remove(source)  # as close as doubles come
            tilt[source] = step
    return tilt


def mix(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words, not null). Returns
    these with ``source_size``, ``target`` (words wanted of the source) and
    ``copies`` (0 to ``most``). Documents of size 0 add nothing and are taken
    once. Null is a source of its own; an empty table gives an empty result.
    What is collected is one row per source, the size of the list of targets.
    """
    spark = docs.sparkSession
    docs = checkpoint(docs.select("doc_id", "source", "size", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")))
    parts = checkpoint(docs.groupBy("source", "size", "part").agg(F.count("*").alias("n")))
    groups = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sizes = {r[0]: r[1] for r in groups.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    targets = source_targets(sizes, weights, share, most)
    tilt = _multipliers(groups, sizes, targets, most)
    plan = spark.createDataFrame([(s, sizes[s], float(targets[s]), tilt[s]) for s in sizes],
                                 "s string, source_size long, target double, tilt double")

    # expected copies of all smaller documents of the source, and of earlier parts of the same size
    same = F.col("source").eqNullSafe(F.col("s"))
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most))))
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (groups.join(F.broadcast(plan), same).withColumn("rate", rate)
              .select("source", "size", "rate", "source_size", "target",
                      F.coalesce(F.sum(F.col("n") * F.col("rate")).over(smaller), F.lit(0.0)).alias("start")))
    offsets = parts.select("source", "size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    begun = offsets.alias("o").join(
        starts.alias("g"), F.col("o.source").eqNullSafe(F.col("g.source")) & (F.col("o.size") == F.col("g.size"))) \
        .select(F.col("o.source").alias("s"), F.col("o.size").alias("z"), F.col("part").alias("p"), "rate",
                "source_size", "target", (F.col("start") + F.col("rate") * F.col("offset")).alias("start"))
    nth = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    grid = lambda n: F.floor(F.col("start") + F.col("rate") * n + 0.5)
    copies = checkpoint(
        docs.withColumn("nth", nth)
        .join(begun, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p")))
        .select("doc_id", "source", "size", "source_size", "target",
                F.least(grid(F.col("nth")) - grid(F.col("nth") - 1), F.lit(most)).alias("copies")))
    return _settle(copies, most)


def _settle(copies: DataFrame, most: int, rounds: int = 3) -> DataFrame:
    """Bring each source's words nearer to its target by one copy more or less of one document, up to ``rounds`` times."""
    spark, changes = copies.sparkSession, {}
    now = F.col("copies")
    for _ in range(rounds):
        gaps = [(r[0], r[1]) for r in copies.groupBy("source")
                .agg(F.first("target") - F.sum(now * F.col("size"))).collect()]
        gap = spark.createDataFrame(gaps, "s string, gap double")
        left = F.abs(F.abs("gap") - F.col("size"))
        free = F.when(F.col("gap") > 0, now < most).otherwise(now > 0)
        best = (copies.join(F.broadcast(gap), F.col("source").eqNullSafe(F.col("s")))
                .where(free & (left < F.abs("gap")) & F.col("doc_id").isNotNull())
                .groupBy("source").agg(F.min(F.struct(left, "doc_id")).alias("b"), F.first("gap").alias("gap"))
                .select("b.doc_id", F.signum("gap").cast("long")).collect())
        if not best:
            break
        for doc_id, step in best:
            changes[doc_id] = changes.get(doc_id, 0) + step
        now = F.col("copies") + F.coalesce(F.create_map(*[F.lit(x) for pair in changes.items() for x in pair])[F.col("doc_id")], F.lit(0))
    return copies.withColumn("copies", now)


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of each document, so that every source meets its target."""
    docs = documents(spark, folder, "source").select("doc_id", "source", word_count("text").alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
