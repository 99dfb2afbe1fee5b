"""Near-duplicate embeddings: all pairs of one label above a cosine threshold.

Vectors are scaled to length 1, where a cosine threshold is a distance limit.
Within blocks, cover trees (nested levels, each with half the radius of the one
above) are traversed in pairs: two nodes whose centres are farther apart than
both covering radii and the limit hold no pair, so their subtrees are never
compared. What comes back is linear in the vectors: how many links each has,
and one edge to its block's component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import checkpoint, embeddings
from shelfcast.llm.components import connected_components
from shelfcast.llm.vector_search import matrix
from shelfcast.session import ship_library

BLOCK = 2048
MAX_PIVOTS = 512


class Node:
    """A cover-tree node over rows ``members`` of ``points``; children are made when asked for."""

    __slots__ = ("points", "members", "radius", "_children")

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self.points, self.members, self._children = points, members, None
        gap = points[members] - points[members[0]]
        self.radius = math.sqrt(float((gap * gap).sum(axis=1).max()))

    def children(self) -> list[Node]:
        """Nodes of half the radius that cover the members; the first keeps this node's centre.

        Members that all lie in one place become a node each.
        """
        if self._children is None and not self.radius:
            self._children = [Node(self.points, self.members[i:i + 1]) for i in range(len(self.members))]
        if self._children is None:
            left, nodes = self.members, []
            while len(left):
                gap = self.points[left] - self.points[left[0]]
                inside = (gap * gap).sum(axis=1) <= (self.radius / 2) ** 2
                inside[0] = True
                nodes.append(Node(self.points, left[inside]))
                left = left[~inside]
            self._children = nodes
        return self._children


def linked_pairs(a: Node, b: Node, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row sets of both trees with the matrix of which pairs reach cosine ``least``; pruned pairs are left out."""
    limit = math.sqrt(max(0.0, 2 - 2 * least))
    todo = [([a], [b])]
    while todo:
        left, right = todo.pop()
        x = left[0].points[[n.members[0] for n in left]]
        y = right[0].points[[n.members[0] for n in right]]
        cosine = x @ y.T
        reach = np.add.outer([n.radius for n in left], [n.radius for n in right]) + limit + 1e-6
        near = np.sqrt(np.maximum(2 - 2 * cosine, 0)) <= reach
        single = np.logical_and.outer([len(n.members) == 1 for n in left], [len(n.members) == 1 for n in right])
        if (links := near & single & (cosine >= least)).any():
            yield np.array([n.members[0] for n in left]), np.array([n.members[0] for n in right]), links
        for i, j in np.argwhere(near & ~single):
            p, q = left[i], right[j]
            todo.append((p.children() if len(p.members) > 1 else [p], q.children() if len(q.members) > 1 else [q]))


def _spread(label: np.ndarray, rows: np.ndarray, columns: np.ndarray, links: np.ndarray) -> None:
    """Give everything that ``links`` connects the smallest label among it."""
    none = np.iinfo(np.int64).max
    while True:
        low = np.minimum(label[rows], np.where(links, label[columns], none).min(axis=1))
        high = np.minimum(label[columns], np.where(links, low[:, None], none).min(axis=0))
        if (low == label[rows]).all() and (high == label[columns]).all():
            return
        for place, new in ((rows, low), (columns, high)):
            for old, now in {(o, n) for o, n in zip(label[place], new) if o != n}:
                label[label == old] = now


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (vec_id, embedding, label).

    Two rows link when their labels are equal and not null and their cosine is
    at least ``least``. Vectors that are null, of length zero, or hold a null or
    non-finite component link with nothing, nor do vectors of different sizes.
    Rows with equal embedding and label count once in the search; their links
    follow from how many they are.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    x = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & x.isNotNull() & F.exists(x, lambda c: c != 0) & \
        F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != math.inf), F.lit(False)))
    rows = vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "label", x.alias("x"))
    classes = checkpoint(rows.groupBy("label", "x").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = []
            for x in batch.column(3).to_pylist():
                x = np.array(x)
                x = x / np.abs(x).max()
                v.append((x / np.sqrt((x * x).sum())).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(v, pa.binary())], ["id", "label", "n", "v"])

    label_type = vectors.schema["label"].dataType.simpleString()
    shape = f"id long, label {label_type}, n long, v binary"
    points = classes.select("id", "label", "n", "x").mapInArrow(unit, shape) \
        .withColumn("size", F.octet_length("v"))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    if not largest:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    # blocks: the nearest of a few pivots, split further where one holds more than a block
    wanted = min(MAX_PIVOTS, math.ceil(largest / BLOCK))
    pivots = [np.frombuffer(r.v) for r in points.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()]

    @F.arrow_udf("int")
    def nearest(v: pa.Array) -> pa.Array:
        return pa.array([max(range(len(pivots)), key=lambda i: pivots[i][:len(x)] @ x[:len(pivots[i])])
                         for x in map(np.frombuffer, v.to_pylist())], pa.int32())

    same = ["label", "size", "cell"]
    points = checkpoint(points.withColumn("cell", nearest("v")))
    split = points.groupBy(*same).agg(F.ceil(F.count("*") / BLOCK).alias("splits"))
    points = points.join(split, same)\
        .withColumn("block", F.col("cell") * F.lit(1 << 32) + F.pmod(F.xxhash64("id"), "splits"))
    blocks = points.select("label", "size", "block").distinct()
    pairs = blocks.join(blocks.withColumnRenamed("block", "other"), ["label", "size"]).where("block <= other")
    sides = lambda side: points.withColumnRenamed("block", side).join(pairs, ["label", "size", side]) \
        .select(*[F.col(c).alias(c) for c in ("id", "n", "v", "label", "size", "block", "other")])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()])
        weight = np.concatenate([left["n"].to_numpy(), right["n"].to_numpy()])
        m = np.concatenate([matrix(left["v"]), matrix(right["v"])])
        n = len(left)
        alone = n == len(right) and (np.sort(ids[:n]) == np.sort(ids[n:])).all()
        a = Node(m, np.arange(n))
        b = a if alone else Node(m, np.arange(n, len(m)))
        links, label = np.zeros(len(m), np.int64), ids.copy()
        for rows, columns, found in linked_pairs(a, b, least):
            found = found & (ids[rows][:, None] != ids[columns][None])
            links[rows] += found @ weight[columns]
            if not alone:
                links[columns] += weight[rows] @ found
            _spread(label, rows, columns, found)
        some = np.flatnonzero(links)
        return pa.table([pa.array(x[some]) for x in (ids, links, label)], ["id", "n_links", "root"])

    key = ["label", "size", "block", "other"]
    found = checkpoint(sides("block").groupBy(*key).cogroup(sides("other").groupBy(*key))
                       .applyInArrow(solve, "id long, n_links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(found.groupBy("id").agg(F.sum("n_links").alias("links")), "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select(F.col("label").alias("_label"), F.col("x").alias("_x"), "id", "n", "links", "component"))
    # the class's smallest id stands for it, so the component's smallest id is among the classes'
    return (vectors.withColumn("_u", F.when(usable & F.col("vec_id").isNotNull(), x))
            .join(classes, (F.col("label") == F.col("_label")) & (F.col("_u") == F.col("_x")), "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("n") - 1, F.col("n") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector; ``kept`` marks the one to keep of each group."""
    return near_duplicates(embeddings(spark, folder)).withColumn("kept", F.col("vec_id") == F.col("component_id"))
