"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import checkpoint
from shelfcast.session import ship_library

BLOCK = 10_000  # edges that one task connects by itself


class Unions:
    """Sets of numbers that grow together; each is known by its smallest number."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.root(a), self.root(b)))
        self.parent[high] = low


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unions = Unions()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            unions.join(a, b)
    nodes = list({*unions.parent, *unions.parent.values()})
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(unions.root, nodes), pa.int64())], ["node", "component"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (long ``a``, long ``b``).

    Contraction: each node joins the neighbour that comes first in an order,
    edges then run between the joined nodes, and so on until none is left. The
    order is by node in every other round, which ends stars around their
    smallest node at once, and random in between, which shortens chains by a
    fixed share on average. Nodes are never gathered per component, only
    reduced to a minimum. Once no more than ``BLOCK`` edges are left, one task
    connects them, which saves the many short rounds at the end.
    """
    ship_library(edges.sparkSession)

    def once(df: DataFrame) -> DataFrame:
        return checkpoint(df.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def in_one_task(df: DataFrame) -> DataFrame:
        return df.coalesce(1).mapInArrow(_connect, "node long, component long")

    edges = once(edges)
    if edges.count() <= BLOCK:
        return checkpoint(in_one_task(edges))
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while (left := edges.count()) > BLOCK:
        order = lambda c: F.struct((F.xxhash64(c, F.lit(turn)) if turn % 2 else F.lit(0).cast("long")).alias("h"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        # a node that comes first among its neighbours stays; otherwise it joins the first of them
        joined = checkpoint(both.groupBy(F.col("a").alias("from")).agg(F.min(order("b")).alias("n"))
                            .select("from", F.least("n", order("from")).alias("n")).select("from", "n.to"))
        found = found.join(joined, found.root == joined["from"], "left").select("node", F.coalesce("to", "root").alias("root"))
        ends = edges.join(joined, edges.a == joined["from"]).select(F.col("to").alias("a"), "b")
        edges = once(ends.join(joined, ends.b == joined["from"]).select("a", F.col("to").alias("b")))
        turn += 1
    if left:
        last = in_one_task(edges).toDF("from", "to")
        found = found.join(last, found.root == last["from"], "left").select("node", F.coalesce("to", "root").alias("root"))
    found = checkpoint(found)
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")
