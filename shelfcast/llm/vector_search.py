"""Exact top-k search by inner product: a kNN join over Voronoi cells.

Vectors get one more coordinate, after which the largest inner product is the
smallest distance. Pivots split queries and candidates into cells. From a small
summary per cell (radius, and the distances of the few candidates nearest to
the pivot) follows how far the k-th best candidate of any query of a cell can
be at most, and with the triangle inequality which candidates can be that
near. Only those are sent to the cell's queries, in parts of bounded size, and
each part is solved by one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import embeddings
from shelfcast.session import ship_library

#: Queries and candidates that meet in one task, at most about so many.
QUERY_PART, CANDIDATE_PART = 2048, 16384
MAX_PIVOTS = 256
#: Components are held within this, whose product with any other but 0 exceeds a long.
LARGEST = 2.0**64


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of packed doubles as a matrix."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows)).reshape(len(rows), -1) if rows else np.zeros((0, 1))


def grid_vectors(rows: DataFrame, vec_id: str, embedding: str, scale: float) -> DataFrame:
    """``id`` and ``v``: floor(scale * component) as packed doubles; unusable vectors are left out.

    Null vectors, and vectors with a null or non-finite component, are
    unusable, and so are rows without an id. Shorter vectors are filled up
    with zeros. Values beyond 2^64 count as 2^64.
    """
    x = F.col(embedding).cast("array<double>")
    usable = x.isNotNull() & F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != math.inf), F.lit(False)))
    rows = rows.where(usable & F.col(vec_id).isNotNull()).select(F.col(vec_id).alias("id"), x.alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                v = [np.clip(np.floor(scale * np.pad(np.array(x, float), (0, width - len(x)))), -LARGEST, LARGEST).tobytes()
                     for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(v, pa.binary())], ["id", "v"])

    return rows.mapInArrow(pack, "id long, v binary")


def best_products(queries: np.ndarray, ids: np.ndarray, own: np.ndarray, candidates: np.ndarray, k: int):
    """(query row, candidate row, score) of each query's k highest products; ties go to smaller ids.

    Doubles hold whole numbers up to 2^53; larger products are computed with
    Python's integers. Beyond the range of a long they count as its end.
    """
    order = np.argsort(ids, kind="stable")
    ids, candidates = ids[order], candidates[order]
    reach = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    exact = reach < 2.0**53
    for start in range(0, len(queries), 256):
        block = queries[start:start + 256]
        if exact:
            scores = block @ candidates.T
        else:
            whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
            most = 2**63 - 1
            scores = np.clip(whole(block) @ whole(candidates).T, -most, most).astype(np.int64)
        for i, row in enumerate(scores, start):
            other = np.flatnonzero(ids != own[i])
            row = row[other]
            if len(row) > k:
                near = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
                near = near[np.argsort(-row[near], kind="stable")[:k]]
            else:
                near = np.argsort(-row, kind="stable")
            for j in near:
                yield i, ids[other[j]], int(row[j])


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best candidates but itself.

    Both tables hold ``id`` and ``v`` (see ``grid_vectors``). Equal scores go
    to the smaller id; a query gets fewer rows only if there are fewer
    candidates. Rows that share an id are candidates each by itself, so the id
    may take several ranks; queries that share one share its ``k`` rows.
    """
    spark = candidates.sparkSession
    ship_library(spark)
    schema = "query_id long, rank int, vec_id long, score long"
    n_queries, n = queries.count(), candidates.count()
    if not n_queries or not n:
        return spark.createDataFrame([], schema)
    wanted = min(MAX_PIVOTS, max(8, math.ceil(n_queries / QUERY_PART)))
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    pivots = np.unique([np.frombuffer(r.v) for r in sample], axis=0)

    @F.arrow_udf("double")
    def square(v: pa.Array) -> pa.Array:
        return pa.array((matrix(v) ** 2).sum(axis=1))

    longest = candidates.agg(F.max(square("v"))).first()[0]
    lift = lambda m: np.sqrt(np.maximum(longest - (m**2).sum(axis=1), 0))
    centres = np.column_stack([pivots, lift(pivots)])

    def cells(is_query: bool):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                m = matrix(batch.column("v"))
                m = np.column_stack([m, np.zeros(len(m)) if is_query else lift(m)])
                far = np.sqrt(np.maximum((m**2).sum(axis=1)[:, None] - 2 * m @ centres.T + (centres**2).sum(axis=1), 0))
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(far.min(axis=1, initial=np.inf))],
                                                 ["id", "v", "cell", "far"])
        return assign

    shape = "id long, v binary, cell long, far double"
    q, c = queries.mapInArrow(cells(True), shape), candidates.mapInArrow(cells(False), shape)
    radius = {r[0]: (r[1], r[2]) for r in q.groupBy("cell").agg(F.max("far"), F.count("*")).collect()}
    nearest = F.row_number().over(Window.partitionBy("cell", "part").orderBy("far"))
    nth = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    near = (c.select("cell", "far", F.pmod(F.xxhash64("id"), F.lit(64)).alias("part"))
            .withColumn("i", nearest).where(F.col("i") <= k + 1).withColumn("i", nth).where(F.col("i") <= k + 1)
            .select("cell", "far").collect())  # k + 1 rows per cell: a query may itself be a candidate

    between = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
    needs = []
    for i, (own, count) in radius.items():
        # at least k other candidates lie within the bound of every query of the cell
        reach = sorted(own + between[i, j] + far for j, far in near)
        bound = reach[k] if len(reach) > k else math.inf
        slack = 1e-6 * (1 + own + longest**0.5)
        needs += [(i, j, max(0.0, float(between[i, j]) - own - bound) - slack, float(between[i, j]) + own + bound + slack,
                   math.ceil(count / QUERY_PART)) for j in range(len(centres))]
    needs = spark.createDataFrame([(int(i), int(j), float(a), float(b), n) for i, j, a, b, n in needs],
                                  "for_cell long, cell long, low double, high double, parts int")

    splits = math.ceil(n / CANDIDATE_PART)
    split = F.pmod(F.xxhash64("id"), F.lit(splits).cast("long"))
    sent = (c.join(F.broadcast(needs), "cell").where(F.col("far").between(F.col("low"), F.col("high")))
            .select("id", "v", F.col("for_cell").alias("cell"), split.alias("split"),
                    F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    parts = F.broadcast(needs.select("for_cell", "parts").distinct())
    asked = (q.join(parts, q.cell == parts.for_cell)
             .select("id", "v", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))).alias("split"),
                     F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int").alias("part")))

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        own = left["id"].to_numpy()
        found = list(best_products(matrix(left["v"]), right["id"].to_numpy(), own, matrix(right["v"]), k)) \
            if len(own) and len(right) else []
        return pa.table([pa.array([own[i] for i, _, _ in found], pa.int64()), pa.array([j for _, j, _ in found], pa.int64()),
                         pa.array([s for _, _, s in found], pa.int64())], ["query_id", "vec_id", "score"])

    key = ["cell", "split", "part"]
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(solve, "query_id long, vec_id long, score long")
            .withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, on a grid of 1/64."""
    vectors = grid_vectors(embeddings(spark, folder), "vec_id", "embedding", 64.0)
    return top_k(vectors.where(F.col("id") % 20 == 0), vectors, 20)
