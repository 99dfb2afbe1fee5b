"""Near-duplicate documents: a Jaccard join of word n-gram sets over prefix trees.

Two documents link when their sets of word 4-grams agree in at least 85 % of
their union. Sets are cut into so many parts that linked ones must share a
whole part. Among documents that share one, short sketches of the sets tell
which may link: those form families, documents that only share a passage do
not. Only within families are sets compared: they are stored, in one global
order, in a prefix tree, and
each further set walks down the tree, sharing the overlap counted so far
between all sets with a common beginning, and leaves a branch once what is
left of either side can no longer reach the overlap needed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import rolling
from shelfcast.llm.common import checkpoint, documents, marked, shuffle_partitions
from shelfcast.llm.components import Unions, connected_components
from shelfcast.session import ship_library

GROUP = 2000  # sets that meet in one task's tree, at most about so many
ELEMENTS = 2_000_000  # and with about so many elements in all
SKETCHES = 4000  # sketches of one group that a task compares with as many others
BATCH = 500  # texts whose sets a task holds at once


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; all words as one if there are fewer than n."""
    data, _ = rolling.words(rolling.LOWER[rolling.as_bytes(text)])
    return np.unique(rolling.sequences(data, min(n, len(data)))) if len(data) else data


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BATCH):
            yield batch.slice(start, BATCH)


def parts_for(size: F.Column | str) -> F.Column:
    """In how many parts the sets of a group, of the sizes given, are joined: few sets of long texts fill a task too."""
    return F.ceil(F.greatest(F.count("*") / GROUP, F.sum(size) / ELEMENTS))


def needed(a: int, b: int, percent: int) -> int:
    """Smallest intersection with which sets of sizes a and b link."""
    return -(-percent * (a + b) // (100 + percent))


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's parts; sets that link have at least one in common.

    If the smaller of two linked sets has a elements, at most a * (100 -
    percent) / percent elements are in one set only. Cut by hash into more
    parts than that, both sets agree in a whole part. The number of parts
    belongs to a class of sizes; linked sets lie in the same class or in
    neighbouring ones, so each set is cut for its own class and for the next.
    Empty parts count only for sets with too few others.

    Parts of one or two elements also agree in sets that share no more than a
    passage. Of the parts that linked sets must have in common beyond the one
    needed, each set leaves out half, the smallest: one is always left.
    """
    ratio = 100 / percent
    own = int(math.log(len(grams)) / math.log(ratio) + 1e-9)
    out = []
    for size_class in (own, own + 1):
        differ = int(ratio ** (size_class + 1) * (ratio - 1) + 1e-6)
        parts = differ + 1 + differ // 8
        part = (grams >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        held, first = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(rolling.mixed(grams[order]), first)
        spare = (len(held) - differ - 1) // 2
        if spare > 0:
            kept = np.argsort(np.diff(first, append=len(grams)), kind="stable")[spare:]
            held, sums = held[kept], sums[kept]
        elif len(held) <= differ:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), held)
            held, sums = np.append(held, empty), np.append(sums, np.zeros(len(empty), np.uint64))
        out.append(rolling.mixed(sums + rolling.mixed(held + np.uint64(size_class * 2**32 + 1))))
    return np.concatenate(out)


def sketch(grams: np.ndarray) -> bytes:
    """For two to four bits per element, whether an odd number of elements falls on each.

    Two sketches differ in at most as many bits as there are elements in one of the sets only.
    """
    bits = max(64, 1 << (2 * len(grams) - 1).bit_length())
    hits = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches of several lengths, one per row, all as long as the shortest."""
    size = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, size // 8), axis=0) for x in sketches])


def close_links(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all sets whose sketches are as close as those of linked sets."""
    bits = folded(sketches)
    apart = np.arange(len(ids))
    while len(apart):
        todo, apart = [apart[0]], apart[1:]
        while todo and len(apart):
            i = todo.pop()
            differ = np.bitwise_count(bits[apart] ^ bits[i]).sum(axis=1, dtype=np.int64)
            total = sizes[apart] + sizes[i]
            near = differ <= total - 2 * needed(total, 0, percent)
            todo += apart[near].tolist()
            yield from ((int(ids[j]), int(ids[i])) for j in apart[near])
            apart = apart[~near]


class PrefixTree:
    """Ordered sets that share their beginnings, searched for one linked set per component."""

    def __init__(self, percent: int, elements: int, single: int = 0):
        self.percent = percent
        self.single = single  # so many elements, the first in order, are in one set only
        self.held = np.zeros(elements, bool)  # elements of the set searched for
        self.roots: dict[int, list] = {}
        self.branches: dict[int, set[int]] = {}  # root branches by the early elements of their sets

    def early(self, grams: np.ndarray) -> list[int]:
        """The elements of which linked sets share at least one: too few others follow."""
        least = -(-self.percent * len(grams) // 100)
        return grams[int(grams.searchsorted(self.single)):len(grams) - least + 1].tolist()

    # a node: [segment, children by first element, smallest and largest set size below, set ending here]
    def add(self, grams: np.ndarray, name: int) -> None:
        level, at, size = self.roots, 0, len(grams)
        for gram in self.early(grams):
            self.branches.setdefault(gram, set()).add(int(grams[0]))
        while True:
            node = level.get(int(grams[at]))
            if node is None:
                level[int(grams[at])] = [grams[at:], {}, size, size, [name]]
                return
            segment = node[0]
            both = min(len(segment), size - at)
            differ = np.flatnonzero(segment[:both] != grams[at:at + both])
            same = int(differ[0]) if len(differ) else both
            if same < len(segment):  # split the node where the sets part
                lower = [segment[same:], node[1], node[2], node[3], node[4]]
                node[0], node[1], node[4] = segment[:same], {int(segment[same]): lower}, []
            node[2], node[3] = min(node[2], size), max(node[3], size)
            at += same
            if at == size:
                node[4].append(name)
                return
            level = node[1]

    def linked(self, grams: np.ndarray, known) -> Iterator[int]:
        """Sets in the tree that link with ``grams``, but for those that ``known`` says to skip."""
        size = len(grams)
        self.held[:] = False
        self.held[grams] = True
        branches = set().union(*filter(None, map(self.branches.get, self.early(grams))))
        todo = [(self.roots[first], 0, 0) for first in branches]
        while todo:
            (segment, children, low, high, names), overlap, depth = todo.pop()
            if not children and all(map(known, names)):
                continue
            overlap += int(np.count_nonzero(self.held[segment]))
            depth += len(segment)
            rest = min(high - depth, size - int(grams.searchsorted(segment[-1], "right")))
            if overlap + rest < needed(size, low, self.percent):
                continue
            for name in names:
                if overlap >= needed(size, depth, self.percent) and not known(name):
                    yield name
            todo += [(node, overlap, depth) for node in children.values()]


def tree_links(ids: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, percent: int,
               guests: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Linked pairs that connect all that is linked; rows of one group count as connected already.

    If some rows are ``guests``, each of them is compared only with those that are not.
    """
    unions = Unions()
    root = unions.root
    # the global order: n-grams that few sets hold come first, so sets with only common ones in common part early
    grams = np.concatenate(sets)
    grams.sort()
    grams = grams[np.append(True, grams[1:] != grams[:-1])]
    places = [grams.searchsorted(x).astype(np.int32) for x in sets]
    count = np.zeros(len(grams), np.int32)
    for place in places:
        count[place] += 1
    rank = np.empty(len(grams), np.int32)
    rank[np.argsort(count, kind="stable")] = np.arange(len(grams), dtype=np.int32)
    tree = PrefixTree(percent, len(grams), int(np.count_nonzero(count == 1)))
    del grams, count
    sets = [np.sort(rank[place]) for place in places]
    late = np.zeros(len(sets), bool) if guests is None else guests
    for i in np.lexsort([[len(s) for s in sets], late]):
        own = int(groups[i])
        if guests is None or guests[i]:
            for j in tree.linked(sets[i], lambda j: root(int(groups[j])) == root(own)):
                unions.join(own, int(groups[j]))
                yield int(ids[i]), int(ids[j])
        if not late[i]:
            tree.add(sets[i], int(i))


def _joined(members: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``a, b`` found by one tree per group of ``keys`` over ``id, grams, component`` (and ``guest``, if given)."""
    more = ["guest"] if "guest" in members.columns else []

    def solve(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["grams"]]
        found = list(tree_links(group["id"].to_numpy(), sets, group["component"].to_numpy(), percent,
                                *(group[c].to_numpy() for c in more)))
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return members.select(*keys, "id", "grams", "component", *more).groupBy(*keys).applyInArrow(solve, "a long, b long")


def _close(shared: DataFrame, sketches: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Links ``a, b`` between sets of one group whose sketches are close.

    ``shared`` (a, b) has the members of the group of each ``b``. Large groups
    are dealt out in parts, and every two parts meet.
    """
    groups = checkpoint(shared.distinct())
    parts = groups.groupBy("b").agg(F.ceil((F.count("*") + 1) / SKETCHES).alias("parts")).where("parts > 1")
    members = groups.union(groups.select("b", "b").distinct()).join(parts, "b", "left").join(sketches, F.col("a") == F.col("id"))
    none = F.lit(0).cast("long")
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), none)
    other = F.explode(F.sequence(none, F.coalesce(F.col("parts") - 1, none)))
    members = (members.select("b", "id", "size", "sketch", part.alias("part"), other.alias("other"))
               .select(F.xxhash64("b", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "id", "size", "sketch"))

    def compare(group: pa.Table) -> pa.Table:
        cell, ids, sizes = (group[c].to_numpy() for c in ("cell", "id", "size"))
        sketches = group["sketch"].to_pylist()
        order = np.argsort(cell, kind="stable")
        found: list[tuple[int, int]] = []
        for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            found += close_links(ids[rows], sizes[rows], [sketches[i] for i in rows], percent)
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (members.withColumn("bucket", F.pmod("cell", F.lit(buckets))).groupBy("bucket")
            .applyInArrow(compare, "a long, b long"))


def ngram_groups(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links. Texts that are
    null or have no word have an empty set and link with nothing; rows without
    a doc_id too. No link between different sets is lost, however large a
    family is: large ones are joined in parts of bounded size, then what is
    still apart is compared across parts.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select("doc_id", "text")
    buckets = 4 * shuffle_partitions(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sizes, digests, sketches = [], [], []
            for text in batch.column(1):
                grams = ngram_set(text.as_py(), n)
                sizes.append(len(grams))
                digests.append(hashlib.blake2b(grams, digest_size=16).digest() if len(grams) else None)
                sketches.append(sketch(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"])

    described = checkpoint(docs.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, sketch binary"))
    alike = described.where("digest is not null and doc_id is not null")
    first = alike.groupBy("digest").agg(F.min("doc_id").alias("first"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            # of equal sets the one with the smallest id stands for all; rows without an id link with nothing
            own: dict[bytes, tuple[int, np.ndarray]] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = ngram_set(text, n)
                if doc_id is not None and len(grams):
                    digest = hashlib.blake2b(grams, digest_size=16).digest()
                    if digest not in own or doc_id < own[digest][0]:
                        own[digest] = doc_id, grams
            if not own:
                continue
            marks = [signatures(grams, percent) for _, grams in own.values()]
            mark = np.concatenate(marks)
            doc_id = np.repeat(np.array([i for i, _ in own.values()], np.int64), [len(x) for x in marks])
            bucket = (mark >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            held, start = np.unique(bucket[order], return_index=True)
            split = lambda x: [part.tobytes() for part in np.split(x[order], start[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.astype(np.int64)), pa.array(split(mark.astype(np.uint32)), pa.binary()),
                 pa.array(split(doc_id), pa.binary())], ["bucket", "marks", "ids"])

    def meet(group: pa.Table) -> pa.Table:
        mark = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint32)
        doc_id = np.frombuffer(b"".join(group["ids"].to_pylist()), np.int64)
        order = np.lexsort([doc_id, mark])
        mark, doc_id = mark[order], doc_id[order]
        start = np.concatenate([[True], mark[1:] != mark[:-1]])
        leader = doc_id[np.maximum.accumulate(np.where(start, np.arange(len(mark)), 0))]
        pairs = np.unique(np.column_stack([doc_id, leader])[doc_id != leader], axis=0)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    # signatures take more room than texts: they are computed where they are sent, not stored
    shared = (docs.mapInArrow(deal, "bucket long, marks binary, ids binary")
              .groupBy("bucket").applyInArrow(meet, "a long, b long"))
    # one document stands for all with the same set
    standing = (alike.join(first, "digest").where(F.col("doc_id") == F.col("first"))
                .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch"))
    families = checkpoint(connected_components(_close(shared, standing, percent, buckets)))
    # large families are cut by size: sets that link lie in one class of sizes or in neighbouring ones, so each
    # set belongs to its own class and to the next
    families = families.withColumnRenamed("node", "doc_id").join(alike.select("doc_id", "n_shingles"), "doc_id")
    large = families.groupBy("component").agg(parts_for("n_shingles").alias("parts")).where("parts > 1").select("component", F.lit(True).alias("large"))
    size_class = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    own, following = (F.struct(F.xxhash64("component", c).alias("family"), F.lit(home).alias("home"))
                      for c, home in ((size_class, True), (size_class + 1, False)))
    whole = F.array(F.struct(F.col("component").alias("family"), F.lit(True).alias("home")))
    families = (families.join(large, "component", "left")
                .select("doc_id", "n_shingles", F.inline(F.when(F.col("large"), F.array(own, following)).otherwise(whole)))
                .groupBy("doc_id", "family").agg(F.max("home").alias("home"), F.max("n_shingles").alias("n_shingles")))
    # where all come from the class before, they have met there
    sizes = families.groupBy("family").agg(parts_for("n_shingles").alias("parts"), F.max("home").alias("home")).where("home")
    families = families.drop("home", "n_shingles").join(sizes.drop("home"), "family").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            grams = [ngram_set(t.as_py(), n).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(grams, pa.binary())],
                                             ["id", "family", "parts", "part", "component", "grams"])

    shape = "id long, family long, parts long, part long, component long, grams binary"
    # few texts are in families: the others are left out before texts are sent
    members = checkpoint(marked(docs, "doc_id", families.select("doc_id"), "in_family").where("in_family").join(families, "doc_id")
                         .select("text", "doc_id", "family", "parts", "part", F.col("doc_id").alias("component"))
                         .mapInArrow(collect, shape)
                         .where("length(grams) > 0"))  # a repeated doc_id may bring an empty text along
    links = checkpoint(_joined(members, ["family", "part"], percent))

    # families in several parts: join one set of each component, then what is still apart with everything else
    large = members.where("parts > 1")
    if not large.isEmpty():
        def labelled(found: DataFrame) -> DataFrame:
            return (large.drop("component").join(connected_components(found), F.col("id") == F.col("node"), "left")
                    .withColumn("component", F.coalesce("component", "id")).drop("node"))

        leaders = labelled(links).where("id = component").drop("parts")
        shares = leaders.groupBy("family").agg(parts_for(F.length("grams") / 8).alias("parts"))
        leaders = leaders.join(shares, "family").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")))
        links = checkpoint(links.union(_joined(leaders, ["family", "part"], percent)))
        now = checkpoint(labelled(links))
        counts = now.groupBy("family", "component").count()
        most = counts.groupBy("family").agg(F.max(F.struct("count", "component")).alias("m"), F.count("*").alias("k")) \
            .where("k > 1").select("family", F.col("m.component").alias("main"))
        apart = now.join(most, "family")
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        rest = apart.where("component <> main").select("family", "part").distinct().withColumnRenamed("part", "other")
        columns = ["family", "part", "other", "id", "grams", "component"]
        # sets of one part have met; of two that are both outside the main component, one visits the other
        own = apart.join(rest, "family").where("part < other or part > other and component = main").select(*columns, F.lit(False).alias("guest"))
        guests = (apart.where("component <> main").withColumnRenamed("part", "other").withColumn("part", others)
                  .where("part <> other").select(*columns, F.lit(True).alias("guest")))
        links = checkpoint(links.union(_joined(own.union(guests), ["family", "part", "other"], percent)))

    copies = alike.join(first, "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # every linked set is known by one of its documents; copies hang on the first of theirs
    reached = connected_components(links.union(copies.where("a <> b")))
    return (described.join(reached, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's 4-gram set and its group of near-duplicates."""
    return ngram_groups(documents(spark, folder))
