"""Language identification with a linear model over character n-grams.

Texts become hashed counts of letter n-grams (1 to 3 characters, anything but
a letter is a gap), weighted by inverse document frequency over all labelled
documents. A multinomial logistic regression is trained with
follow-the-regularised-leader steps under an elastic-net penalty, which leaves
most weights at exactly zero; one temperature, fitted on labelled documents
the training did not see, turns its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import documents
from shelfcast.session import ship_library

BITS = 16
FEATURES = 1 << BITS
UNKNOWN = "und"
#: Weights of a document's n-grams are scaled to this sum.
MASS = 20.0
BLOCK = 1 << 20


class Letters:
    """Lower-cased code points of a text, with one gap for every other character."""

    table: np.ndarray | None = None

    @classmethod
    def codes(cls, text: str) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        return np.where(cls.table[codes], codes, np.uint32(32))


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed 1-, 2- and 3-grams of a text, in blocks; nothing if it has no letter."""
    codes = Letters.codes(text)
    if not (codes != 32).any():
        return
    for start in range(0, len(codes), BLOCK):
        block = codes[start:start + BLOCK + 2].astype(np.uint64)
        gram = np.zeros(len(block), np.uint64)
        for n in range(1, 4):
            if len(block) < n:
                break
            gram = gram[:len(block) - n + 1] * np.uint64(0x110000) + block[n - 1:] + np.uint64(n)
            yield ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.intp)[:BLOCK]


@dataclass
class LanguageModel:
    """Languages, the weight of each n-gram, their scores per language, biases and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def __post_init__(self):
        self.table = np.column_stack([self.idf, self.idf[:, None] * self.weights]).astype(np.float32)

    def logits(self, text: str | None) -> np.ndarray | None:
        """Scores of a whole text per language; None if it has no letter."""
        total = np.zeros(self.table.shape[1])
        for grams in ngrams(text or ""):
            total += self.table[grams].sum(axis=0, dtype=np.float64)
        return MASS * total[1:] / total[0] + self.bias if total[0] > 0 else None

    def predict(self, text: str | None) -> tuple[str, float]:
        logits = self.logits(text) if self.languages else None
        if logits is None:
            return UNKNOWN, 0.0
        p = np.exp((logits - logits.max()) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best] / p.sum())


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many of all documents hold each n-gram; the result has a fixed length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        seen = np.zeros(FEATURES, bool)
        for batch in batches:
            for text in batch.column(0):
                seen[:] = False
                for grams in ngrams(text.as_py() or ""):
                    seen[grams] = True
                total += seen
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["gram", "n"])

    counts = (docs.select("text").mapInArrow(count, "gram long, n long")
              .groupBy("gram").agg(F.sum("n")).toPandas().to_numpy())
    total = np.zeros(FEATURES)
    total[counts[:, 0].astype(int)] = counts[:, 1]
    return total


def train_ftrl(texts: list[str], labels: np.ndarray, classes: int, idf: np.ndarray, epochs: int = 3,
               alpha: float = 0.5, beta: float = 0.1, l1: float = 0.02, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after ``epochs`` passes of FTRL-proximal steps with L1 and L2 penalties."""
    rows = []
    for text, label in zip(texts, labels):
        if parts := list(ngrams(text)):
            grams, n = np.unique(np.concatenate(parts), return_counts=True)
            value = n * idf[grams]
            rows.append((np.append(grams, FEATURES), np.append(MASS * value / value.sum(), 1.0), label))
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(z, n, l1):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for grams, value, label in rows:
            own_z, own_n = z[grams], n[grams]
            w = weights(own_z, own_n, l1)
            score = value @ w
            p = np.exp(score - score.max())
            p /= p.sum()
            p[label] -= 1
            step = value[:, None] * p
            square = step * step
            z[grams] = own_z + step - (np.sqrt(own_n + square) - np.sqrt(own_n)) / alpha * w
            n[grams] = own_n + square
    w = weights(z, n, l1)
    return w[:-1], w[-1]


def sample_sizes(counts: dict[str, int], most: int) -> dict[str, int]:
    """Documents to take per language, ``most`` in all: every one of a rare language, equally many of the others."""
    sizes, left = {}, most
    for i, lang in enumerate(sorted(counts, key=lambda x: (counts[x], x))):
        sizes[lang] = min(counts[lang], max(1, left // (len(counts) - i)))
        left -= sizes[lang]
    return sizes


def fit(labelled: DataFrame, max_documents: int = 12_000, shards: int = 8) -> LanguageModel:
    """Train on ``labelled`` (doc_id, text, lang), whose rows without a lang are left out.

    N-gram statistics cover every labelled document. The regression itself is
    fitted on a sample of about ``max_documents`` whole documents, which holds
    all documents of rare languages: ``shards`` parts train side by side and
    their weights are averaged. Languages with few documents are learned by
    every part, or the average would forget them. A tenth of the sample is kept
    for the temperature, but for languages with under ten documents. Without
    labelled texts the model knows no language.
    """
    spark = labelled.sparkSession
    ship_library(spark)
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages, total = sorted(counts), sum(counts.values())
    if not total:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)), np.zeros(0))
    idf = np.log((1 + total) / (1 + document_frequencies(labelled))) + 1

    scale = 1 << 40
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(scale))
    sizes = sample_sizes(counts, max_documents)
    label = F.array_position(F.array(*map(F.lit, languages)), F.col("lang"))
    by_label = lambda values: F.element_at(F.array(*map(F.lit, values)), label.cast("int"))
    limit = by_label([scale * sizes[x] / counts[x] for x in languages])
    size = by_label([sizes[x] for x in languages])
    sample = (labelled.where(lot < limit)
              .select("text", label.alias("label"),
                      F.when(size < 10, shards).otherwise(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(10 * shards))).alias("lot"),
                      (size < 10 * shards).alias("few")))
    shared = spark.sparkContext.broadcast(idf)

    def train(group: pa.Table) -> pa.Table:
        w, b = train_ftrl(group["text"].to_pylist(), group["label"].to_numpy() - 1, len(languages), shared.value)
        return pa.table({"weights": [w.tobytes()], "bias": [b.tobytes()]})

    every = F.array(*(F.lit(i).cast("long") for i in range(shards)))
    trained = (sample.where(F.col("lot") >= shards)
               .withColumn("shard", F.explode(F.when(F.col("few"), every).otherwise(F.array(F.col("lot") % shards))))
               .groupBy("shard").applyInArrow(train, "weights binary, bias binary").collect())
    if not trained:  # a handful of documents may all fall into the calibration tenth
        trained = sample.groupBy(F.lit(0).alias("shard")).applyInArrow(train, "weights binary, bias binary").collect()
    model = LanguageModel(languages, idf, *(np.mean([np.frombuffer(r[i]) for r in trained], axis=0).reshape(shape)
                                            for i, shape in enumerate([(FEATURES, -1), (-1,)])))
    model.temperature = _temperature(model, sample.where(F.col("lot") < shards))
    return model


def _temperature(model: LanguageModel, kept: DataFrame) -> float:
    """The temperature under which the labels of unseen documents are likeliest."""
    shared = kept.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def logits(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.logits(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = [r for r in kept.select("label", logits("text").alias("logits")).collect() if r.logits]
    if not rows:
        return 1.0
    scores = np.array([r.logits for r in rows])
    labels = np.array([r.label for r in rows]) - 1

    def loss(t: float) -> float:
        s = (scores - scores.max(axis=1, keepdims=True)) / t
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), labels]))

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def predict_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of a text column.

    A text that is null or has no letter gets ``und`` and 0.
    """
    ship_library(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on three quarters of them."""
    docs = documents(spark, folder, "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict_column(spark, model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
