"""What the corpus jobs share: reading the tables, tokenizer files, word patterns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import new_work_dir
from shelfcast.sources.tables import read_table

#: A word: a run without ASCII white space. The same pattern in Java and Python syntax.
WORD = r"[^\x20\x09-\x0D]+"
#: So many numbers of 64 ids each take about 16 MB on every machine.
MOST_BLOCKS = 1_000_000


def documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (and the columns named) of the documents table."""
    return read_table(spark, folder, "documents").select("doc_id", "text", *more)


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which is sized to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_count(text) -> F.Column:
    """Number of words of a text column; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def checkpoint(df: DataFrame) -> DataFrame:
    """``df``, written to the shared work folder and read again.

    It is computed once and safe when executors are lost. A written table also
    frees the plan of everything before it: iterated joins otherwise carry
    along constraints that grow from round to round.
    """
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(df: DataFrame, column: str, ids: DataFrame, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: whether ``column`` (long) is among ``ids`` (one column, long).

    64 neighbouring ids share one number, a bit each. Up to ``MOST_BLOCKS`` such
    numbers are sent to the rows of ``df``, so that long rows need not be
    shuffled to find a few of them.
    """
    value = F.col(ids.columns[0])
    bit = F.expr(f"shiftleft(1L, cast(`{ids.columns[0]}` & 63 as int))")
    blocks = checkpoint(ids.groupBy(F.shiftright(value, 6).alias("_block")).agg(F.bit_or(bit).alias("_bits")).where("_block is not null"))
    if blocks.count() <= MOST_BLOCKS:
        blocks = F.broadcast(blocks)
    found = F.getbit("_bits", F.col(column).bitwiseAND(F.lit(63)).cast("int")) == 1
    return (df.join(blocks, F.shiftright(column, 6) == F.col("_block"), "left")
            .withColumn(name, F.coalesce(found, F.lit(False))).drop("_block", "_bits"))
