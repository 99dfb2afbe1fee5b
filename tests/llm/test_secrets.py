"""Secrets and redacted texts against Python's regular expressions, on invented texts and credentials."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shelfcast.llm import secret_scan

PARTS = ["token=", "é", "\U0001F600", "AKIA", "password: '", "0123456789abcdef", "0123456789abcdef-", " ", "ABCDEFGHIJKLMNOPQR", "x", 'secret = "']
KINDS = {"assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
         "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}


def expected(text):
    """Spans in order, and the text with one mark for each stretch of overlapping spans."""
    spans = sorted((m.start(), nth, m.end()) for nth, (pattern, group, least) in enumerate(KINDS.values())
                   for m in pattern.finditer(text or "") if len(m[group]) >= least)
    out, at = "", 0
    for start, _, end in spans:
        if start >= at:
            out += text[at:start] + "[x]"
        at = max(at, end)
    return [(start, list(KINDS)[nth], end) for start, nth, end in spans], text and out + text[at:]


def test_spans_and_redacted_texts(spark, scratch):
    choice = random.Random(1)
    texts = ["".join(choice.choices(PARTS, k=choice.randint(0, 60))) for _ in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = secret_scan.find_secrets(docs, f"{scratch}/ledger")
    rows = found.withColumn("clean", secret_scan.redacted(F.col("text"), F.col("secrets"), "[x]")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert ([(s.start, s.kind, s.end) for s in row.secrets], row.clean) == expected(texts[row.doc_id])


def test_a_text_full_of_secrets(spark, scratch):
    docs = spark.createDataFrame([(1, "0123456789abcdefé " * 50_000)], "doc_id long, text string")
    found = secret_scan.find_secrets(docs, f"{scratch}/ledger")
    row = found.select(F.size("secrets").alias("n"), secret_scan.redacted(F.col("text"), F.col("secrets"), "").alias("clean")).first()
    assert (row.n, row.clean) == (50_000, "é " * 50_000)
