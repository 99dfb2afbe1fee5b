"""Finding secrets in every version of every document, scanning each text once.

Texts are addressed by their content: a ledger keeps, per distinct text and
rule version, the spans found. A scan takes only the pairs of text and rule
version that the ledger lacks, appends them, and joins the findings back to
every place that holds the text. Copies, unchanged versions and repeated runs
therefore cost no second scan, and a changed rule rescans for itself alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import documents
from shelfcast.plans.storage import FileSystem
from shelfcast.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` (0: the whole match) has ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),  # shorter runs never count, so they needn't match
)

SPANS = "array<struct<start:int,rule:string,end:int>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"
MATCHES = "array<struct<rule:string,nth:int,gap:int,size:int,counts:boolean>>"


def rule_matches(text: Column, rule: Rule) -> Column:
    """Every match of one rule: the length of the text since the one before, its own, and whether it counts.

    Matches run from left to right without overlap.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    found = F.transform(F.filter(matches, lambda m: m["match"].isNotNull()), lambda m, i: F.struct(
        F.lit(rule.name).alias("rule"), i.alias("nth"), F.length(m["gap"]).alias("gap"),
        F.length(m["match"]).alias("size"), (F.length(m["value"]) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), found.cast(MATCHES)).otherwise(F.array().cast(MATCHES))


def scanned(blobs: DataFrame, rules) -> DataFrame:
    """Ledger rows of ``blobs`` (blob, text, rules): places in characters, end exclusive.

    A match's place is the sum of all lengths up to it, taken over the text's
    matches as rows, so the work grows with their number and not its square.
    """
    matches = F.concat(*[F.when(F.array_contains("rules", r.name), rule_matches(F.col("text"), r))
                         .otherwise(F.array().cast(MATCHES)) for r in rules])
    so_far = Window.partitionBy("blob", "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    rows = (blobs.select("blob", "rules", F.explode_outer(matches).alias("m")).select("blob", "rules", "m.*")
            .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rule", "end")
    return rows.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(F.when(F.col("counts"), span)).alias("spans"))


def blob_id(text: Column) -> Column:
    """Address of a text's content; a null text is empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(texts: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """Scan what the ledger at path ``ledger`` lacks, append it, and return the ledger.

    ``texts`` has a ``text`` column; null texts count as empty. The ledger is
    a Parquet folder, made by the first scan.
    """
    spark = texts.sparkSession
    blobs = (texts.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    missing = F.array(*[F.lit(r.name) for r in rules])
    if FileSystem(spark).exists(ledger):
        seen = (spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
                .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
        missing = F.array_except(missing, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left")
    blobs = blobs.withColumn("rules", missing).where(F.size("rules") > 0)
    scanned(blobs, rules).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules=RULES) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, kind, end, free) of the rules given, by start and rule order.

    ``free`` is where the last of the spans before ends: text from there on is
    in none of them. Every row of ``docs`` stays, whatever its text; one
    without secrets has an empty array.
    """
    found = scan_unseen(docs, ledger, rules)
    order = {r.name: i for i, r in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    before = Window.partitionBy("_blob").orderBy("start", "nth").rowsBetween(Window.unboundedPreceding, -1)
    found = (found.where(F.size("spans") > 0).select(F.col("blob").alias("_blob"), F.explode("spans").alias("s"))
             .where(F.col("s.rule").isin(*order))
             .select("_blob", "s.start", rank[F.col("s.rule")].alias("nth"), "s.end")
             .repartition("_blob").distinct()
             .withColumn("free", F.coalesce(F.max("end").over(before), F.lit(0)))
             .groupBy("_blob").agg(F.array_sort(F.collect_list(F.struct("start", "nth", "end", "free"))).alias("_found")))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return (docs.withColumn("_blob", blob_id(F.col("text"))).join(found, "_blob", "left")
            .withColumn("secrets", F.transform(
                F.coalesce("_found", F.array().cast("array<struct<start:int,nth:int,end:int,free:int>>")),
                lambda s: F.struct(s["start"].alias("start"), F.element_at(kinds, s["nth"] + 1).alias("kind"),
                                   s["end"].alias("end"), s["free"].alias("free"))))
            .drop("_blob", "_found"))


def redacted(text: Column, secrets: Column, placeholder: str) -> Column:
    """The text with ``placeholder`` for each secret; overlapping ones share one.

    The text is cut in an encoding of four bytes a character, where any place
    is reached at once.
    """
    def cut(wide: Column) -> Column:
        piece = lambda start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")
        kept = F.transform(F.filter(secrets, lambda s: s["start"] >= s["free"]),
                           lambda s: F.concat(piece(s["free"], s["start"]), F.lit(placeholder)))
        last = F.element_at(secrets, -1)
        return F.concat(F.array_join(kept, ""), piece(F.greatest(last["free"], last["end"]), F.octet_length(wide) / 4))

    # a lambda's argument is computed once, not per secret
    done = F.element_at(F.transform(F.array(F.encode(text, "UTF-32")), cut), 1)
    return F.when(F.size(secrets) > 0, done).otherwise(text)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, and all spans as ``kind:start:end``."""
    docs = find_secrets(documents(spark, folder), new_work_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = docs.select("doc_id", *[count(r.kind) for r in RULES], F.array_join(F.transform(
        "secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans"))
    return listed.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")
