"""Data-quality checks: the stored tables' rules, run as distributed jobs.

Parquet tables do not enforce NOT NULL, key or foreign-key rules, so the
rules are checked here before writes (and over stored data for review).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.catalog import normal_category_name

TEXT_MAX = 50


def _flags(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per (table, row id, broken rule)."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda r: r.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                      F.explode(broken).alias("rule")))


def _known(df: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    return df.join(dim.select(key, F.lit(True).alias(flag)), key, "left")


def constraint_violations(forecasts: DataFrame, problems: DataFrame,
                          items: DataFrame, shops: DataFrame) -> DataFrame:
    """Stored forecast and problem rows that break a rule, one row per rule broken."""
    def fk_checked(df):
        return _known(_known(df, items, "item_id", "_item_ok"), shops, "shop_id", "_shop_ok")

    f = fk_checked(forecasts)
    f_rules = [
        ("null", F.col("item_id").isNull() | F.col("shop_id").isNull()
         | F.col("month").isNull() | F.col("predicted").isNull()),
        ("item_fk", F.col("_item_ok").isNull()),
        ("shop_fk", F.col("_shop_ok").isNull()),
        ("nan", F.isnan("predicted") | F.isnan("actual") | F.isnan("abs_error")),
        ("too_long", F.char_length("model_version") > TEXT_MAX),
        ("negative", F.col("predicted") < 0),
    ]
    p = fk_checked(problems)
    p_rules = [
        ("null", F.col("item_id").isNull() | F.col("shop_id").isNull()),
        ("item_fk", F.col("_item_ok").isNull()),
        ("shop_fk", F.col("_shop_ok").isNull()),
        ("too_long", F.char_length("status") > TEXT_MAX),
    ]
    return _flags(f, "forecasts", f_rules).unionByName(_flags(p, "problems", p_rules)).distinct()


def duplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """(item, shop, month) keys stored more than once, and how their forecasts differ."""
    grouped = forecasts.groupBy("item_id", "shop_id", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("predicted").alias("min_predicted"), F.max("predicted").alias("max_predicted"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.count_distinct("model_version").alias("n_versions"))
    return grouped.where(F.col("n_rows") >= 2)


def latest_forecast_per_key(forecasts: DataFrame) -> DataFrame:
    """Per (item, shop, month), the most recently loaded row (NULL time oldest, then id)."""
    cols = forecasts.columns
    order = F.struct(F.col("created_at").isNotNull().alias("_has"),
                     F.col("created_at").alias("_t"), F.col("id").alias("_id"))
    row = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r")
    return forecasts.groupBy("item_id", "shop_id", "month").agg(row).select("_r.*")


def feature_batch_check(features: DataFrame, items: DataFrame, shops: DataFrame) -> DataFrame:
    """Per feature month: rows, and the rows that would make publishing reject it."""
    rows = _known(_known(features, items, "item_id", "_item_ok"), shops, "shop_id", "_shop_ok")
    per_month = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("item_id").isNull(), F.lit(1))).alias("n_null_item"),
        F.count(F.when(F.col("item_id").isNotNull() & F.col("_item_ok").isNull(),
                       F.lit(1))).alias("n_unknown_item"),
        F.count(F.when(F.col("_shop_ok").isNull(), F.lit(1))).alias("n_unknown_shop"))
    copies = (features.groupBy(*features.columns).agg(F.count(F.lit(1)).alias("_c"))
              .groupBy("month").agg(F.sum(F.col("_c") - 1).alias("n_repeated")))
    out = per_month.join(copies, "month", "left")
    bad = F.col("n_null_item") + F.col("n_unknown_item") + F.col("n_unknown_shop")
    return out.select("month", "n_rows", "n_null_item", "n_unknown_item", "n_unknown_shop",
                      F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
                      (bad > 0).alias("rejected"))


def status_variants(problems: DataFrame) -> DataFrame:
    """Problem statuses equal up to case or surrounding white space, with row counts.

    The report's status filter matches exactly, so each spelling is its own
    menu entry; this lists the spellings that a cleaning step would merge.
    """
    named = problems.where(F.col("status").isNotNull()).withColumn(
        "normal_status", normal_category_name("status"))
    spellings = named.groupBy("normal_status", "status").agg(F.count(F.lit(1)).alias("n"))
    grouped = spellings.groupBy("normal_status").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_sort(F.collect_list("status")).alias("spellings"),
        F.sum("n").alias("n_rows"))
    return grouped.where(F.col("n_spellings") >= 2)


def stale_errors(forecasts: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Stored rows whose abs_error no longer equals |predicted - actual|, with the right value."""
    expected = F.abs(F.col("predicted") - F.col("actual"))
    rows = forecasts.where(F.col("actual").isNotNull() & F.col("abs_error").isNotNull()
                           & (F.abs(F.col("abs_error") - expected) > F.lit(tolerance)))
    return rows.select("id", "item_id", "shop_id", "month", "predicted", "actual",
                       F.col("abs_error").alias("stored_error"),
                       expected.alias("expected_error"))


def check_constraints(df: DataFrame, key: str, not_null: list[str] | None = None,
                      max_length: dict[str, int] | None = None,
                      unique: list[list[str]] | None = None,
                      parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows of ``df`` breaking declared table rules: ``key, rule, column``.

    Parquet tables enforce none of NOT NULL, length, key or foreign-key
    rules, so this runs before a write. ``unique`` lists column sets that
    must not repeat (primary keys and unique pairs; counted with a grouped
    aggregate); ``parents`` maps a column to the parent table holding its
    valid values (a left join on the parent's distinct keys).
    """
    checks = []
    for column in not_null or []:
        checks.append(df.where(F.col(column).isNull()).select(
            key, F.lit("not_null").alias("rule"), F.lit(column).alias("column")))
    for column, limit in (max_length or {}).items():
        checks.append(df.where(F.char_length(column) > limit).select(
            key, F.lit("too_long").alias("rule"), F.lit(column).alias("column")))
    for columns in unique or []:
        repeated = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1).drop("_n"))
        checks.append(df.join(repeated, columns, "left_semi").select(
            key, F.lit("unique").alias("rule"), F.lit(",".join(columns)).alias("column")))
    for column, parent in (parents or {}).items():
        known = parent.select(F.col(column)).distinct().withColumn("_ok", F.lit(True))
        orphan = df.where(F.col(column).isNotNull()).join(known, column, "left").where(
            F.col("_ok").isNull())
        checks.append(orphan.select(key, F.lit("foreign_key").alias("rule"),
                                    F.lit(column).alias("column")))
    if not checks:
        return df.sparkSession.createDataFrame([], f"{key} bigint, rule string, column string")
    out = checks[0]
    for part in checks[1:]:
        out = out.unionByName(part)
    return out


def publish_gaps(features: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per feature month and shop: pairs in the feature grid with no stored forecast that month.

    Both sides are reduced to distinct (item, shop, month) keys before the
    anti-join, so repeated rows and hot keys shrink map-side.
    """
    grid = features.where(F.col("item_id").isNotNull()).select(
        "item_id", "shop_id", "month").distinct()
    stored = forecasts.select("item_id", "shop_id", "month").distinct()
    missing = grid.join(stored, ["item_id", "shop_id", "month"], "left_anti")
    counts = grid.groupBy("month", "shop_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    gaps = missing.groupBy("month", "shop_id").agg(F.count(F.lit(1)).alias("n_unpublished"))
    return (counts.join(gaps, ["month", "shop_id"], "inner")
            .select("month", "shop_id", "n_pairs", "n_unpublished"))
