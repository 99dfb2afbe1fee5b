"""Shop and item catalogues: loading rules and the menus built on them.

A raw feed may repeat an id further down with another spelling; the first
valid row in file order is the real one. Valid means a non-null name within
the stored column's length (shops 200, items 500 characters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import derive_city, text_within
from shelfcast.sources.tables import FILE_COL, ROW_COL

SHOP_NAME_MAX = 200
ITEM_NAME_MAX = 500


def first_row_per_key(df: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """Per ``key``, the payload of the first row in file order.

    A grouped ``min_by`` aggregates partially before the shuffle, so a key
    repeated millions of times never lands in one task as raw rows.
    """
    order = F.struct(F.col(FILE_COL), F.col(ROW_COL))
    first = F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_first")
    return df.groupBy(key).agg(first).select(key, "_first.*")


def valid_shop_rows(shop_feed: DataFrame) -> DataFrame:
    return shop_feed.where(text_within("shop_name", SHOP_NAME_MAX))


def rejected_shop_rows(shop_feed: DataFrame) -> DataFrame:
    return shop_feed.where(~text_within("shop_name", SHOP_NAME_MAX))


def valid_item_rows(item_feed: DataFrame) -> DataFrame:
    return item_feed.where(text_within("item_name", ITEM_NAME_MAX))


def rejected_item_rows(item_feed: DataFrame) -> DataFrame:
    return item_feed.where(~text_within("item_name", ITEM_NAME_MAX))


def loaded_shops(shop_feed: DataFrame) -> DataFrame:
    """Shops as loaded: ``shop_id, shop_name, city``, one row per id."""
    first = first_row_per_key(valid_shop_rows(shop_feed), "shop_id", ["shop_name"])
    return first.select("shop_id", "shop_name", derive_city("shop_name").alias("city"))


def loaded_items(item_feed: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Items as loaded: ``item_id, item_name, category_id, category_name``.

    The category name is looked up by id in ``categories`` exactly as stored
    (case and spaces kept); NULL when the id is NULL or has no row.
    """
    first = first_row_per_key(valid_item_rows(item_feed), "item_id",
                              ["item_name", "item_category_id"])
    items = first.select("item_id", "item_name",
                         F.col("item_category_id").alias("category_id"))
    if categories is None:
        return items.withColumn("category_name", F.lit(None).cast("string"))
    names = categories.select("category_id", "category_name")
    return items.join(names, "category_id", "left").select(
        "item_id", "item_name", "category_id", "category_name")


def shop_list(shops: DataFrame) -> DataFrame:
    """All shops as (id, name), in code-point order of the name, then id."""
    return shops.select("shop_id", "shop_name").orderBy("shop_name", "shop_id")


def item_list(items: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` items by name (code-point order), ties by id."""
    return items.select("item_id", "item_name").orderBy("item_name", "item_id").limit(n)


def name_lookup(items: DataFrame, shops: DataFrame) -> DataFrame:
    """Each display name mapped to one id: the highest id carrying it."""
    item_names = items.groupBy(F.col("item_name").alias("name")).agg(
        F.max("item_id").alias("id")).select(F.lit("item").alias("kind"), "name", "id")
    shop_names = shops.groupBy(F.col("shop_name").alias("name")).agg(
        F.max("shop_id").alias("id")).select(F.lit("shop").alias("kind"), "name", "id")
    return item_names.unionByName(shop_names)


def item_name_collisions(items: DataFrame) -> DataFrame:
    """Names carried by two or more items, with their ids and the kept id."""
    grouped = items.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("item_id").alias("kept_id"))
    return grouped.where(F.col("n_items") >= 2)


def normal_category_name(name) -> F.Column:
    """Trim white space at both ends, then lower-case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def category_name_variants(categories: DataFrame) -> DataFrame:
    """Category names that differ only by case or surrounding white space."""
    named = categories.where(F.col("category_name").isNotNull()).withColumn(
        "normal_name", normal_category_name("category_name"))
    grouped = named.groupBy("normal_name").agg(
        F.count_distinct("category_name").alias("n_names"),
        F.array_sort(F.collect_set("category_name")).alias("names"),
        F.array_sort(F.collect_set("category_id")).alias("category_ids"))
    return grouped.where(F.col("n_names") >= 2)


def shops_per_city(shops: DataFrame) -> DataFrame:
    """Shops grouped by derived city, with their ids ascending."""
    return shops.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_shops"),
        F.sort_array(F.collect_list("shop_id")).alias("shop_ids"))


def distinct_categories(items: DataFrame) -> DataFrame:
    """Distinct category names of loaded items, code-point order, NULL last."""
    return items.select("category_name").distinct().orderBy(F.asc_nulls_last("category_name"))


def normal_shop_name(name) -> F.Column:
    """Shop name without a leading '!', case, surrounding or repeated white space."""
    c = F.col(name) if isinstance(name, str) else name
    c = F.regexp_replace(c, r"^\s*!", "")
    c = F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", "")
    return F.lower(c)


def shop_name_variants(shops: DataFrame) -> DataFrame:
    """Loaded shops whose names are equal up to case, spacing or a leading '!'.

    Menus list each spelling as its own shop; these are the candidates a
    catalogue owner would review for merging.
    """
    named = shops.withColumn("normal_name", normal_shop_name("shop_name"))
    grouped = named.groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("n_shops"),
        F.sort_array(F.collect_list("shop_id")).alias("shop_ids"),
        F.array_sort(F.collect_set("shop_name")).alias("names"))
    return grouped.where((F.col("n_shops") >= 2) & (F.size("names") >= 2))
