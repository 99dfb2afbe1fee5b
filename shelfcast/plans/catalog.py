"""Catalogue jobs: loading shops and items into the store, and the menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import derive_city, text_within
from shelfcast.operators import catalog as cat
from shelfcast.plans.common import LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, with_ctes
from shelfcast.plans.storage import TableStore
from shelfcast.session import new_work_dir
from shelfcast.sources.tables import FILE_COL, ROW_COL, Tables


def _feed_counts(feed: DataFrame, name_col: str, max_len: int) -> tuple[int, int]:
    """Rows read and rows with an invalid name, in one pass over the feed."""
    row = feed.agg(F.count(F.lit(1)).alias("n"),
                   F.count(F.when(~text_within(name_col, max_len), F.lit(1))).alias("bad")).first()
    return row.n, row.bad


def load_shops_into(store: TableStore, shop_feed: DataFrame) -> dict:
    """Insert unseen shops from a positioned raw feed; report read, rejected, inserted."""
    valid = cat.valid_shop_rows(shop_feed).select(
        "shop_id", "shop_name", derive_city("shop_name").alias("city"), FILE_COL, ROW_COL)
    n_read, n_rejected = _feed_counts(shop_feed, "shop_name", cat.SHOP_NAME_MAX)
    if n_rejected:
        store.write_rejected("shops", cat.rejected_shop_rows(shop_feed), "invalid_name")
    inserted = store.insert_if_absent("shops", valid, ["shop_id"],
                                      order_by=[FILE_COL, ROW_COL])
    return {"table_name": "shops", "rows_read": n_read, "rows_rejected": n_rejected,
            "rows_inserted": inserted}


def load_items_into(store: TableStore, item_feed: DataFrame, categories: DataFrame) -> dict:
    """Insert unseen items with category names; report read, rejected, inserted."""
    names = categories.select("category_id", "category_name")
    valid = (cat.valid_item_rows(item_feed)
             .select("item_id", "item_name", F.col("item_category_id").alias("category_id"),
                     FILE_COL, ROW_COL)
             .join(names, "category_id", "left"))
    n_read, n_rejected = _feed_counts(item_feed, "item_name", cat.ITEM_NAME_MAX)
    if n_rejected:
        store.write_rejected("items", cat.rejected_item_rows(item_feed), "invalid_name")
    inserted = store.insert_if_absent("items", valid, ["item_id"],
                                      order_by=[FILE_COL, ROW_COL])
    return {"table_name": "items", "rows_read": n_read, "rows_rejected": n_rejected,
            "rows_inserted": inserted}


def load_report(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = "table_name string, rows_read bigint, rows_rejected bigint, rows_inserted bigint"
    return spark.createDataFrame([(r["table_name"], r["rows_read"], r["rows_rejected"],
                                   r["rows_inserted"]) for r in rows], schema)


def load_shops(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the raw shop feed into a shops table and return the table."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "load_shops"))
    store.create_tables(["shops"])
    load_shops_into(store, t.shop_feed())
    return store.read("shops")


LOAD_SHOPS_SQL = with_ctes(LOADED_SHOPS_CTE, body="SELECT shop_id, shop_name, city FROM loaded_shops")


def load_items(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the raw item feed (with category names) into an items table and return it."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "load_items"))
    store.create_tables(["items"])
    load_items_into(store, t.item_feed(), t.item_categories())
    return store.read("items")


LOAD_ITEMS_SQL = with_ctes(LOADED_ITEMS_CTE, body="""
SELECT item_id, item_name, category_id, category_name FROM loaded_items
""")


def setup_catalogues(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Create the stored tables, load shops then items, and report the counts."""
    t = Tables(spark, folder)
    store = TableStore(spark, store_root or new_work_dir(spark, "setup_catalogues"))
    store.create_tables()
    shops = load_shops_into(store, t.shop_feed())
    items = load_items_into(store, t.item_feed(), t.item_categories())
    return load_report(spark, [shops, items])


SETUP_CATALOGUES_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, body="""
SELECT 'shops' AS table_name, (SELECT count(*) FROM shop_feed) AS rows_read,
       (SELECT count(*) FROM shop_feed
        WHERE shop_name IS NULL OR length(shop_name) > 200) AS rows_rejected,
       (SELECT count(*) FROM loaded_shops) AS rows_inserted
UNION ALL
SELECT 'items', (SELECT count(*) FROM item_feed),
       (SELECT count(*) FROM item_feed WHERE item_name IS NULL OR length(item_name) > 500),
       (SELECT count(*) FROM loaded_items)
""")


def name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Menu lookup from display name to one id (the highest sharing it)."""
    t = Tables(spark, folder)
    return cat.name_lookup(t.items(), t.shops())


NAME_LOOKUP_SQL = with_ctes(LOADED_ITEMS_CTE, LOADED_SHOPS_CTE, body="""
SELECT 'item' AS kind, item_name AS name, max(item_id) AS id FROM loaded_items GROUP BY item_name
UNION ALL
SELECT 'shop', shop_name, max(shop_id) FROM loaded_shops GROUP BY shop_name
""")


def shop_list(spark: SparkSession, folder: str) -> DataFrame:
    """All loaded shops as (id, name), in name order."""
    return cat.shop_list(Tables(spark, folder).shops())


SHOP_LIST_SQL = with_ctes(LOADED_SHOPS_CTE, body="""
SELECT shop_id, shop_name FROM loaded_shops ORDER BY shop_name, shop_id
""")


def item_list(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 loaded items by name, for the feedback menu."""
    return cat.item_list(Tables(spark, folder).items())


ITEM_LIST_SQL = with_ctes(LOADED_ITEMS_CTE, body="""
SELECT item_id, item_name FROM loaded_items ORDER BY item_name, item_id LIMIT 200
""")


def item_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Display names shared by several loaded items."""
    return cat.item_name_collisions(Tables(spark, folder).items())


ITEM_NAME_COLLISIONS_SQL = with_ctes(LOADED_ITEMS_CTE, body="""
SELECT item_name, count(*) AS n_items, list_sort(list(item_id)) AS item_ids,
       max(item_id) AS kept_id
FROM loaded_items GROUP BY item_name HAVING count(*) >= 2
""")


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category names equal up to case or surrounding white space."""
    return cat.category_name_variants(Tables(spark, folder).item_categories())


def shops_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded shops grouped by the city derived from their name."""
    return cat.shops_per_city(Tables(spark, folder).shops())


SHOPS_PER_CITY_SQL = with_ctes(LOADED_SHOPS_CTE, body="""
SELECT city, count(*) AS n_shops, list_sort(list(shop_id)) AS shop_ids
FROM loaded_shops GROUP BY city
""")


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct category names of the loaded items, NULL included and last."""
    return cat.distinct_categories(Tables(spark, folder).items())


DISTINCT_CATEGORIES_SQL = with_ctes(LOADED_ITEMS_CTE, body="""
SELECT DISTINCT category_name FROM loaded_items ORDER BY category_name NULLS LAST
""")


def shop_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded shops whose names differ only by case, spacing or a leading '!'."""
    return cat.shop_name_variants(Tables(spark, folder).shops())
