"""Reading the raw tables of a folder.

Each table is one Parquet file or folder named ``<name>.parquet``. Raw feeds
are ordered: "the first row per id" means first by file path, then by row
position inside the file. Spark exposes both through the hidden ``_metadata``
column, so file order costs no extra pass and no single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_COL = "_file"
ROW_COL = "_row"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               positioned: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``.

    With ``positioned`` the result gains ``_file`` (file path) and ``_row``
    (row index within the file), which together give the feed's file order.
    """
    df = spark.read.parquet(table_path(folder, name))
    if positioned:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                       F.col("_metadata.row_index").alias(ROW_COL))
    return df


def file_order() -> list:
    """Sort keys that give a positioned table's file order."""
    return [F.col(FILE_COL), F.col(ROW_COL)]


# Broadcast limits for the loaded catalogues, in feed rows. A loaded
# catalogue never has more rows than its feed, and a Parquet row count is read
# from file footers, so the check costs no data pass. Valid item rows carry at
# most 500 characters of name, shops 200, which bounds the broadcast bytes.
ITEM_BROADCAST_MAX_ROWS = 200_000
SHOP_BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(dim: DataFrame, bound_rows: int, max_rows: int) -> DataFrame:
    """Mark ``dim`` for broadcast when its proven row bound is within ``max_rows``.

    Above the limit the join is left to Spark: a sort-merge join with AQE skew
    splitting, or a runtime broadcast if AQE finds the side small after all.
    """
    return F.broadcast(dim) if bound_rows <= max_rows else dim


class Tables:
    """Lazy access to the tables of one folder, with the loaded catalogues.

    Every accessor returns a new lazy DataFrame; nothing is read until an
    action runs, and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str, positioned: bool = False) -> DataFrame:
        return read_table(self.spark, self.folder, name, positioned)

    # raw tables
    def forecasts(self) -> DataFrame:
        return self.read("forecasts")

    def feature_rows(self, positioned: bool = False) -> DataFrame:
        return self.read("feature_rows", positioned)

    def target_rows(self, positioned: bool = False) -> DataFrame:
        return self.read("target_rows", positioned)

    def feedback_posts(self) -> DataFrame:
        return self.read("feedback_posts")

    def problem_log(self) -> DataFrame:
        return self.read("problem_log")

    def item_categories(self) -> DataFrame:
        return self.read("item_categories")

    def shop_feed(self) -> DataFrame:
        return self.read("shop_feed", positioned=True)

    def item_feed(self) -> DataFrame:
        return self.read("item_feed", positioned=True)

    # loaded catalogues
    def _feed_rows(self, name: str) -> int:
        if not hasattr(self, "_feed_counts"):
            self._feed_counts = {}
        if name not in self._feed_counts:
            self._feed_counts[name] = self.read(name).count()
        return self._feed_counts[name]

    def items(self) -> DataFrame:
        """Loaded items, marked for broadcast when the feed proves them small."""
        from shelfcast.operators.catalog import loaded_items
        items = loaded_items(self.item_feed(), self.item_categories())
        return bounded_broadcast(items, self._feed_rows("item_feed"), ITEM_BROADCAST_MAX_ROWS)

    def shops(self) -> DataFrame:
        """Loaded shops, marked for broadcast when the feed proves them small."""
        from shelfcast.operators.catalog import loaded_shops
        shops = loaded_shops(self.shop_feed())
        return bounded_broadcast(shops, self._feed_rows("shop_feed"), SHOP_BROADCAST_MAX_ROWS)
