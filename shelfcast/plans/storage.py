"""The stored tables: Parquet folders under one root, with safe write steps.

Parquet tables enforce no keys and offer no transactions, so each write
step stages its rows first (a written, validated copy that also cuts the
lineage) and only then touches the live table:

* ``append`` adds files; readers of the table list files when they start,
  so an append never disturbs a running read.
* ``insert_if_absent`` appends only rows whose key is not stored yet (first
  row per key within the batch), so a rerun inserts nothing.
* Rows of the forecasts and of the daily counts are replaced, not only added
  to. Each write of theirs goes to a folder of its own (``prepare``), which no
  reader sees. ``switch`` then puts a new list of live folders in place in one
  step, so a write that fails leaves the table as it was. Earlier folders stay,
  because a running read may still need them.
* ``replace_month`` switches one month; an empty batch clears it.
* ``overwrite_partitions`` switches only the partitions present in a batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import DEFAULT_MODEL_VERSION, PENDING_STATUS, coerce_types
from shelfcast.schemas import PARTITION_COLUMNS, STORED_TABLES

# Values a stored table fills in when an appended row omits the column.
COLUMN_DEFAULTS = {"model_version": DEFAULT_MODEL_VERSION, "status": PENDING_STATUS}
TIME_COLUMNS = ("created_at", "reported_at")
# Tables whose rows get replaced; the others only grow.
REPLACED_TABLES = ("forecasts", "daily_feedback")
UNFINISHED = "unfinished-"


class FileSystem:
    """Small helper over the Hadoop FileSystem of a path (exists, markers, delete)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def list_files(self, folder: str) -> list[str]:
        p, fs = self._fs(folder)
        return [str(st.getPath()) for st in fs.listStatus(p) if st.isFile()]

    def list_folders(self, folder: str) -> list[str]:
        """Names of the folders in ``folder``; none if it doesn't exist."""
        p, fs = self._fs(folder)
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()] if fs.exists(p) else []

    def rename(self, src: str, dst: str) -> None:
        p, fs = self._fs(src)
        if not fs.rename(p, self._jvm.org.apache.hadoop.fs.Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def mkdirs(self, path: str) -> None:
        p, fs = self._fs(path)
        fs.mkdirs(p)

    def is_dir(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def touch(self, path: str, text: str = "") -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def write_bytes(self, path: str, data: bytes) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(data))
        out.close()

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def delete_own(self, path: str) -> None:
        """Delete a folder this library created in the current run (staging only)."""
        p, fs = self._fs(path)
        fs.delete(p, True)


def month_partition(month: dt.date | str | None) -> str:
    return f"month={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"


class TableStore:
    """The five stored tables (plus a quarantine) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self._staged: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging_path(self, name: str) -> str:
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        self._staged.append(path)
        return path

    def release_staging(self) -> None:
        """Delete the staging folders this store object created in this run.

        Call it once the live tables hold what was staged and no returned
        DataFrame still reads a staged copy.
        """
        for path in self._staged:
            self.fs.delete_own(path)
        self._staged = []

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(name))

    def create_tables(self, names: list[str] | None = None) -> list[str]:
        """Create missing tables empty; a rerun changes nothing.

        A table is a folder of Parquet files read with its fixed schema, so an
        empty folder is an empty table and creating one needs no Spark job.
        """
        created = []
        for name in names or list(STORED_TABLES):
            if self.exists(name):
                continue
            self.fs.mkdirs(self.path(name))
            created.append(name)
        return created

    def read(self, name: str) -> DataFrame:
        if name in REPLACED_TABLES:
            return self._read_folders(name, self.live_folders(name))
        schema = STORED_TABLES[name]
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = STORED_TABLES[name]
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(name)}/{folder}" for folder in folders]
        return (self.spark.read.schema(schema).option("basePath", self.path(name))
                .parquet(*paths).select(*schema.names))

    def _lists(self, name: str) -> list[str]:
        folder = f"{self.path(name)}/_live"
        return sorted(self.fs.list_files(folder)) if self.fs.exists(folder) else []

    def live_folders(self, name: str) -> list[str]:
        """Folders that hold a replaced table's rows now, one per partition and write."""
        lists = self._lists(name)
        return self.fs.read_text(lists[-1]).splitlines() if lists else []

    def _written_folders(self, name: str, write: str) -> list[str]:
        if name not in PARTITION_COLUMNS:
            return [write]
        return [f"{write}/{part}" for part in self.fs.list_folders(f"{self.path(name)}/{write}")
                if part.startswith(PARTITION_COLUMNS[name] + "=")]

    def prepare(self, name: str, df: DataFrame) -> str:
        """Write rows of a replaced table where no reader sees them; returns the write's name."""
        write = f"write=w{uuid.uuid4().hex[:12]}"
        self._write(name, df, f"{self.path(name)}/{write}", "errorifexists")
        return write

    def _write(self, name: str, df: DataFrame, path: str, mode: str) -> None:
        """Write rows in the table's schema, and note the highest id among them beside the table."""
        rows, ids = self.conform(name, df), None
        if "id" in rows.columns:
            ids = Observation(f"ids_{uuid.uuid4().hex[:12]}")
            rows = rows.observe(ids, F.max("id").alias("top"))
        writer = rows.write.mode(mode)
        if name in PARTITION_COLUMNS:
            writer = writer.partitionBy(PARTITION_COLUMNS[name])
        writer.parquet(path)
        top = ids.get.get("top") if ids else None
        if top is not None:
            self.fs.touch(f"{self.path(name)}/_ids/{top}")

    def prepared(self, name: str, write: str) -> DataFrame:
        """The rows of one prepared write."""
        return self._read_folders(name, self._written_folders(name, write))

    def switch(self, name: str, write: str, parts: list[str] | None = None) -> None:
        """Let a prepared write take the place of the partitions ``parts``, or of the whole table.

        A partition that the write doesn't hold ends up empty. The new list of
        live folders appears under its own name by one rename.
        """
        folders = self._written_folders(name, write)
        if parts is not None:
            named = lambda folder: folder.rsplit("/", 1)[-1] in parts
            folders = ([f for f in self.live_folders(name) if not named(f)]
                       + [f for f in folders if named(f)])
        self._set_live(name, folders)

    def _set_live(self, name: str, folders: list[str]) -> None:
        draft = f"{self.path(name)}/_draft-{uuid.uuid4().hex[:12]}"
        self.fs.touch(draft, "\n".join(folders))
        self.fs.mkdirs(f"{self.path(name)}/_live")
        self.fs.rename(draft, f"{self.path(name)}/_live/{len(self._lists(name)):012d}")

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        return coerce_types(df, STORED_TABLES[name])

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` (in the table's schema) to a fresh staging folder and read it back.

        The staged copy is a written table in the shared folder: it cuts the
        lineage, survives executor loss, and lets counts and validation run
        on exactly the rows that will be written.
        """
        path = self.staging_path(name)
        self.conform(name, df).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(STORED_TABLES[name]).parquet(path)

    def stage_frame(self, label: str, df: DataFrame) -> DataFrame:
        """Write any DataFrame to a fresh staging folder and read it back (cuts lineage)."""
        path = self.staging_path(label)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        if name in REPLACED_TABLES:
            added = self._written_folders(name, self.prepare(name, df))
            self._set_live(name, self.live_folders(name) + added)
            return
        # while this mark stands, the noted ids may lack those of a write that stopped
        unfinished = f"{self.path(name)}/_ids/{UNFINISHED}{uuid.uuid4().hex[:12]}"
        self.fs.touch(unfinished)
        self._write(name, df, self.path(name), "append")
        self.fs.delete_own(unfinished)

    def append_rows(self, name: str, df: DataFrame, now=None, id_order: list | None = None
                    ) -> None:
        """Append rows, filling omitted columns as the table's defaults do.

        Missing ``id`` gets rising ids above the stored maximum, a missing
        load or report time gets ``now`` (taken once on the driver), a
        missing version ``v1.0`` and a missing status ``pendiente``.
        """
        import datetime as _dt
        schema = STORED_TABLES[name]
        now = now or _dt.datetime.now()
        rows = df
        for column in schema.names:
            if column in rows.columns or column == "id":
                continue
            if column in TIME_COLUMNS:
                rows = rows.withColumn(column, F.lit(now).cast("timestamp_ntz"))
            elif column in COLUMN_DEFAULTS:
                rows = rows.withColumn(column, F.lit(COLUMN_DEFAULTS[column]))
            else:
                rows = rows.withColumn(column, F.lit(None))
        if "id" in schema.names and "id" not in df.columns:
            rows = assign_ids(rows, self.next_id(name), id_order)
        self.append(name, rows)

    def next_id(self, name: str) -> int:
        """An id above all stored ones: from the noted ids, or from the rows if a write stopped halfway."""
        folder = f"{self.path(name)}/_ids"
        noted = [path.rsplit("/", 1)[-1] for path in self.fs.list_files(folder)] if self.fs.exists(folder) else []
        if noted and not any(note.startswith(UNFINISHED) for note in noted):
            return max(map(int, noted)) + 1
        top = self.read(name).agg(F.max("id")).first()[0]
        return 0 if top is None else int(top) + 1

    def insert_if_absent(self, name: str, incoming: DataFrame, keys: list[str],
                         order_by: list | None = None, id_order: list | None = None) -> int:
        """Append rows whose key is not stored; first row per key (by ``order_by``) wins.

        When the table has an ``id`` column, new rows get ids above the
        stored maximum, rising in ``id_order``. The anti-join reads the
        table's files as listed before the write starts, so the rows being
        appended are never read back by the same job; the inserted count is
        observed during the write. Returns the rows inserted.
        """
        batch = incoming
        if order_by is not None:
            others = [c for c in batch.columns if c not in keys]
            first = F.min_by(F.struct(*others), F.struct(*order_by)).alias("_first")
            batch = batch.groupBy(*keys).agg(first).select(*keys, "_first.*")
        # cut the stored keys to the batch's first: the batch is small, the table may be huge
        stored_keys = self.read(name).select(*keys).join(batch.select(*keys), keys, "left_semi")
        new_rows = batch.join(stored_keys, keys, "left_anti")
        if "id" in STORED_TABLES[name].names:
            new_rows = assign_ids(new_rows, self.next_id(name), id_order or keys)
        observation = Observation(f"insert_{name}_{uuid.uuid4().hex[:8]}")
        self.append(name, new_rows.observe(observation, F.count(F.lit(1)).alias("n")))
        return int(observation.get.get("n", 0))

    def replace_month(self, batch: DataFrame, month: dt.date, deleted: int | None = None) -> int:
        """Replace the stored forecasts of exactly ``month`` with ``batch``.

        An empty batch leaves the month empty. Returns the rows deleted
        (counted here unless given).
        """
        if deleted is None:
            table = self.read("forecasts")
            deleted = table.where(F.col("month") == F.lit(month)).count()
        self.switch("forecasts", self.prepare("forecasts", batch), [month_partition(month)])
        return deleted

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``, all of them at once."""
        write = self.prepare(name, df)
        self.switch(name, write, [f.rsplit("/", 1)[-1] for f in self._written_folders(name, write)])

    def write_rejected(self, name: str, rows: DataFrame, reason) -> None:
        """Keep rejected input rows with their reason under ``rejected/<name>/``."""
        reason_col = F.lit(reason) if isinstance(reason, str) else reason
        path = f"{self.root}/rejected/{name}/{uuid.uuid4().hex[:12]}"
        rows.withColumn("reject_reason", reason_col).write.mode("errorifexists").parquet(path)

    def seed(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        self.switch(name, self.prepare(name, df))

    def seed_once(self, name: str, df: DataFrame) -> None:
        """Start a table from a stored snapshot, unless it has been written before."""
        if not self._lists(name):
            self.seed(name, df)

    def marker(self, *parts: str) -> str:
        return "/".join([self.root, "_progress", *parts])

    def done(self, *parts: str) -> bool:
        return self.fs.exists(self.marker(*parts))

    def mark_done(self, *parts: str, text: str = "") -> None:
        self.fs.touch(self.marker(*parts), text)

    def partition_values(self, name: str) -> list[str]:
        """Values of the table's partition column, from its folder names (no data read)."""
        prefix = f"{PARTITION_COLUMNS[name]}="
        folders = self.live_folders(name) if name in REPLACED_TABLES else self.fs.list_folders(self.path(name))
        parts = {folder.rsplit("/", 1)[-1] for folder in folders}
        return sorted(part[len(prefix):] for part in parts if part.startswith(prefix))

    def count(self, name: str) -> int:
        return self.read(name).count()


def assign_ids(df: DataFrame, start: int, order: list | None = None) -> DataFrame:
    """Give each row a unique ``id`` >= ``start``, rising in ``order`` when given.

    A global sort range-partitions the rows, so partition numbers follow the
    order; ``monotonically_increasing_id`` then rises with it across
    partitions. Ids have gaps, which the tables allow, and need no
    single-partition window. Without ``order`` no sort is done.
    """
    cols = [c for c in df.columns if c != "id"]
    ordered = df.orderBy(*order) if order else df
    return ordered.select((F.monotonically_increasing_id() + F.lit(start)).alias("id"), *cols)
