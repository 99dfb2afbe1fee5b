"""Reading a raw table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.storage import FileSystem
from shelfcast.sources.tables import table_path


def stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet files at ``path`` (one file or a folder of files).

    The schema is taken from the files present at start, so no inference
    runs per batch. A single file is streamed from its folder with a name
    filter, because the file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = FileSystem(spark)
    if fs.is_dir(path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, table_path(folder, name), max_files_per_trigger)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
