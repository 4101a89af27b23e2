"""Table readers.

Tables live as Parquet under a root folder, one dataset per name. Reads are
lazy: column pruning and filter pushdown reach the Parquet scan because the
plans built on top select and filter declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of table ``name`` under ``root``, from its first file.

    The schema is taken from the files once, up front: a stream has a fixed
    schema for its whole life.
    """
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file source watches folders or patterns. A pattern that only the table's own
    # path matches covers a single file as well as a folder, in any store.
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
