"""Exactly-once landing helpers for micro-batches.

A ``foreachBatch`` writer that appends could write a batch twice if the
query fails after writing but before committing its offsets. Writers here
instead overwrite a partition named by the batch id, so replaying a batch
replaces its own output and never duplicates it.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from repolens.session import path_exists, rename_folder
from repolens.sinks.tables import overwrite_partitions

BATCH_COL = "batch_id"
FAILFAST = "FAILFAST"
PERMISSIVE = "PERMISSIVE"


class BrokenFrameError(RuntimeError):
    """Raised by a fail-fast pipeline at the first broken frame."""


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (off-heap, spilled to local
    disk, snapshotted to the checkpoint) unless the session chose a store.

    A query records its provider in its checkpoint, so this never changes
    the store of a query that already ran.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` or ``once`` trigger."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def start_batches(sdf: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = sdf.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing a replayed batch."""
    (df.write.mode("overwrite").format(fmt).options(**(options or {}))
       .save(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"))


def create_batch_table(spark: SparkSession, table: str, schema: T.StructType, path: str, lookup: str | None = None) -> None:
    """An external Parquet table over ``path`` partitioned by batch id.

    Its files hold a Bloom filter of the column ``lookup``, so that a search for one
    value skips the row groups without it.
    """
    options = f"OPTIONS ('parquet.bloom.filter.enabled#{lookup}' 'true') " if lookup else ""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, {BATCH_COL} bigint) USING parquet {options}"
        f"PARTITIONED BY ({BATCH_COL}) LOCATION '{path}'"
    )


def insert_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Insert one micro-batch into a batch-partitioned table, idempotently."""
    overwrite_partitions(df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")), table)


def create_folder_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """An external Parquet table of all files below ``path``, however its folders are arranged."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {BATCH_COL} bigint) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")


def table_location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def add_batch_folder(df: DataFrame, table: str, batch_id: int, options: dict | None = None) -> None:
    """Add one micro-batch to a folder table: its files appear together, and a replayed batch adds nothing."""
    spark = df.sparkSession
    folder = table_location(spark, table)
    if path_exists(spark, f"{folder}/batch-{batch_id}"):
        return
    # Readers ignore folders whose name begins with an underscore.
    staged = f"{folder}/_batch-{batch_id}-{uuid.uuid4().hex[:8]}"
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.options(**(options or {})).parquet(staged)
    rename_folder(spark, staged, f"{folder}/batch-{batch_id}")
    spark.catalog.refreshTable(table)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All landed batches under ``path`` (empty when none landed yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def current_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Latest row per key of a keyed change table (highest batch id wins)."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
