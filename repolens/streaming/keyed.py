"""Catalog tables keyed by a column and kept current by micro-batches.

Rows are dealt into hash buckets, one table partition each. A micro-batch writes
new files only for the buckets whose keys it touches and then points their
partitions there, so a reader sees each bucket before or after the batch, and
reading needs no merge. Rows carry the last batch of their bucket: after a crash the
batch runs again and skips the buckets that it had finished.

Files of earlier bucket versions stay for readers that still use them. The rows of one
key are merged in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repolens.session import make_folder
from repolens.streaming.landing import BATCH_COL

BUCKET_COL = "bucket"
BUCKETS = 64


def create_keyed_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """An external table without rows, unless ``table`` exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {BATCH_COL} bigint, {BUCKET_COL} int) USING parquet "
              f"PARTITIONED BY ({BUCKET_COL}) LOCATION '{path}'")


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_batch(table: str, path: str, changes: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
                batch_id: int, buckets: int = BUCKETS) -> DataFrame:
    """Apply one micro-batch of ``changes`` to ``table``; returns the rows of the buckets it touches.

    ``merge`` takes the current rows and the changes of the same buckets, and returns all rows these buckets have
    afterwards. The number of buckets stays as it was when the table was created.
    """
    spark = changes.sparkSession
    changes = changes.withColumn(BUCKET_COL, bucket_of(key, buckets)).persist()
    # At most ``buckets`` numbers reach the driver, here and below.
    touched = sorted(r[0] for r in changes.select(BUCKET_COL).distinct().collect())
    current = spark.table(table).where(F.col(BUCKET_COL).isin(touched))
    finished = {r[0] for r in current.where(F.col(BATCH_COL) >= batch_id).select(BUCKET_COL).distinct().collect()}
    open_ = [b for b in touched if b not in finished]
    if open_:
        mine = F.col(BUCKET_COL).isin(open_)
        merged = merge(current.where(mine).drop(BATCH_COL, BUCKET_COL), changes.where(mine).drop(BUCKET_COL))
        names = [c for c in spark.table(table).columns if c not in (BATCH_COL, BUCKET_COL)]
        target = f"{path.rstrip('/')}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        (merged.select(*names, F.lit(batch_id).cast("bigint").alias(BATCH_COL), bucket_of(key, buckets).alias(BUCKET_COL))
         .repartition(BUCKET_COL).write.partitionBy(BUCKET_COL).parquet(target))
        places = {b: f"PARTITION ({BUCKET_COL}={b})" for b in open_}
        known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for b in open_:
            make_folder(spark, f"{target}/{BUCKET_COL}={b}")  # a bucket may have no rows left
        new = [f"{places[b]} LOCATION '{target}/{BUCKET_COL}={b}'" for b in open_ if f"{BUCKET_COL}={b}" not in known]
        if new:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
        for b in open_:
            if f"{BUCKET_COL}={b}" in known:
                spark.sql(f"ALTER TABLE {table} {places[b]} SET LOCATION '{target}/{BUCKET_COL}={b}'")
        spark.catalog.refreshTable(table)
    changes.unpersist()
    return spark.table(table).where(F.col(BUCKET_COL).isin(touched))
