"""Writing tables: partitions of catalog tables, and results that a job reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repolens.session import run_dir

_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace those partitions of ``table`` that ``df`` has rows for; the others stay.

    Inserts into catalog tables ignore the writer's options, so the mode is set on
    the session for the time of the write.
    """
    conf = df.sparkSession.conf
    before = conf.get(_MODE)
    conf.set(_MODE, "dynamic")
    try:
        df.write.mode("overwrite").insertInto(table)
    finally:
        conf.set(_MODE, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back, which cuts its lineage."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
