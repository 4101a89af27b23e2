"""Finding single commits in the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.plans.questions import newest_commit
from repolens.streaming.pipelines import flatten_commit_stream


def find_commit(rows: DataFrame, commit: str) -> DataFrame:
    """All rows with exactly this hash; the plain comparison reaches the Parquet reader, which skips by its filters."""
    return rows.where(F.col("commit") == F.lit(commit))


def find_landed_commit(spark: SparkSession, root: str, commit: str | None = None, folder: str | None = None,
                       database: str | None = None) -> DataFrame:
    """One commit's rows in ``commits_exploded``, by default the newest commit's.

    The table is landed first; with the ``folder`` and ``database`` of an earlier run only new messages are added.
    An unknown hash gives no rows.
    """
    landed = flatten_commit_stream(spark, root, folder=folder, database=database)
    if commit is None:
        newest = newest_commit(landed).first()
        commit = newest["commit"] if newest else ""
    return find_commit(landed, commit)
