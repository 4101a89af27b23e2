"""Bringing the daily commit table up to date from later extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.plans.common import source
from repolens.plans.daily import DAILY_COLUMNS, build_daily_table, daily_rows
from repolens.session import job_database, run_dir
from repolens.sinks.tables import overwrite_partitions


def latest_extract(updates: DataFrame) -> DataFrame:
    """The row of each commit with the latest ``extracted_at``."""
    latest = updates.groupBy("commit").agg(F.max_by(F.struct("repo_name", "author"), "extracted_at").alias("row"))
    return latest.select("row.repo_name", "commit", "row.author")


def merge_daily(table: str, updates: DataFrame) -> list:
    """Replace the rows of all updated commits in ``table``; returns the days rewritten.

    A commit without an author date in the table's range is dropped. Days whose
    rows stay the same are not written, so a second merge of the same extracts
    writes nothing.
    """
    spark = updates.sparkSession
    fresh = daily_rows(latest_extract(updates))
    present = spark.read.table(table).select(*DAILY_COLUMNS)
    updated = updates.select("commit").distinct()
    replaced = present.join(updated, "commit", "left_semi")
    # Rows that are both replaced and fresh cancel out.
    changes = replaced.withColumn("n", F.lit(1)).unionByName(fresh.withColumn("n", F.lit(-1))).groupBy(
        *DAILY_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    # At most one entry per day of the table's range.
    days = sorted(r.author_day for r in changes.select("author_day").distinct().collect())
    if not days:
        return days
    merged = present.where(F.col("author_day").isin(days)).join(updated, "commit", "left_anti").unionByName(
        fresh.where(F.col("author_day").isin(days)))
    # A table can't be read and overwritten in one step.
    path = run_dir(spark, "merged-days")
    merged.select(*DAILY_COLUMNS).write.parquet(path)
    staged = spark.read.parquet(path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    overwrite_partitions(staged.repartitionByRange(parts, "author_day", "commit"), table)
    filled = {r.author_day for r in staged.select("author_day").distinct().collect()}
    for day in days:
        if day not in filled:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (author_day = DATE'{day}')")
    return days


def merge_commit_updates(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Merge all later extracts into the daily commit table, built first if ``database`` lacks it."""
    db = job_database(spark, "daily-merge", database)
    table = f"{db}.daily_commits"
    if not spark.catalog.tableExists(table):
        build_daily_table(spark, root, database=db)
    merge_daily(table, source(spark, root, "commit_updates"))
    return spark.read.table(table).select(*DAILY_COLUMNS)


MERGE_COMMIT_UPDATES_SQL = """
WITH u AS (SELECT "commit", arg_max(struct_pack(names := repo_name, author := author), extracted_at) AS x
           FROM commit_updates GROUP BY "commit"),
a AS (SELECT repo_name, "commit", author.name AS author_name, author.date.seconds AS s FROM source_commits
      WHERE "commit" NOT IN (SELECT "commit" FROM u)
      UNION ALL SELECT x.names, "commit", x.author.name, x.author.date.seconds FROM u)
SELECT repo_name, "commit", author_name, make_timestamp(s * 1000000) AS author_date,
       CAST(make_timestamp(s * 1000000) AS DATE) AS author_day
FROM a WHERE s BETWEEN 1640995200 AND 1669852800
"""
