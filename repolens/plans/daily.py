"""The slim daily commit table, its scan footprint, and commit paging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions.avro import encode_message, null_fields
from repolens.functions.time import RANGE_2022, RANGE_BACKFILL, filter_time_range, utc_date
from repolens.plans.common import source
from repolens.schemas import COMMIT
from repolens.operators.paging import number_rows, window_of
from repolens.session import job_database, run_dir
from repolens.sinks.topics import publish_topic

GIB = 1 << 30
DAILY_COLUMNS = ["repo_name", "commit", "author_name", "author_date", "author_day"]


# ---------------------------------------------------------------- daily table

def daily_rows(commits: DataFrame, start=RANGE_2022[0], end=RANGE_2022[1]) -> DataFrame:
    picked = filter_time_range(commits, "author.date.seconds", start, end)
    return picked.select(
        "repo_name",
        "commit",
        F.col("author.name").alias("author_name"),
        F.timestamp_seconds("author.date.seconds").alias("author_date"),
        utc_date("author.date.seconds").alias("author_day"),
    )


def write_daily_partitions(rows: DataFrame, table: str, partitions: int | None = None) -> None:
    """Create or replace ``table`` partitioned by ``author_day``.

    Rows are range-partitioned on (author_day, commit) first: each task
    writes a contiguous run of days, and a busy day is split over several
    tasks instead of landing in one.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(n, "author_day", "commit")
         .write.mode("overwrite").partitionBy("author_day").saveAsTable(table))


def build_daily_table(spark: SparkSession, root: str, start=RANGE_2022[0], end=RANGE_2022[1],
                      database: str | None = None) -> str:
    """Build ``daily_commits`` in ``database``, replacing what it held; returns the table's name."""
    db = job_database(spark, "daily", database)
    table = f"{db}.daily_commits"
    write_daily_partitions(daily_rows(source(spark, root, "source_commits"), start, end), table)
    return table


def build_daily_commit_table(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Create or replace the 2022 daily commit table and read it back."""
    return spark.read.table(build_daily_table(spark, root, database=database)).select(*DAILY_COLUMNS)


BUILD_DAILY_COMMIT_TABLE_SQL = """
SELECT repo_name, "commit", author.name AS author_name, make_timestamp(author.date.seconds * 1000000) AS author_date,
       CAST(make_timestamp(author.date.seconds * 1000000) AS DATE) AS author_day
FROM source_commits WHERE author.date.seconds BETWEEN 1640995200 AND 1669852800
"""


# ---------------------------------------------------------------- footprint

def partition_footprint(table: DataFrame, by: str, predicate: Column | None = None,
                        max_gb: float = 1) -> DataFrame:
    """Files, rows and bytes per value of the partition column ``by``.

    ``predicate`` should name the partition column so that Spark prunes
    partitions: excluded partitions are never listed or read. Byte counts
    are whole data files. ``within_budget`` compares the total with
    ``max_gb`` GiB and is the same on every row.
    """
    picked = table.where(predicate) if predicate is not None else table
    files = picked.select(
        by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).groupBy(by, "file", "size").agg(F.count("*").alias("rows"))
    parts = files.groupBy(by).agg(
        F.count("*").alias("n_files"), F.sum("rows").alias("n_rows"), F.sum("size").alias("n_bytes")
    )
    # One row per selected partition: the total is over that many rows.
    total = F.sum("n_bytes").over(Window.partitionBy())
    return parts.withColumn("within_budget", total <= F.lit(float(max_gb) * GIB)).select(
        by, "n_files", "n_rows", "n_bytes", "within_budget"
    )


def footprint(table: DataFrame, start_day: str, end_day: str, max_gb: float = 1) -> DataFrame:
    """Per ``author_day`` partition of the daily table inside a day range."""
    days = F.col("author_day").between(F.lit(start_day).cast("date"), F.lit(end_day).cast("date"))
    return partition_footprint(table, "author_day", days, max_gb)


def scan_footprint(spark: SparkSession, root: str, start_day: str = "2022-03-01",
                   end_day: str = "2022-03-31", max_gb: float = 1) -> DataFrame:
    """Per-partition files, rows and bytes of the daily table for a day range."""
    table = build_daily_table(spark, root)
    return footprint(spark.read.table(table), start_day, end_day, max_gb)


# ---------------------------------------------------------------- paging

def backfill_rows(commits: DataFrame, start=RANGE_BACKFILL[0], end=RANGE_BACKFILL[1]) -> DataFrame:
    picked = filter_time_range(commits, "author.date.seconds", start, end)
    return picked.select(
        "repo_name", "commit", F.col("author.name").alias("author_name"),
        F.col("author.date.seconds").alias("seconds"),
    )


def commit_page(spark: SparkSession, root: str, limit: int = 1000, offset: int = 0) -> DataFrame:
    """One page of backfill commits ordered by author time, then hash."""
    rows = backfill_rows(source(spark, root, "source_commits"))
    return window_of(rows, ["seconds", "commit"], offset, limit)


COMMIT_PAGE_SQL = """
SELECT repo_name, "commit", author.name AS author_name, author.date.seconds AS seconds FROM source_commits
WHERE author.date.seconds BETWEEN 1104537600 AND 1483142400 ORDER BY seconds, "commit" LIMIT 1000
"""


def paginate(rows: DataFrame, page_size: int = 1000) -> DataFrame:
    numbered = number_rows(rows, ["seconds", "commit"])
    return numbered.withColumn("page", F.floor((F.col("position") - 1) / F.lit(page_size)).cast("bigint"))


def backfill_commit_pages(spark: SparkSession, root: str, page_size: int = 1000,
                          topics_root: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Number the 2005-2016 backfill in pages and publish it in page order.

    Offsets follow the positions. Rows without a field that the topic's record needs
    keep their position; they go to the ``quarantine`` folder, with the names of those fields.
    """
    topics_root = topics_root or run_dir(spark, "topics")
    pages = paginate(backfill_rows(source(spark, root, "source_commits")), page_size)
    staged = pages.withColumn(
        "null_fields",
        null_fields(COMMIT, {"repo_names": F.col("repo_name"), "author": F.col("author_name"), "date": F.col("seconds")}),
    )
    path = run_dir(spark, "backfill-pages")
    staged.write.parquet(path)
    written = spark.read.parquet(path)
    written.where(F.size("null_fields") > 0).write.mode("append").parquet(quarantine or run_dir(spark, "backfill-quarantine"))
    publishable = written.where(F.size("null_fields") == 0).orderBy("position").withColumn(
        "value",
        encode_message(COMMIT, columns={"repo_names": F.col("repo_name"), "author": F.col("author_name"),
                                        "date": F.col("seconds")}),
    )
    publish_topic(publishable, "commits", topics_root=topics_root, order="position")
    return written.select("page", "position", "repo_name", "commit", "author_name", "seconds")


BACKFILL_COMMIT_PAGES_SQL = """
SELECT CAST((row_number() OVER (ORDER BY author.date.seconds, "commit") - 1) // 1000 AS BIGINT) AS page,
       row_number() OVER (ORDER BY author.date.seconds, "commit") AS position,
       repo_name, "commit", author.name AS author_name, author.date.seconds AS seconds
FROM source_commits WHERE author.date.seconds BETWEEN 1104537600 AND 1483142400
"""
