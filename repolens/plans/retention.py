"""Whether newcomers to a repository come back in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions.time import RANGE_2022, RANGE_BACKFILL, filter_time_range, utc_day
from repolens.plans.common import author_of, repo_rows, source


def retention(commits: DataFrame, start=RANGE_BACKFILL[0], end=RANGE_2022[1]) -> DataFrame:
    """Contributors active again, by month of first commit and months since.

    A contributor is an author in one repository. Months are counted as numbers;
    a contributor has at most one entry per month of the range, however many commits.
    """
    day = utc_day("author.date.seconds")
    dated = filter_time_range(commits, "author.date.seconds", start, end).select(
        "repo_name", "author", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    named = author_of(dated).where(F.col("author_norm").isNotNull()).select("repo_name", "author_norm", "month")
    active = repo_rows(named).where(F.col("repo").isNotNull()).groupBy("author_norm", "repo").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    later = active.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count("*").alias("n_contributors"))
    # One row per pair of months: the range bounds this table.
    joined = F.max(F.when(F.col("month") == F.col("cohort"), F.col("n_contributors"))).over(Window.partitionBy("cohort"))
    return later.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        "n_contributors",
        (F.col("n_contributors") / joined).alias("share"),
    )


def contributor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of the contributors of all repositories, 2005 to 2022."""
    return retention(source(spark, root, "source_commits"))
