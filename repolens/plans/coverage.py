"""Cross-checks of the three extracts: which repositories each one knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.plans.common import repo_rows, source
from repolens.plans.languages import repo_commit_counts


def coverage(repos: DataFrame, languages: DataFrame, commits: DataFrame) -> DataFrame:
    listed = repos.groupBy("repo_name").agg(F.max("watch_count").alias("watch_count")).withColumn(
        "in_repos", F.lit(True)
    )
    langs = languages.select("repo_name").distinct().withColumn("in_languages", F.lit(True))
    counts = repo_commit_counts(commits)
    names = (
        repos.select("repo_name")
        .union(languages.select("repo_name"))
        .union(repo_rows(commits).select(F.col("repo").alias("repo_name")))
        .distinct()
    )
    return (
        names.join(listed, "repo_name", "left")
        .join(langs, "repo_name", "left")
        .join(counts, "repo_name", "left")
        .select(
            "repo_name",
            F.coalesce("in_repos", F.lit(False)).alias("in_repos"),
            F.coalesce("in_languages", F.lit(False)).alias("in_languages"),
            F.coalesce("n_commits", F.lit(0)).cast("bigint").alias("n_commits"),
            "watch_count",
        )
    )


def repository_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every repository name: listed?, has languages?, commits, watchers."""
    return coverage(
        source(spark, root, "source_repos"),
        source(spark, root, "source_languages"),
        source(spark, root, "source_commits"),
    )


REPOSITORY_COVERAGE_SQL = """
WITH c AS (SELECT r AS repo_name, count(DISTINCT "commit") AS n FROM (SELECT "commit", unnest(repo_name) AS r FROM source_commits) GROUP BY ALL),
n AS (SELECT repo_name FROM source_repos UNION SELECT repo_name FROM source_languages UNION SELECT repo_name FROM c),
w AS (SELECT repo_name, max(watch_count) AS watch_count FROM source_repos GROUP BY ALL)
SELECT n.repo_name,
       n.repo_name IN (SELECT repo_name FROM source_repos) AS in_repos,
       n.repo_name IN (SELECT repo_name FROM source_languages) AS in_languages,
       coalesce(c.n, 0) AS n_commits, w.watch_count
FROM n LEFT JOIN c USING (repo_name) LEFT JOIN w USING (repo_name)
"""


def case_collisions(repos: DataFrame, languages: DataFrame, commits: DataFrame) -> DataFrame:
    names = (
        repos.select("repo_name")
        .union(languages.select("repo_name"))
        .union(commits.select(F.explode("repo_name").alias("repo_name")))
        .where(F.col("repo_name").isNotNull())
        .distinct()
    )
    grouped = names.groupBy(F.lower("repo_name").alias("lower_name")).agg(
        F.sort_array(F.collect_list("repo_name")).alias("names")
    )
    return grouped.withColumn("n_names", F.size("names")).where(F.col("n_names") >= 2)


def repo_name_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Repository names that differ only in letter case across the sources."""
    return case_collisions(
        source(spark, root, "source_repos"),
        source(spark, root, "source_languages"),
        source(spark, root, "source_commits"),
    )


REPO_NAME_CASE_COLLISIONS_SQL = """
WITH n AS (SELECT repo_name FROM source_repos UNION SELECT repo_name FROM source_languages
           UNION SELECT unnest(repo_name) FROM source_commits)
SELECT lower(repo_name) AS lower_name, list_sort(list(repo_name)) AS names, CAST(count(*) AS INTEGER) AS n_names
FROM n WHERE repo_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""
