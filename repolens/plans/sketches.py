"""Approximate aggregates with stated error bounds.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``)
with 2^14 buckets: a relative standard error near 0.8%, so a 5% bound is
six standard errors. Small groups stay in the sketch's coupon-list mode,
which is exact in practice; Spark's HLL++ would instead fall back to linear
counting, where one register collision in a group of ten is a 10% error. Quantiles use
Spark's Greenwald-Khanna summaries at accuracy 10,000 (rank error n/10,000).
Heavy hitters are counted exactly: a grouped count pre-aggregates in every
task and ships one row per repository, which is cheaper than a sketch
plus a verification pass and trivially within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.time import utc_date
from repolens.plans.common import author_of, dated_commits, repo_language_sizes, repo_rows, source

LG_K = 14
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = LG_K):
    """Estimated number of distinct non-null values of ``col`` (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def approx_commits_per_day(commits: DataFrame, lg_k: int = LG_K) -> DataFrame:
    rows = dated_commits(commits).select(utc_date("seconds").alias("day"), "commit")
    return rows.groupBy("day").agg(distinct_estimate("commit", lg_k).alias("approx_commits"))


def approx_distinct_commits_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct commits per UTC day (relative error well under 5%)."""
    return approx_commits_per_day(source(spark, root, "source_commits"))


APPROX_DISTINCT_COMMITS_PER_DAY_SQL = """
SELECT CAST(make_timestamp(author.date.seconds * 1000000) AS DATE) AS day, CAST(count(DISTINCT "commit") AS DOUBLE) AS approx_commits
FROM source_commits WHERE author.date.seconds IS NOT NULL GROUP BY ALL
"""


def approx_authors_per_repo(commits: DataFrame, lg_k: int = LG_K) -> DataFrame:
    rows = author_of(repo_rows(commits))
    return rows.groupBy(F.col("repo").alias("repo_name")).agg(
        distinct_estimate("author_norm", lg_k).alias("approx_authors")
    )


def approx_distinct_authors_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (normalised) authors per repository."""
    return approx_authors_per_repo(source(spark, root, "source_commits"))


def heavy_repos(commits: DataFrame, share: float = 0.01) -> DataFrame:
    rows = commits.select(F.explode("repo_name").alias("repo_name"))
    counts = rows.groupBy("repo_name").agg(F.count("*").alias("est_rows"))
    n = rows.count()  # the total N, one number
    return counts.where(F.col("est_rows") >= F.lit(share * n)).select(
        "repo_name", "est_rows", (F.col("est_rows") / F.lit(n)).alias("share")
    )


def approx_heavy_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories carrying at least 1% of all commit-repository rows."""
    return heavy_repos(source(spark, root, "source_commits"))


APPROX_HEAVY_REPOS_SQL = """
WITH r AS (SELECT unnest(repo_name) AS repo_name FROM source_commits), n AS (SELECT count(*) AS n FROM r)
SELECT repo_name, count(*) AS est_rows, count(*) / any_value(n.n) AS share FROM r, n GROUP BY repo_name
HAVING count(*) >= 0.01 * any_value(n.n)
"""


def size_quantiles(languages: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    sizes = repo_language_sizes(languages).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = sizes.groupBy(F.col("lang").alias("language")).agg(F.count("*").alias("n_values"), q.alias("q"))
    return agg.select(
        "language", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_language_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile repository size per language."""
    return size_quantiles(source(spark, root, "source_languages"))
