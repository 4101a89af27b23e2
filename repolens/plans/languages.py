"""Language analytics over the nested language extract (``source_languages``).

A repository's languages are read with the extract's rules: within one
row a repeated name keeps its later entry, and across rows of the same
repository each language keeps its largest non-null size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions.time import utc_month_start
from repolens.plans.activity import _distinct_count, repo_set_pairs
from repolens.plans.common import dated_commits, repo_language_sizes, repo_rows, source

# DuckDB form of the per-repository sizes: later entry within a row, then
# the largest non-null size across rows.
LANGUAGE_SIZES_SQL = """
WITH e AS (SELECT repo_name, rid, x.name AS lang, x.bytes AS bytes, pos
           FROM (SELECT repo_name, row_number() OVER () AS rid, language FROM source_languages),
                LATERAL (SELECT unnest(language) AS x, generate_subscripts(language, 1) AS pos)),
l AS (SELECT repo_name, rid, lang, arg_max(bytes, pos) AS bytes FROM e WHERE lang IS NOT NULL GROUP BY ALL)
SELECT repo_name, lang, max(bytes) AS size FROM l GROUP BY ALL
"""


def dominant_language(languages: DataFrame) -> DataFrame:
    sizes = repo_language_sizes(languages).where(F.col("size").isNotNull())
    best = sizes.groupBy("repo_name").agg(
        F.min(F.struct(F.bitwise_not("size").alias("k"), F.col("lang"), F.col("size"))).alias("b"),
        F.sum("size").alias("total_bytes"),
    )
    return best.select(
        "repo_name",
        F.col("b.lang").alias("language"),
        F.col("b.size").alias("language_bytes"),
        "total_bytes",
        F.when(F.col("total_bytes") != 0, F.col("b.size") / F.col("total_bytes")).alias("share"),
    )


def dominant_language_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's largest language and its share of the repository's bytes."""
    return dominant_language(source(spark, root, "source_languages"))


DOMINANT_LANGUAGE_PER_REPO_SQL = f"""
WITH s AS ({LANGUAGE_SIZES_SQL}), v AS (SELECT * FROM s WHERE size IS NOT NULL)
SELECT repo_name, arg_min(lang, (-size, lang)) AS language, max(size) AS language_bytes,
       CAST(sum(size) AS BIGINT) AS total_bytes,
       CASE WHEN sum(size) <> 0 THEN max(size) / sum(size) END AS share
FROM v GROUP BY repo_name
"""


def byte_totals(languages: DataFrame) -> DataFrame:
    sizes = repo_language_sizes(languages)
    return sizes.groupBy(F.col("lang").alias("language")).agg(
        F.count("*").alias("n_repos"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
    )


def language_byte_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per language: repositories using it, their total and largest byte counts."""
    return byte_totals(source(spark, root, "source_languages"))


LANGUAGE_BYTE_TOTALS_SQL = f"""
WITH s AS ({LANGUAGE_SIZES_SQL})
SELECT lang AS language, count(*) AS n_repos, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes, max(size) AS max_bytes
FROM s GROUP BY lang
"""


def repo_languages(languages: DataFrame) -> DataFrame:
    """Distinct (repo_name, lang): every name any row of the repository gives."""
    return (
        languages.select("repo_name", F.explode("language").alias("e"))
        .select("repo_name", F.col("e.name").alias("lang"))
        .where(F.col("lang").isNotNull())
        .distinct()
    )


def cooccurrence(languages: DataFrame) -> DataFrame:
    return repo_set_pairs(repo_languages(languages), "repo_name", "lang", "language_a", "language_b", "n_repos")


def language_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Repositories in which each pair of languages occurs together."""
    return cooccurrence(source(spark, root, "source_languages"))


LANGUAGE_COOCCURRENCE_SQL = """
WITH p AS (SELECT DISTINCT repo_name, x.name AS lang FROM (SELECT repo_name, unnest(language) AS x FROM source_languages))
SELECT a.lang AS language_a, b.lang AS language_b, count(*) AS n_repos
FROM p a JOIN p b ON a.repo_name = b.repo_name AND a.lang < b.lang GROUP BY ALL
"""


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group, as ``rank``.

    Ranking runs first within (group, hash bucket) and then over the at most
    ``k * buckets`` survivors per group, so a group holding a large share of
    all rows is not sorted in one task.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*[c for c in df.columns if c != group]), F.lit(buckets)))
    w1 = Window.partitionBy(group, "_bucket").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    return (
        pre.withColumn("rank", F.row_number().over(w2).cast("int"))
        .where(F.col("rank") <= k)
        .drop("_bucket", "_r")
    )


def repo_commit_counts(commits: DataFrame) -> DataFrame:
    return _distinct_count(repo_rows(commits), ["repo"], "commit", "n_commits").withColumnRenamed("repo", "repo_name")


def top_repos_by_language(languages: DataFrame, commits: DataFrame, k: int = 3) -> DataFrame:
    counts = repo_commit_counts(commits)
    joined = repo_languages(languages).join(counts, "repo_name")
    ranked = top_k_per_group(
        joined.select(F.col("lang").alias("language"), "repo_name", "n_commits"),
        "language",
        [F.desc("n_commits"), F.asc("repo_name")],
        k,
    )
    return ranked.select("language", "rank", "repo_name", "n_commits")


def top_repos_per_language(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """For each language, the three repositories using it with the most commits."""
    return top_repos_by_language(
        source(spark, root, "source_languages"), source(spark, root, "source_commits"), k
    )


TOP_REPOS_PER_LANGUAGE_SQL = """
WITH l AS (SELECT DISTINCT repo_name, x.name AS lang FROM (SELECT repo_name, unnest(language) AS x FROM source_languages)),
c AS (SELECT r AS repo_name, count(DISTINCT "commit") AS n_commits FROM (SELECT "commit", unnest(repo_name) AS r FROM source_commits) GROUP BY ALL),
j AS (SELECT l.lang AS language, repo_name, n_commits,
             row_number() OVER (PARTITION BY l.lang ORDER BY n_commits DESC, repo_name) AS rk FROM l JOIN c USING (repo_name))
SELECT language, CAST(rk AS INTEGER) AS rank, repo_name, n_commits FROM j WHERE rk <= 3
"""


def monthly_language_activity(languages: DataFrame, commits: DataFrame) -> DataFrame:
    rows = (
        repo_rows(dated_commits(commits))
        .select(F.col("repo").alias("repo_name"), utc_month_start("seconds").alias("month"), "commit")
        .distinct()
    )
    hits = rows.join(repo_languages(languages), "repo_name").select("month", F.col("lang").alias("language"), "commit")
    return _distinct_count(hits, ["month", "language"], "commit", "n_commits")


def language_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per month and language: distinct commits in repositories using the language."""
    return monthly_language_activity(
        source(spark, root, "source_languages"), source(spark, root, "source_commits")
    )


LANGUAGE_MONTHLY_ACTIVITY_SQL = """
WITH l AS (SELECT DISTINCT repo_name, x.name AS lang FROM (SELECT repo_name, unnest(language) AS x FROM source_languages)),
c AS (SELECT DISTINCT unnest(repo_name) AS repo_name, CAST(date_trunc('month', make_timestamp(author.date.seconds * 1000000)) AS DATE) AS month, "commit"
      FROM source_commits WHERE author.date.seconds IS NOT NULL)
SELECT month, lang AS language, count(DISTINCT "commit") AS n_commits FROM c JOIN l USING (repo_name) GROUP BY ALL
"""
