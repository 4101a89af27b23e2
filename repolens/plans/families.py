"""Fork families: repositories connected through commits they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.graph import connected_components
from repolens.plans.common import repo_rows, source
from repolens.session import run_dir, work_dir


def families(commits: DataFrame) -> DataFrame:
    """repo_name, family (smallest name in its component), family_size.

    Each commit links its repositories as a star around its smallest one,
    which connects them with one edge per repository instead of one per pair.
    """
    pairs = repo_rows(commits).select("commit", "repo").distinct()
    hub = pairs.groupBy("commit").agg(F.min("repo").alias("hub"))
    edges = pairs.join(hub, "commit").where(F.col("repo") != F.col("hub")).select(
        F.col("repo").alias("a"), F.col("hub").alias("b")
    )
    roots = connected_components(edges)
    nodes = pairs.select(F.col("repo").alias("repo_name")).distinct()
    labelled = nodes.join(roots, nodes.repo_name == roots.node, "left").select(
        "repo_name", F.coalesce("root", "repo_name").alias("family")
    )
    sizes = labelled.groupBy("family").agg(F.count("*").alias("family_size"))
    return labelled.join(sizes, "family").select("repo_name", "family", "family_size")


def fork_families(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the repository-to-family table."""
    work_dir(spark)
    path = run_dir(spark, "fork-families")
    families(source(spark, root, "source_commits")).write.parquet(path)
    return spark.read.parquet(path)


def fork_reach(commits: DataFrame, repo_families: DataFrame) -> DataFrame:
    """Per author: distinct repositories and distinct fork families reached.

    ``repo_families`` is the repository-to-family table of :func:`families`.
    """
    from repolens.plans.common import author_of

    pairs = (
        author_of(repo_rows(commits))
        .where(F.col("author_norm").isNotNull())
        .select(F.col("author_norm").alias("author"), F.col("repo").alias("repo_name"))
        .distinct()
    )
    joined = pairs.join(repo_families.select("repo_name", "family"), "repo_name")
    n_repos = pairs.groupBy("author").agg(F.count("*").alias("n_repos"))
    n_families = joined.select("author", "family").distinct().groupBy("author").agg(F.count("*").alias("n_families"))
    return n_repos.join(n_families, "author").select("author", "n_repos", "n_families")


def author_fork_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many repositories and fork families each author's commits reach."""
    commits = source(spark, root, "source_commits")
    return fork_reach(commits, fork_families(spark, root))
