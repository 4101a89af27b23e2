"""Ad-hoc SQL over the source tables and any landed tables, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.session import use_utc
from repolens.sources.tables import read_table

SOURCE_TABLES = ("source_repos", "source_languages", "source_commits")

# Default statement: watchers and distinct commits per listed repository.
DEFAULT_STATEMENT = """
SELECT r.repo_name, max(r.watch_count) AS watch_count, count(DISTINCT c.commit) AS n_commits
FROM source_repos r
LEFT JOIN (SELECT commit, explode(array_distinct(repo_name)) AS repo_name FROM source_commits) c
  ON c.repo_name = r.repo_name
GROUP BY r.repo_name
"""


def register_tables(spark: SparkSession, root: str, names=SOURCE_TABLES) -> None:
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def register_landed(spark: SparkSession, database: str) -> None:
    """Every table that streams or jobs keep in ``database``, by its own name."""
    for table in spark.catalog.listTables(database):
        if not table.isTemporary:
            spark.read.table(f"`{database}`.`{table.name}`").createOrReplaceTempView(table.name)


def run_sql(spark: SparkSession, root: str, statement: str = DEFAULT_STATEMENT,
            args: dict | None = None, database: str | None = None) -> DataFrame:
    """Register the source tables, and the landed tables of ``database``, under
    their names and run ``statement``.

    Named parameters (``:name``) are bound from ``args`` by Spark, never by
    string formatting.
    """
    use_utc(spark)
    register_tables(spark, root)
    if database is not None:
        register_landed(spark, database)
    return spark.sql(statement, args=args) if args else spark.sql(statement)


RUN_SQL_SQL = """
SELECT r.repo_name, max(r.watch_count) AS watch_count, count(DISTINCT c."commit") AS n_commits
FROM source_repos r
LEFT JOIN (SELECT "commit", unnest(list_distinct(repo_name)) AS repo_name FROM source_commits) c
  ON c.repo_name = r.repo_name
GROUP BY r.repo_name
"""
