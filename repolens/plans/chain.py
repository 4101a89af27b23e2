"""The whole chain in one job: publish the sources, land the topics, answer by SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.functions.time import DEFAULT_AS_OF
from repolens.plans.ingest import ingest_commits, ingest_languages, ingest_repos
from repolens.plans.sql import run_sql
from repolens.session import job_database, run_dir
from repolens.streaming.pipelines import flatten_commit_stream, flatten_language_stream, land_repo_stream

# The five questions over the landed tables; one row per answer.
ANSWERS = """
WITH recent AS (
  SELECT DISTINCT repo_name, commit FROM commits_exploded
  WHERE date BETWEEN :as_of - 3600 * CAST(:hours AS BIGINT) AND :as_of),
has AS (SELECT DISTINCT repo_name, language FROM languages_exploded),
per_repo AS (SELECT repo_name, count(DISTINCT commit) AS n FROM commits_exploded GROUP BY repo_name),
averages AS (
  SELECT language, sum(coalesce(n, 0)) / count(*) AS average
  FROM has LEFT JOIN per_repo USING (repo_name) GROUP BY language),
top AS (
  SELECT language, count(DISTINCT commit) AS n FROM recent JOIN has USING (repo_name)
  GROUP BY language ORDER BY n DESC, language LIMIT :top_x),
busiest AS (SELECT repo_name, count(*) AS n FROM recent GROUP BY repo_name ORDER BY n DESC, repo_name LIMIT 1),
newest AS (SELECT commit, date FROM commits_exploded ORDER BY date DESC, commit LIMIT 1)
SELECT 'commits_in_last_hours' AS question, 1 AS rank, CAST(NULL AS STRING) AS subject,
       CAST(count(DISTINCT commit) AS DOUBLE) AS value FROM recent
UNION ALL
SELECT 'avg_commits_per_language', CAST(row_number() OVER (ORDER BY average DESC, language) AS INT), language,
       CAST(average AS DOUBLE) FROM averages
UNION ALL
SELECT 'top_languages', CAST(row_number() OVER (ORDER BY n DESC, language) AS INT), language, CAST(n AS DOUBLE) FROM top
UNION ALL
SELECT 'latest_commit', 1, commit, CAST(date AS DOUBLE) FROM newest
UNION ALL
SELECT 'most_active_repo', 1, repo_name, CAST(n AS DOUBLE) FROM busiest
"""


def source_to_answers(spark: SparkSession, root: str, hours: int = 24, top_x: int = 3, as_of: int = DEFAULT_AS_OF,
                      topics_root: str | None = None, folder: str | None = None,
                      database: str | None = None) -> DataFrame:
    """Publish the three source tables, land their topics as ``repos``,
    ``languages_exploded`` and ``commits_exploded``, and answer the five questions.

    Called again with the same topics, folder and database, it publishes the sources
    again and lands them beside the first copies, which changes no answer.
    """
    topics = topics_root or run_dir(spark, "topics")
    db = job_database(spark, "landed", database)
    folder = folder or run_dir(spark, "landing")
    for publish in (ingest_repos, ingest_languages, ingest_commits):
        publish(spark, root, topics_root=topics)
    for land in (land_repo_stream, flatten_language_stream, flatten_commit_stream):
        land(spark, topics, folder=folder, database=db)
    return run_sql(spark, root, ANSWERS, {"hours": hours, "top_x": top_x, "as_of": as_of}, database=db)
