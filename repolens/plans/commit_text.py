"""What commit texts say: subject conventions and the issues that commits close.

Both jobs read the commit source together with its later extracts, so a commit
may appear in several rows with different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.plans.common import repo_rows, source

CHANGE_TYPES = ("feat", "fix", "docs", "style", "refactor", "test", "chore")


def all_extracts(spark: SparkSession, root: str, *columns) -> DataFrame:
    """``columns`` of every row of the commit source and of its later extracts."""
    first = source(spark, root, "source_commits").select(*columns)
    return first.unionByName(source(spark, root, "commit_updates").select(*columns))


# ---------------------------------------------------------------- subjects

def follows_convention(subject: Column) -> Column:
    """Whether a subject starts with a change type, a colon, a space and some text."""
    return subject.rlike(rf"(?s)\A(?:{'|'.join(CHANGE_TYPES)}): .*\S")


def subject_conventions(commits: DataFrame) -> DataFrame:
    rows = repo_rows(commits.where(F.col("subject").isNotNull()).select(
        "repo_name", "commit", follows_convention(F.col("subject")).alias("follows")))
    per_commit = rows.where(F.col("repo").isNotNull()).groupBy("repo", "commit").agg(F.max("follows").alias("follows"))
    return per_commit.groupBy(F.col("repo").alias("repo_name")).agg(
        F.count("*").alias("n_commits"), F.count_if("follows").alias("n_following")
    ).withColumn("share", F.col("n_following") / F.col("n_commits"))


def commit_subject_conventions(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, the share of commits whose subject names its type of change."""
    return subject_conventions(all_extracts(spark, root, "repo_name", "commit", "subject"))


COMMIT_SUBJECT_CONVENTIONS_SQL = r"""
WITH a AS (SELECT repo_name, "commit", subject FROM source_commits
           UNION ALL SELECT repo_name, "commit", subject FROM commit_updates),
r AS (SELECT DISTINCT unnest(repo_name) AS repo_name, "commit",
             regexp_matches(subject, '(?s)^(feat|fix|docs|style|refactor|test|chore): .*\S') AS follows
      FROM a WHERE subject IS NOT NULL)
SELECT repo_name, count(DISTINCT "commit") AS n_commits,
       count(DISTINCT CASE WHEN follows THEN "commit" END) AS n_following,
       count(DISTINCT CASE WHEN follows THEN "commit" END) / count(DISTINCT "commit") AS share
FROM r WHERE repo_name IS NOT NULL GROUP BY repo_name
"""


# ---------------------------------------------------------------- issues

def closed_issues(message: Column) -> Column:
    """Numbers of the issues on a message's closing lines, such as ``Closes #123, #245``.

    The first line is the subject and closes nothing.
    """
    lines = F.transform(F.split(message, "\n", -1), lambda line: F.rtrim(line, F.lit(" \t\r")))
    # Everything after "Closes ", cut at the separators; one bad part spoils the line.
    parts = F.transform(
        F.filter(lines, lambda line, at: (at > 0) & line.startswith("Closes ")),
        lambda line: F.split(F.substring(line, F.lit(8), F.length(line)), ", ", -1),
    )
    closing = F.filter(parts, lambda issues: F.forall(issues, lambda i: i.rlike(r"\A#[0-9]{1,18}\z")))
    return F.array_distinct(F.transform(F.flatten(closing), lambda i: F.substring(i, F.lit(2), F.length(i)).cast("bigint")))


def issue_links(commits: DataFrame) -> DataFrame:
    """``repo_name, issue, n_commits, first_seconds, last_seconds`` from rows with
    ``repo_name, commit, message, seconds``."""
    rows = commits.where(F.col("message").contains("\nCloses #")).select(
        "repo_name", "commit", "seconds", F.explode(closed_issues(F.col("message"))).alias("issue"))
    per_commit = repo_rows(rows).where(F.col("repo").isNotNull()).groupBy("repo", "issue", "commit").agg(
        F.min("seconds").alias("first"), F.max("seconds").alias("last"))
    return per_commit.groupBy(F.col("repo").alias("repo_name"), "issue").agg(
        F.count("*").alias("n_commits"), F.min("first").alias("first_seconds"), F.max("last").alias("last_seconds"))


def issue_closing_commits(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and issue, how many commits close it, and when."""
    return issue_links(all_extracts(
        spark, root, "repo_name", "commit", "message", F.col("author.date.seconds").alias("seconds")))


ISSUE_CLOSING_COMMITS_SQL = r"""
WITH a AS (SELECT repo_name, "commit", message, author.date.seconds AS s FROM source_commits
           UNION ALL SELECT repo_name, "commit", message, author.date.seconds FROM commit_updates),
l AS (SELECT repo_name, "commit", s, unnest(string_split(message, chr(10))[2:]) AS line FROM a),
c AS (SELECT repo_name, "commit", s, unnest(regexp_extract_all(line, '#([0-9]+)', 1)) AS i FROM l
      WHERE regexp_full_match(line, 'Closes #[0-9]{1,18}(, #[0-9]{1,18})*[ \t\r]*')),
r AS (SELECT unnest(repo_name) AS repo_name, "commit", s, CAST(i AS BIGINT) AS issue FROM c)
SELECT repo_name, issue, count(DISTINCT "commit") AS n_commits, min(s) AS first_seconds, max(s) AS last_seconds
FROM r WHERE repo_name IS NOT NULL GROUP BY repo_name, issue
"""
