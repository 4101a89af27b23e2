"""Spoken-request statistics and table previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators.paging import window_of
from repolens.schemas import QUESTION_NAMES
from repolens.session import use_utc
from repolens.sources.tables import read_table


def requests_per_intent(requests: DataFrame) -> DataFrame:
    day = F.to_date("asked_at")
    return requests.groupBy(day.alias("day"), F.col("intent")).agg(
        F.count("*").alias("n_requests"),
        F.sum(F.when(F.col("transcript") == "", 1).otherwise(0)).cast("bigint").alias("n_empty_transcript"),
    ).withColumn("known", F.coalesce(F.col("intent").isin(*QUESTION_NAMES), F.lit(False))).select(
        "day", "intent", "known", "n_requests", "n_empty_transcript"
    )


def questions_per_intent_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day and detected intent, with failed recognitions."""
    use_utc(spark)
    return requests_per_intent(read_table(spark, root, "question_requests"))


QUESTIONS_PER_INTENT_DAILY_SQL = """
SELECT CAST(asked_at AS DATE) AS day, intent,
       coalesce(intent IN ('commits_in_last_hours', 'avg_commits_per_language', 'top_languages',
                           'latest_commit', 'most_active_repo'), false) AS known,
       count(*) AS n_requests, CAST(count(*) FILTER (WHERE transcript = '') AS BIGINT) AS n_empty_transcript
FROM question_requests GROUP BY ALL
"""


def preview(df: DataFrame, order_by: list[str], num_rows: int = 5, start_index: int = 0,
            columns: list[str] | None = None) -> DataFrame:
    """Rows ``start_index`` .. ``start_index + num_rows - 1`` in key order.

    Chosen columns keep table order; unknown names are ignored.
    """
    page = window_of(df, order_by, start_index, num_rows)
    if columns is not None:
        wanted = set(columns)
        page = page.select(*[c for c in df.columns if c in wanted])
    return page


def preview_table(spark: SparkSession, root: str, num_rows: int = 5, start_index: int = 0,
                  columns: list[str] | None = None) -> DataFrame:
    """A window of question_requests rows in request_id order."""
    use_utc(spark)
    return preview(read_table(spark, root, "question_requests"), ["request_id"], num_rows, start_index, columns)


PREVIEW_TABLE_SQL = "SELECT * FROM question_requests ORDER BY request_id LIMIT 5"
