"""The five questions over the commit and language topics, and a batch
dispatcher that answers a whole table of spoken requests in one job.

Commit rows are valid commit frames, one row per ``repo_names`` element.
A repository has a language when any valid language frame for it has that
map key. Counts are of distinct hashes, so replays and forks never
inflate them. The period of a question is ``[as_of - 3600 * hours, as_of]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.functions.frames import valid_records
from repolens.functions.time import DEFAULT_AS_OF, last_hours
from repolens.schemas import COMMIT, LANGUAGE, QUESTION_NAMES
from repolens.session import use_utc, work_dir
from repolens.sinks.tables import stored
from repolens.sources.topics import read_topic


# ---------------------------------------------------------------- inputs

def commit_rows(messages: DataFrame) -> DataFrame:
    """repo_name, commit, author, date: valid commit frames, exploded."""
    rec = valid_records(messages.select("value"), COMMIT, keep_value=False)
    return rec.select(F.explode("repo_names").alias("repo_name"), "commit", "author", "date")


def language_rows(messages: DataFrame) -> DataFrame:
    """repo_name, language, language_size: valid language frames, exploded."""
    rec = valid_records(messages.select("value"), LANGUAGE, keep_value=False)
    return rec.select("repo_name", F.explode("languages").alias("language", "language_size"))


def topic_inputs(spark: SparkSession, root: str, languages: bool = True, materialize: bool = False):
    """Decoded commit (and language) rows.

    With ``materialize`` the rows are checkpointed once to the shared work
    folder, so that a job asking several questions decodes each frame once;
    a single question reads them lazily instead.
    """
    use_utc(spark)
    rows = commit_rows(read_topic(spark, "commits", root=root, stream=False))
    langs = language_rows(read_topic(spark, "languages", root=root, stream=False)) if languages else None
    if materialize:
        work_dir(spark)
        rows = rows.checkpoint()
        langs = langs.checkpoint() if langs is not None else None
    return rows, langs


def repo_language_set(langs: DataFrame) -> DataFrame:
    return langs.select("repo_name", "language").distinct()


# ---------------------------------------------------------------- questions

def count_recent_commits(rows: DataFrame, hours: int = 24, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    recent = rows.where(last_hours("date", hours, as_of))
    return recent.agg(F.count_distinct("commit").alias("n_commits"))


def commits_in_last_hours(spark: SparkSession, root: str, hours: int = 24,
                          as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Distinct commits authored in the last ``hours`` hours before ``as_of``."""
    rows, _ = topic_inputs(spark, root, languages=False)
    return count_recent_commits(rows, hours, as_of)


def per_repo_commits(rows: DataFrame) -> DataFrame:
    return rows.select("repo_name", "commit").distinct().groupBy("repo_name").agg(F.count("*").alias("n"))


def average_commits_per_language(rows: DataFrame, langs: DataFrame) -> DataFrame:
    has = repo_language_set(langs)
    joined = has.join(per_repo_commits(rows), "repo_name", "left")
    agg = joined.groupBy("language").agg(
        F.count("*").alias("n_repos"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_commits")
    )
    return agg.withColumn("avg_commits", F.col("n_commits") / F.col("n_repos"))


def avg_commits_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language: repositories using it, their summed commits and the average."""
    rows, langs = topic_inputs(spark, root)
    return average_commits_per_language(rows, langs)


def rank_languages(rows: DataFrame, langs: DataFrame, top_x: int = 3, hours: int = 24,
                   as_of: int = DEFAULT_AS_OF) -> DataFrame:
    recent = rows.where(last_hours("date", hours, as_of)).select("repo_name", "commit").distinct()
    hits = recent.join(repo_language_set(langs), "repo_name").select("language", "commit").distinct()
    counts = hits.groupBy("language").agg(F.count("*").alias("n_commits"))
    best = counts.orderBy(F.desc("n_commits"), F.asc("language")).limit(top_x)
    w = Window.orderBy(F.desc("n_commits"), F.asc("language"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "language", "n_commits")


def top_languages(spark: SparkSession, root: str, top_x: int = 3, hours: int = 24,
                  as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The top_x languages by distinct commits to their repositories in the period."""
    rows, langs = topic_inputs(spark, root)
    return rank_languages(rows, langs, top_x, hours, as_of)


def _latest_key(rows: DataFrame):
    return F.struct(
        F.bitwise_not("date").alias("k1"), F.col("commit").alias("k2"), F.col("author").alias("k3"),
        F.col("commit"), F.col("author"), F.col("date"),
    )


def newest_commit(rows: DataFrame) -> DataFrame:
    best = rows.agg(F.min(_latest_key(rows)).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.commit", "b.author", "b.date")


def latest_commit(spark: SparkSession, root: str) -> DataFrame:
    """The newest commit by author date (ties: smaller hash, then author)."""
    rows, _ = topic_inputs(spark, root, languages=False)
    return newest_commit(rows)


def busiest_repo(rows: DataFrame, hours: int = 24, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    recent = rows.where(last_hours("date", hours, as_of)).select("repo_name", "commit").distinct()
    counts = recent.groupBy("repo_name").agg(F.count("*").alias("n_commits"))
    return counts.orderBy(F.desc("n_commits"), F.asc("repo_name")).limit(1)


def most_active_repo(spark: SparkSession, root: str, hours: int = 24,
                     as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The repository with the most distinct commits in the period."""
    rows, _ = topic_inputs(spark, root, languages=False)
    return busiest_repo(rows, hours, as_of)


# ---------------------------------------------------------------- dispatch

_ANSWER_COLS = ["request_id", "status", "rank", "subject", "value"]


def _status_rows(reqs: DataFrame, status: str) -> DataFrame:
    return reqs.select(
        "request_id", F.lit(status).alias("status"), F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("subject"), F.lit(None).cast("double").alias("value"),
    )


def _ok(df: DataFrame, rank, subject, value) -> DataFrame:
    return df.select(
        "request_id", F.lit("ok").alias("status"), rank.cast("int").alias("rank"),
        subject.cast("string").alias("subject"), value.cast("double").alias("value"),
    )


# The time in which periods end is cut into slots: their number is a power of two, which
# bounds what every task is sent and what it holds, however many requests there are.
LEVELS = 12
SLOTS = 1 << LEVELS


def asked_rows(reqs: DataFrame, rows: DataFrame) -> DataFrame:
    """Only the rows between the start of the first period of ``reqs`` and the end of the last (two numbers, one job)."""
    first, last = reqs.agg(F.min(F.col("as_of") - F.col("hours").cast("bigint") * 3600), F.max("as_of")).first()
    return rows.where(F.lit(False) if first is None else F.col("date").between(first, last))


def presence_changes(reqs: DataFrame, rows: DataFrame, groups: list[str]) -> DataFrame:
    """``hours, *groups, at, delta``: how each group's number of distinct commits changes with the end of a period.

    A period of some length holds a commit while it ends between the commit's date and that length later.
    Overlapping stays of one commit are one. There are two changes at most per point and length
    that is asked for, however many requests there are.
    """
    lengths = reqs.select(F.col("hours"), (F.col("hours").cast("bigint") * 3600).alias("length")).distinct()
    keys = Window.partitionBy(*groups, "commit").orderBy("date")
    points = rows.select(*groups, "commit", "date").distinct().select(
        *groups, "date", F.lag("date").over(keys).alias("prev"), F.lead("date").over(keys).alias("next"))
    near = points.crossJoin(F.broadcast(lengths))
    comes = F.col("prev").isNull() | (F.col("prev") < F.col("date") - F.col("length"))
    goes = F.col("next").isNull() | (F.col("next") - F.col("length") > F.col("date"))
    changes = near.select("hours", *groups, F.explode(F.array(
        F.struct(F.col("date").alias("at"), comes.cast("int").alias("delta")),
        F.struct((F.col("date") + F.col("length") + 1).alias("at"), (-goes.cast("int")).alias("delta")))).alias("c"))
    return changes.select("hours", *groups, "c.at", "c.delta").where("delta != 0")


class PeriodEnds:
    """The times at which the periods of ``reqs`` end, in slots of equal length (one small job finds the bounds)."""

    def __init__(self, reqs: DataFrame):
        first, last = reqs.agg(F.min("as_of"), F.max("as_of")).first()
        self.reqs, self.first, self.last = reqs, first or 0, last or 0
        self.width = (self.last - self.first) // SLOTS + 1

    def slot(self, at: str) -> Column:
        """The slot of a time; all times before the first end are in slot 0."""
        return F.greatest(F.floor((F.col(at) - self.first) / self.width), F.lit(0).cast("bigint"))

    def slots(self) -> DataFrame:
        """``hours, slot, low, high, later``: the first and last end in a slot, and the first one after it.

        A slot without any has the next one as ``low`` and ``high``.
        """
        held = self.reqs.groupBy("hours", self.slot("as_of").alias("slot")).agg(F.min("as_of").alias("low"), F.max("as_of").alias("high"))
        numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(SLOTS - 1).cast("bigint"))
        every = self.reqs.select("hours").distinct().select("hours", F.explode(numbers).alias("slot"))
        after = Window.partitionBy("hours").orderBy("slot").rowsBetween(1, Window.unboundedFollowing)
        return every.join(held, ["hours", "slot"], "left").withColumn("later", F.min("low").over(after)).select(
            "hours", "slot", F.coalesce("low", "later").alias("low"), F.coalesce("high", "later").alias("high"), "later").where("low is not null")

    def changes(self, rows: DataFrame, groups: list[str]) -> DataFrame:
        """``hours, *groups, at, inner, delta``: the presence changes, moved to where they first show.

        That is the next end of a period. Changes that meet there are summed before they are shuffled.
        Only between the first and the last end in one slot does a change keep its own time (``inner``).
        """
        changes = presence_changes(self.reqs, rows, groups).where(F.col("at") <= self.last)
        placed = changes.withColumn("slot", self.slot("at")).join(F.broadcast(self.slots()), ["hours", "slot"])
        inner = (F.col("at") > F.col("low")) & (F.col("at") <= F.col("high"))
        moved = F.when(inner, F.col("at")).when(F.col("at") <= F.col("low"), F.col("low")).otherwise(F.col("later"))
        return placed.select("hours", *groups, moved.alias("at"), inner.alias("inner"), "delta").where("at is not null").groupBy(
            "hours", *groups, "at", "inner").agg(F.sum("delta").alias("delta")).where("delta != 0")


def period_counts(reqs: DataFrame, rows: DataFrame, groups: list[str]) -> DataFrame:
    """``request_id, *groups, n``: the distinct commits of each group in each request's period, if any.

    A count is the sum of all changes up to the period's end: those of earlier days as one
    number a day, those of the same day by a running sum.
    """
    # Read several times below, and small: at most one row per group and end of a period, or nearly so.
    changes = stored(PeriodEnds(reqs).changes(rows, groups).drop("inner"), "count-changes")
    asked = reqs.select("hours", F.col("as_of").alias("at")).distinct()
    if groups:
        asked = asked.join(changes.select("hours", *groups).distinct(), "hours")
    steps = changes.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("delta", F.lit(0).cast("bigint")).withColumn("asked", F.lit(True))).withColumn("day", F.floor(F.col("at") / 86400))
    key = ["hours", *groups]
    until = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy(*key, "day").agg(F.sum("delta").alias("delta")).select(
        *key, "day", F.coalesce(F.sum("delta").over(until), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    today = steps.withColumn("today", F.sum("delta").over(within)).where("asked")
    counts = today.join(days, [*key, "day"]).select(
        "hours", F.col("at").alias("as_of"), *groups, (F.col("earlier") + F.col("today")).alias("n")).where("n > 0")
    return reqs.select("request_id", "hours", "as_of").join(counts, ["hours", "as_of"]).drop("hours", "as_of")


def _shifted(value: Column, by: Column) -> Column:
    return F.call_function("shiftright", value, by)


def busiest_in_period(reqs: DataFrame, rows: DataFrame) -> DataFrame:
    """``request_id, repo_name, n``: the repository with the most distinct commits in each request's period.

    Between two changes a repository's count stays the same. The slots that it lasts through are
    put together from blocks of 1, 2, 4 and more slots, and each block keeps only its best count. A
    period's end looks into the blocks around it, and at counts that change within its slot.
    """
    ends = PeriodEnds(reqs)
    steps = Window.partitionBy("hours", "repo_name").orderBy("at")
    counts = ends.changes(rows, ["repo_name"]).select(
        "hours", "at", "inner", F.lead("at").over(steps).alias("until"), F.coalesce(F.lead("inner").over(steps), F.lit(False)).alias("until_inner"),
        F.struct((-F.sum("delta").over(steps)).alias("minus_n"), F.col("repo_name")).alias("best")).where("best.minus_n < 0")
    begin, end = F.col("begin"), F.col("end")
    lasting = counts.withColumn("begin", ends.slot("at") + F.col("inner").cast("int")).withColumn(
        "end", F.coalesce(F.when(F.col("until").isNotNull(), ends.slot("until")), F.lit(SLOTS)))
    never = F.lit(None).cast("bigint")

    def block(level: Column, number: Column, at: Column = never, until: Column = never) -> Column:
        return F.struct(level.cast("int").alias("level"), number.cast("bigint").alias("block"), at.alias("at"), until.alias("until"))

    def ends_of(level: Column) -> Column:
        left, right = -_shifted(-begin, level), _shifted(end, level)
        return F.array(F.when((left < right) & (left % 2 == 1), block(level, left)),
                       F.when((left < right) & (right % 2 == 1), block(level, right - 1)))

    blocks = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), ends_of))
    partly = F.array(F.when(F.col("inner"), block(F.lit(-1), ends.slot("at"), F.col("at"), F.col("until"))),
                     F.when(F.col("until_inner"), block(F.lit(-1), end, F.col("at"), F.col("until"))))
    best = lasting.select("hours", "best", F.explode(F.array_compact(F.concat(blocks, partly))).alias("b")).groupBy(
        "hours", "b.level", "b.block", "b.at", "b.until").agg(F.min("best").alias("best"))
    asked = reqs.select("hours", "as_of").distinct().select("hours", "as_of", ends.slot("as_of").alias("slot"), F.explode(
        F.sequence(F.lit(-1), F.lit(LEVELS))).alias("level")).withColumn("block", _shifted(F.col("slot"), F.greatest("level", F.lit(0))))
    found = asked.join(best, ["hours", "level", "block"]).where(
        "(at is null or at <= as_of) and (until is null or as_of < until)").groupBy("hours", "as_of").agg(F.min("best").alias("best"))
    return reqs.select("request_id", "hours", "as_of").join(found, ["hours", "as_of"]).select(
        "request_id", "best.repo_name", (-F.col("best.minus_n")).alias("n"))


def answer(requests: DataFrame, rows: DataFrame, langs: DataFrame) -> DataFrame:
    """Answer every request; see the module docstring for the questions.

    Output: request_id, status (ok, not_understood, missing_parameter), rank,
    subject and value. An empty or null intent gives no rows; an empty
    answer gives no rows.
    """
    reqs = requests.where(F.col("intent").isNotNull() & (F.col("intent") != ""))
    known = F.col("intent").isin(*QUESTION_NAMES)
    needs_period = F.col("intent").isin("commits_in_last_hours", "most_active_repo", "top_languages")
    missing = (
        (needs_period & (F.col("hours").isNull() | F.col("as_of").isNull() | (F.col("hours") < 1)))
        | ((F.col("intent") == "top_languages") & (F.col("top_x").isNull() | (F.col("top_x") < 1)))
    )
    unknown = _status_rows(reqs.where(~known), "not_understood")
    lacking = _status_rows(reqs.where(known & missing), "missing_parameter")
    good = reqs.where(known & ~missing).select("request_id", "intent", "hours", "top_x", "as_of")

    def of(name):
        return good.where(F.col("intent") == name)

    # commits_in_last_hours
    q1 = of("commits_in_last_hours")
    q1_counts = period_counts(q1, asked_rows(q1, rows), [])
    a1 = _ok(q1.join(q1_counts, "request_id", "left"), F.lit(1), F.lit(None), F.coalesce("n", F.lit(0)))

    # most_active_repo
    q5 = of("most_active_repo")
    best = busiest_in_period(q5, asked_rows(q5, rows))
    a5 = _ok(best, F.lit(1), F.col("repo_name"), F.col("n"))

    # top_languages: a commit counts once per language of its repositories
    q3 = of("top_languages")
    lang_rows = asked_rows(q3, rows).select("repo_name", "commit", "date").join(repo_language_set(langs), "repo_name")
    per_lang = period_counts(q3, lang_rows, ["language"])
    # A request's languages are few, so one window per request is small.
    w_lang = Window.partitionBy("request_id").orderBy(F.desc("n"), F.asc("language"))
    ranked = (
        per_lang.join(q3.select("request_id", "top_x"), "request_id")
        .withColumn("rank", F.row_number().over(w_lang))
        .where(F.col("rank") <= F.col("top_x"))
    )
    a3 = _ok(ranked, F.col("rank"), F.col("language"), F.col("n"))

    # latest_commit and avg_commits_per_language take no parameters: their
    # answers are computed once, keyed by intent, and joined to the requests
    # on it (one row, and one row per language).
    latest = newest_commit(rows).select(
        F.lit("latest_commit").alias("intent"), F.lit(1).alias("rank"),
        F.col("commit").alias("subject"), F.col("date").cast("double").alias("value"),
    )
    avg = average_commits_per_language(rows, langs)
    w = Window.orderBy(F.desc("avg_commits"), F.asc("language"))
    averages = avg.select(
        F.lit("avg_commits_per_language").alias("intent"), F.row_number().over(w).alias("rank"),
        F.col("language").alias("subject"), F.col("avg_commits").alias("value"),
    )
    fixed = good.select("request_id", "intent").join(latest.unionByName(averages), "intent")
    a24 = _ok(fixed, F.col("rank"), F.col("subject"), F.col("value"))

    out = unknown
    for part in (lacking, a1, a24, a3, a5):
        out = out.unionByName(part)
    return out.select(*_ANSWER_COLS)


def answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """Answer the whole spoken-request table in one call."""
    rows, langs = topic_inputs(spark, root, materialize=True)
    requests = spark.read.parquet(f"{root.rstrip('/')}/question_requests.parquet")
    return answer(requests, rows, langs)


def landed_answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """Answer the request table from landed tables, not from the topics.

    The commits and languages topics are first landed as the flat
    ``commits_exploded`` and ``languages_exploded`` catalog tables by their
    streaming pipelines; the questions then read those tables, which hold
    exactly the commit rows and language rows the questions are defined on.
    This is how a deployment answers many questions from one decode.
    """
    from repolens.streaming.pipelines import flatten_commit_stream, flatten_language_stream

    rows = flatten_commit_stream(spark, root)
    langs = flatten_language_stream(spark, root)
    requests = spark.read.parquet(f"{root.rstrip('/')}/question_requests.parquet")
    return answer(requests, rows, langs)
