"""Commit activity over the nested commit extract (``source_commits``).

Each plan aggregates with partial (map-side) aggregation before its
shuffle, so a hot repository or author is pre-combined in every task.
Distinct counts are computed as a dedup of (group, value) pairs followed
by a count, which splits a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from repolens.functions.time import iso_weekday, unix_day, utc_date, utc_hour, utc_month_start
from repolens.plans.common import author_of, dated_commits, repo_rows, source
from repolens.schemas import INT32_MAX
from repolens.sinks.tables import stored

# DuckDB expressions shared by the oracle queries below: the UTC day of
# author seconds and the normalised author (trimmed, NFC, empty as null).
_DAY = "CAST(make_timestamp(author.date.seconds * 1000000) AS DATE)"
_AUTHOR = (
    "nullif(nfc_normalize(trim(author.name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '')"
)


def _distinct_count(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    return (
        df.where(F.col(value).isNotNull())
        .select(*keys, value)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias(out))
    )


def _tagged(tag: int):
    return lambda v: F.struct(F.lit(tag).alias("t"), v.cast("string").alias("v"))


def distinct_counts(df: DataFrame, keys: list[str], values: dict, span: str | None = None) -> DataFrame:
    """Per key, the number of distinct non-null values of several columns in
    one pass over ``df``.

    ``values`` maps an output name to an array column of that row's values
    (a scalar wrapped with ``F.array``). Every row emits its values tagged by
    output, one dedup on (key, tag, value) follows, then one count per tag:
    one scan instead of one per count, and a key with many values is still
    spread by value. ``span`` adds ``first_<span>`` and ``last_<span>``.
    """
    names = list(values)
    items = F.flatten(F.array(*[
        F.transform(F.coalesce(values[n], F.array().cast("array<string>")), _tagged(i)) for i, n in enumerate(names)
    ]))
    extra = [span] if span else []
    rows = df.select(*keys, *extra, F.explode(items).alias("it")).where(F.col("it.v").isNotNull())
    per_item = [F.min(span).alias("lo"), F.max(span).alias("hi")] if span else [F.count("*").alias("_n")]
    dedup = rows.groupBy(*keys, F.col("it.t").alias("t"), F.col("it.v").alias("v")).agg(*per_item)
    outs = [F.sum((F.col("t") == i).cast("long")).alias(n) for i, n in enumerate(names)]
    if span:
        outs += [F.min("lo").alias(f"first_{span}"), F.max("hi").alias(f"last_{span}")]
    return dedup.groupBy(*keys).agg(*outs)


# ---------------------------------------------------------------- per day

def daily_commit_activity(commits: DataFrame) -> DataFrame:
    rows = author_of(dated_commits(commits)).withColumn("day", utc_date("seconds"))
    return distinct_counts(rows, ["day"], {
        "n_commits": F.array("commit"),
        "n_authors": F.array("author_norm"),
        "n_repos": F.col("repo_name"),
    })


def commits_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits, authors and repositories per UTC day of author time."""
    return daily_commit_activity(source(spark, root, "source_commits"))


COMMITS_PER_DAY_SQL = f"""
WITH r AS (SELECT {_DAY} AS day, "commit", {_AUTHOR} AS author, repo_name
           FROM source_commits WHERE author.date.seconds IS NOT NULL)
SELECT day, count(DISTINCT "commit") AS n_commits, count(DISTINCT author) AS n_authors,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(r2.repo_name) AS x FROM r r2 WHERE r2.day = r.day)) AS n_repos
FROM r GROUP BY day
"""


# ---------------------------------------------------------------- authors

def rank_authors(commits: DataFrame, top: int = 10) -> DataFrame:
    rows = author_of(commits).where(F.col("author_norm").isNotNull())
    ranked = distinct_counts(rows, ["author_norm"], {
        "n_commits": F.array("commit"),
        "n_repos": F.col("repo_name"),
    }).withColumnRenamed("author_norm", "author")
    # A top-k: each task keeps its best ``top`` rows before the final merge.
    best = ranked.orderBy(F.desc("n_commits"), F.asc("author")).limit(top)
    w = Window.orderBy(F.desc("n_commits"), F.asc("author"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "author", "n_commits", "n_repos")


def top_authors(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten authors with the most distinct commits and their repository counts."""
    return rank_authors(source(spark, root, "source_commits"), top)


TOP_AUTHORS_SQL = f"""
WITH r AS (SELECT {_AUTHOR} AS author, "commit", repo_name FROM source_commits),
a AS (SELECT author, count(DISTINCT "commit") AS n_commits FROM r WHERE author IS NOT NULL GROUP BY author),
b AS (SELECT author, count(DISTINCT x) AS n_repos FROM (SELECT author, unnest(repo_name) AS x FROM r WHERE author IS NOT NULL) GROUP BY author)
SELECT CAST(row_number() OVER (ORDER BY n_commits DESC, a.author) AS INTEGER) AS rank, a.author, n_commits,
       coalesce(n_repos, 0) AS n_repos
FROM a LEFT JOIN b USING (author) ORDER BY n_commits DESC, a.author LIMIT 10
"""


def monthly_author_activity(commits: DataFrame) -> DataFrame:
    rows = author_of(dated_commits(commits)).where(F.col("author_norm").isNotNull())
    rows = rows.withColumn("month", utc_month_start("seconds"))
    counts = distinct_counts(rows, ["author_norm", "month"], {
        "n_commits": F.array("commit"),
        "n_repos": F.col("repo_name"),
    }, span="seconds")
    return counts.select(
        F.col("author_norm").alias("author"), "month", "n_commits", "n_repos",
        "first_seconds", "last_seconds",
    )


def author_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author and month: distinct commits and repositories, first and last time."""
    return monthly_author_activity(source(spark, root, "source_commits"))


AUTHOR_MONTHLY_ACTIVITY_SQL = f"""
WITH r AS (SELECT {_AUTHOR} AS author, date_trunc('month', {_DAY}) AS month, "commit", repo_name,
                  author.date.seconds AS s
           FROM source_commits WHERE author.date.seconds IS NOT NULL),
f AS (SELECT * FROM r WHERE author IS NOT NULL),
a AS (SELECT author, month, count(DISTINCT "commit") AS n_commits, min(s) AS first_seconds, max(s) AS last_seconds
      FROM f GROUP BY ALL),
b AS (SELECT author, month, count(DISTINCT x) AS n_repos FROM (SELECT author, month, unnest(repo_name) AS x FROM f) GROUP BY ALL)
SELECT a.author, CAST(a.month AS DATE) AS month, n_commits, coalesce(n_repos, 0) AS n_repos, first_seconds, last_seconds
FROM a LEFT JOIN b USING (author, month)
"""


# ---------------------------------------------------------------- repositories

def repository_span(commits: DataFrame) -> DataFrame:
    rows = author_of(repo_rows(commits)).withColumn("seconds", F.col("author.date.seconds"))
    counts = distinct_counts(rows, ["repo"], {
        "n_commits": F.array("commit"),
        "n_authors": F.array("author_norm"),
    }, span="seconds")
    return counts.select(
        F.col("repo").alias("repo_name"), "n_commits", "first_seconds", "last_seconds", "n_authors"
    )


def repo_commit_span(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: distinct commits and authors, first and last author time."""
    return repository_span(source(spark, root, "source_commits"))


REPO_COMMIT_SPAN_SQL = f"""
WITH r AS (SELECT unnest(list_distinct(repo_name)) AS repo_name, "commit", {_AUTHOR} AS author,
                  author.date.seconds AS s FROM source_commits)
SELECT repo_name, count(DISTINCT "commit") AS n_commits, min(s) AS first_seconds, max(s) AS last_seconds,
       count(DISTINCT author) AS n_authors
FROM r GROUP BY repo_name
"""


def newest_commit_per_repo(commits: DataFrame) -> DataFrame:
    rows = repo_rows(dated_commits(commits)).select(
        "repo", "seconds", "commit", F.col("author.name").alias("author_name")
    )
    # Smallest key wins: latest time (bitwise not reverses order without
    # overflow), then smaller hash, then smaller name with nulls last.
    key = F.struct(
        F.bitwise_not(F.col("seconds")).alias("k1"),
        F.col("commit").alias("k2"),
        F.col("author_name").isNull().alias("k3"),
        F.col("author_name").alias("k4"),
    )
    best = rows.groupBy("repo").agg(F.min(F.struct(key.alias("key"), "commit", "author_name", "seconds")).alias("b"))
    return best.select(
        F.col("repo").alias("repo_name"),
        F.col("b.commit").alias("commit"),
        F.col("b.author_name").alias("author_name"),
        F.col("b.seconds").alias("seconds"),
    )


def latest_commit_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """For every repository, its newest commit by author time."""
    return newest_commit_per_repo(source(spark, root, "source_commits"))


LATEST_COMMIT_PER_REPO_SQL = """
WITH r AS (SELECT unnest(list_distinct(repo_name)) AS repo_name, "commit", author.name AS author_name,
                  author.date.seconds AS seconds FROM source_commits WHERE author.date.seconds IS NOT NULL)
SELECT repo_name, "commit", author_name, seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY seconds DESC, "commit",
                                author_name NULLS LAST) AS rn FROM r) WHERE rn = 1
"""


def weekday_hour_histogram(commits: DataFrame) -> DataFrame:
    rows = dated_commits(commits).select(
        iso_weekday("seconds").alias("weekday"), utc_hour("seconds").alias("hour"), "commit"
    )
    return _distinct_count(rows, ["weekday", "hour"], "commit", "n_commits")


def commit_hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits by UTC weekday (Monday 1) and hour of author time."""
    return weekday_hour_histogram(source(spark, root, "source_commits"))


COMMIT_HOUR_HISTOGRAM_SQL = """
WITH r AS (SELECT make_timestamp(author.date.seconds * 1000000) AS t, "commit" FROM source_commits
           WHERE author.date.seconds IS NOT NULL)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(DISTINCT "commit") AS n_commits
FROM r GROUP BY ALL
"""


def rolling_repo_commits(commits: DataFrame, days: int = 7) -> DataFrame:
    """Distinct hashes per repository on each active day and over the
    ``days`` days ending then.

    A hash with active days ... < p < d counts in the windows ending on
    max(d, p + days) .. d + days - 1, one contiguous run of target days.
    Each (repository, hash, day) point therefore adds +1 where its run
    starts and -1 after it ends; a running sum over one row per
    (repository, day) gives the exact distinct count, without copying
    every point into ``days`` windows.
    """
    triples = (
        repo_rows(dated_commits(commits))
        .select("repo", unix_day("seconds").alias("d"), "commit")
        .distinct()
    )
    daily = triples.groupBy("repo", "d").agg(F.count("*").alias("n_commits_day"))
    prev = F.lag("d").over(Window.partitionBy("repo", "commit").orderBy("d"))
    points = triples.withColumn("p", prev)
    begin = F.greatest(F.col("d"), F.coalesce(F.col("p") + F.lit(days), F.col("d")))
    deltas = (
        points.select("repo", begin.alias("d"), F.lit(1).alias("delta"))
        .union(points.select("repo", (F.col("d") + F.lit(days)).alias("d"), F.lit(-1).alias("delta")))
        .union(daily.select("repo", "d", F.lit(0).alias("delta")))
        .groupBy("repo", "d")
        .agg(F.sum("delta").alias("delta"))
    )
    running = deltas.withColumn(
        "n_commits_7d",
        F.sum("delta").over(Window.partitionBy("repo").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)),
    )
    return daily.join(running.select("repo", "d", "n_commits_7d"), ["repo", "d"]).select(
        F.col("repo").alias("repo_name"),
        F.date_from_unix_date("d").alias("day"),
        "n_commits_day",
        F.col("n_commits_7d").cast("bigint").alias("n_commits_7d"),
    )


def rolling_7day_repo_commits(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and active day: distinct commits that day and in the 7 days ending then."""
    return rolling_repo_commits(source(spark, root, "source_commits"))


ROLLING_7DAY_REPO_COMMITS_SQL = f"""
WITH t AS (SELECT DISTINCT unnest(list_distinct(repo_name)) AS repo_name, {_DAY} AS day, "commit"
           FROM source_commits WHERE author.date.seconds IS NOT NULL),
d AS (SELECT repo_name, day, count(*) AS n_commits_day FROM t GROUP BY ALL)
SELECT d.repo_name, d.day, d.n_commits_day,
       (SELECT count(DISTINCT t."commit") FROM t WHERE t.repo_name = d.repo_name
          AND t.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS n_commits_7d
FROM d
"""


def quiet_periods(commits: DataFrame) -> DataFrame:
    times = repo_rows(dated_commits(commits)).select("repo", "seconds").distinct()
    times = times.withColumn("d", unix_day("seconds"))
    # Gaps inside each (repository, day), then between consecutive active
    # days, so a busy repository is not sorted in one task.
    w_in = Window.partitionBy("repo", "d").orderBy("seconds")
    inner = times.withColumn("gap", F.col("seconds") - F.lag("seconds").over(w_in))
    per_day = inner.groupBy("repo", "d").agg(
        F.min("seconds").alias("lo"),
        F.max("seconds").alias("hi"),
        F.max("gap").alias("gap_in"),
        F.count("*").alias("n"),
    )
    w_days = Window.partitionBy("repo").orderBy("d")
    per_day = per_day.withColumn("gap_across", F.col("lo") - F.lag("hi").over(w_days))
    agg = per_day.groupBy("repo").agg(
        F.sum("n").alias("n_times"),
        F.greatest(F.max("gap_in"), F.max("gap_across")).alias("longest_gap_seconds"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return agg.where(F.col("n_times") >= 2).select(
        F.col("repo").alias("repo_name"),
        "n_times",
        "longest_gap_seconds",
        ((F.col("hi") - F.col("lo")) / (F.col("n_times") - 1)).cast("double").alias("mean_gap_seconds"),
    )


def commit_gaps_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: number of distinct commit times, longest and mean gap."""
    return quiet_periods(source(spark, root, "source_commits"))


COMMIT_GAPS_PER_REPO_SQL = """
WITH t AS (SELECT DISTINCT unnest(list_distinct(repo_name)) AS repo_name, author.date.seconds AS s
           FROM source_commits WHERE author.date.seconds IS NOT NULL),
g AS (SELECT repo_name, s, s - lag(s) OVER (PARTITION BY repo_name ORDER BY s) AS gap FROM t)
SELECT repo_name, count(*) AS n_times, max(gap) AS longest_gap_seconds,
       CAST(max(s) - min(s) AS DOUBLE) / (count(*) - 1) AS mean_gap_seconds
FROM g GROUP BY repo_name HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- audits

def date_audit(commits: DataFrame) -> DataFrame:
    seconds = F.col("author.date.seconds")
    reason = (
        F.when(F.col("author").isNull() | F.col("author.date").isNull() | seconds.isNull(), F.lit("missing"))
        .when(seconds < 0, F.lit("negative"))
        .when(seconds > F.lit(INT32_MAX), F.lit("beyond_int32"))
    )
    # Stated on the field itself, so that the scan can skip row groups without such times.
    suspect = commits.where(seconds.isNull() | (seconds < 0) | (seconds > INT32_MAX))
    flagged = suspect.select("commit", reason.alias("reason"), seconds.alias("seconds")).where(
        F.col("reason").isNotNull()
    )
    return flagged.groupBy("commit", "reason", "seconds").agg(F.count("*").alias("n_rows"))


def commit_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Commits whose author time is missing, negative or beyond a 32-bit int."""
    return date_audit(source(spark, root, "source_commits"))


COMMIT_DATE_AUDIT_SQL = """
WITH r AS (SELECT "commit", author.date.seconds AS seconds,
  CASE WHEN author IS NULL OR author.date IS NULL OR author.date.seconds IS NULL THEN 'missing'
       WHEN author.date.seconds < 0 THEN 'negative'
       WHEN author.date.seconds > 2147483647 THEN 'beyond_int32' END AS reason FROM source_commits)
SELECT "commit", reason, seconds, count(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


def fork_fanout(commits: DataFrame) -> DataFrame:
    pairs = repo_rows(commits).select("commit", "repo").distinct()
    per_commit = pairs.groupBy("commit").agg(F.count("*").alias("n"))
    all_commits = commits.select("commit").distinct()
    fanout = all_commits.join(per_commit, "commit", "left").select(
        F.coalesce("n", F.lit(0)).cast("int").alias("n_repos")
    )
    return fanout.groupBy("n_repos").agg(F.count("*").alias("n_commits"))


def commit_fork_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of the number of repositories each distinct commit belongs to."""
    return fork_fanout(source(spark, root, "source_commits"))


COMMIT_FORK_FANOUT_SQL = """
WITH c AS (SELECT DISTINCT "commit" FROM source_commits),
p AS (SELECT "commit", count(DISTINCT x) AS n FROM (SELECT "commit", unnest(repo_name) AS x FROM source_commits) GROUP BY ALL)
SELECT CAST(coalesce(n, 0) AS INTEGER) AS n_repos, count(*) AS n_commits FROM c LEFT JOIN p USING ("commit") GROUP BY ALL
"""


# Members are dealt into so many buckets, and pairs are counted for each two buckets apart.
PAIR_BUCKETS = 32
# Pairs that one task counts, if there are enough buckets: they fit into its memory.
PAIRS_PER_TASK = 500_000


def repo_set_pairs(pairs: DataFrame, group: str, member: str, out_a: str, out_b: str, out_n: str) -> DataFrame:
    """Count, for every unordered pair of members, the groups holding both.

    Groups with the same member set are first collapsed into one weighted set
    (fork networks repeat the same set for many commits), so each distinct set
    emits its pairs once. Pairs far outnumber members, so members are shuffled
    instead: all sets send their members of two buckets to the same task, which
    forms the pairs between them and counts them on the spot.
    """
    members = pairs.where(F.col(group).isNotNull() & F.col(member).isNotNull())
    whole = members.groupBy(group).agg(F.sort_array(F.collect_set(member)).alias("members")).where(F.size("members") > 1)
    sets = stored(whole.groupBy("members").agg(F.count("*").alias("weight")), "member-sets")
    size = F.size("members").cast("bigint")
    n_pairs = sets.agg(F.sum(size * (size - 1))).first()[0] or 0
    tasks = min(n_pairs // 2 // PAIRS_PER_TASK + 1, PAIR_BUCKETS * (PAIR_BUCKETS + 1) // 2)

    numbered = F.transform("members", lambda m: F.struct(F.pmod(F.xxhash64(m), F.lit(PAIR_BUCKETS)).cast("int").alias("no"), m.alias("m")))
    filled = sets.select("weight", numbered.alias("numbered")).select("weight", F.transform(
        F.array_distinct(F.col("numbered.no")), lambda no: F.struct(no.alias("no"), F.transform(
            F.filter("numbered", lambda e: e["no"] == no), lambda e: e["m"]).alias("names"))).alias("buckets"))
    two = filled.select("weight", "buckets", F.explode("buckets").alias("p")).select("weight", "p", F.explode("buckets").alias("q"))
    cells = two.where((F.col("p.no") < F.col("q.no")) | ((F.col("p.no") == F.col("q.no")) & (F.size("p.names") > 1))).select(
        F.col("p.no").alias("i"), F.col("q.no").alias("j"), "weight", F.col("p.names").alias("left"), F.col("q.names").alias("right"))
    formed = cells.repartition(tasks, "i", "j").select("i", "j", "weight", "right", F.explode("left").alias("x")).select(
        "i", "j", "weight", "x", F.explode("right").alias("y")).where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    counted = formed.groupBy("i", "j", F.least("x", "y").alias(out_a), F.greatest("x", "y").alias(out_b)).agg(
        F.sum("weight").cast("bigint").alias(out_n))
    return counted.select(out_a, out_b, out_n)


def shared_repo_pairs(commits: DataFrame) -> DataFrame:
    return repo_set_pairs(repo_rows(commits), "commit", "repo", "repo_a", "repo_b", "n_shared")


def shared_commit_repo_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of repositories that share commits, with the shared count."""
    return shared_repo_pairs(source(spark, root, "source_commits"))


SHARED_COMMIT_REPO_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT "commit", unnest(repo_name) AS r FROM source_commits)
SELECT a.r AS repo_a, b.r AS repo_b, count(*) AS n_shared
FROM p a JOIN p b ON a."commit" = b."commit" AND a.r < b.r GROUP BY ALL
"""


# ---------------------------------------------------------------- time zones

def timezone_activity(commits: DataFrame) -> DataFrame:
    """Per author time-zone offset (minutes): distinct commits and authors."""
    rows = author_of(commits.where(F.col("author").isNotNull())).withColumn("tz_offset", F.col("author.tz_offset"))
    return distinct_counts(rows, ["tz_offset"], {
        "n_commits": F.array("commit"),
        "n_authors": F.array("author_norm"),
    })


def commit_timezone_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits and authors per author time-zone offset, a view of
    where in the world (by local clock) commit activity comes from."""
    return timezone_activity(source(spark, root, "source_commits"))


COMMIT_TIMEZONE_ACTIVITY_SQL = f"""
SELECT author.tz_offset AS tz_offset, count(DISTINCT "commit") AS n_commits, count(DISTINCT {_AUTHOR}) AS n_authors
FROM source_commits WHERE author IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- streaks

def commit_streaks(commits: DataFrame) -> DataFrame:
    """Per author: active days and the longest run of consecutive active UTC
    days (earliest run on ties).

    Gaps and islands: within an author's distinct active days, day minus its
    rank is constant along a run. The window holds one row per active day of
    one author, so even the busiest author's partition is small.
    """
    days = (
        author_of(dated_commits(commits))
        .where(F.col("author_norm").isNotNull())
        .select(F.col("author_norm").alias("author"), unix_day("seconds").alias("d"))
        .distinct()
    )
    w = Window.partitionBy("author").orderBy("d")
    runs = days.withColumn("run", F.col("d") - F.row_number().over(w)).groupBy("author", "run").agg(
        F.count("*").alias("len"), F.min("d").alias("start"), F.max("d").alias("end")
    )
    best = runs.groupBy("author").agg(
        F.sum("len").alias("n_active_days"),
        F.min(F.struct((-F.col("len")).alias("k"), "start", "end", "len")).alias("b"),
    )
    return best.select(
        "author", "n_active_days", F.col("b.len").alias("longest_streak_days"),
        F.date_from_unix_date("b.start").alias("streak_start"), F.date_from_unix_date("b.end").alias("streak_end"),
    )


def author_commit_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each author's longest streak of consecutive days with commits."""
    return commit_streaks(source(spark, root, "source_commits"))


AUTHOR_COMMIT_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT {_AUTHOR} AS author, {_DAY} AS day FROM source_commits WHERE author.date.seconds IS NOT NULL),
r AS (SELECT author, day, day - CAST(row_number() OVER (PARTITION BY author ORDER BY day) AS INTEGER) AS run FROM d WHERE author IS NOT NULL),
g AS (SELECT author, run, count(*) AS len, min(day) AS s, max(day) AS e FROM r GROUP BY ALL)
SELECT author, sum(len) AS n_active_days, arg_min(len, (-len, s)) AS longest_streak_days,
       arg_min(s, (-len, s)) AS streak_start, arg_min(e, (-len, s)) AS streak_end
FROM g GROUP BY author
"""


# ---------------------------------------------------------------- bus factor

def bus_factor(commits: DataFrame) -> DataFrame:
    """Per repository: the fewest authors whose commits make up at least half
    of the repository's commits by named authors.

    Authors are ranked by distinct commits (then name); the window holds one
    row per author of one repository.
    """
    rows = author_of(repo_rows(commits)).where(F.col("author_norm").isNotNull())
    per_author = _distinct_count(rows, ["repo", "author_norm"], "commit", "n")
    w = Window.partitionBy("repo").orderBy(F.desc("n"), F.asc("author_norm"))
    whole = Window.partitionBy("repo")
    ranked = (
        per_author.withColumn("k", F.row_number().over(w))
        .withColumn("running", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("total", F.sum("n").over(whole))
        .withColumn("n_authors", F.count("*").over(whole))
    )
    reached = ranked.where(F.col("running") * 2 >= F.col("total"))
    return reached.groupBy("repo").agg(
        F.min("k").alias("bus_factor"), F.first("n_authors").alias("n_authors"), F.first("total").alias("n_author_commits")
    ).select(F.col("repo").alias("repo_name"), "n_authors", F.col("n_author_commits").cast("bigint").alias("n_author_commits"),
             F.col("bus_factor").cast("int").alias("bus_factor"))


def repo_bus_factor(spark: SparkSession, root: str) -> DataFrame:
    """How many authors carry half of each repository's commits."""
    return bus_factor(source(spark, root, "source_commits"))


REPO_BUS_FACTOR_SQL = f"""
WITH r AS (SELECT DISTINCT unnest(list_distinct(repo_name)) AS repo_name, {_AUTHOR} AS author, "commit" FROM source_commits),
a AS (SELECT repo_name, author, count(*) AS n FROM r WHERE author IS NOT NULL GROUP BY ALL),
k AS (SELECT repo_name, n, row_number() OVER (PARTITION BY repo_name ORDER BY n DESC, author) AS k,
             sum(n) OVER (PARTITION BY repo_name ORDER BY n DESC, author ROWS UNBOUNDED PRECEDING) AS running,
             sum(n) OVER (PARTITION BY repo_name) AS total, count(*) OVER (PARTITION BY repo_name) AS n_authors FROM a)
SELECT repo_name, any_value(n_authors) AS n_authors, CAST(any_value(total) AS BIGINT) AS n_author_commits,
       CAST(min(k) AS INTEGER) AS bus_factor
FROM k WHERE running * 2 >= total GROUP BY repo_name
"""
