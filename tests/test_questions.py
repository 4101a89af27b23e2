import pytest

from repolens.plans import questions as Q
from tests.fixtures import commit_messages, language_messages

AS_OF, HOURS = 10000, 1


@pytest.fixture(scope="module")
def inputs(spark):
    rows = Q.commit_rows(commit_messages(spark)).cache()
    langs = Q.language_rows(language_messages(spark)).cache()
    return rows, langs


def test_explode_counts(inputs):
    rows, langs = inputs
    assert rows.count() == 9
    assert langs.count() == 5


def test_commits_in_last_hours(inputs):
    rows, _ = inputs
    assert Q.count_recent_commits(rows, HOURS, AS_OF).collect()[0].n_commits == 4
    assert Q.count_recent_commits(rows, HOURS, 100).collect()[0].n_commits == 0


def test_avg_commits_per_language(inputs):
    rows, langs = inputs
    got = {r.language: (r.n_repos, r.n_commits, round(r.avg_commits, 9))
           for r in Q.average_commits_per_language(rows, langs).collect()}
    assert got == {"Go": (3, 5, round(5 / 3, 9)), "Rust": (1, 0, 0.0), "Shell": (1, 3, 3.0)}


def test_top_languages(inputs):
    rows, langs = inputs
    got = [tuple(r) for r in Q.rank_languages(rows, langs, 3, HOURS, AS_OF).collect()]
    assert got == [(1, "Go", 3), (2, "Shell", 2)]
    assert Q.rank_languages(rows, langs, 3, HOURS, 100).count() == 0


def test_latest_commit(inputs):
    rows, _ = inputs
    assert [tuple(r) for r in Q.newest_commit(rows).collect()] == [("c3", "u1", 10000)]


def test_most_active_repo(inputs):
    rows, _ = inputs
    assert [tuple(r) for r in Q.busiest_repo(rows, HOURS, AS_OF).collect()] == [("a/x", 2)]
    assert Q.busiest_repo(rows, HOURS, 100).count() == 0


def test_answer_dispatch(spark, inputs):
    rows, langs = inputs
    reqs = spark.createDataFrame(
        [
            (1, "commits_in_last_hours", 1, None, AS_OF),
            (2, "top_languages", 1, 3, AS_OF),
            (3, "latest_commit", None, None, None),
            (4, "most_active_repo", 1, None, AS_OF),
            (5, "avg_commits_per_language", None, None, None),
            (6, "Latest_Commit", None, None, None),
            (7, "", None, None, None),
            (8, None, None, None, None),
            (9, "top_languages", 1, 0, AS_OF),
            (10, "most_active_repo", 1, None, 100),
            (11, "commits_in_last_hours", None, None, AS_OF),
        ],
        "request_id bigint, intent string, hours int, top_x int, as_of bigint",
    )
    got = sorted(tuple(r) for r in Q.answer(reqs, rows, langs).collect())
    assert got == [
        (1, "ok", 1, None, 4.0),
        (2, "ok", 1, "Go", 3.0),
        (2, "ok", 2, "Shell", 2.0),
        (3, "ok", 1, "c3", 10000.0),
        (4, "ok", 1, "a/x", 2.0),
        (5, "ok", 1, "Shell", 3.0),
        (5, "ok", 2, "Go", 5 / 3),
        (5, "ok", 3, "Rust", 0.0),
        (6, "not_understood", 1, None, None),
        (9, "missing_parameter", 1, None, None),
        (11, "missing_parameter", 1, None, None),
    ]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_answer_questions_matches_brute_force(spark, request, which):
    from tests import brute

    root = request.getfixturevalue(which)
    rows, langs = Q.topic_inputs(spark, root)
    py_rows = [tuple(r) for r in rows.collect()]
    py_langs = [tuple(r) for r in langs.collect()]
    reqs = spark.read.parquet(f"{root}/question_requests.parquet")
    py_reqs = [tuple(r) for r in reqs.select("request_id", "intent", "hours", "top_x", "as_of").collect()]

    def norm(items):
        return sorted((a, b, c, d, None if e is None else round(e, 9)) for a, b, c, d, e in items)

    got = norm(tuple(r) for r in Q.answer_questions(spark, root).collect())
    assert got == norm(brute.answer(py_reqs, py_rows, py_langs))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_single_questions_match_brute_force(spark, request, which):
    from tests import brute

    root = request.getfixturevalue(which)
    rows, langs = Q.topic_inputs(spark, root)
    py_rows = [tuple(r) for r in rows.collect()]
    py_langs = [tuple(r) for r in langs.collect()]
    as_of, hours = 1669852800, 24 * 30
    assert Q.count_recent_commits(rows, hours, as_of).collect()[0][0] == brute.commits_in_last_hours(py_rows, hours, as_of)
    assert [tuple(r) for r in Q.busiest_repo(rows, hours, as_of).collect()] == brute.most_active_repo(py_rows, hours, as_of)
    assert [tuple(r) for r in Q.rank_languages(rows, langs, 5, hours, as_of).collect()] == brute.top_languages(
        py_rows, py_langs, 5, hours, as_of)
    assert [tuple(r) for r in Q.newest_commit(rows).collect()] == brute.latest_commit(py_rows)
    avg = {r.language: (r.n_repos, r.n_commits, r.avg_commits) for r in Q.average_commits_per_language(rows, langs).collect()}
    assert avg == brute.avg_commits_per_language(py_rows, py_langs)


def test_landed_answers_equal_topic_answers(spark, sf001):
    landed = sorted(tuple(r) for r in Q.landed_answer_questions(spark, sf001).collect())
    direct = sorted(tuple(r) for r in Q.answer_questions(spark, sf001).collect())
    assert landed == direct


def _random_rows(spark):
    """Made-up commits: replays at other times, a busy repository and a quiet stretch."""
    import random

    rng = random.Random(5)
    data = [(f"r{min(rng.randrange(12), rng.randrange(12))}", f"c{rng.randrange(400)}", "u", rng.choice((0, 60)) * 3600 + rng.randrange(40 * 3600))
            for _ in range(900)]
    return data, spark.createDataFrame(data, "repo_name string, commit string, author string, date bigint")


def test_period_answers_with_overlapping_stays(spark):
    from tests import brute

    data, rows = _random_rows(spark)
    asked = [(i, (1, 2, 7, 30)[i % 4], i * 1217) for i in range(300)]
    reqs = spark.createDataFrame(asked, "request_id bigint, hours int, as_of bigint")
    counts = {r.request_id: r.n for r in Q.period_counts(reqs, Q.asked_rows(reqs, rows), []).collect()}
    best = {r.request_id: (r.repo_name, r.n) for r in Q.busiest_in_period(reqs, Q.asked_rows(reqs, rows)).collect()}
    for i, hours, as_of in asked:
        assert counts.get(i, 0) == brute.commits_in_last_hours(data, hours, as_of)
        assert ([best[i]] if i in best else []) == brute.most_active_repo(data, hours, as_of)


def test_work_does_not_grow_with_the_number_of_requests(spark):
    _, rows = _random_rows(spark)
    few, many = (spark.range(n).selectExpr("id AS request_id", "24 AS hours", "100000 + id AS as_of") for n in (1, 5000))
    n = Q.presence_changes(few, rows, ["repo_name"]).count()
    assert Q.presence_changes(many, rows, ["repo_name"]).count() == n <= 2 * rows.count()


def test_changes_between_period_ends_are_summed(spark):
    _, rows = _random_rows(spark)
    few, many = (spark.range(n).selectExpr("id AS request_id", "24 AS hours", f"100000 + id * {step} AS as_of") for n, step in ((3, 20000), (9000, 7)))
    assert Q.PeriodEnds(few).changes(rows, []).count() <= 3
    # With several ends in one slot too, no more rows than changes.
    assert Q.PeriodEnds(many).changes(rows, []).count() <= Q.presence_changes(many, rows, []).count()


def test_period_answers_with_crowded_and_distant_ends(spark):
    from tests import brute

    data, rows = _random_rows(spark)
    # One distant end makes the slots long, so that many ends and changes share one.
    times = [i * 1217 for i in range(120)] + [40_000_000]
    asked = [(i, (1, 7, 30)[i % 3], at) for i, at in enumerate(times)]
    reqs = spark.createDataFrame(asked, "request_id bigint, hours int, as_of bigint")
    counts = {r.request_id: r.n for r in Q.period_counts(reqs, rows, []).collect()}
    best = {r.request_id: (r.repo_name, r.n) for r in Q.busiest_in_period(reqs, rows).collect()}
    for i, hours, as_of in asked:
        assert counts.get(i, 0) == brute.commits_in_last_hours(data, hours, as_of)
        assert ([best[i]] if i in best else []) == brute.most_active_repo(data, hours, as_of)
