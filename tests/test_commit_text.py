import datetime as dt

import pytest

from repolens.plans import commit_text as C
from repolens.plans.retention import contributor_retention, retention
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [
    (C.commit_subject_conventions, C.COMMIT_SUBJECT_CONVENTIONS_SQL),
    (C.issue_closing_commits, C.ISSUE_CLOSING_COMMITS_SQL),
], ids=["subjects", "issues"])
def test_matches_oracle(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root), sql)


def test_subjects_that_follow(spark):
    # Made-up subjects for the test.
    subjects = ["fix: x", "Fix: x", " fix: x", "fix(core): x", "fixes: x", "feat:  \n y", "docs: ", "test:x", None]
    rows = spark.createDataFrame([(["r", "r"], str(i), s) for i, s in enumerate(subjects)],
                                 "repo_name array<string>, commit string, subject string")
    assert [tuple(r) for r in C.subject_conventions(rows).collect()] == [("r", 8, 2, 0.25)]


def test_lines_that_close_issues(spark):
    # Made-up messages for the test.
    messages = ["Closes #1\nCloses #2, #03 \t\r\n", "s\nCloses #2,#4", "s\ncloses #5", "s\nCloses #6 now",
                "s\n\nCloses #3\nCloses #1234567890123456789", "s\nCloses ", None]
    rows = spark.createDataFrame([(["a", "b", "a"], str(i), m, i or None) for i, m in enumerate(messages)],
                                 "repo_name array<string>, commit string, message string, seconds bigint")
    got = sorted(tuple(r) for r in C.issue_links(rows).collect() if r.repo_name == "a")
    assert got == [("a", 2, 1, None, None), ("a", 3, 2, 4, 4)]


def test_retention_months(spark):
    def row(name, repos, day):
        return repos, (name, (int(dt.datetime.fromisoformat(f"{day}T12:00+00:00").timestamp()),))

    rows = spark.createDataFrame(
        [row("Ann ", ["r", "r"], "2021-12-31"), row("Ann", ["r"], "2022-02-01"), row("Ann", ["r"], "2022-02-02"),
         row("Bo", ["r"], "2021-12-01"), row("Bo", ["q"], "2022-01-01"), row(" ", ["r"], "2021-12-01"),
         row("Bo", ["r"], "2004-12-31")],
        "repo_name array<string>, author struct<name:string,date:struct<seconds:bigint>>")
    got = sorted(tuple(r) for r in retention(rows).collect())
    december, january = dt.date(2021, 12, 1), dt.date(2022, 1, 1)
    assert got == [(december, 0, 2, 1.0), (december, 2, 1, 0.5), (january, 0, 1, 1.0)]


def test_every_cohort_starts_whole(spark, sf001):
    first = contributor_retention(spark, sf001).where("months_later = 0")
    assert first.count() > 12 and first.where("share != 1").count() == 0
