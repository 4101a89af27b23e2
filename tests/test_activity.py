import pytest

from repolens.plans import activity as A
from tests.oracle import assert_same, duck

CASES = [
    (A.commits_per_day, A.COMMITS_PER_DAY_SQL),
    (A.top_authors, A.TOP_AUTHORS_SQL),
    (A.author_monthly_activity, A.AUTHOR_MONTHLY_ACTIVITY_SQL),
    (A.repo_commit_span, A.REPO_COMMIT_SPAN_SQL),
    (A.latest_commit_per_repo, A.LATEST_COMMIT_PER_REPO_SQL),
    (A.commit_hour_histogram, A.COMMIT_HOUR_HISTOGRAM_SQL),
    (A.rolling_7day_repo_commits, A.ROLLING_7DAY_REPO_COMMITS_SQL),
    (A.commit_gaps_per_repo, A.COMMIT_GAPS_PER_REPO_SQL),
    (A.commit_date_audit, A.COMMIT_DATE_AUDIT_SQL),
    (A.commit_fork_fanout, A.COMMIT_FORK_FANOUT_SQL),
    (A.shared_commit_repo_pairs, A.SHARED_COMMIT_REPO_PAIRS_SQL),
    (A.commit_timezone_activity, A.COMMIT_TIMEZONE_ACTIVITY_SQL),
    (A.author_commit_streaks, A.AUTHOR_COMMIT_STREAKS_SQL),
    (A.repo_bus_factor, A.REPO_BUS_FACTOR_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root), sql)
