import pytest

from repolens.plans import coverage as C
from repolens.plans import languages as L
from tests.oracle import assert_same, duck

CASES = [
    (L.dominant_language_per_repo, L.DOMINANT_LANGUAGE_PER_REPO_SQL),
    (L.language_byte_totals, L.LANGUAGE_BYTE_TOTALS_SQL),
    (L.language_cooccurrence, L.LANGUAGE_COOCCURRENCE_SQL),
    (L.top_repos_per_language, L.TOP_REPOS_PER_LANGUAGE_SQL),
    (L.language_monthly_activity, L.LANGUAGE_MONTHLY_ACTIVITY_SQL),
    (C.repository_coverage, C.REPOSITORY_COVERAGE_SQL),
    (C.repo_name_case_collisions, C.REPO_NAME_CASE_COLLISIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root), sql)


def test_languages_to_map_keeps_later_entry(spark):
    from repolens.operators.reshape import languages_to_map

    df = spark.createDataFrame(
        [("r", [("a", 1), ("b", 5), ("a", 2)]), ("e", [])],
        "repo_name string, language array<struct<name:string,bytes:bigint>>",
    )
    got = {r.repo_name: r.languages for r in languages_to_map(df).collect()}
    assert got == {"r": {"a": 2, "b": 5}, "e": {}}
