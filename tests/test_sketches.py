import math

import duckdb
import pytest

from repolens.plans import families as FAM
from repolens.plans import sketches as S
from repolens.plans import sql as Q
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_commits_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    want = dict(duck(root).sql(S.APPROX_DISTINCT_COMMITS_PER_DAY_SQL).fetchall())
    got = {r.day: r.approx_commits for r in S.approx_distinct_commits_per_day(spark, root).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_distinct_authors_within_bound(spark, odd):
    from repolens.plans.activity import repo_commit_span

    exact = {r.repo_name: r.n_authors for r in repo_commit_span(spark, odd).collect()}
    got = {r.repo_name: r.approx_authors for r in S.approx_distinct_authors_per_repo(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_repos(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(S.approx_heavy_repos(spark, root), duck(root), S.APPROX_HEAVY_REPOS_SQL)


def test_quantile_ranks(spark, sf001):
    from repolens.plans.common import repo_language_sizes

    sizes = repo_language_sizes(spark.read.parquet(f"{sf001}/source_languages.parquet")).where("size is not null")
    values = {}
    for r in sizes.collect():
        values.setdefault(r.lang, []).append(r.size)
    for r in S.approx_language_size_quantiles(spark, sf001).collect():
        vals = sorted(values[r.language])
        n = len(vals)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks), (r.language, q)


def _brute_families(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_commit = {}
    for repos, commit in rows:
        for r in set(repos or []):
            find(r)
            by_commit.setdefault(commit, set()).add(r)
    for repos in by_commit.values():
        first, *rest = sorted(repos)
        for r in rest:
            a, b = find(first), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    return {r: (min(g), len(g)) for g in groups.values() for r in g}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fork_families_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    src = spark.read.parquet(f"{root}/source_commits.parquet").select("repo_name", "commit").collect()
    want = _brute_families([(r.repo_name, r.commit) for r in src])
    got = {r.repo_name: (r.family, r.family_size) for r in FAM.fork_families(spark, root).collect()}
    assert got == want


def test_fork_families_chain(spark):
    # c1 links a-b, c2 links b-c, c3 links d-e: two families plus a loner.
    df = spark.createDataFrame(
        [(["b", "a"], "c1"), (["c", "b"], "c2"), (["e", "d"], "c3"), (["z"], "c4"), ([], "c5")],
        "repo_name array<string>, commit string",
    )
    got = {r.repo_name: (r.family, r.family_size) for r in FAM.families(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "z": ("z", 1)}


def test_run_sql(spark, sf001):
    assert_same(Q.run_sql(spark, sf001), duck(sf001), Q.RUN_SQL_SQL)
    one = Q.run_sql(spark, sf001, "SELECT count(*) AS n FROM source_repos WHERE watch_count > :w", {"w": 10})
    want = duckdb.sql(f"SELECT count(*) FROM '{sf001}/source_repos.parquet' WHERE watch_count > 10").fetchall()[0][0]
    assert one.collect()[0].n == want


def test_author_fork_reach_matches_brute_force(spark, odd):
    import unicodedata

    src = spark.read.parquet(f"{odd}/source_commits.parquet").select("repo_name", "commit", "author.name").collect()
    fam = _brute_families([(r.repo_name, r.commit) for r in src])
    repos, families = {}, {}
    for r in src:
        name = r.name.strip(" \t\n\r\x0b\x0c") if r.name is not None else None
        name = unicodedata.normalize("NFC", name) if name else None
        if not name:
            continue
        for repo in set(r.repo_name or []):
            repos.setdefault(name, set()).add(repo)
            families.setdefault(name, set()).add(fam[repo][0])
    want = {a: (len(repos[a]), len(families[a])) for a in repos}
    got = {r.author: (r.n_repos, r.n_families) for r in FAM.author_fork_reach(spark, odd).collect()}
    assert got == want
