"""Plain-Python answers of the five questions, for checking the Spark jobs."""

from __future__ import annotations

from collections import defaultdict

NAMES = ("commits_in_last_hours", "avg_commits_per_language", "top_languages", "latest_commit", "most_active_repo")


def _period(rows, hours, as_of):
    lo = as_of - 3600 * hours
    return [r for r in rows if lo <= r[3] <= as_of]


def commits_in_last_hours(rows, hours, as_of):
    return len({r[1] for r in _period(rows, hours, as_of)})


def repo_langs(langs):
    out = defaultdict(set)
    for repo, lang, _ in langs:
        out[repo].add(lang)
    return out


def avg_commits_per_language(rows, langs):
    per_repo = defaultdict(set)
    for repo, commit, _, _ in rows:
        per_repo[repo].add(commit)
    by_lang = defaultdict(list)
    for repo, ls in repo_langs(langs).items():
        for lang in ls:
            by_lang[lang].append(len(per_repo.get(repo, ())))
    return {lang: (len(v), sum(v), sum(v) / len(v)) for lang, v in by_lang.items()}


def top_languages(rows, langs, top_x, hours, as_of):
    rl = repo_langs(langs)
    hits = defaultdict(set)
    for repo, commit, _, _ in _period(rows, hours, as_of):
        for lang in rl.get(repo, ()):
            hits[lang].add(commit)
    ranked = sorted(((-len(c), lang) for lang, c in hits.items()))[:top_x]
    return [(i + 1, lang, -n) for i, (n, lang) in enumerate(ranked)]


def latest_commit(rows):
    if not rows:
        return []
    best = min(rows, key=lambda r: (-r[3], r[1], r[2]))
    return [(best[1], best[2], best[3])]


def most_active_repo(rows, hours, as_of):
    per = defaultdict(set)
    for repo, commit, _, _ in _period(rows, hours, as_of):
        per[repo].add(commit)
    if not per:
        return []
    repo = min(per, key=lambda k: (-len(per[k]), k))
    return [(repo, len(per[repo]))]


def answer(requests, rows, langs):
    out = []
    for req in requests:
        rid, intent, hours, top_x, as_of = req
        if intent is None or intent == "":
            continue
        if intent not in NAMES:
            out.append((rid, "not_understood", 1, None, None))
            continue
        needs = intent in ("commits_in_last_hours", "most_active_repo", "top_languages")
        missing = needs and (hours is None or as_of is None or hours < 1)
        missing = missing or (intent == "top_languages" and (top_x is None or top_x < 1))
        if missing:
            out.append((rid, "missing_parameter", 1, None, None))
        elif intent == "commits_in_last_hours":
            out.append((rid, "ok", 1, None, float(commits_in_last_hours(rows, hours, as_of))))
        elif intent == "most_active_repo":
            out += [(rid, "ok", 1, repo, float(n)) for repo, n in most_active_repo(rows, hours, as_of)]
        elif intent == "top_languages":
            out += [(rid, "ok", k, lang, float(n)) for k, lang, n in top_languages(rows, langs, top_x, hours, as_of)]
        elif intent == "latest_commit":
            out += [(rid, "ok", 1, c, float(d)) for c, _, d in latest_commit(rows)]
        else:
            avg = avg_commits_per_language(rows, langs)
            order = sorted(avg, key=lambda lang: (-avg[lang][2], lang))
            out += [(rid, "ok", i + 1, lang, avg[lang][2]) for i, lang in enumerate(order)]
    return out
