import pytest

from repolens.plans import requests as R
from repolens.plans import topics as T
from tests.fixtures import commit_messages
from tests.oracle import assert_same, duck

CASES = [
    (T.offset_gap_report, T.OFFSET_GAP_REPORT_SQL),
    (T.out_of_order_messages, T.OUT_OF_ORDER_MESSAGES_SQL),
    (R.questions_per_intent_daily, R.QUESTIONS_PER_INTENT_DAILY_SQL),
    (R.preview_table, R.PREVIEW_TABLE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), duck(root), sql)


def test_late_messages_across_chunks(spark, sf001):
    # A tiny chunk forces the running maximum to cross chunk borders.
    pos = T._positions(spark, sf001, with_json=False)
    small = T.late_messages(pos, chunk=7)
    big = T.late_messages(pos, chunk=1 << 40)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))


def test_preview_columns_and_bounds(spark, sf001):
    df = R.preview_table(spark, sf001, num_rows=3, start_index=2, columns=["as_of", "nope", "request_id"])
    assert df.columns == ["request_id", "as_of"]
    ids = [r.request_id for r in df.collect()]
    all_ids = sorted(r.request_id for r in spark.read.parquet(f"{sf001}/question_requests.parquet").collect())
    assert ids == all_ids[2:5]
    assert R.preview_table(spark, sf001, start_index=10**9).count() == 0


def test_quarantine_reasons(spark):
    # Deliberately broken frames, made up for the test.
    bad = [b"\x00\x00", b"\x01\x00\x00\x00\x2b\x00", b"\x00\x00\x00\x00\x4d\x00",
           b"\x00\x00\x00\x00\x2b\x02\x06a/x", b"\x00\x00\x00\x00\x2b\x00\x00\x00\x00\x00"]
    msgs = {"commits": commit_messages(spark, extra_values=bad)}
    got = sorted((r.reason, r.schema_id) for r in T.broken_frames(msgs).collect())
    assert got == [("bad_magic", 43), ("too_short", None), ("undecodable", 43),
                   ("undecodable", 43), ("unknown_schema", 77)]


def test_first_copies(spark):
    got = {r.commit: (r.n_copies, r.first_partition) for r in T.first_copies(commit_messages(spark)).collect()}
    assert got["c1"] == (2, 0) and got["c5"] == (1, 0) and len(got) == 6


def test_late_publish_impact_matches_brute_force(spark, sf001):
    import collections
    import datetime as dt

    from repolens.functions.frames import decode_frames
    from repolens.schemas import COMMIT

    msgs = spark.read.parquet(f"{sf001}/commit_messages.parquet")
    dec = {(r.partition, r.offset): r for r in decode_frames(msgs, COMMIT).collect()}
    late = {}
    for part in {k[0] for k in dec}:
        top = None
        for off in sorted(o for p, o in dec if p == part):
            ts = dec[(part, off)].timestamp
            if top is not None and top > ts:
                late[(part, off)] = (top - ts) // dt.timedelta(microseconds=1)
            top = ts if top is None else max(top, ts)
    days = collections.defaultdict(dict)
    for key, r in dec.items():
        if r.error is not None:
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=r.date)).date()
        prev = days[day].get(r.commit)
        lag = late.get(key)
        days[day][r.commit] = lag if prev is None else (max(prev, lag) if lag is not None and prev is not None else prev or lag)
    want = {d: (len(c), sum(v is not None for v in c.values()), max((v for v in c.values() if v is not None), default=None))
            for d, c in days.items()}
    got = {r.day: (r.n_commits, r.n_late_commits, r.max_lag_us) for r in T.late_publish_impact(spark, sf001).collect()}
    assert got == want
