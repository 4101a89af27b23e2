import pytest

from repolens.plans.json_records import validate

# Records below are made up for the test, several deliberately malformed.
GOOD_COMMIT = '{"repo_names": ["a/x"], "commit": "c1", "author": "u1", "date": 5}'

CASES = [
    ("commits-json", GOOD_COMMIT, True),
    ("commits-json", "  " + GOOD_COMMIT + "\n", True),
    ("commits-json", '{"repo_names": [], "commit": "c", "author": "", "date": 0, "extra": 1}', True),
    ("commits-json", '{"repo_names": ["a"], "commit": "c", "author": "u", "date": 7.0}', True),
    ("commits-json", GOOD_COMMIT[:-3], False),
    ("commits-json", "not json", False),
    ("commits-json", "[1, 2]", False),
    ("commits-json", '{"repo_names": ["a"], "commit": 5, "author": "u", "date": 1}', False),
    ("commits-json", '{"repo_names": ["a"], "commit": "c", "author": "u", "date": "7"}', False),
    ("commits-json", '{"repo_names": ["a"], "commit": "c", "author": "u", "date": -1}', False),
    ("commits-json", '{"repo_names": ["a"], "commit": "c", "author": "u", "date": 1.5}', False),
    ("commits-json", '{"repo_names": ["a", 3], "commit": "c", "author": "u", "date": 1}', False),
    ("commits-json", '{"repo_names": ["a"], "commit": "c", "author": null, "date": 1}', False),
    ("commits-json", '{"repo_names": ["a"], "commit": "c", "date": 1}', False),
    ("languages-json", '{"repo_name": "a", "languages": {"Go": 1, "C": 0}}', True),
    ("languages-json", '{"repo_name": "a", "languages": {}}', True),
    ("languages-json", '{"repo_name": "a", "languages": {"Go": -1}}', False),
    ("languages-json", '{"repo_name": "a", "languages": {"Go": "12"}}', False),
    ("languages-json", '{"repo_name": "a", "languages": ""}', False),
    ("repos-json", '{"repo_name": "a"}', True),
    ("repos-json", '{"repo_name": "\\u00e9"}', True),
    ("repos-json", '{"repo_name": 1}', False),
    ("repos-json", "{}", False),
]


@pytest.fixture(scope="module")
def validated(spark):
    df = spark.createDataFrame(
        [(t, 0, i, v) for i, (t, v, _) in enumerate(CASES)], "topic string, partition int, offset bigint, value string"
    )
    return {r.offset: r for r in validate(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule(validated, i):
    row = validated[i]
    assert row.valid == CASES[i][2], (CASES[i], row.errors)
    assert (len(row.errors) == 0) == row.valid


def test_real_topic_has_both(spark, sf001):
    from repolens.plans.json_records import validate_json

    got = {r.valid: r["count"] for r in validate_json(spark, sf001).groupBy("valid").count().collect()}
    assert got.get(True, 0) > 0 and got.get(False, 0) > 0
