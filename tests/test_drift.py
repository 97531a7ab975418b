"""Fields and types of documents made up for the test, compared with the ingest schema."""

from profilekit.operators.drift import schema_drift
from profilekit.operators.messages import first_copies
from tests.builders import T0, messages_df


def test_fields_and_types_are_counted_and_judged(spark):
    documents = [
        '{"results": [{"email": 5, "email": "a", "dob": {"age": "42"}}, null, {"email": null, "new": {"a.b": [1, 2.5, true]}}]}',
        '{"results": [], "info": [[{}]]}',
        # A number of more digits than Python reads as an integer, and half of a surrogate pair.
        '{"results": [{"location": {"postcode": %s}}], "\\ud800": 0}' % ("9" * 5000),
    ]
    got = schema_drift(spark.createDataFrame([(d,) for d in documents], ["document"]).repartition(3))
    assert sorted(map(tuple, got.collect())) == sorted([
        ("results", "array", 3, 3, "declared"),
        ("results[]", "object", 3, 2, "declared"),
        ("results[]", "null", 1, 1, "declared"),
        ("results[].email", "string", 1, 1, "declared"),
        ("results[].email", "null", 1, 1, "declared"),
        ("results[].dob", "object", 1, 1, "declared"),
        ("results[].dob.age", "string", 1, 1, "wrong_type"),
        ("results[].new", "object", 1, 1, "undeclared"),
        ("results[].new.a.b", "array", 1, 1, "undeclared"),
        ("results[].new.a.b[]", "number", 2, 1, "undeclared"),
        ("results[].new.a.b[]", "boolean", 1, 1, "undeclared"),
        ("info", "array", 1, 1, "undeclared"),
        ("info[]", "array", 1, 1, "undeclared"),
        ("info[][]", "object", 1, 1, "undeclared"),
        ("results[].location", "object", 1, 1, "declared"),
        ("results[].location.postcode", "number", 1, 1, "declared"),
        ("?", "number", 1, 1, "undeclared"),
    ])
    assert schema_drift(spark.createDataFrame([], "document string")).count() == 0


def test_each_message_stays_once(spark):
    rows = [("k", "a", 0, 1, T0), ("k", "a", 0, 1, T0), (None, None, 0, 2, T0), (None, None, 0, 2, T0), ("k", "a", 1, 1, T0)]
    log = messages_df(spark, rows)
    assert sorted((r["partition"], r["offset"]) for r in first_copies(log).collect()) == [(0, 1), (0, 2), (1, 1)]
    assert first_copies(log).exceptAll(log.distinct()).count() == 0
