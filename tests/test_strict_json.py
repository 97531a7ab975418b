"""Documents and leaves that a lenient JSON reader would accept or change."""

import pytest

from profilekit.operators import messages as M
from tests.builders import T0, messages_df


def flat(spark, *lines):
    docs = M.split_documents(M.decode(messages_df(spark, [("k", "\n".join(lines), 0, 0, T0)])))
    return M.invalid_documents(M.parse_envelopes(docs)), M.flatten(M.explode_profiles(docs))


@pytest.mark.parametrize("line", [
    '{"results":[]} x', '{"results":[]}{"results":[]}', '{"results":[]},{"results":[]}', '{"results":[]}]', '{"results":[]}}',
    "{'results':[]}", '{"results":null}', '{"results":{}}', "[]", "5", '{"results":[', '{"results":[1,]}',
])
def test_rejected(spark, line):
    rejects, rows = flat(spark, line)
    assert [r["document"] for r in rejects.collect()] == [line]
    assert rows.collect() == []


def test_accepted(spark):
    lines = ['{"results":[5,{"nat":"US"},null]}', ' {"results":[]}\t', '{"results":[{"nat":"FR"}],"results":[{"nat":"DE"}]}']
    rejects, rows = flat(spark, *lines)
    assert rejects.collect() == []
    assert sorted((r["line_no"], r["position"], r["nat"]) for r in rows.collect() if r["nat"]) == [(0, 1, "US"), (2, 0, "DE")]
    assert rows.count() == 4


def test_leaves_of_another_type_are_null(spark):
    line = '{"results":[{"phone":5551234,"nat":true,"name":"x","cell":"1","location":{"city":{"a":1},"postcode":123,"street":{"number":"7"}},"dob":{"age":42.5,"date":"d"},"registered":{"age":7}}]}'
    row = flat(spark, line)[1].first().asDict()
    kept = {k: v for k, v in row.items() if v is not None and k not in ("partition", "offset", "line_no", "position")}
    assert kept == {"cell": "1", "postcode": "123", "dob_date": "d", "registered_age": 7}
