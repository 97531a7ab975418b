"""Message framing, envelope validity and flattening on small built messages."""

import json

from profilekit.operators import messages as M
from profilekit.operators.profiles import analytics_view, curate, id_rejects
from tests.builders import T0, envelope, messages_df, profile


def run(spark, rows):
    df = messages_df(spark, rows)
    docs = M.split_documents(M.decode(df))
    parsed = M.parse_envelopes(docs)
    flat = M.flatten(M.explode_profiles(docs))
    return docs, parsed, flat


def test_five_envelopes_on_five_lines_give_five_profiles(spark):
    value = "\n".join(envelope(profile(uuid=f"id{i}")) for i in range(5))
    docs, _, flat = run(spark, [("k", value, 0, 0, T0)])
    assert docs.count() == 5
    assert sorted(r.uuid for r in flat.collect()) == [f"id{i}" for i in range(5)]
    assert sorted(r.line_no for r in flat.collect()) == [0, 1, 2, 3, 4]


def test_blank_lines_keep_numbering_and_give_no_document(spark):
    value = envelope(profile(uuid="a")) + "\n\n   \n" + envelope(profile(uuid="b")) + "\n"
    docs, _, flat = run(spark, [("k", value, 0, 0, T0)])
    assert sorted((r.line_no, r.document) for r in docs.collect()) == [
        (0, envelope(profile(uuid="a"))),
        (3, envelope(profile(uuid="b"))),
    ]
    assert sorted((r.line_no, r.uuid) for r in flat.collect()) == [(0, "a"), (3, "b")]


def test_envelope_validity(spark):
    rows = [
        ("k", envelope(profile(uuid="a"), profile(uuid="b"), profile(uuid="c")), 0, 0, T0),
        ("k", '{"results":[]}', 0, 1, T0),
        ("k", '{"results":[null]}', 0, 2, T0),
        ("k", '{"error":"x"}', 0, 3, T0),
        ("k", '{"results":', 0, 4, T0),
        ("k", None, 0, 5, T0),
        ("k", "\n  \n", 0, 6, T0),
        ("k", "[1, 2]", 0, 7, T0),
        ("k", '{"results": "x"}', 0, 8, T0),
    ]
    docs, parsed, flat = run(spark, rows)
    rejects = sorted(r.offset for r in M.invalid_documents(parsed).collect())
    assert rejects == [3, 4, 7, 8]
    per_offset = {}
    for r in flat.collect():
        per_offset[r.offset] = per_offset.get(r.offset, 0) + 1
    assert per_offset == {0: 3, 2: 1}
    null_row = [r for r in flat.collect() if r.offset == 2][0]
    assert all(null_row[c] is None for c in ("uuid", "gender", "nat", "email", "dob_age"))
    assert {r.offset for r in docs.collect()} == {0, 1, 2, 3, 4, 7, 8}


def test_leaf_types_postcode_text_and_bad_age(spark):
    docs = [
        envelope(profile(uuid="a", postcode=123, age=40)),
        envelope(profile(uuid="b", postcode="0123", age="old")),
        envelope(profile(uuid="c", postcode="AB1 2CD", age="42")),
    ]
    _, _, flat = run(spark, [("k", "\n".join(docs), 0, 0, T0)])
    got = {r.uuid: (r.postcode, r.dob_age, r.gender) for r in flat.collect()}
    assert got == {"a": ("123", 40, "female"), "b": ("0123", None, "female"), "c": ("AB1 2CD", None, "female")}


def test_strings_kept_exactly(spark):
    name = " Zoë 张 " + "x" * 5000
    _, _, flat = run(spark, [("k", envelope(profile(uuid="a", first=name, email=" A@B.example ")), 0, 0, T0)])
    row = flat.collect()[0]
    assert row.first == name and row.email == " A@B.example "


def test_undeclared_and_missing_fields(spark):
    p = profile(uuid="a")
    del p["phone"]
    p["picture"] = {"large": "x"}
    p["location"]["timezone"] = {"offset": "+1:00"}
    _, _, flat = run(spark, [("k", json.dumps({"results": [p]}), 0, 0, T0)])
    row = flat.collect()[0]
    assert row.phone is None and row.cell == "000" and row.uuid == "a"


def test_curated_and_analytics_projections(spark):
    p1 = profile(uuid="U1", first="Ada", last="Moss", nat="FR", city="Lyon", state="Rhone", country="France",
                 email="ada@a.example", dob="1990-06-15T23:30:00.000Z", age=33, phone="555")
    p3 = profile(uuid=None, dob="junk", age=40)
    _, _, flat = run(spark, [("k", envelope(p1) + "\n" + envelope(p3), 0, 0, T0)])
    cur = {r.line_no: r for r in curate(flat).collect()}
    assert cur[0].full_name == "Ada Moss" and cur[0].full_address == "Lyon, Rhone, France" and cur[0].age == 34
    assert cur[0].nationality == "FR" and len(cur[0].email) == 64
    assert cur[1].full_name == "" and cur[1].age is None and cur[1].email is None
    ana = {r.line_no: r for r in analytics_view(flat).collect()}
    assert (ana[0].email, ana[0].age) == ("ada@a.example", 33)
    assert (ana[1].email, ana[1].age) == (None, 40)
    rej = {(r.line_no, r.reason) for r in id_rejects(flat).collect()}
    assert rej == {(0, "not_uuid"), (1, "null_id")}


def test_narrow_schema_parses_same_leaves(spark):
    doc = envelope(profile(uuid="a", age="old", email="e@x", nat="FR"), None)
    df = messages_df(spark, [("k", doc, 0, 0, T0)])
    docs = M.split_documents(M.decode(df))
    full = M.flatten(M.explode_profiles(docs), ["email", "nat", "dob_age"]).collect()
    narrow = M.flatten(M.explode_profiles(docs, ["email", "nat", "dob_age"]), ["email", "nat", "dob_age"]).collect()
    assert full == narrow


def test_unsplit_parse_keeps_only_the_first_envelope(spark):
    value = "\n".join(envelope(profile(uuid=f"id{i}")) for i in range(5))
    df = messages_df(spark, [("k", value, 0, 0, T0), ("k", None, 0, 1, T0)])
    unsplit = M.profiles_from_messages(df, ["uuid"], split_lines=False).collect()
    assert [r.uuid for r in unsplit] == ["id0"]
    assert len(M.profiles_from_messages(df, ["uuid"]).collect()) == 5
