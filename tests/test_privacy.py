"""Privacy jobs on small built tables and on the odd tables."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from profilekit.operators import messages as M
from profilekit.operators import privacy as P
from profilekit.operators.erasure import erase_from_log, lines_to_erase
from profilekit.plans import ingest, privacy, streams
from tests.builders import T0, messages_df, profile
from tests.helpers import data_dir, spark_rows

UTC = dt.timezone.utc


def test_consent_latest_state_ties_and_case(spark):
    # Made-up subject ids and decisions.
    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC)
    rows = [
        (1, " ID1 ", "Analytics", True, t1, "web"),
        (2, "id1", "analytics ", False, t2, None),
        (3, "id1", "analytics", True, t2, "app"),  # same instant, larger id wins
        (4, "id1", "marketing", None, t2, "app"),  # null decision ignored
        (5, "id2", "research", None, t1, "web"),
    ]
    consents = spark.createDataFrame(rows, "consent_id long, id string, purpose string, granted boolean, decided_at timestamp, channel string")
    got = {(r.id, r.purpose): (r.granted, r.consent_id) for r in P.consent_latest(consents).collect()}
    assert got == {("id1", "analytics"): (True, 3)}


def test_rectification_latest_field_wise(spark):
    table = spark.createDataFrame(
        [("id1", "Ada", "Moss", "e0", "p0", "Lyon", None, "France", "x")],
        "id string, first string, last string, email string, phone string, city string, state string, country string, username string",
    ).withColumn("full_name", F.lit("Ada Moss")).withColumn("full_address", F.lit("Lyon, France"))
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    corr = spark.createDataFrame(
        [
            (1, " ID1", t2, "Bea", None, None, None, None, None, None),
            (2, "id1", t2, "Cy", None, "new@x", None, "Nice", None, None),  # same instant, larger id wins
            (3, "id1", t1, "Old", "Reed", None, None, None, "", None),
            (4, "other", t2, "Zed", None, None, None, None, None, None),
        ],
        "correction_id long, id string, corrected_at timestamp, first string, last string, email string, phone string, city string, state string, country string",
    )
    r = P.rectify(table, corr).collect()[0]
    assert (r.first, r.last, r.city, r.state, r.country) == ("Cy", "Reed", "Nice", "", "France")
    assert r.email == hashlib.sha256(b"new@x").hexdigest() and r.phone == "p0"
    assert r.full_name == "Cy Reed" and r.full_address == "Nice, , France" and r.username == "x"


def test_retention_boundary_is_kept(spark):
    as_of = dt.datetime(2024, 6, 10, tzinfo=UTC)
    cutoff = int((as_of - dt.timedelta(days=90)).timestamp())
    docs = spark.createDataFrame(
        [(f"{cutoff:08x}0000000000000000", 1), (f"{cutoff - 1:08x}0000000000000001", 2), (f"{cutoff + 1:08x}0000000000000002", 3)],
        "doc_oid string, age int",
    )
    kept = sorted(r.age for r in P.retain(docs, P.store_time(), as_of, 90).collect())
    assert kept == [1, 3]


def test_policy_actions(spark):
    df = spark.createDataFrame([("a", "x@y", 37, "FR"), ("b", None, None, None)], "doc_oid string, email string, age int, secret string")
    policy = spark.createDataFrame(
        [("doc_oid", "none", "keep", None), ("email", "contact", "hash", None), ("age", "quasi_identifier", "bucket", 10)],
        "column_name string, category string, action string, bucket_width int",
    )
    out = P.apply_policy(df, policy)
    assert out.columns == ["doc_oid", "email", "age"]
    rows = {r.doc_oid: r for r in out.collect()}
    assert rows["a"].email == hashlib.sha256(b"x@y").hexdigest() and rows["a"].age == 30
    assert rows["b"].email is None and rows["b"].age is None


def test_encryption_round_trip(spark):
    key = F.unhex(F.lit("00112233445566778899aabbccddeeff00112233445566778899aabbccddeeff"))
    other = F.unhex(F.lit("ff112233445566778899aabbccddeeff00112233445566778899aabbccddeeff"))
    df = spark.createDataFrame([("1", "Ada", 34), ("2", None, None), ("3", "Ada", 1)], "id string, first string, age int")
    enc = P.encrypt_columns(df, ["first"], key).cache()
    rows = enc.collect()
    assert rows[0].first != "Ada" and rows[1].first is None
    assert rows[0].first != rows[2].first  # a fresh IV per value
    assert P.decrypt_columns(enc, ["first"], key).collect() == df.collect()
    assert [r.first for r in P.decrypt_columns(enc, ["first"], other).collect()] == [None, None, None]


def test_column_encrypt_job_reads_back_the_keyed_table(spark):
    tables = data_dir("odd")
    assert spark_rows(privacy.column_encrypt_roundtrip(spark, tables)) == spark_rows(ingest.keyed_profiles(spark, tables))


def test_audit_counts(spark):
    df = spark.createDataFrame(
        [("a", "x", hashlib.sha256(b"1").hexdigest()), ("b", "x", None), ("c", None, "ABC")], "id string, city string, email string"
    )
    policy = spark.createDataFrame([("email", "contact", "hash", None)], "column_name string, category string, action string, bucket_width int")
    got = {r.column_name: tuple(r)[1:] for r in P.audit_columns(df, policy).collect()}
    assert got == {"id": (None, 3, 3, 0), "city": (None, 2, 1, 0), "email": ("contact", 2, 2, 1)}


def test_message_log_erasure_removes_only_erased_profiles(spark):
    tables = data_dir("odd")
    requests = P.requests_of_kind(spark.read.parquet(f"{tables}/subject_requests.parquet"), "erasure").collect()
    ids = {r.subject_id for r in requests if r.subject_id}
    emails = {r.subject_email for r in requests if r.subject_email}

    def erased(r):
        return bool(r.uuid and r.uuid.strip().lower() in ids) or bool(r.email and r.email.strip().lower() in emails)

    rewritten = privacy.message_log_erasure(spark, tables)
    after = M.flatten(M.explode_profiles(M.split_documents(M.decode(rewritten))), ["uuid", "email"]).collect()
    assert not any(erased(r) for r in after)
    before = ingest.profiles(spark, tables, ["uuid", "email"]).distinct().collect()
    assert any(erased(r) for r in before)
    assert sorted((r.uuid or "", r.email or "") for r in after) == sorted((r.uuid or "", r.email or "") for r in before if not erased(r))
    # Messages without an erased profile are kept byte for byte.
    original = {(r.partition, r.offset): r.value for r in spark.read.parquet(f"{tables}/profile_messages.parquet").collect()}
    hit = {(r.partition, r.offset) for r in before if erased(r)}
    # Documents that are cut off or malformed may name a subject as well.
    rejects = ingest.envelope_rejects(spark, tables).collect()
    named = {(r.partition, r.offset) for r in rejects if any(s in r.document.lower() for s in ids | emails)}
    kept = {(r.partition, r.offset, r.line_no): r.document for r in rejects if not any(s in r.document.lower() for s in ids | emails)}
    after = M.invalid_documents(M.parse_envelopes(M.split_documents(M.decode(rewritten)))).collect()
    assert {(r.partition, r.offset, r.line_no): r.document for r in after} == kept
    hit |= named
    assert len(rewritten.collect()) == len(original)
    for r in rewritten.collect():
        if (r.partition, r.offset) not in hit:
            assert r.value == original[(r.partition, r.offset)]


def test_message_log_erasure_keeps_the_rest_of_an_envelope(spark):
    # Made up for the test.
    gone, other = profile(uuid="A1", email="x@a.example"), profile(uuid="b2", email="b@a.example", age="42", picture={"large": "p"})
    lines = [json.dumps({"results": [gone, other, None, gone], "info": {"seed": "é"}}), "", '{"results":[{"email": " X@a.example","na', '{"error":1}']
    log = messages_df(spark, [("k", "\n".join(lines), 0, 0, T0), ("k", None, 0, 1, T0)])
    subjects = spark.createDataFrame([("id", "a1"), ("email", "x@a.example")], "kind string, value string")
    rewritten = {r["offset"]: r["value"] for r in erase_from_log(log, lines_to_erase(log, subjects)).collect()}
    first, *rest = rewritten[0].decode().split("\n")
    assert json.loads(first) == {"results": [other, None], "info": {"seed": "é"}}
    assert rest == ["", "", '{"error":1}'] and rewritten[1] is None


def test_profile_erasure_reaches_the_version_log(spark):
    tables = data_dir("odd")
    requests = spark.read.parquet(f"{tables}/subject_requests.parquet")
    erased = {r.subject_id for r in P.requests_of_kind(requests, "erasure").collect() if r.subject_id}
    table = streams.profile_erasure(spark, tables)
    assert not ({r.id for r in table.collect()} & erased)


def test_approx_distinct_within_five_percent(spark):
    for name in ("odd", "sf0.01"):
        tables = data_dir(name)
        flat = ingest.profiles(spark, tables, ["uuid", "nat"]).filter(F.col("uuid").rlike(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"))
        exact = {r.nat: r.n for r in flat.groupBy("nat").agg(F.countDistinct(F.lower("uuid")).alias("n")).collect()}
        approx = {r.nationality: r.approx_users for r in ingest.approx_distinct_ids_by_nationality(spark, tables).collect()}
        assert set(approx) == set(exact)
        assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_encryption_key_stays_out_of_plans_and_outlives_the_session(spark, tmp_path, capsys):
    # A made-up key.
    key = "00112233445566778899aabbccddeeff"
    (tmp_path / "key").write_text(key + "\n")
    other = spark.newSession()
    spark.conf.set(privacy.ENCRYPTION_KEY_SETTING, str(tmp_path / "key"))
    other.conf.set(privacy.ENCRYPTION_KEY_SETTING, str(tmp_path / "key"))
    try:
        path = str(tmp_path / "table")
        enc = P.encrypt_columns(spark.createDataFrame([("Ann",), (None,)], "first string"), ["first"], privacy.encryption_key(spark))
        enc.explain("extended")
        assert key not in capsys.readouterr().out.lower()
        enc.write.parquet(path)
    finally:
        spark.conf.unset(privacy.ENCRYPTION_KEY_SETTING)
    read = P.decrypt_columns(other.read.parquet(path), ["first"], privacy.encryption_key(other))
    assert {r.first for r in read.collect()} == {"Ann", None}
