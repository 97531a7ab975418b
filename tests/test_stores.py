"""Laws of the jobs that fill, repair, maintain and explain the stores, and small cases made up for them."""

import datetime as dt
import json

from pyspark.sql import functions as F

from profilekit.functions import recovered_uuid
from profilekit.operators.history import unchanged_periods
from profilekit.operators.upsert import VERSION_COLUMNS
from profilekit.plans import ingest, privacy, stores, streams
from profilekit.schemas import ANALYTICS_COLUMNS, CURATED_COLUMNS
from profilekit.session import run_folder
from profilekit.sources.sinks import read_keyed_table, write_keyed_table
from profilekit.sources.tables import read_message_stream
from profilekit.streaming.consent import read_consented, start_consented_append
from tests.builders import T0, envelope, messages_df, profile
from tests.helpers import data_dir, spark_rows

UTC = dt.timezone.utc
IDS = [f"0000000{k}-0000-0000-0000-000000000000" for k in range(5)]


def hours(n):
    return T0 + dt.timedelta(hours=n)


def test_a_value_that_changes_back_gives_three_periods(spark):
    values = {"a": ["x", "x", None, None, "x", "x", "x"], "b": [None], "c": ["", None]}
    rows = [(key, hours(k), 0, k, 0, 0, v, 1) for key, of_key in values.items() for k, v in enumerate(of_key)]
    versions = spark.createDataFrame(rows, ["id", *VERSION_COLUMNS, "city", "age"]).repartition(4)
    got = unchanged_periods(versions, ["city", "age"], run_folder(spark, "test-history")).orderBy("id", "period_no").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, hours(0), hours(2), 2, "x", 1), ("a", 2, hours(2), hours(4), 2, None, 1), ("a", 3, hours(4), None, 3, "x", 1),
        ("b", 1, hours(0), None, 1, None, 1), ("c", 1, hours(0), hours(1), 1, "", 1), ("c", 2, hours(1), None, 1, None, 1),
    ]


def test_periods_are_found_without_moving_the_rows(spark):
    """Copies of a version count once, and only digests of the rows are stored to rank them."""
    rows = [("a", hours(k), 0, k, 0, 0, "x" if k < 2 else None) for k in range(3)]
    folder = run_folder(spark, "test-history")
    got = unchanged_periods(spark.createDataFrame(rows + rows, ["id", *VERSION_COLUMNS, "city"]).repartition(4), ["city"], folder)
    assert [tuple(r) for r in got.orderBy("period_no").collect()] == [("a", 1, hours(0), hours(2), 2, "x"), ("a", 2, hours(2), None, 1, None)]
    for ranked in ("versions", "periods"):
        assert "city" not in spark.read.parquet(f"{folder}/{ranked}/ranged").columns


def test_open_periods_are_the_keyed_table(spark):
    tables = data_dir("odd")
    periods = stores.profile_history_periods(spark, tables)
    assert spark_rows(periods.filter("valid_to is null").select(*CURATED_COLUMNS)) == spark_rows(ingest.profile_upsert_latest(spark, tables))
    versions = ingest.profile_version_history(spark, tables).select("id", "versions")
    assert spark_rows(periods.groupBy("id").agg(F.sum("versions").alias("versions"))) == spark_rows(versions)


def test_a_repaired_collection_lacks_nothing(spark):
    tables = data_dir("odd")
    before = stores.read_profile_docs(spark, tables)
    missing = stores.find_gaps(spark, tables, before)
    new = stores.as_new_documents(missing, before)
    repair = f"{run_folder(spark, 'test-gaps')}/documents"
    new.write.parquet(repair)
    after = stores.repaired_collection(spark, tables, repair)
    total = missing.agg(F.sum("missing_records")).first()[0]
    assert total > 0 and after.count() == before.count() + total == after.select("doc_oid").distinct().count()
    assert after.filter("doc_oid rlike '^[0-9a-f]{24}$'").count() == after.count()
    assert stores.find_gaps(spark, tables, after).count() == 0


def test_first_load_keeps_what_the_tables_hold(spark):
    folder = run_folder(spark, "test-backfill")
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [
        ("k", envelope(profile(uuid=IDS[1], city="A"), profile(uuid=IDS[2])), 0, 0, day(0)),
        ("k", "{broken\n" + envelope(profile(uuid="no id"), profile()), 0, 1, day(1)),
        ("k", None, 0, 2, day(3)),
        ("k", envelope(profile(uuid=IDS[1].upper(), city="B"), profile(uuid=IDS[3])) + '\n{"results":[]}', 0, 3, day(4)),
    ]
    log = messages_df(spark, [*rows, rows[0]])
    load = lambda messages, n: stores.load_history(messages, f"{folder}/analytics", f"{folder}/curated", f"{folder}/{n}")
    got = {r["day"]: tuple(r)[1:] for r in load(log, 1).collect()}
    assert got == {day(0).date(): (1, 0, 2, 0, 2, 0, 2), day(1).date(): (1, 1, 2, 2, 0, 0, 2), day(3).date(): (1, 0, 0, 0, 0, 0, 2), day(4).date(): (1, 0, 2, 0, 1, 1, 3)}
    load(messages_df(spark, [("k", envelope(profile(uuid=IDS[4])), 1, 0, day(5))]), 2)
    assert {(r["id"], r["city"]) for r in read_keyed_table(spark, f"{folder}/curated").collect()} == {(IDS[1], "B"), (IDS[2], None), (IDS[3], None), (IDS[4], None)}
    assert spark.read.parquet(f"{folder}/analytics").count() == 7


def test_first_load_of_an_empty_log(spark):
    folder = run_folder(spark, "test-backfill")
    assert stores.load_history(messages_df(spark, []), f"{folder}/analytics", f"{folder}/curated", folder).collect() == []
    assert read_keyed_table(spark, f"{folder}/curated").count() == 0


def test_loaded_tables_equal_the_other_jobs(spark):
    tables, folder = data_dir("odd"), run_folder(spark, "test-backfill")
    stores.load_history(ingest.messages(spark, tables), f"{folder}/analytics", f"{folder}/curated", folder)
    assert spark_rows(read_keyed_table(spark, f"{folder}/curated").select(*CURATED_COLUMNS)) == spark_rows(ingest.profile_upsert_latest(spark, tables))
    assert spark_rows(spark.read.parquet(f"{folder}/analytics")) == spark_rows(ingest.analytics_records(spark, tables).select(*ANALYTICS_COLUMNS))


def test_only_consent_in_force_at_the_time_counts(spark):
    folder = run_folder(spark, "test-consent")
    sent = [(IDS[1], 0, "early"), (IDS[1].upper(), 2, "granted"), (IDS[1], 4, "denied"), (IDS[2], 5, "at once"), (IDS[3], 5, "never asked"), ("no id", 5, "bad id"), (IDS[4], 9, "tie")]
    rows = [("k", envelope(profile(uuid=i, email=name)), 0, k, hours(h)) for k, (i, h, name) in enumerate(sent)]
    messages_df(spark, [*rows, rows[1]]).coalesce(1).write.parquet(f"{folder}/input/a")
    decisions = [
        (1, IDS[1], "analytics", True, 1), (2, f" {IDS[1].upper()}", "Analytics ", None, 2), (3, IDS[1], "analytics", False, 3), (4, IDS[1], "analytics", True, 6),
        (5, IDS[2], "analytics", True, 5), (6, IDS[3], "marketing", True, 0), (7, IDS[4], "analytics", False, 8), (8, IDS[4], "analytics", True, 8),
    ]
    consents = lambda rows: spark.createDataFrame([(*r[:4], hours(r[4])) for r in rows], "consent_id long, id string, purpose string, granted boolean, decided_at timestamp")

    def run(decisions):
        stream = read_message_stream(spark, f"{folder}/input", recursiveFileLookup="true")
        start_consented_append(stream, consents(decisions), f"{folder}/analytics", f"{folder}/_checkpoint").awaitTermination()
        return sorted(r["email"] for r in read_consented(spark, f"{folder}/analytics").collect())

    assert run(decisions) == ["at once", "granted", "tie"]
    # Everybody withdraws later; a restart finds only the new message.
    messages_df(spark, [("k", envelope(profile(uuid=IDS[2], email="again")), 0, 50, hours(7))]).coalesce(1).write.parquet(f"{folder}/input/b")
    assert run([*decisions, *[(20 + k, i, "analytics", False, 50) for k, i in enumerate(IDS)]]) == ["again", "at once", "granted", "tie"]


def test_erased_ids_leave_the_keyed_table(spark):
    tables = data_dir("odd")
    assert spark_rows(streams.profile_erasure(spark, tables)) == spark_rows(privacy.P.erase(ingest.keyed_profiles(spark, tables), spark.read.parquet(f"{tables}/subject_requests.parquet")))


def test_rejected_ids_in_another_notation_are_recovered(spark):
    bare = IDS[1].replace("-", "")
    known, spaced, unknown = IDS[0], f" {{{IDS[0].upper()}}}\n", f"{{{bare}}}"
    given = [(spaced, 1), (spaced, 3), (unknown, 1), (bare, 2), (None, 4), ("{{" + bare + "}}", 4), (bare[1:], 4), (IDS[1].replace("-", "", 1), 4), ("{ " + bare + "}", 4)]
    columns = ["id", *VERSION_COLUMNS, *CURATED_COLUMNS[1:]]
    version = lambda key, n: (key, hours(n), 0, n, 0, 0, *[str(n)] * (len(CURATED_COLUMNS) - 1))
    path = f"{run_folder(spark, 'test-recovery')}/curated"
    write_keyed_table(spark.createDataFrame([version(known, 2)], columns), path)
    rejected = spark.createDataFrame([version(*g) for g in given], ", ".join(f"{c} {'timestamp' if c == 'timestamp' else 'long' if c in VERSION_COLUMNS else 'string'}" for c in columns))
    rejected = rejected.withColumn("recovered_id", recovered_uuid("id"))
    want = {(spaced, known, "outdated"), (spaced, known, "current"), (unknown, IDS[1], "outdated"), (bare, IDS[1], "current")} | {(g, None, "unrecoverable") for g, _ in given[4:]}
    for _ in range(2):
        got = stores.recover_rejected(rejected, path).select("id", "recovered_id", "outcome").collect()
        assert len(got) == len(given) and {tuple(r) for r in got} == want
        assert {(r.id, r.offset, r.city) for r in read_keyed_table(spark, path).collect()} == {(known, 3, "3"), (IDS[1], 2, "2")}
