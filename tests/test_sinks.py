"""Sinks and sources: table creation, message publishing, configurable reads."""

import pytest
from pyspark.sql import functions as F

from profilekit.operators import reports as R
from profilekit.operators.profiles import require_key
from profilekit.schemas import CURATED_SCHEMA
from profilekit.session import run_folder
from profilekit.sources.sinks import ensure_table, export_table, write_append, write_keyed_table, write_messages, write_table
from profilekit.sources.tables import read_table
from profilekit.streaming.ingest import console_show


def test_ensure_table_is_idempotent(spark):
    path = run_folder(spark, "test-table")
    ensure_table(spark, "curated_profiles", CURATED_SCHEMA, path, database="profilekit_test")
    ensure_table(spark, "curated_profiles", CURATED_SCHEMA, path, database="profilekit_test")
    cols = [r.col_name for r in spark.sql("DESCRIBE TABLE profilekit_test.curated_profiles").collect()]
    assert cols[:17] == CURATED_SCHEMA.fieldNames()


def test_write_messages_and_read_back(spark):
    path = run_folder(spark, "test-topic")
    df = spark.createDataFrame([("feed-1", "doc a\ndoc b"), (None, "doc c")], "k string, v string")
    write_messages(df, path, key="k", value="v")
    back = {(r.key, r.value) for r in spark.read.parquet(path).collect()}
    assert back == {("feed-1", "doc a\ndoc b"), (None, "doc c")}


def test_append_by_batch_id_replaces_a_replayed_batch(spark):
    path = run_folder(spark, "test-append")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_append(df, path, batch_id=0)
    write_append(df, path, batch_id=0)
    write_append(df, path, batch_id=1)
    assert spark.read.parquet(path).count() == 4


def test_read_table_with_other_format(spark):
    folder = run_folder(spark, "test-json")
    df = spark.createDataFrame([("a", 1)], "doc_oid string, age int")
    export_table(df, f"{folder}/profile_docs.parquet")
    back = read_table(spark, folder, "profile_docs", columns=["doc_oid"], fmt="json", path=f"{folder}/profile_docs.parquet")
    assert [r.doc_oid for r in back.collect()] == ["a"]


def test_require_key_and_report_tables(spark):
    df = spark.createDataFrame([("x@a", "FR", "F", 30), ("y@b", None, None, None)], "email string, nationality string, country string, age int")
    assert require_key(df, "nationality").count() == 1
    tables = R.report_tables(R.build_report(df))
    assert {r.group_key: r.value for r in tables["email_domains"].collect()} == {"a": 1.0, "b": 1.0}
    assert tables["avg_age_by_country"].filter(F.col("group_key").isNull()).count() == 0


def test_console_show_prints_curated_rows(spark, capsys):
    df = spark.createDataFrame([("id1", "Ada")], "id string, first string")
    console_show(5)(df, 7)
    out = capsys.readouterr().out
    assert "-- batch 7" in out


def test_creating_sinks_refuse_an_existing_path(spark):
    path = run_folder(spark, "test-existing")
    df = spark.createDataFrame([("id1", 1)], "id string, x int")
    write_table(df, path)
    with pytest.raises(Exception):
        write_table(df, path)
    with pytest.raises(Exception):
        export_table(df, path)
    assert spark.read.parquet(path).count() == 1
    keyed = run_folder(spark, "test-existing")
    versions = spark.createDataFrame([("id1", None, 0, 0, 0, 0)], "id string, timestamp timestamp, partition int, offset long, line_no int, position int")
    write_keyed_table(versions, keyed)
    with pytest.raises(Exception):
        write_keyed_table(versions, keyed)
