"""Streaming ingest and stream reports: batch equality across micro-batch
splits, restarts from the checkpoint, replays and missing files."""

import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from profilekit.operators.reports import group_summary
from profilekit.plans import ingest
from profilekit.session import run_folder
from profilekit.sources.tables import read_message_stream
from profilekit.sources.sinks import change_keyed_table, read_keyed_table
from profilekit.streaming.ingest import (
    IngestLayout,
    memory_show,
    read_analytics,
    read_curated,
    rebuild_keyed_table,
    start_ingest,
)
from profilekit.streaming.reports import read_stream_report, start_stream_report
from tests.helpers import data_dir, spark_rows


def split_log(spark, tables, parts, folder):
    """Write the message log as ``parts`` files ordered by timestamp, with some
    rows copied into a later file as replays."""
    log = spark.read.parquet(f"{tables}/profile_messages.parquet")
    # A single-partition window is fine for a test-sized log.
    ordered = log.withColumn("_part", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for i in range(1, parts + 1):
        chunk = ordered.filter(F.col("_part") == i).drop("_part")
        if i > 1:
            chunk = chunk.unionByName(ordered.filter(F.col("_part") == i - 1).drop("_part").limit(7))
        chunk.coalesce(1).write.parquet(f"{folder}/input/part-{i:03d}")
    return [f"{folder}/input/part-{i:03d}" for i in range(1, parts + 1)]


def run(spark, source, layout, files_per_trigger=1, merge_every=1):
    """Run the ingest to completion; returns the number of input rows it read."""
    stream = read_message_stream(spark, source, max_files_per_trigger=files_per_trigger, recursiveFileLookup="true")
    query = start_ingest(stream, layout, show=memory_show("preview_test"), merge_every=merge_every)
    query.awaitTermination()
    return sum(p["numInputRows"] for p in query.recentProgress)


@pytest.mark.parametrize("merge_every", [1, 3])
def test_stream_equals_batch_across_batches_and_restart(spark, merge_every):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream")
    paths = split_log(spark, tables, 4, folder)
    source = f"{folder}/stream"
    os.makedirs(source)
    layout = IngestLayout(f"{folder}/out")
    # First run sees two files; the restart from the same checkpoint sees the rest.
    for p in paths[:2]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    run(spark, source, layout, merge_every=merge_every)
    later = sum(spark.read.parquet(p).count() for p in paths[2:])
    for p in paths[2:]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    # The restart reads only the files added since the first run.
    assert run(spark, source, layout, merge_every=merge_every) == later
    assert spark_rows(read_curated(spark, layout)) == spark_rows(ingest.profile_upsert_latest(spark, tables))
    batch_analytics = ingest.analytics_records(spark, tables).select("email", "nationality", "country", "age")
    assert spark_rows(read_analytics(spark, layout)) == spark_rows(batch_analytics)
    assert spark.sql("select * from global_temp.preview_test").columns[0] == "id"


def test_replayed_batch_adds_nothing(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream")
    layout = IngestLayout(f"{folder}/out")
    source = f"{folder}/stream"
    spark.read.parquet(f"{tables}/profile_messages.parquet").coalesce(1).write.parquet(f"{source}/a")
    run(spark, source, layout)
    before = spark_rows(read_analytics(spark, layout))
    # Forget that batch 0 was committed, so the restart reprocesses it.
    for name in ("0", ".0.crc"):
        if os.path.exists(f"{layout.checkpoint}/commits/{name}"):
            os.remove(f"{layout.checkpoint}/commits/{name}")
    run(spark, source, layout)
    assert spark_rows(read_analytics(spark, layout)) == before
    assert spark_rows(read_curated(spark, layout)) == spark_rows(ingest.profile_upsert_latest(spark, tables))


def test_stream_reports_equal_batch_summary(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream-report")
    paths = split_log(spark, tables, 3, folder)
    for by in ("nationality", "country"):
        stream = read_message_stream(spark, f"{folder}/input", max_files_per_trigger=1, recursiveFileLookup="true")
        start_stream_report(stream, f"{folder}/{by}", f"{folder}/{by}-ck", by=by).awaitTermination()
        records = ingest.analytics_records(spark, tables)
        assert spark_rows(read_stream_report(spark, f"{folder}/{by}")) == spark_rows(group_summary(records, by))
        batches = sorted(d for d in os.listdir(f"{folder}/{by}") if d.startswith("batch_id="))
        assert len(paths) == 3 and batches == ["batch_id=0", "batch_id=1", "batch_id=2"]


def test_stream_report_keeps_newest_versions(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream-report")
    split_log(spark, tables, 4, folder)
    stream = read_message_stream(spark, f"{folder}/input", max_files_per_trigger=1, recursiveFileLookup="true")
    start_stream_report(stream, f"{folder}/r", f"{folder}/r-ck", keep_versions=2).awaitTermination()
    assert sorted(d for d in os.listdir(f"{folder}/r") if d.startswith("batch_id=")) == ["batch_id=2", "batch_id=3"]
    records = ingest.analytics_records(spark, tables)
    assert spark_rows(read_stream_report(spark, f"{folder}/r")) == spark_rows(group_summary(records, "nationality"))


def test_erased_ids_stay_out_of_later_batches(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream")
    keyed = ingest.profile_upsert_latest(spark, tables)
    erased = keyed.select("id").orderBy("id").limit(5)
    erased.write.parquet(f"{folder}/erased_ids")
    gone = {r.id for r in spark.read.parquet(f"{folder}/erased_ids").collect()}
    source = f"{folder}/stream"
    spark.read.parquet(f"{tables}/profile_messages.parquet").coalesce(1).write.parquet(f"{source}/a")
    layout = IngestLayout(f"{folder}/out")
    stream = read_message_stream(spark, source, recursiveFileLookup="true")
    start_ingest(stream, layout, erased_ids=f"{folder}/erased_ids").awaitTermination()
    ids = {r.id for r in read_curated(spark, layout).collect()}
    assert not (ids & gone)
    assert ids == {r.id for r in keyed.collect()} - gone
    flat = ingest.profile_flatten(spark, tables)
    kept = flat.filter(~F.lower("uuid").isin(list(gone)) | F.col("uuid").isNull())
    assert spark_rows(read_analytics(spark, layout)) == spark_rows(
        kept.select("email", F.col("nat").alias("nationality"), "country", F.col("dob_age").alias("age"))
    )


def test_bounded_dedup_state_gives_the_same_table(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream")
    paths = split_log(spark, tables, 3, folder)
    layout = IngestLayout(f"{folder}/out")
    stream = read_message_stream(spark, f"{folder}/input", max_files_per_trigger=1, recursiveFileLookup="true")
    start_ingest(stream, layout, dedup_horizon="3650 days").awaitTermination()
    assert len(paths) == 3
    assert spark_rows(read_curated(spark, layout)) == spark_rows(ingest.profile_upsert_latest(spark, tables))
    batch_analytics = ingest.analytics_records(spark, tables).select("email", "nationality", "country", "age")
    assert spark_rows(read_analytics(spark, layout)) == spark_rows(batch_analytics)


def test_replayed_report_batch_keeps_the_report(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream-report")
    spark.read.parquet(f"{tables}/profile_messages.parquet").coalesce(1).write.parquet(f"{folder}/input/a")

    def run_once():
        stream = read_message_stream(spark, f"{folder}/input", recursiveFileLookup="true")
        start_stream_report(stream, f"{folder}/r", f"{folder}/r-ck").awaitTermination()

    run_once()
    for name in ("0", ".0.crc"):
        if os.path.exists(f"{folder}/r-ck/commits/{name}"):
            os.remove(f"{folder}/r-ck/commits/{name}")
    run_once()
    records = ingest.analytics_records(spark, tables)
    assert spark_rows(read_stream_report(spark, f"{folder}/r")) == spark_rows(group_summary(records, "nationality"))


def test_rebuild_from_version_log_equals_the_keyed_table(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream")
    split_log(spark, tables, 3, folder)
    layout = IngestLayout(f"{folder}/out")
    stream = read_message_stream(spark, f"{folder}/input", max_files_per_trigger=1, recursiveFileLookup="true")
    start_ingest(stream, layout).awaitTermination()
    whole = spark_rows(read_curated(spark, layout))
    # Rows are missing, stale or not from the log, as after a merge that went wrong.
    table = read_keyed_table(spark, layout.keyed)
    broken = table.limit(20).withColumn("city", F.lit("wrong"))
    change_keyed_table(spark, layout.keyed, broken, table.select("id"))
    assert spark_rows(read_curated(spark, layout)) != whole
    for _ in range(2):
        rebuild_keyed_table(spark, layout)
        assert spark_rows(read_curated(spark, layout)) == whole


def test_missing_input_file_is_skipped(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream")
    log = spark.read.parquet(f"{tables}/profile_messages.parquet")
    first = log.filter("partition < 8")
    first.coalesce(1).write.parquet(f"{folder}/input/a")
    log.filter("partition >= 8").coalesce(1).write.parquet(f"{folder}/input/b")
    doomed = [f"{folder}/input/b/{n}" for n in os.listdir(f"{folder}/input/b") if n.endswith(".parquet")]

    def remove_second_file(df, batch_id):
        # The test's own input file goes missing after the stream has listed it.
        for path in doomed:
            if os.path.exists(path):
                os.remove(path)

    layout = IngestLayout(f"{folder}/out")
    stream = read_message_stream(spark, f"{folder}/input", max_files_per_trigger=1, recursiveFileLookup="true")
    start_ingest(stream, layout, show=remove_second_file).awaitTermination()
    expected = ingest.latest_profiles(ingest.curated_versions(spark, tables, log=first))
    assert spark_rows(read_curated(spark, layout)) == spark_rows(expected)


def test_stream_report_resumes_after_a_stop(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream-report")
    paths = split_log(spark, tables, 3, folder)
    source = f"{folder}/stream"
    os.makedirs(source)

    def run_report():
        stream = read_message_stream(spark, source, max_files_per_trigger=1, recursiveFileLookup="true")
        start_stream_report(stream, f"{folder}/r", f"{folder}/r-ck", by="country").awaitTermination()

    for p in paths[:2]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    run_report()
    os.rename(paths[2], f"{source}/{os.path.basename(paths[2])}")
    run_report()
    records = ingest.analytics_records(spark, tables)
    assert spark_rows(read_stream_report(spark, f"{folder}/r")) == spark_rows(group_summary(records, "country"))


def test_ingest_with_rocksdb_state(spark):
    tables = data_dir("odd")
    folder = run_folder(spark, "test-stream")
    split_log(spark, tables, 2, folder)
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        layout = IngestLayout(f"{folder}/out")
        stream = read_message_stream(spark, f"{folder}/input", max_files_per_trigger=1, recursiveFileLookup="true")
        start_ingest(stream, layout).awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    assert spark_rows(read_curated(spark, layout)) == spark_rows(ingest.profile_upsert_latest(spark, tables))
