"""Erasure from all tables of the ingest job, against ingesting the log from which the subjects are gone."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from profilekit.operators.erasure import erasure_subjects
from profilekit.plans import privacy
from profilekit.session import run_folder
from profilekit.sources.tables import read_message_stream
from profilekit.streaming.erasure import STORES, erase_from_stores, replaced_folders
from profilekit.streaming.ingest import IngestLayout, current_layout, read_curated, read_store, start_ingest
from tests.helpers import data_dir, spark_rows


def contents(spark, root):
    """All tables, without the positions that erased neighbours shift."""
    layout = current_layout(spark, root)
    return {"curated": spark_rows(read_curated(spark, layout))} | {n: spark_rows(read_store(spark, layout, n).drop("position", "batch_id")) for n in STORES}


def ingest(spark, source, layout):
    start_ingest(read_message_stream(spark, source, recursiveFileLookup="true"), layout).awaitTermination()


def test_nothing_of_erased_subjects_is_left_or_comes_back(spark):
    tables, folder = data_dir("odd"), run_folder(spark, "test-erasure")
    requests = spark.read.parquet(f"{tables}/subject_requests.parquet")
    log = spark.read.parquet(f"{tables}/profile_messages.parquet")
    log.write.parquet(f"{folder}/input/a")
    root = f"{folder}/out"
    ingest(spark, f"{folder}/input", IngestLayout(root))
    whole = contents(spark, root)

    privacy.message_log_erasure(spark, tables).write.parquet(f"{folder}/erased/a")
    ingest(spark, f"{folder}/erased", IngestLayout(f"{folder}/want"))
    want = contents(spark, f"{folder}/want")
    assert want != whole

    report = {r["store"]: (r["rows_before"], r["rows_after"]) for r in erase_from_stores(spark, root, erasure_subjects(requests)).collect()}
    names = {"curated": "curated"} | STORES
    assert report == {names[n]: (whole[n].total(), want[n].total()) for n in want}
    assert contents(spark, root) == want
    assert replaced_folders(spark, root)

    again = erase_from_stores(spark, root, erasure_subjects(requests)).filter("rows_before <> rows_after")
    assert again.count() == 0 and contents(spark, root) == want

    # The same log under new offsets: the subjects stay out.
    log.withColumn("offset", F.col("offset") + 1_000_000).write.parquet(f"{folder}/input/b")
    ingest(spark, f"{folder}/input", IngestLayout(root))
    later = contents(spark, root)
    assert later["curated"] == want["curated"]
    assert all(later[n].total() == 2 * want[n].total() for n in STORES)

    # Without the list nobody can be kept out, so ingest must not go on.
    layout = current_layout(spark, root)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(layout.erased).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    assert fs.rename(path(layout.erased), path(f"{layout.erased}-lost"))
    log.limit(3).withColumn("offset", F.col("offset") + 2_000_000).write.parquet(f"{folder}/input/c")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest(spark, f"{folder}/input", IngestLayout(root))
    with pytest.raises(AnalysisException):
        erase_from_stores(spark, root, erasure_subjects(requests))


def test_erasure_before_the_first_message(spark):
    root = run_folder(spark, "test-erasure")
    subjects = spark.createDataFrame([("id", "a")], "kind string, value string")
    assert {tuple(r)[1:] for r in erase_from_stores(spark, root, subjects).collect()} == {(0, 0)}
