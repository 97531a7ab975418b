"""Results do not depend on the session time zone."""

import pytest

from profilekit.operators.ranking import rank_within_groups
from profilekit.plans import ingest, privacy, producer, reports
from profilekit.session import run_folder
from tests.helpers import data_dir, spark_rows

JOBS = [reports.daily_store_volume, producer.message_packing, privacy.retention_purge, ingest.profile_snapshot_as_of]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_time_zone(spark, job):
    tables = data_dir("odd")
    utc = spark_rows(job(spark, tables))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = spark_rows(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_numbering_across_a_clock_change(spark):
    """When clocks go back, two times an hour apart read the same in local time; they are still two groups."""
    rows = spark.sql("SELECT 'a' AS shard, timestamp_seconds(1712417400 + 3600 * id) AS at, id FROM range(2)")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        ranked = rank_within_groups(rows, ["shard", "at"], ["id"], run_folder(spark, "test-ranks")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["rank"] for r in ranked] == [0, 0]
