"""A log where one feed key and one profile id carry a third of all messages.

The rows are made up for the test. Results must equal the SQL statement of
each job whatever the skew.
"""

import datetime as dt
import os

import pytest

from profilekit.plans import ingest, producer, quality
from profilekit.session import run_folder
from tests.builders import envelope, profile, write_messages
from tests.helpers import diff, duck, duck_rows, spark_rows

HOT_ID = "00000000-0000-4000-8000-000000000000"


@pytest.fixture(scope="module")
def skewed_tables(spark):
    folder = run_folder(spark, "test-skew")
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = []
    for i in range(600):
        hot = i % 3 == 0
        uuid = HOT_ID if hot else f"{i:08x}-0000-4000-8000-{i:012x}"
        docs = [envelope(profile(uuid=uuid, city=f"C{i % 7}", email=f"u{i % 50}@x.example", nat="FR", dob="1990-01-01", age=34))]
        if i % 5 == 0:
            docs.append(envelope(profile(uuid=uuid.upper(), city="Other")))
        key = "feed-00" if hot else f"feed-{i % 9 + 1:02d}"
        # Many messages share one instant, so the hot feed's 10-second buckets are large.
        rows.append((key, "\n".join(docs), i % 4, i, t0 + dt.timedelta(seconds=(i // 60) * 10)))
    rows += rows[:40]  # replayed copies
    write_messages(spark, rows, os.path.join(folder, "profile_messages.parquet"))
    return folder


CASES = [
    (ingest.profile_upsert_latest, ingest.PROFILE_UPSERT_LATEST_SQL),
    (ingest.profile_version_history, ingest.PROFILE_VERSION_HISTORY_SQL),
    (ingest.profile_change_counts, ingest.PROFILE_CHANGE_COUNTS_SQL),
    (quality.ingest_quality_report, quality.INGEST_QUALITY_REPORT_SQL),
    (producer.message_packing, producer.MESSAGE_PACKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_skewed_log_matches_sql(spark, skewed_tables, job, sql):
    df = job(spark, skewed_tables)
    got = spark_rows(df)
    want = duck_rows(duck(skewed_tables), sql, df.columns)
    assert got == want, diff(got, want)


def test_hot_id_is_one_row(spark, skewed_tables):
    rows = ingest.profile_upsert_latest(spark, skewed_tables).filter(f"id = '{HOT_ID}'").collect()
    assert len(rows) == 1
