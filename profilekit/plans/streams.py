"""Streaming jobs over the stored message log, run to completion.

Each job streams the log with an ``availableNow`` trigger into a fresh run
folder, waits until every message is processed, and returns what the job
stored. On a live deployment the same ``start_*`` functions run with a
processing-time trigger over a Kafka source instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from profilekit.operators.erasure import erasure_subjects
from profilekit.operators.profiles import DEFAULT_AS_OF
from profilekit.plans.ingest import MESSAGE_CTES_SQL
from profilekit.schemas import CURATED_COLUMNS
from profilekit.session import run_folder
from profilekit.sources.sinks import read_keyed_table
from profilekit.sources.tables import message_stream_of_table, read_table
from profilekit.streaming.consent import read_consented, start_consented_append
from profilekit.streaming.erasure import erase_from_stores
from profilekit.streaming.ingest import IngestLayout, current_layout, memory_show, read_analytics, read_curated, rebuild_keyed_table, start_ingest
from profilekit.streaming.reports import read_stream_report, start_stream_report


def run_ingest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> IngestLayout:
    """Run the ingest job over the whole stored log; returns where it stored its tables."""
    layout = IngestLayout(run_folder(spark, "ingest"))
    stream = message_stream_of_table(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    query = start_ingest(stream, layout, as_of=as_of, show=memory_show())
    query.awaitTermination()
    return layout


def profile_stream_ingest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The keyed curated table after the ingest job has processed every message."""
    return read_curated(spark, run_ingest(spark, tables_dir, as_of))


def keyed_table_rebuild(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The keyed curated table after it was replaced by a new one, built from the version log that the ingest job keeps."""
    layout = run_ingest(spark, tables_dir, as_of)
    rebuild_keyed_table(spark, layout)
    return read_keyed_table(spark, layout.keyed).select(*CURATED_COLUMNS)


def analytics_stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only analytics table after the ingest job has processed every message."""
    return read_analytics(spark, run_ingest(spark, tables_dir))


def subject_erasure_all_stores(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows of every table of the ingest job before and after all erasure requests are carried out."""
    layout = run_ingest(spark, tables_dir, as_of)
    return erase_from_stores(spark, layout.root, erasure_subjects(read_table(spark, tables_dir, "subject_requests")))


def profile_erasure(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The keyed table after those who asked for erasure by id have left it, its version log and all later batches."""
    layout = run_ingest(spark, tables_dir, as_of)
    erase_from_stores(spark, layout.root, erasure_subjects(read_table(spark, tables_dir, "subject_requests"), ("id",)))
    return read_curated(spark, current_layout(spark, layout.root))


def consented_stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics records of people whose consent was in force when their message was produced, appended by a stream."""
    folder = run_folder(spark, "consented")
    stream = message_stream_of_table(spark, tables_dir)
    start_consented_append(stream, read_table(spark, tables_dir, "consent_events"), f"{folder}/analytics", f"{folder}/_checkpoint").awaitTermination()
    return read_consented(spark, f"{folder}/analytics")


def _stream_report(spark: SparkSession, tables_dir: str, by: str) -> DataFrame:
    folder = run_folder(spark, f"stream-report-{by}")
    stream = message_stream_of_table(spark, tables_dir)
    query = start_stream_report(stream, f"{folder}/report", f"{folder}/_checkpoint", by=by)
    query.awaitTermination()
    return read_stream_report(spark, f"{folder}/report")


def stream_nationality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored complete report of count and mean age per nationality over the stream."""
    return _stream_report(spark, tables_dir, "nationality")


def stream_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored complete report of count and mean age per country over the stream."""
    return _stream_report(spark, tables_dir, "country")


# DuckDB SQL over the stored tables stating what the jobs above return.
PROFILE_STREAM_INGEST_SQL = "WITH " + MESSAGE_CTES_SQL + "SELECT * FROM keyed_profiles"

ANALYTICS_STREAM_APPEND_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT email, nat AS nationality, country, dob_age AS age FROM flat_profiles
"""

CONSENTED_STREAM_APPEND_SQL = "WITH " + MESSAGE_CTES_SQL + r""",
decisions AS (
    SELECT lower(regexp_replace(id, '^\s+|\s+$', '', 'g')) AS subject, decided_at, consent_id, granted FROM consent_events
    WHERE granted IS NOT NULL AND lower(regexp_replace(purpose, '^\s+|\s+$', '', 'g')) = 'analytics'
)
SELECT email, nat AS nationality, country, dob_age AS age FROM flat_profiles f
WHERE regexp_matches(uuid, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') AND (
    SELECT arg_max(granted, (decided_at, consent_id)) FROM decisions d WHERE d.subject = lower(f.uuid) AND d.decided_at <= f."timestamp"
)
"""

STREAM_NATIONALITY_REPORT_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT nat AS nationality, count(*) AS user_count, avg(dob_age) AS avg_age FROM flat_profiles GROUP BY nat
"""

STREAM_COUNTRY_REPORT_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT country, count(*) AS user_count, avg(dob_age) AS avg_age FROM flat_profiles GROUP BY country
"""
