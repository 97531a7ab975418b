"""Jobs give the same results with ANSI mode off."""

import pytest

from profilekit.plans import ingest, quality, reports
from tests.helpers import data_dir, diff, duck, duck_rows, spark_rows

CASES = [
    (quality.ingest_quality_report, quality.INGEST_QUALITY_REPORT_SQL),
    (ingest.curate_profiles, ingest.CURATE_PROFILES_SQL),
    (ingest.analytics_records_minimised, ingest.ANALYTICS_RECORDS_MINIMISED_SQL),
    (reports.dashboard_report_refresh, reports.DASHBOARD_REPORT_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_same_results_without_ansi(spark, job, sql):
    tables = data_dir("odd")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = job(spark, tables)
        got = spark_rows(df)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    want = duck_rows(duck(tables), sql, df.columns)
    assert got == want, diff(got, want)
