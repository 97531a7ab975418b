"""Plan shape: no Python in the plans, pruned scans, one JSON parse per document."""

import pytest

from profilekit.operators import privacy as P
from profilekit.plans import ingest, privacy, producer, quality, reports
from tests.helpers import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    ingest.keyed_profiles,
    ingest.analytics_records,
    ingest.profile_version_history,
    quality.ingest_quality_report,
    reports.dashboard_report_refresh,
    reports.store_report_refresh,
    privacy.consent_filter,
    privacy.erasure_receipts,
    privacy.personal_data_audit,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udfs(spark, job):
    plan = physical(job(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scan_reads_only_the_four_fields(spark):
    plan = physical(reports.dashboard_report_refresh(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<email:string,nationality:string,country:string,age:int>" in plan


def test_documents_are_parsed_once(spark):
    plan = physical(ingest.keyed_profiles(spark, data_dir("sf0.001")))
    assert plan.count("parseJson") == 1


def test_snapshot_filter_reaches_the_scan(spark):
    plan = physical(ingest.profile_snapshot_as_of(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in plan


def test_latest_pick_aggregates_map_side(spark):
    plan = physical(ingest.keyed_profiles(spark, data_dir("sf0.001")))
    assert "partial_max" in plan


def test_no_window_spans_a_whole_table(spark):
    tables = data_dir("sf0.001")
    for job in [*JOBS, producer.message_packing, ingest.profile_snapshot_as_of, quality.person_identity_links]:
        plan = physical(job(spark, tables))
        for line in plan.split("\n"):
            if line.strip().startswith("+- Window") or line.strip().startswith("Window"):
                assert "], [], [" not in line, (job.__name__, line)


def access_rows(spark, tables):
    """The rows the access export writes, before they are written."""
    requests = spark.read.parquet(f"{tables}/subject_requests.parquet")
    table = ingest.keyed_profiles(spark, tables, only_ids=P.subject_ids(requests, "access"))
    return P.subject_access(table, requests)


@pytest.mark.parametrize("job", [privacy.consent_filter, access_rows], ids=["consent_filter", "access_rows"])
def test_subject_filter_runs_before_the_latest_pick(spark, job):
    df = job(spark, data_dir("sf0.001"))
    df.count()
    lines = physical(df).split("\n")
    partial = next(i for i, line in enumerate(lines) if "partial_max" in line)
    # Children print below their parents: the semi join feeds the partial aggregate.
    assert any("LeftSemi" in line for line in lines[partial + 1:])


def test_versions_of_other_people_are_not_shuffled(spark):
    """A filter on the ids comes before the join that a large list of ids needs."""
    tables, limit = data_dir("odd"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = access_rows(spark, tables)
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftSemi" in plan and "scalar-subquery" in plan[plan.index("LeftSemi") :]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_many_tasks_write_the_exports(spark):
    files = privacy.subject_access_export(spark, data_dir("odd")).inputFiles()
    assert len({f.rsplit("/part-", 1)[1][:5] for f in files}) > 1
