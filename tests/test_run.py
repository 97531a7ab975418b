import pytest

from profilekit.run import resolve, run
from profilekit.plans import reports
from profilekit.session import run_folder
from tests.helpers import data_dir, spark_rows


def test_resolve_names_plan_jobs():
    assert resolve("reports.users_by_nationality") is reports.users_by_nationality
    with pytest.raises(ValueError):
        resolve("reports")
    with pytest.raises(ValueError):
        resolve("reports.no_such_job")


def test_run_writes_the_result(spark):
    out = run_folder(spark, "test-run")
    back = run(spark, "reports.nationality_summary", data_dir("odd"), out)
    assert spark_rows(back) == spark_rows(reports.nationality_summary(spark, data_dir("odd")))
    with pytest.raises(Exception):
        run(spark, "reports.nationality_summary", data_dir("odd"), out)
