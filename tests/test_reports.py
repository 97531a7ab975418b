"""Dashboard reports: edge-case groups, order, laws and empty input."""

from pyspark.sql import functions as F

from profilekit.operators import reports as R
from profilekit.plans import reports as plans
from tests.helpers import data_dir

DOCS = "email string, nationality string, country string, age int"

# The analytics records of six edge-case profiles (made up for the test).
EDGE = [
    ("ada@a.example", "FR", "France", 33),
    ("bo@a.example", "FR", "France", 17),
    (None, None, None, 40),
    ("a@b@c", "GB", "United Kingdom", None),
    ("ada@A.example", "FR", "France", 34),
    ("no-at-sign", "NO", "Norway", 0),
]


def test_edge_case_reports(spark):
    df = spark.createDataFrame(EDGE, DOCS)
    assert [tuple(r) for r in R.user_count(df).collect()] == [("FR", 3), ("GB", 1), ("NO", 1)]
    assert [tuple(r) for r in R.average_age(df).collect()] == [("FR", 28.0), ("GB", None), ("NO", 0.0)]
    assert [tuple(r) for r in R.average_age(df, "country").collect()] == [("France", 28.0), ("Norway", 0.0), ("United Kingdom", None)]
    summary = {r.nationality: (r.user_count, r.avg_age) for r in R.group_summary(df).collect()}
    assert summary == {"FR": (3, 28.0), "GB": (1, None), "NO": (1, 0.0), None: (1, 40.0)}
    assert [tuple(r) for r in R.email_domain_counts(df).collect()] == [("", 2), ("a.example", 2), ("A.example", 1), ("b", 1)]


def test_report_refresh_matches_single_reports(spark):
    df = spark.createDataFrame(EDGE, DOCS)
    report = {(r.report, r.group_key): r.value for r in R.build_report(df).collect()}
    assert report[("user_count_by_nationality", "FR")] == 3.0
    assert report[("avg_age_by_nationality", "GB")] is None
    assert report[("avg_age_by_country", "Norway")] == 0.0
    assert report[("email_domains", "")] == 2.0
    assert ("user_count_by_nationality", None) not in report and ("avg_age_by_country", None) not in report
    store = {(r.report, r.group_key): (r.user_count, r.avg_age) for r in R.store_report(df).collect()}
    assert store[("nationality", None)] == (1, 40.0)
    assert store[("country", None)] == (None, 40.0)


def test_empty_collection_gives_empty_typed_results(spark):
    df = spark.createDataFrame([], DOCS)
    assert R.build_report(df).collect() == []
    assert R.store_report(df).collect() == []
    assert R.email_domain_counts(df).collect() == []
    assert dict(R.user_count(df).dtypes) == {"nationality": "string", "user_count": "bigint"}


def test_order_and_laws_on_odd_tables(spark):
    tables = data_dir("odd")
    nat = [r.nationality for r in plans.users_by_nationality(spark, tables).collect()]
    assert nat == sorted(nat)
    domains = [(r["count"], r.email_domain) for r in plans.email_domain_counts(spark, tables).collect()]
    assert domains == sorted(domains, key=lambda x: (-x[0], x[1]))
    n_docs = spark.read.parquet(f"{tables}/profile_docs.parquet").count()
    assert sum(c for c, _ in domains) == n_docs
    shares = plans.email_domain_shares(spark, tables).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
    assert plans.nationality_summary(spark, tables).agg(F.sum("user_count")).first()[0] == n_docs
