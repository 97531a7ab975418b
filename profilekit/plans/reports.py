"""Report jobs over the analytics collection (profile_docs) and the keyed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.operators import reports as R
from profilekit.operators.privacy import store_time
from profilekit.operators.profiles import DEFAULT_AS_OF
from profilekit.plans.ingest import MESSAGE_CTES_SQL, keyed_profiles
from profilekit.schemas import PROFILE_DOCS_SCHEMA
from profilekit.session import run_folder
from profilekit.sources.sinks import export_table
from profilekit.sources.tables import read_profile_docs

# The four fields the dashboards read.
REPORT_FIELDS = ["email", "nationality", "country", "age"]


def docs(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The analytics collection, pruned to ``columns``."""
    return read_profile_docs(spark, tables_dir, columns)


def users_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per non-null nationality, ordered by nationality."""
    return R.user_count(docs(spark, tables_dir, ["nationality"]), "nationality")


def mean_age_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean source age per non-null nationality, ordered by nationality."""
    return R.average_age(docs(spark, tables_dir, ["nationality", "age"]), "nationality")


def mean_age_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean source age per non-null country, ordered by country."""
    return R.average_age(docs(spark, tables_dir, ["country", "age"]), "country")


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per email domain, most common first."""
    return R.email_domain_counts(docs(spark, tables_dir, ["email"]))


def nationality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean age per nationality, the null nationality kept."""
    return R.group_summary(docs(spark, tables_dir, ["nationality", "age"]), "nationality")


def country_mean_age_with_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age per country, documents without a country as the null group."""
    return R.average_age(docs(spark, tables_dir, ["country", "age"]), "country", keep_null_keys=True, ordered=False)


def email_domain_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each email domain's count and share of all documents."""
    return R.email_domain_shares(docs(spark, tables_dir, ["email"]))


def dashboard_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dashboard reports from one scan of the four analytics fields."""
    return R.build_report(docs(spark, tables_dir, REPORT_FIELDS))


def store_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationality and country reports with null groups kept, from one scan."""
    return R.store_report(docs(spark, tables_dir, ["nationality", "country", "age"]))


def curated_nationality_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct people and mean computed age per nationality over the keyed table."""
    table = keyed_profiles(spark, tables_dir, as_of).select("id", "nationality", "age")
    return table.groupBy("nationality").agg(F.count(F.lit(1)).alias("user_count"), F.avg("age").alias("avg_age"))


def age_band_distribution(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Documents per nationality and ``width``-year band of the source age.

    A histogram the dashboards can show without exposing exact ages: the band
    is floor(age / width) * width, the same generalisation the column policy
    applies. Null nationality and null age are groups of their own.
    """
    d = docs(spark, tables_dir, ["nationality", "age"])
    band = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int").alias("age_band")
    return d.groupBy("nationality", band).agg(F.count(F.lit(1)).alias("documents"))


def daily_store_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored per UTC day, read from the store time in each doc_oid."""
    d = docs(spark, tables_dir, ["doc_oid"])
    # The UTC day from epoch seconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(store_time("doc_oid")) / 86400).cast("int"))
    return d.groupBy(day.alias("store_date")).agg(F.count(F.lit(1)).alias("documents"))


def collection_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the analytics collection exported as JSON lines; read back."""
    folder = run_folder(spark, "collection-export")
    export_table(docs(spark, tables_dir), folder)
    return spark.read.schema(PROFILE_DOCS_SCHEMA).json(folder)


# DuckDB SQL over the stored tables stating what the jobs above return.
USERS_BY_NATIONALITY_SQL = """
SELECT nationality, count(*) AS user_count FROM profile_docs
WHERE nationality IS NOT NULL GROUP BY nationality ORDER BY nationality
"""

MEAN_AGE_BY_NATIONALITY_SQL = """
SELECT nationality, avg(age) AS avg_age FROM profile_docs
WHERE nationality IS NOT NULL GROUP BY nationality ORDER BY nationality
"""

MEAN_AGE_BY_COUNTRY_SQL = """
SELECT country, avg(age) AS avg_age FROM profile_docs
WHERE country IS NOT NULL GROUP BY country ORDER BY country
"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT coalesce(split_part(email, '@', 2), '') AS email_domain, count(*) AS "count"
FROM profile_docs GROUP BY 1 ORDER BY "count" DESC, email_domain
"""

NATIONALITY_SUMMARY_SQL = """
SELECT nationality, count(*) AS user_count, avg(age) AS avg_age FROM profile_docs GROUP BY nationality
"""

COUNTRY_MEAN_AGE_WITH_UNKNOWN_SQL = """
SELECT country, avg(age) AS avg_age FROM profile_docs GROUP BY country
"""

EMAIL_DOMAIN_SHARES_SQL = """
SELECT coalesce(split_part(email, '@', 2), '') AS email_domain, count(*) AS "count",
       count(*) / (SELECT count(*) FROM profile_docs) AS share
FROM profile_docs GROUP BY 1
"""

DASHBOARD_REPORT_REFRESH_SQL = """
SELECT 'user_count_by_nationality' AS report, nationality AS group_key, count(*)::DOUBLE AS value
FROM profile_docs WHERE nationality IS NOT NULL GROUP BY nationality
UNION ALL
SELECT 'avg_age_by_nationality', nationality, avg(age) FROM profile_docs WHERE nationality IS NOT NULL GROUP BY nationality
UNION ALL
SELECT 'avg_age_by_country', country, avg(age) FROM profile_docs WHERE country IS NOT NULL GROUP BY country
UNION ALL
SELECT 'email_domains', coalesce(split_part(email, '@', 2), ''), count(*)::DOUBLE FROM profile_docs GROUP BY 2
"""

STORE_REPORT_REFRESH_SQL = """
SELECT 'nationality' AS report, nationality AS group_key, count(*) AS user_count, avg(age) AS avg_age
FROM profile_docs GROUP BY nationality
UNION ALL
SELECT 'country', country, NULL, avg(age) FROM profile_docs GROUP BY country
"""

COLLECTION_EXPORT_SQL = """
SELECT doc_oid, email, nationality, country, age FROM profile_docs
"""

CURATED_NATIONALITY_SUMMARY_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT nationality, count(*) AS user_count, avg(age) AS avg_age FROM keyed_profiles GROUP BY nationality
"""

AGE_BAND_DISTRIBUTION_SQL = """
SELECT nationality, (floor(age / 10) * 10)::INTEGER AS age_band, count(*) AS documents
FROM profile_docs GROUP BY 1, 2
"""

DAILY_STORE_VOLUME_SQL = """
SELECT CAST(to_timestamp(('x' || substr(doc_oid, 1, 8))::BIT::BIGINT) AT TIME ZONE 'UTC' AS DATE) AS store_date, count(*) AS documents
FROM profile_docs GROUP BY 1
"""
