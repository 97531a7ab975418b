"""Demographic reports over analytics records.

Each report is one grouped aggregate: Spark computes partial counts and sums
in every map task and shuffles only one row per group and task, so a hot
group costs no more than a cold one. ``build_report`` and ``store_report``
answer several questions from a single scan with grouping sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.functions import email_domain


def _drop_null_keys(df: DataFrame, by: str, keep_null_keys: bool) -> DataFrame:
    return df if keep_null_keys else df.filter(F.col(by).isNotNull())


def user_count(df: DataFrame, by: str = "nationality", keep_null_keys: bool = False) -> DataFrame:
    """Rows (not distinct people) per group, ordered by the group key."""
    out = _drop_null_keys(df, by, keep_null_keys).groupBy(by).agg(F.count(F.lit(1)).alias("user_count"))
    return out.orderBy(F.col(by).asc_nulls_first())


def average_age(df: DataFrame, by: str = "nationality", keep_null_keys: bool = False, ordered: bool = True) -> DataFrame:
    """Mean of the non-null ages per group; null when a group has none."""
    out = _drop_null_keys(df, by, keep_null_keys).groupBy(by).agg(F.avg("age").alias("avg_age"))
    return out.orderBy(F.col(by).asc_nulls_first()) if ordered else out


def group_summary(df: DataFrame, by: str = "nationality", keep_null_keys: bool = True) -> DataFrame:
    """Count and mean age per group in one pass; the null key is its own group."""
    return _drop_null_keys(df, by, keep_null_keys).groupBy(by).agg(
        F.count(F.lit(1)).alias("user_count"), F.avg("age").alias("avg_age")
    )


def with_email_domain(df: DataFrame) -> DataFrame:
    """Adds ``email_domain`` unless the records already carry it."""
    if "email_domain" in df.columns:
        return df
    return df.withColumn("email_domain", email_domain("email"))


def email_domain_counts(df: DataFrame) -> DataFrame:
    """Documents per email domain, most common first, ties by domain."""
    counts = with_email_domain(df).groupBy("email_domain").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("email_domain"))


def email_domain_shares(df: DataFrame) -> DataFrame:
    """Each domain's count and share of all documents.

    The total is a scalar subquery over the (small) per-domain counts, so no
    row is moved to a single partition and nothing is joined; the subquery
    reuses the counts' shuffle, so the collection is scanned once.
    """
    counts = with_email_domain(df).groupBy("email_domain").agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("share", F.col("count") / total)


def build_report(df: DataFrame) -> DataFrame:
    """The four dashboard reports from one scan, as (report, group_key, value).

    ``user_count_by_nationality``, ``avg_age_by_nationality`` and
    ``avg_age_by_country`` leave out null group keys; ``email_domains`` counts
    every record. Grouping sets compute all three groupings in one aggregate;
    ``grouping_id`` tells a real null key from a grouping placeholder.
    """
    records = with_email_domain(df).select("nationality", "country", "email_domain", "age")
    grouped = records.groupingSets(
        [["nationality"], ["country"], ["email_domain"]], "nationality", "country", "email_domain"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("age").alias("avg_age"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits, highest first: nationality, country, email_domain.
    by_nationality, by_country, by_domain = 3, 5, 6

    def row(report: str, key: str, value: str) -> F.Column:
        return F.struct(
            F.lit(report).alias("report"), F.col(key).alias("group_key"), F.col(value).cast("double").alias("value")
        )

    rows = F.explode(
        F.when(
            (F.col("gid") == by_nationality) & F.col("nationality").isNotNull(),
            F.array(
                row("user_count_by_nationality", "nationality", "n"),
                row("avg_age_by_nationality", "nationality", "avg_age"),
            ),
        )
        .when(
            (F.col("gid") == by_country) & F.col("country").isNotNull(),
            F.array(row("avg_age_by_country", "country", "avg_age")),
        )
        .when(F.col("gid") == by_domain, F.array(row("email_domains", "email_domain", "n")))
    )
    return grouped.select(rows.alias("r")).select("r.*")


def report_tables(report: DataFrame) -> dict[str, DataFrame]:
    """The long report of ``build_report`` as one (group_key, value) table per report."""
    names = ["user_count_by_nationality", "avg_age_by_nationality", "avg_age_by_country", "email_domains"]
    return {n: report.filter(F.col("report") == n).select("group_key", "value") for n in names}


def store_report(df: DataFrame) -> DataFrame:
    """Store-side reports from one scan, null groups kept.

    ``nationality``: user_count and avg_age per nationality; ``country``:
    avg_age per country with user_count null.
    """
    grouped = df.select("nationality", "country", "age").groupingSets(
        [["nationality"], ["country"]], "nationality", "country"
    ).agg(F.count(F.lit(1)).alias("n"), F.avg("age").alias("avg_age"), F.grouping_id().alias("gid"))
    is_nat = F.col("gid") == 1
    return grouped.select(
        F.when(is_nat, F.lit("nationality")).otherwise(F.lit("country")).alias("report"),
        F.when(is_nat, F.col("nationality")).otherwise(F.col("country")).alias("group_key"),
        F.when(is_nat, F.col("n")).alias("user_count"),
        F.col("avg_age"),
    )
