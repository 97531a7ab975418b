"""Reports on the people of the keyed table: an anonymised release, and where they live month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions import is_uuid
from profilekit.operators.anonymity import anonymous_groups
from profilekit.operators.movements import monthly_movements
from profilekit.operators.profiles import DEFAULT_AS_OF
from profilekit.operators.upsert import VERSION_COLUMNS
from profilekit.plans.ingest import MESSAGE_CTES_SQL, keyed_profiles, profiles
from profilekit.session import run_folder

#: What people are compared by, the first to be given up first.
RELEASED_ATTRIBUTES = ["country", "nationality", "age", "gender"]


def anonymous_profile_release(spark: SparkSession, tables_dir: str, k: int = 5, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many people there are of each kind, in groups of at least ``k`` who look alike; writes the release."""
    folder = run_folder(spark, "release")
    people = keyed_profiles(spark, tables_dir, as_of).withColumn("age", (F.floor(F.col("age") / 10) * 10).cast("int"))
    anonymous_groups(people, RELEASED_ATTRIBUTES, k, folder).write.parquet(f"{folder}/release")
    return spark.read.parquet(f"{folder}/release")


def monthly_country_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and country: people present, newly joined, moved in and moved out."""
    flat = profiles(spark, tables_dir, ["uuid", "country"], keep=["timestamp"])
    versions = flat.filter(is_uuid("uuid")).select(F.lower("uuid").alias("id"), *VERSION_COLUMNS, "country")
    return monthly_movements(versions, "country", run_folder(spark, "movements"))


# DuckDB SQL over the stored tables stating what the jobs above return.
ANONYMOUS_PROFILE_RELEASE_SQL = "WITH " + MESSAGE_CTES_SQL + """,
people AS (SELECT country, nationality, (floor(age / 10) * 10)::INTEGER AS age, gender FROM keyed_profiles),
level0 AS (SELECT *, count(*) OVER (PARTITION BY country, nationality, age, gender) AS n FROM people),
level1 AS (SELECT nationality, age, gender, count(*) OVER (PARTITION BY nationality, age, gender) AS n FROM level0 WHERE n < 5),
level2 AS (SELECT age, gender, count(*) OVER (PARTITION BY age, gender) AS n FROM level1 WHERE n < 5),
level3 AS (SELECT gender, count(*) OVER (PARTITION BY gender) AS n FROM level2 WHERE n < 5),
level4 AS (SELECT count(*) AS n FROM level3 WHERE n < 5)
SELECT DISTINCT 0 AS level, country, nationality, age, gender, n AS people FROM level0 WHERE n >= 5
UNION ALL SELECT DISTINCT 1, NULL, nationality, age, gender, n FROM level1 WHERE n >= 5
UNION ALL SELECT DISTINCT 2, NULL, NULL, age, gender, n FROM level2 WHERE n >= 5
UNION ALL SELECT DISTINCT 3, NULL, NULL, NULL, gender, n FROM level3 WHERE n >= 5
UNION ALL SELECT 4, NULL, NULL, NULL, NULL, n FROM level4 WHERE n >= 5
"""

MONTHLY_COUNTRY_MOVEMENTS_SQL = "WITH " + MESSAGE_CTES_SQL + """,
months AS (
    SELECT unnest(generate_series(date_trunc('month', min("timestamp")::TIMESTAMP), date_trunc('month', max("timestamp")::TIMESTAMP), INTERVAL 1 MONTH))::DATE AS month
    FROM valid_versions
),
states AS (
    SELECT month, id, country FROM valid_versions, months WHERE date_trunc('month', "timestamp"::TIMESTAMP) <= month
    QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, line_no DESC, position DESC) = 1
),
steps AS (
    SELECT s.month, s.country, p.id IS NULL AS new, p.country AS before
    FROM states s LEFT JOIN states p ON p.id = s.id AND p.month = s.month - INTERVAL 1 MONTH
),
counted AS (
    SELECT month, country, 1 AS people, new::INT AS joined, (NOT new AND country IS DISTINCT FROM before)::INT AS moved_in, 0 AS moved_out FROM steps
    UNION ALL SELECT month, before, 0, 0, 0, (country IS DISTINCT FROM before)::INT FROM steps WHERE NOT new
)
SELECT month, country, sum(people)::BIGINT AS people, sum(joined)::BIGINT AS joined, sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out
FROM counted GROUP BY month, country
"""
