"""Jobs that fill, repair and explain the stored tables: first load, gap repair and change history."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.functions import is_uuid, recovered_uuid
from profilekit.operators import messages as M
from profilekit.operators import privacy as P
from profilekit.operators.gaps import as_new_documents, missing_records
from profilekit.operators.history import unchanged_periods
from profilekit.operators.profiles import CURATED_LEAVES, DEFAULT_AS_OF, analytics_view, curate, require_valid_id
from profilekit.operators.upsert import VERSION_COLUMNS
from profilekit.plans.ingest import MESSAGE_CTES_SQL, analytics_records, curated_versions, messages, profiles
from profilekit.schemas import ANALYTICS_COLUMNS, CURATED_COLUMNS, DOCUMENT_KEY, PROFILE_DOCS_SCHEMA, PROFILE_KEY
from profilekit.session import run_folder
from profilekit.sources.sinks import ensure_keyed_table, ensure_table, merge_into_keyed_table, read_keyed_table, write_append, write_keyed_table
from profilekit.sources.tables import read_profile_docs, read_table


def profile_history_periods(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per profile, each period in which its curated row stayed the same; writes the history table."""
    folder = run_folder(spark, "history")
    # Written once, so that the log is parsed once.
    curated_versions(spark, tables_dir, as_of).write.parquet(f"{folder}/curated")
    unchanged_periods(spark.read.parquet(f"{folder}/curated"), CURATED_COLUMNS[1:], folder).write.parquet(f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def find_gaps(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """What ``docs`` lacks of the log's analytics records, those of people who asked for erasure left out."""
    wanted = P.erase_by_email(analytics_records(spark, tables_dir), read_table(spark, tables_dir, "subject_requests"))
    return missing_records(wanted, docs)


def analytics_gap_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends to the analytics collection what it lacks of the message log, and returns what that was.

    The missing documents are a folder of their own, to be read along with the
    collection (see ``repaired_collection``), so that nothing stored has to be copied.
    """
    folder = run_folder(spark, "gaps")
    docs = read_profile_docs(spark, tables_dir)
    find_gaps(spark, tables_dir, docs).write.parquet(f"{folder}/missing")
    missing = spark.read.parquet(f"{folder}/missing")
    write_append(as_new_documents(missing, docs), f"{folder}/documents")
    return missing


def repaired_collection(spark: SparkSession, tables_dir: str, repair: str) -> DataFrame:
    """The analytics collection with the ``documents`` folder of a repair."""
    return read_profile_docs(spark, tables_dir).unionByName(spark.read.schema(PROFILE_DOCS_SCHEMA).parquet(repair))


def load_history(log: DataFrame, analytics: str, keyed: str, work_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load the messages of ``log`` into both tables, and return what each UTC day added.

    The tables are created, typed and empty, unless they exist; rows that they hold
    stay, and count for no day. The log is parsed once: an id is new on the first
    day it occurs and updated on every later one, so no day has to wait for the one before.
    """
    spark = log.sparkSession
    ensure_table(spark, f"analytics_{uuid.uuid4().hex}", PROFILE_DOCS_SCHEMA[1:], analytics)
    documents = M.parse_envelopes(M.split_documents(M.decode(log.distinct()), keep=["timestamp"]))
    # A row is a profile, or a document that is no valid envelope; an empty envelope leaves one with neither.
    invalid = F.when(~F.col("is_valid"), F.col("document")).alias("document")
    rows = documents.select(*DOCUMENT_KEY, "timestamp", invalid, F.posexplode_outer("results").alias("position", "profile"))
    rows.withColumn("profile", M.typed_profile(F.col("profile"))).write.parquet(f"{work_dir}/profiles")
    rows = spark.read.parquet(f"{work_dir}/profiles")
    flat = M.flatten(rows.filter("position is not null"), keep=["timestamp"])
    versions = require_valid_id(curate(flat, as_of, keep=["timestamp"])).select("id", *VERSION_COLUMNS, *CURATED_COLUMNS[1:])
    ensure_keyed_table(spark, keyed, versions.schema)
    write_append(analytics_view(flat).select(*ANALYTICS_COLUMNS), analytics)
    merge_into_keyed_table(spark, keyed, versions)
    return _daily(log, rows, versions)


def _daily(log: DataFrame, rows: DataFrame, versions: DataFrame) -> DataFrame:
    day = F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("day")
    count = F.count(F.lit(1))
    found = log.select("topic", "partition", "offset", day).distinct().groupBy("day").agg(count.alias("messages"))
    parsed = rows.groupBy(day).agg(
        F.count("document").alias("rejected_documents"),
        F.count("position").alias("appended_records"),
        (F.count("position") - F.count_if(is_uuid("profile.login.uuid"))).alias("rejected_profiles"),
    )
    found = found.join(parsed, "day", "left")
    days = versions.select("id", day).distinct()
    found = found.join(days.groupBy("id").agg(F.min("day").alias("day")).groupBy("day").agg(count.alias("inserted_ids")), "day", "left")
    found = found.join(days.groupBy("day").agg(count.alias("_ids")), "day", "left").na.fill(0)
    # One row per day is all that is ordered as a whole.
    stored = F.sum("inserted_ids").over(Window.orderBy("day"))
    return found.select("day", "messages", "rejected_documents", "appended_records", "rejected_profiles", "inserted_ids", (F.col("_ids") - F.col("inserted_ids")).alias("updated_ids"), stored.alias("stored_ids"))


def backfill_load(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First load of the keyed and the analytics table from the whole message log; what each day added."""
    folder = run_folder(spark, "backfill")
    return load_history(messages(spark, tables_dir), f"{folder}/analytics", f"{folder}/curated", folder, as_of)


def recover_rejected(rejected: DataFrame, keyed: str) -> DataFrame:
    """Merge rejected versions whose id is a UUID in another notation into the table at ``keyed``, and return what became of each.

    ``rejected`` has the id as given, ``recovered_id``, the ordering columns and the
    curated ones. ``outcome`` is ``current`` if the profile now fills its row of the
    table, ``outdated`` if a later version does, and ``unrecoverable`` without an id.
    """
    spark = rejected.sparkSession
    versions = rejected.filter("recovered_id is not null")
    merge_into_keyed_table(spark, keyed, versions.select(F.col("recovered_id").alias("id"), *VERSION_COLUMNS, *CURATED_COLUMNS[1:]))
    current = read_keyed_table(spark, keyed).select(F.col("id").alias("recovered_id"), *VERSION_COLUMNS, F.lit("current").alias("current"))
    # The join takes the whole version as its key, so an id with many versions is many keys.
    found = versions.join(current, ["recovered_id", *VERSION_COLUMNS], "left").withColumn("outcome", F.coalesce("current", F.lit("outdated")))
    lost = rejected.filter("recovered_id is null").withColumn("outcome", F.lit("unrecoverable"))
    columns = [*PROFILE_KEY, "id", "recovered_id", "outcome"]
    return found.select(*columns).union(lost.select(*columns))


def rejected_profile_recovery(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Quarantined profiles whose ids can be read after all, merged into the keyed table; the outcome for each."""
    folder = run_folder(spark, "recovery")
    columns = [*VERSION_COLUMNS, *CURATED_COLUMNS[1:]]
    write_keyed_table(curated_versions(spark, tables_dir, as_of).select("id", *columns), f"{folder}/curated")
    flat = curate(profiles(spark, tables_dir, CURATED_LEAVES, keep=["timestamp"]), as_of, keep=["timestamp"])
    rejected = M.distinct_messages(flat.filter(~F.coalesce(is_uuid("id"), F.lit(False))))
    rejected.select("id", recovered_uuid("id").alias("recovered_id"), *columns).write.parquet(f"{folder}/rejected")
    return recover_rejected(spark.read.parquet(f"{folder}/rejected"), f"{folder}/curated")


# DuckDB SQL over the stored tables stating what the jobs above return.
PROFILE_HISTORY_PERIODS_SQL = "WITH " + MESSAGE_CTES_SQL + """,
marked AS (
    SELECT *, row_number() OVER w AS rn, (SELECT r FROM (SELECT row(gender, nationality, title, "first", "last", full_name, username, email, phone,
        full_address, age, inscription, birthday, city, country, state) AS r)) AS content
    FROM valid_versions WINDOW w AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset", line_no, position)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY rn) AS period_no
    FROM (SELECT *, CASE WHEN rn > 1 AND content IS NOT DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY rn) THEN 0 ELSE 1 END AS starts FROM marked)
),
counted AS (SELECT id, period_no, count(*) AS versions FROM numbered GROUP BY ALL)
SELECT n.id, n.period_no::INTEGER AS period_no, n."timestamp" AS valid_from,
       lead(n."timestamp") OVER (PARTITION BY n.id ORDER BY n.period_no) AS valid_to, c.versions,
       gender, nationality, title, "first", "last", full_name, username, email, phone, full_address, age, inscription, birthday, city, country, state
FROM numbered n JOIN counted c ON n.id = c.id AND n.period_no = c.period_no WHERE n.starts = 1
"""

ANALYTICS_GAP_BACKFILL_SQL = "WITH " + MESSAGE_CTES_SQL + r""",
erased AS (
    SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM subject_requests
    WHERE kind = 'erasure' AND email IS NOT NULL AND regexp_matches(email, '\S')
),
log AS (
    SELECT email, nat AS nationality, country, dob_age AS age, count(*) AS n FROM flat_profiles
    WHERE email IS NULL OR lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) NOT IN (SELECT e FROM erased) GROUP BY ALL
),
stored AS (SELECT email, nationality, country, age, count(*) AS n FROM profile_docs GROUP BY ALL)
SELECT l.email, l.nationality, l.country, l.age, l.n AS log_records, coalesce(s.n, 0) AS stored_records, l.n - coalesce(s.n, 0) AS missing_records
FROM log l LEFT JOIN stored s ON l.email IS NOT DISTINCT FROM s.email AND l.nationality IS NOT DISTINCT FROM s.nationality
    AND l.country IS NOT DISTINCT FROM s.country AND l.age IS NOT DISTINCT FROM s.age
WHERE l.n > coalesce(s.n, 0)
"""

BACKFILL_LOAD_SQL = "WITH " + MESSAGE_CTES_SQL + """,
ids AS (SELECT DISTINCT id, "timestamp"::DATE AS day FROM valid_versions),
first_days AS (SELECT id, min(day) AS day FROM ids GROUP BY id),
days AS (SELECT "timestamp"::DATE AS day, count(*) AS messages FROM distinct_messages GROUP BY 1),
added AS (
    SELECT day, messages,
        (SELECT count(*) FROM documents d WHERE d."timestamp"::DATE = day AND NOT is_envelope) AS rejected_documents,
        (SELECT count(*) FROM flat_profiles f WHERE f."timestamp"::DATE = day) AS appended_records,
        (SELECT count(*) FROM valid_versions v WHERE v."timestamp"::DATE = day) AS valid_profiles,
        (SELECT count(*) FROM first_days i WHERE i.day = days.day) AS inserted_ids,
        (SELECT count(*) FROM ids i WHERE i.day = days.day) AS ids
    FROM days
)
SELECT day, messages, rejected_documents, appended_records, appended_records - valid_profiles AS rejected_profiles,
       inserted_ids, ids - inserted_ids AS updated_ids, (sum(inserted_ids) OVER (ORDER BY day))::BIGINT AS stored_ids
FROM added
"""

REJECTED_PROFILE_RECOVERY_SQL = "WITH " + MESSAGE_CTES_SQL + r""",
bare AS (SELECT *, regexp_replace(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^\{(.*)\}$', '\1', 's') AS b FROM curated),
named AS (
    SELECT *, CASE WHEN regexp_full_match(b, '[0-9a-fA-F]{32}|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
        THEN regexp_replace(lower(replace(b, '-', '')), '(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5') END AS recovered_id
    FROM bare
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY recovered_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, line_no DESC, position DESC) AS place
    FROM named
)
SELECT "partition", "offset", line_no, position, id, recovered_id,
       CASE WHEN recovered_id IS NULL THEN 'unrecoverable' WHEN place = 1 THEN 'current' ELSE 'outdated' END AS outcome
FROM ranked WHERE id IS NULL OR lower(id) IS DISTINCT FROM recovered_id
"""
