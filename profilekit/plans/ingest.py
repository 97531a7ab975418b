"""Batch jobs over the raw message log: decode, split, parse, curate, upsert.

Each job takes the folder holding the tables and returns a DataFrame. Jobs
whose purpose is to store something (rejects, the keyed table) write it under
a fresh run folder of the session's checkpoint root and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions import is_uuid
from profilekit.operators import messages as M
from profilekit.operators.filters import likely_in
from profilekit.operators.profiles import (
    ANALYTICS_LEAVES,
    CURATED_LEAVES,
    DEFAULT_AS_OF,
    analytics_view,
    curate,
    id_rejects,
    require_valid_id,
)
from profilekit.operators.ranking import rank_within_groups
from profilekit.operators.upsert import VERSION_COLUMNS, latest_per_key, strip_versions
from profilekit.schemas import CURATED_COLUMNS, DOCUMENT_KEY, PROFILE_KEY
from profilekit.session import run_folder
from profilekit.sources.sinks import merge_into_keyed_table, read_keyed_table, write_keyed_table
from profilekit.sources.tables import read_messages, table_path

MESSAGES = "profile_messages"

DEFAULT_CUT = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message log, read with its fixed schema."""
    return read_messages(spark, table_path(tables_dir, MESSAGES))


def message_log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message with key and value decoded to text."""
    return M.decode(M.first_copies(messages(spark, tables_dir)))


def message_documents(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every non-blank line of every distinct message, as written."""
    return M.split_documents(M.decode(M.first_copies(messages(spark, tables_dir))), keep=keep)


def message_documents_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each message into the JSON documents it carries, one per line."""
    return message_documents(spark, tables_dir).select(*DOCUMENT_KEY, "document")


def envelope_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine documents that are not profile envelopes; writes the rejects table."""
    docs = M.split_documents(M.decode(messages(spark, tables_dir)))
    # Validity needs no more of a profile than one leaf.
    rejects = M.distinct_messages(M.invalid_documents(M.parse_envelopes(docs, ["uuid"])))
    path = run_folder(spark, "document-rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def profiles(
    spark: SparkSession, tables_dir: str, leaves: list[str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Flat profiles of all valid envelopes, replayed copies not yet removed."""
    return M.profiles_from_messages(messages(spark, tables_dir), leaves=leaves, keep=keep)


def profile_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile of each valid envelope flattened into its 23 leaves."""
    return M.profiles_from_messages(M.first_copies(messages(spark, tables_dir)))


def curate_profiles(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The 17 curated columns for every profile, null and invalid ids included."""
    return curate(M.profiles_from_messages(M.first_copies(messages(spark, tables_dir)), CURATED_LEAVES), as_of)


def analytics_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain email, nationality, country and source age per profile, unfiltered."""
    return M.distinct_messages(analytics_view(profiles(spark, tables_dir, ANALYTICS_LEAVES)))


def analytics_records_minimised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As analytics_records, storing the email domain instead of the address."""
    view = analytics_view(profiles(spark, tables_dir, ANALYTICS_LEAVES), keep_email=False)
    return M.distinct_messages(view)


def invalid_id_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine profiles whose id is null or not a UUID; writes the rejects table."""
    rejects = M.distinct_messages(id_rejects(profiles(spark, tables_dir, ["uuid"])))
    path = run_folder(spark, "id-rejects")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def curated_versions(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, log: DataFrame | None = None
) -> DataFrame:
    """Every curated version with a valid id (lower-cased) and its ordering columns.

    Replayed copies are kept: they tie with their original in every
    ordering column, so the latest-per-key pick is unaffected by them.
    """
    log = messages(spark, tables_dir) if log is None else log
    flat = M.profiles_from_messages(log, CURATED_LEAVES, keep=["timestamp"])
    return require_valid_id(curate(flat, as_of, keep=["timestamp"]))


def latest_profiles(versions: DataFrame) -> DataFrame:
    """The keyed curated table (17 columns) from curated versions."""
    return strip_versions(latest_per_key(versions, payload=CURATED_COLUMNS[1:])).select(*CURATED_COLUMNS)


def keyed_profiles(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, only_ids: DataFrame | None = None
) -> DataFrame:
    """The keyed curated table computed from the whole log, not written.

    With ``only_ids`` (one column ``id``), only the versions of those ids are
    kept before the latest-per-key aggregate, so a job that needs a few
    subjects never shuffles or aggregates the whole history.
    """
    versions = curated_versions(spark, tables_dir, as_of)
    if only_ids is not None:
        versions = versions.filter(likely_in(only_ids, "id")(F.col("id"))).join(only_ids.select("id"), "id", "left_semi")
    return latest_profiles(versions)


def profile_upsert_latest(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Keep the latest curated version of each valid id; writes the keyed table."""
    path = run_folder(spark, "curated")
    write_keyed_table(curated_versions(spark, tables_dir, as_of).select("id", *VERSION_COLUMNS, *CURATED_COLUMNS[1:]), path)
    return strip_versions(read_keyed_table(spark, path)).select(*CURATED_COLUMNS)


def profile_upsert_merge(
    spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the keyed table from messages before ``cut``, then merge the rest in place."""
    log = messages(spark, tables_dir)
    cut_ts = F.lit(cut)
    columns = ["id", *VERSION_COLUMNS, *CURATED_COLUMNS[1:]]
    before = curated_versions(spark, tables_dir, as_of, log.filter(F.col("timestamp") < cut_ts))
    after = curated_versions(spark, tables_dir, as_of, log.filter(F.col("timestamp") >= cut_ts))
    path = run_folder(spark, "curated")
    write_keyed_table(before.select(*columns), path)
    merge_into_keyed_table(spark, path, after.select(*columns))
    return strip_versions(read_keyed_table(spark, path)).select(*CURATED_COLUMNS)


def profile_snapshot_as_of(
    spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_CUT, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Each id's latest version among messages with timestamp at or before ``at``."""
    log = messages(spark, tables_dir).filter(F.col("timestamp") <= F.lit(at))
    return latest_profiles(curated_versions(spark, tables_dir, as_of, log))


def profile_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid id: versions, first and last message time, distinct cities."""
    flat = profiles(spark, tables_dir, ["uuid", "city"], keep=["timestamp"])
    versions = M.distinct_messages(
        flat.filter(is_uuid("uuid")).select(*PROFILE_KEY, "timestamp", F.lower("uuid").alias("id"), "city")
    )
    return versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.countDistinct("city").alias("distinct_cities"),
    )


def profile_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid id: versions, and how often email, phone and city changed
    from one version to the next (ordered as in the keyed upsert).

    Each version is ranked within its id by the exact distributed rank (a hot
    id is spread over several tasks) and joined to the version ranked just
    before it; a change from or to null counts.
    """
    flat = profiles(spark, tables_dir, ["uuid", "email", "phone", "city"], keep=["timestamp"])
    versions = M.distinct_messages(
        flat.filter(is_uuid("uuid")).select(*PROFILE_KEY, "timestamp", F.lower("uuid").alias("id"), "email", "phone", "city")
    )
    ranked = rank_within_groups(versions, ["id"], VERSION_COLUMNS, run_folder(spark, "change-counts"))
    current = ranked.select("id", "rank", "email", "phone", "city")
    previous = ranked.select(
        "id", (F.col("rank") + 1).alias("rank"), F.col("email").alias("_email"), F.col("phone").alias("_phone"), F.col("city").alias("_city")
    )
    pairs = current.join(previous, ["id", "rank"], "left")

    def changed(c: str) -> F.Column:
        # Every version but the first has a previous one.
        return F.sum(F.when(F.col("rank") > 0, (~F.col(c).eqNullSafe(F.col("_" + c))).cast("int")).otherwise(0))

    return pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        changed("email").cast("bigint").alias("email_changes"),
        changed("phone").cast("bigint").alias("phone_changes"),
        changed("city").cast("bigint").alias("city_changes"),
    )


def approx_distinct_ids_by_nationality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct valid ids per nationality (HyperLogLog++), all versions.

    Sketches merge map-side, so neither a hot nationality nor a hot id is
    ever gathered in one task; copies of a message change no estimate.
    """
    flat = profiles(spark, tables_dir, ["uuid", "nat"])
    ids = flat.filter(is_uuid("uuid")).select(F.col("nat").alias("nationality"), F.lower("uuid").alias("id"))
    return ids.groupBy("nationality").agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_users"))


# DuckDB SQL over the stored tables stating what the jobs above return.
# DISTINCT_MESSAGES_SQL .. FLAT_PROFILES_SQL are shared CTEs.
MESSAGE_CTES_SQL = r"""
distinct_messages AS (
    SELECT DISTINCT ON ("partition", "offset")
        "partition", "offset", "timestamp", decode(key) AS feed_key, decode(value) AS body
    FROM profile_messages
),
split_lines AS (
    SELECT "partition", "offset", "timestamp", feed_key,
           unnest(range(len(parts)))::INTEGER AS line_no, unnest(parts) AS document
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM distinct_messages WHERE body IS NOT NULL)
),
documents AS (
    SELECT *,
        CASE WHEN json_valid(document)
             THEN coalesce(json_type(document) = 'OBJECT' AND json_type(document, '$.results') = 'ARRAY', false)
             ELSE false END AS is_envelope
    FROM split_lines WHERE regexp_matches(document, '\S')
),
valid_documents AS (
    SELECT * FROM documents WHERE is_envelope
),
raw_profiles AS (
    SELECT "partition", "offset", "timestamp", feed_key, line_no,
           unnest(range(len(items)))::INTEGER AS position, unnest(items) AS p
    FROM (SELECT *, json_extract(document, '$.results[*]') AS items FROM valid_documents)
),
flat_profiles AS (
    SELECT "partition", "offset", "timestamp", feed_key, line_no, position,
        CASE WHEN json_type(p, '$.gender') = 'VARCHAR' THEN json_extract_string(p, '$.gender') END AS gender,
        CASE WHEN json_type(p, '$.nat') = 'VARCHAR' THEN json_extract_string(p, '$.nat') END AS nat,
        CASE WHEN json_type(p, '$.name.title') = 'VARCHAR' THEN json_extract_string(p, '$.name.title') END AS title,
        CASE WHEN json_type(p, '$.name.first') = 'VARCHAR' THEN json_extract_string(p, '$.name.first') END AS "first",
        CASE WHEN json_type(p, '$.name.last') = 'VARCHAR' THEN json_extract_string(p, '$.name.last') END AS "last",
        CASE WHEN json_type(p, '$.location.street.number') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(p, '$.location.street.number') AS INTEGER) END AS street_number,
        CASE WHEN json_type(p, '$.location.street.name') = 'VARCHAR' THEN json_extract_string(p, '$.location.street.name') END AS street_name,
        CASE WHEN json_type(p, '$.location.city') = 'VARCHAR' THEN json_extract_string(p, '$.location.city') END AS city,
        CASE WHEN json_type(p, '$.location.state') = 'VARCHAR' THEN json_extract_string(p, '$.location.state') END AS state,
        CASE WHEN json_type(p, '$.location.country') = 'VARCHAR' THEN json_extract_string(p, '$.location.country') END AS country,
        CASE WHEN json_type(p, '$.location.postcode') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(p, '$.location.postcode') END AS postcode,
        CASE WHEN json_type(p, '$.location.coordinates.latitude') = 'VARCHAR' THEN json_extract_string(p, '$.location.coordinates.latitude') END AS latitude,
        CASE WHEN json_type(p, '$.location.coordinates.longitude') = 'VARCHAR' THEN json_extract_string(p, '$.location.coordinates.longitude') END AS longitude,
        CASE WHEN json_type(p, '$.email') = 'VARCHAR' THEN json_extract_string(p, '$.email') END AS email,
        CASE WHEN json_type(p, '$.login.uuid') = 'VARCHAR' THEN json_extract_string(p, '$.login.uuid') END AS uuid,
        CASE WHEN json_type(p, '$.login.username') = 'VARCHAR' THEN json_extract_string(p, '$.login.username') END AS username,
        CASE WHEN json_type(p, '$.login.password') = 'VARCHAR' THEN json_extract_string(p, '$.login.password') END AS password,
        CASE WHEN json_type(p, '$.dob.date') = 'VARCHAR' THEN json_extract_string(p, '$.dob.date') END AS dob_date,
        CASE WHEN json_type(p, '$.dob.age') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(p, '$.dob.age') AS INTEGER) END AS dob_age,
        CASE WHEN json_type(p, '$.registered.date') = 'VARCHAR' THEN json_extract_string(p, '$.registered.date') END AS registered_date,
        CASE WHEN json_type(p, '$.registered.age') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(p, '$.registered.age') AS INTEGER) END AS registered_age,
        CASE WHEN json_type(p, '$.phone') = 'VARCHAR' THEN json_extract_string(p, '$.phone') END AS phone,
        CASE WHEN json_type(p, '$.cell') = 'VARCHAR' THEN json_extract_string(p, '$.cell') END AS cell
    FROM raw_profiles
),
curated AS (
    SELECT "partition", "offset", "timestamp", line_no, position,
        uuid AS id, gender, nat AS nationality, title, "first", "last",
        concat_ws(' ', "first", "last") AS full_name, username,
        sha256(email) AS email, sha256(phone) AS phone,
        concat_ws(', ', city, state, country) AS full_address,
        CASE WHEN regexp_matches(dob_date, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$')
             THEN trunc(datediff('day', try_strptime(substr(dob_date, 1, 10), '%Y-%m-%d'), DATE '2024-06-10') / 365)::INTEGER
        END AS age,
        registered_date AS inscription, dob_date AS birthday, city, country, state
    FROM flat_profiles
),
valid_versions AS (
    SELECT * REPLACE (lower(id) AS id) FROM curated
    WHERE regexp_matches(id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
),
keyed_profiles AS (
    SELECT id, gender, nationality, title, "first", "last", full_name, username, email, phone,
           full_address, age, inscription, birthday, city, country, state
    FROM valid_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, line_no DESC, position DESC) = 1
)
"""

MESSAGE_LOG_DECODE_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT "partition", "offset", "timestamp", feed_key, body FROM distinct_messages
"""

MESSAGE_DOCUMENTS_SPLIT_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT "partition", "offset", line_no, document FROM documents
"""

ENVELOPE_REJECTS_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT "partition", "offset", line_no, document FROM documents WHERE NOT is_envelope
"""

PROFILE_FLATTEN_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT * EXCLUDE ("timestamp", feed_key) FROM flat_profiles
"""

CURATE_PROFILES_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT * EXCLUDE ("timestamp") FROM curated
"""

ANALYTICS_RECORDS_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT "partition", "offset", line_no, position, email, nat AS nationality, country, dob_age AS age FROM flat_profiles
"""

ANALYTICS_RECORDS_MINIMISED_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT "partition", "offset", line_no, position, coalesce(split_part(email, '@', 2), '') AS email_domain,
       nat AS nationality, country, dob_age AS age
FROM flat_profiles
"""

INVALID_ID_REJECTS_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT "partition", "offset", line_no, position, uuid AS id,
       CASE WHEN uuid IS NULL THEN 'null_id' ELSE 'not_uuid' END AS reason
FROM flat_profiles
WHERE uuid IS NULL
   OR NOT regexp_matches(uuid, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
"""

PROFILE_UPSERT_LATEST_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT * FROM keyed_profiles
"""

PROFILE_VERSION_HISTORY_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT lower(uuid) AS id, count(*) AS versions, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT city) AS distinct_cities
FROM flat_profiles
WHERE regexp_matches(uuid, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
GROUP BY 1
"""

PROFILE_SNAPSHOT_AS_OF_SQL = "WITH " + MESSAGE_CTES_SQL.replace(
    "FROM profile_messages", "FROM profile_messages WHERE \"timestamp\" <= TIMESTAMPTZ '2024-04-01 00:00:00+00'"
) + """
SELECT * FROM keyed_profiles
"""

PROFILE_CHANGE_COUNTS_SQL = "WITH " + MESSAGE_CTES_SQL + """,
ordered AS (
    SELECT lower(uuid) AS id, email, phone, city,
        lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone, lag(city) OVER w AS p_city,
        row_number() OVER w AS rn
    FROM flat_profiles
    WHERE regexp_matches(uuid, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')
    WINDOW w AS (PARTITION BY lower(uuid) ORDER BY "timestamp", "partition", "offset", line_no, position)
)
SELECT id, count(*) AS versions,
    count(*) FILTER (WHERE rn > 1 AND email IS DISTINCT FROM p_email) AS email_changes,
    count(*) FILTER (WHERE rn > 1 AND phone IS DISTINCT FROM p_phone) AS phone_changes,
    count(*) FILTER (WHERE rn > 1 AND city IS DISTINCT FROM p_city) AS city_changes
FROM ordered GROUP BY id
"""
