"""Privacy jobs: consent, subject access, rectification, erasure, retention,
minimisation, encryption and audit, over the stored tables.

Jobs that rewrite a table write the new version to a fresh run folder and
return it read back; the input tables are never modified.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.operators import messages as M
from profilekit.operators import privacy as P
from profilekit.operators.erasure import erase_from_log, erasure_subjects, lines_to_erase
from profilekit.operators.profiles import DEFAULT_AS_OF
from profilekit.operators.upsert import latest_per_key
from profilekit.plans.ingest import MESSAGE_CTES_SQL, curated_versions, keyed_profiles, messages
from profilekit.schemas import CURATED_COLUMNS
from profilekit.session import run_folder
from profilekit.sources.tables import read_profile_docs, read_table

DEFAULT_RETENTION_AS_OF = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)
DEFAULT_RETENTION_DAYS = 90

# Session setting that names the text file with the column-encryption key (16, 24 or 32 bytes, hex).
ENCRYPTION_KEY_SETTING = "spark.profilekit.encryption.keyFile"

# Curated columns that are encrypted at rest: everything that identifies or
# locates a person, beyond the keys and the coarse demographics.
ENCRYPTED_COLUMNS = ["first", "last", "full_name", "username", "email", "phone", "full_address", "birthday", "inscription", "city", "state"]


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def consent_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current consent decision per subject and purpose."""
    return P.consent_latest(read_table(spark, tables_dir, "consent_events"))


def consent_filter(spark: SparkSession, tables_dir: str, purpose: str = "analytics", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Curated profiles whose current decision grants ``purpose``."""
    consents = read_table(spark, tables_dir, "consent_events")
    # Keeping only granting subjects' versions before the latest pick is the
    # consent filter itself, applied where it prunes the most.
    return keyed_profiles(spark, tables_dir, as_of, only_ids=P.granted_ids(consents, purpose))


def consented_nationality_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """People and mean computed age per nationality among those consenting to analytics."""
    kept = consent_filter(spark, tables_dir, "analytics", as_of)
    return kept.groupBy("nationality").agg(F.count(F.lit(1)).alias("user_count"), F.avg("age").alias("avg_age"))


def consent_coverage(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per purpose: curated profiles granting, denying, or without a current decision."""
    consents = read_table(spark, tables_dir, "consent_events")
    return P.consent_coverage(keyed_profiles(spark, tables_dir, as_of), consents)


def subject_access_export(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each access request's stored curated profile; writes one export folder per request."""
    requests = read_table(spark, tables_dir, "subject_requests")
    wanted = P.subject_ids(requests, "access")
    rows = P.subject_access(keyed_profiles(spark, tables_dir, as_of, only_ids=wanted), requests)
    path = run_folder(spark, "subject-access")
    # One row per request: cluster by request so each folder gets one file. A fixed number of
    # tasks shares the folders, as making them is the work here and not the few bytes they hold.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(tasks, "request_id").write.partitionBy("request_id").json(path)
    back = spark.read.schema(
        "id string, gender string, nationality string, title string, first string, last string, full_name string, "
        "username string, email string, phone string, full_address string, age int, inscription string, "
        "birthday string, city string, country string, state string, request_id bigint"
    ).json(path)
    return back.select("request_id", *CURATED_COLUMNS)


def subject_access_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding each access requester's email."""
    requests = read_table(spark, tables_dir, "subject_requests")
    return P.subject_access_by_email(read_profile_docs(spark, tables_dir), requests)


def profile_rectification(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The keyed table with the latest correction of each field applied; rewritten."""
    corrections = read_table(spark, tables_dir, "profile_corrections")
    return _written(spark, P.rectify(keyed_profiles(spark, tables_dir, as_of), corrections), "curated-rectified")


def analytics_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics collection without erased subjects' documents; rewritten."""
    requests = read_table(spark, tables_dir, "subject_requests")
    return _written(spark, P.erase_by_email(read_profile_docs(spark, tables_dir), requests), "docs-erased")


def erasure_receipts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per erasure request, how many stored profiles and documents it removes."""
    requests = read_table(spark, tables_dir, "subject_requests")
    docs = read_profile_docs(spark, tables_dir, ["email"])
    stored = curated_versions(spark, tables_dir, as_of).select("id")
    return P.erasure_receipts(stored, docs, requests)


def retention_purge(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_RETENTION_AS_OF, days: int = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """Analytics documents stored within the retention period; rewritten."""
    docs = read_profile_docs(spark, tables_dir)
    return _written(spark, P.retain(docs, P.store_time("doc_oid"), as_of, days), "docs-retained")


def message_retention_purge(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_RETENTION_AS_OF, days: int = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """Distinct messages within the retention period, bytes as stored; rewritten."""
    kept = M.first_copies(P.retain(messages(spark, tables_dir), "timestamp", as_of, days))
    return _written(spark, kept, "messages-retained")


def retention_anonymise(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_RETENTION_AS_OF,
    days: int = DEFAULT_RETENTION_DAYS,
    profile_as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The keyed table with profiles not seen within the period stripped; rewritten.

    The latest version's timestamp is the id's last_seen, because versions
    are ordered by timestamp first.
    """
    table = latest_per_key(curated_versions(spark, tables_dir, profile_as_of), payload=CURATED_COLUMNS[1:])
    keep = ["id", "gender", "nationality", "country", "age"]
    stripped = P.anonymise_expired(table.select(*CURATED_COLUMNS, "timestamp"), "timestamp", as_of, days, keep)
    return _written(spark, stripped.select(*CURATED_COLUMNS), "curated-retained")


def policy_minimise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics collection minimised by the column policy; written."""
    policy = read_table(spark, tables_dir, "column_policy")
    return _written(spark, P.apply_policy(read_profile_docs(spark, tables_dir), policy), "docs-minimised")


def curated_policy_minimise(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The keyed curated table minimised by the column policy; written.

    Email and phone are digests already; where the policy says to hash them, they are digested again.
    """
    policy = read_table(spark, tables_dir, "column_policy")
    return _written(spark, P.apply_policy(keyed_profiles(spark, tables_dir, as_of), policy), "curated-minimised")


def personal_data_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which personal data each curated column holds, with its policy category."""
    policy = read_table(spark, tables_dir, "column_policy")
    return P.audit_columns(keyed_profiles(spark, tables_dir, as_of), policy, CURATED_COLUMNS)


def encryption_key(spark: SparkSession) -> F.Column:
    """The column key, read from the key file that the session names.

    Queries refer to the file, so the key itself is in no plan or log. A session
    without a key file gets a new one in a folder of its own; name that file in
    later sessions to read what was encrypted with it.
    """
    path = spark.conf.get(ENCRYPTION_KEY_SETTING, None)
    if not path:
        path = f"{run_folder(spark, 'encryption-key')}/key"
        spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.text(path)
        spark.conf.set(ENCRYPTION_KEY_SETTING, path)
    return F.unhex(spark.read.text(path).agg(F.max(F.trim("value"))).scalar())


def column_encrypt_roundtrip(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Encrypt the personal columns of the keyed table at rest, then decrypt
    them for an authorised read.

    The encrypted table is written to a run folder; the returned rows are
    that stored table decrypted with the managed key: the 17 curated columns,
    equal to the keyed table.
    """
    key = encryption_key(spark)
    table = keyed_profiles(spark, tables_dir, as_of)
    stored = _written(spark, P.encrypt_columns(table, ENCRYPTED_COLUMNS, key), "curated-encrypted")
    return P.decrypt_columns(stored, ENCRYPTED_COLUMNS, key)


def message_log_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw message log rewritten without erased subjects' profiles.

    Subjects are those of erasure requests, matched by id or by email, each
    trimmed and lower-cased. Documents that are no valid envelopes go as a whole
    if they name a subject. Returns the rewritten log (one row per distinct message).
    """
    subjects = _written(spark, erasure_subjects(read_table(spark, tables_dir, "subject_requests")), "erased-subjects")
    log = messages(spark, tables_dir)
    lines = _written(spark, lines_to_erase(log, subjects), "erased-lines")
    return _written(spark, erase_from_log(log, lines), "messages-erased")


# DuckDB SQL over the stored tables stating what the jobs above return.
_NORM = r"lower(regexp_replace({}, '^\s+|\s+$', '', 'g'))"

CONSENT_LATEST_STATE_SQL = f"""
SELECT id, purpose, granted, decided_at, consent_id FROM (
    SELECT {_NORM.format('id')} AS id, {_NORM.format('purpose')} AS purpose, granted, decided_at, consent_id
    FROM consent_events WHERE granted IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY id, purpose ORDER BY decided_at DESC, consent_id DESC) = 1
"""

CONSENT_CTES_SQL = MESSAGE_CTES_SQL + f""",
consent_state AS ({CONSENT_LATEST_STATE_SQL}),
consented AS (
    SELECT k.* FROM keyed_profiles k
    WHERE k.id IN (SELECT id FROM consent_state WHERE purpose = 'analytics' AND granted)
)
"""

CONSENT_FILTER_SQL = "WITH " + CONSENT_CTES_SQL + "SELECT * FROM consented"

CONSENTED_NATIONALITY_SUMMARY_SQL = "WITH " + CONSENT_CTES_SQL + """
SELECT nationality, count(*) AS user_count, avg(age) AS avg_age FROM consented GROUP BY nationality
"""

SUBJECT_ACCESS_EXPORT_SQL = "WITH " + MESSAGE_CTES_SQL + f"""
SELECT r.request_id, k.* FROM subject_requests r JOIN keyed_profiles k ON {_NORM.format('r.id')} = k.id
WHERE r.kind = 'access'
"""

SUBJECT_ACCESS_ANALYTICS_SQL = f"""
SELECT r.request_id, d.doc_oid, d.email, d.nationality, d.country, d.age
FROM subject_requests r JOIN profile_docs d ON {_NORM.format('r.email')} = {_NORM.format('d.email')}
WHERE r.kind = 'access' AND r.email IS NOT NULL AND {_NORM.format('d.email')} <> ''
"""

PROFILE_ERASURE_SQL = "WITH " + MESSAGE_CTES_SQL + f"""
SELECT * FROM keyed_profiles
WHERE id NOT IN (SELECT {_NORM.format('id')} FROM subject_requests WHERE kind = 'erasure' AND id IS NOT NULL)
"""

ANALYTICS_ERASURE_SQL = f"""
SELECT * FROM profile_docs d
WHERE d.email IS NULL OR {_NORM.format('d.email')} = '' OR {_NORM.format('d.email')} NOT IN (
    SELECT {_NORM.format('email')} FROM subject_requests WHERE kind = 'erasure' AND email IS NOT NULL)
"""

ERASURE_RECEIPTS_SQL = "WITH " + MESSAGE_CTES_SQL + f"""
SELECT r.request_id, r.received_at,
    (SELECT count(*) FROM keyed_profiles k WHERE k.id = {_NORM.format('r.id')}) AS profiles_removed,
    (SELECT count(*) FROM profile_docs d
     WHERE {_NORM.format('d.email')} = {_NORM.format('r.email')} AND {_NORM.format('d.email')} <> '') AS documents_removed
FROM subject_requests r WHERE r.kind = 'erasure'
"""

RETENTION_PURGE_SQL = """
SELECT * FROM profile_docs
WHERE to_timestamp(('x' || substr(doc_oid, 1, 8))::BIT::BIGINT) >= TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 90 DAY
"""

MESSAGE_RETENTION_PURGE_SQL = """
SELECT DISTINCT ON ("partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM profile_messages WHERE "timestamp" >= TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 90 DAY
"""

RETENTION_ANONYMISE_SQL = "WITH " + MESSAGE_CTES_SQL + """,
last_seen AS (SELECT id, max("timestamp") AS last_seen FROM valid_versions GROUP BY id),
expired AS (
    SELECT k.*, l.last_seen < TIMESTAMPTZ '2024-06-10 00:00:00+00' - INTERVAL 90 DAY AS gone
    FROM keyed_profiles k JOIN last_seen l USING (id)
)
SELECT id, gender, nationality,
    CASE WHEN NOT gone THEN title END AS title, CASE WHEN NOT gone THEN "first" END AS "first",
    CASE WHEN NOT gone THEN "last" END AS "last", CASE WHEN NOT gone THEN full_name END AS full_name,
    CASE WHEN NOT gone THEN username END AS username, CASE WHEN NOT gone THEN email END AS email,
    CASE WHEN NOT gone THEN phone END AS phone, CASE WHEN NOT gone THEN full_address END AS full_address,
    age, CASE WHEN NOT gone THEN inscription END AS inscription, CASE WHEN NOT gone THEN birthday END AS birthday,
    CASE WHEN NOT gone THEN city END AS city, country, CASE WHEN NOT gone THEN state END AS state
FROM expired
"""

POLICY_MINIMISE_SQL = """
SELECT doc_oid, sha256(email) AS email, nationality, country, (floor(age / 10) * 10)::INTEGER AS age FROM profile_docs
"""

CURATED_POLICY_MINIMISE_SQL = "WITH " + MESSAGE_CTES_SQL + """
SELECT sha256(id) AS id, gender, nationality, sha256(email) AS email, sha256(phone) AS phone,
       (floor(age / 10) * 10)::INTEGER AS age, country
FROM keyed_profiles
"""

COLUMN_ENCRYPT_ROUNDTRIP_SQL = "WITH " + MESSAGE_CTES_SQL + "SELECT * FROM keyed_profiles"

PROFILE_RECTIFICATION_SQL = "WITH " + MESSAGE_CTES_SQL + f""",
corrections AS (
    SELECT {_NORM.format('id')} AS id, corrected_at, correction_id, "first", "last", email, phone, city, state, country
    FROM profile_corrections
),
latest AS (
    SELECT id,
        arg_max("first", (corrected_at, correction_id)) FILTER (WHERE "first" IS NOT NULL) AS n_first,
        arg_max("last", (corrected_at, correction_id)) FILTER (WHERE "last" IS NOT NULL) AS n_last,
        arg_max(email, (corrected_at, correction_id)) FILTER (WHERE email IS NOT NULL) AS n_email,
        arg_max(phone, (corrected_at, correction_id)) FILTER (WHERE phone IS NOT NULL) AS n_phone,
        arg_max(city, (corrected_at, correction_id)) FILTER (WHERE city IS NOT NULL) AS n_city,
        arg_max(state, (corrected_at, correction_id)) FILTER (WHERE state IS NOT NULL) AS n_state,
        arg_max(country, (corrected_at, correction_id)) FILTER (WHERE country IS NOT NULL) AS n_country
    FROM corrections GROUP BY id
),
fixed AS (
    SELECT k.id, k.gender, k.nationality, k.title,
        coalesce(l.n_first, k."first") AS "first", coalesce(l.n_last, k."last") AS "last",
        k.username, coalesce(sha256(l.n_email), k.email) AS email, coalesce(sha256(l.n_phone), k.phone) AS phone,
        k.age, k.inscription, k.birthday,
        coalesce(l.n_city, k.city) AS city, coalesce(l.n_country, k.country) AS country, coalesce(l.n_state, k.state) AS state
    FROM keyed_profiles k LEFT JOIN latest l USING (id)
)
SELECT id, gender, nationality, title, "first", "last", concat_ws(' ', "first", "last") AS full_name, username,
       email, phone, concat_ws(', ', city, state, country) AS full_address, age, inscription, birthday, city, country, state
FROM fixed
"""

CONSENT_COVERAGE_SQL = "WITH " + CONSENT_CTES_SQL + """,
decided AS (SELECT * FROM consent_state WHERE id IN (SELECT id FROM keyed_profiles))
SELECT purpose, count(*) FILTER (WHERE granted) AS granted, count(*) FILTER (WHERE NOT granted) AS denied,
       (SELECT count(*) FROM keyed_profiles) - count(*) AS undecided
FROM decided GROUP BY purpose
"""
