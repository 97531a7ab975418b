"""Privacy operators: consent, access, rectification, erasure, retention,
minimisation by column policy, column encryption and a personal-data audit.

Subjects are matched on ids and emails trimmed and lower-cased, because
requests are typed by people. Matching is always a join (semi, anti or
inner) so that Spark picks broadcast or shuffle by the measured size of the
request side; nothing is collected to the driver except the column policy,
whose size is bounded by the width of the table it describes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.functions import full_address, full_name, is_hex_digest, normalise_text_key, pseudonymize


def consent_latest(consents: DataFrame) -> DataFrame:
    """Current decision per (subject, purpose): latest by decided_at, then consent_id.

    Events with a null decision are ignored. Subject ids and purposes are
    trimmed and lower-cased first.
    """
    events = consents.filter(F.col("granted").isNotNull()).select(
        normalise_text_key("id").alias("id"),
        normalise_text_key("purpose").alias("purpose"),
        "decided_at",
        "consent_id",
        "granted",
    )
    latest = F.max(F.struct("decided_at", "consent_id", "granted")).alias("s")
    return events.groupBy("id", "purpose").agg(latest).select(
        "id", "purpose", F.col("s.granted").alias("granted"), F.col("s.decided_at").alias("decided_at"), F.col("s.consent_id").alias("consent_id")
    )


def granted_ids(consents: DataFrame, purpose: str = "analytics") -> DataFrame:
    """Subjects (column ``id``) whose current decision grants ``purpose``."""
    latest = consent_latest(consents)
    return latest.filter((F.col("purpose") == purpose.strip().lower()) & F.col("granted")).select("id")


def with_consent(df: DataFrame, consents: DataFrame, purpose: str = "analytics", key: str = "id") -> DataFrame:
    """Rows whose subject's current decision for ``purpose`` grants it."""
    return df.join(granted_ids(consents, purpose).withColumnRenamed("id", key), key, "left_semi")


def consent_coverage(table: DataFrame, consents: DataFrame, key: str = "id") -> DataFrame:
    """Per purpose: stored subjects whose current decision grants it, denies
    it, or who have no decision for it.

    Only decisions of stored subjects count. The number of stored subjects is
    a scalar subquery, so nothing is joined against a per-purpose total.
    """
    stored = table.select(F.col(key).alias("id")).distinct()
    decided = consent_latest(consents).join(stored, "id", "left_semi")
    total = stored.select(F.count(F.lit(1))).scalar()
    counts = decided.groupBy("purpose").agg(
        F.count(F.when(F.col("granted"), 1)).alias("granted"),
        F.count(F.when(~F.col("granted"), 1)).alias("denied"),
    )
    return counts.select("purpose", "granted", "denied", (total - F.col("granted") - F.col("denied")).alias("undecided"))


def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind with ``subject_id`` and ``subject_email`` normalised."""
    return requests.filter(F.col("kind") == kind).select(
        "request_id",
        "received_at",
        normalise_text_key("id").alias("subject_id"),
        normalise_text_key("email").alias("subject_email"),
    )


def subject_ids(requests: DataFrame, kind: str) -> DataFrame:
    """Distinct normalised subject ids (column ``id``) of requests of one kind."""
    ids = requests_of_kind(requests, kind).select(F.col("subject_id").alias("id"))
    return ids.filter(F.col("id").isNotNull()).distinct()


def matchable_email(email: str = "email") -> Column:
    """The normalised email, or null when it is null or empty (never matches)."""
    norm = normalise_text_key(email)
    return F.when(norm != "", norm)


def subject_access(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Each access request joined to the stored row of its subject."""
    access = requests_of_kind(requests, "access").filter(F.col("subject_id").isNotNull())
    return access.join(table, access["subject_id"] == table[key], "inner").select("request_id", *table.columns)


def subject_access_by_email(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Each access request joined to the documents holding its email."""
    access = requests_of_kind(requests, "access").filter(F.col("subject_email").isNotNull() & (F.col("subject_email") != ""))
    keyed = docs.withColumn("_email", matchable_email("email")).filter(F.col("_email").isNotNull())
    return access.join(keyed, access["subject_email"] == keyed["_email"], "inner").select("request_id", *docs.columns)


def erase(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """The table without rows of subjects who asked for erasure by id."""
    ids = requests_of_kind(requests, "erasure").select(F.col("subject_id").alias(key)).filter(F.col(key).isNotNull())
    return table.join(ids, key, "left_anti")


def erase_by_email(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Documents without those whose email matches an erasure request's email."""
    emails = requests_of_kind(requests, "erasure").select(F.col("subject_email").alias("_email"))
    emails = emails.filter(F.col("_email").isNotNull() & (F.col("_email") != ""))
    keyed = docs.withColumn("_email", matchable_email("email"))
    return keyed.join(emails, "_email", "left_anti").select(*docs.columns)


def without_refusers(docs: DataFrame, profiles: DataFrame, consents: DataFrame, purpose: str = "analytics", doc_key: str = "doc_oid") -> DataFrame:
    """Documents but for those of people whose current decision refuses ``purpose``.

    A document is theirs if it has any email that ``profiles`` (``id``, ``email``; all
    versions) ever gave for them, even one that someone else shares.
    """
    refused = consent_latest(consents).filter((F.col("purpose") == purpose) & ~F.col("granted")).select("id")
    emails = profiles.join(refused, "id", "left_semi").select(matchable_email("email").alias("_email")).filter("_email is not null").distinct()
    # Documents without an email match nobody. Each gets a key of its own, which no email equals, as one null key would be one task's work.
    keyed = docs.withColumn("_email", F.coalesce(matchable_email("email"), F.concat(F.lit(" "), F.col(doc_key))))
    return keyed.join(emails, "_email", "left_anti").select(*docs.columns)


def erasure_receipts(table: DataFrame, docs: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Per erasure request: stored profiles and documents it removes.

    ``table`` may be the keyed table or any rows carrying its ids (such as
    the version log): a request removes a profile when its id is among them.

    The (small) set of requested ids and emails probes the stored tables, so
    only matches leave them: the table is never aggregated as a whole, and
    documents are counted per matching email before joining back, so a hot
    email is one row.
    """
    erasure = requests_of_kind(requests, "erasure")
    wanted_ids = erasure.select("subject_id").filter(F.col("subject_id").isNotNull()).distinct()
    stored = table.select(F.col(key).alias("subject_id")).join(wanted_ids, "subject_id").distinct().withColumn("_p", F.lit(1))
    wanted_emails = erasure.select("subject_email").filter(F.col("subject_email").isNotNull() & (F.col("subject_email") != "")).distinct()
    per_email = (
        docs.select(matchable_email("email").alias("subject_email"))
        .join(wanted_emails, "subject_email")
        .groupBy("subject_email")
        .agg(F.count(F.lit(1)).alias("_d"))
    )
    return (
        erasure.join(stored, "subject_id", "left")
        .join(per_email, "subject_email", "left")
        .select(
            "request_id",
            "received_at",
            F.coalesce(F.col("_p"), F.lit(0)).cast("bigint").alias("profiles_removed"),
            F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("documents_removed"),
        )
    )


# Fields a rectification may set, and which of them are stored as digests.
RECTIFIABLE = ["first", "last", "email", "phone", "city", "state", "country"]
DIGESTED = {"email", "phone"}


def rectify(table: DataFrame, corrections: DataFrame, key: str = "id") -> DataFrame:
    """Apply the latest non-null correction of each field, then recompute
    full_name and full_address; corrected email and phone are digested.
    """
    per_field = [
        F.max(F.when(F.col(f).isNotNull(), F.struct("corrected_at", "correction_id", F.col(f).alias("v")))).getField("v").alias("_new_" + f)
        for f in RECTIFIABLE
    ]
    latest = corrections.withColumn(key, normalise_text_key("id")).groupBy(key).agg(*per_field)
    joined = table.join(latest, key, "left")
    values = {}
    for f in RECTIFIABLE:
        new = pseudonymize("_new_" + f) if f in DIGESTED else F.col("_new_" + f)
        # A correction that sets no value leaves the stored one.
        values[f] = F.when(F.col("_new_" + f).isNotNull(), new).otherwise(F.col(f))
    values["full_name"] = full_name(values["first"], values["last"])
    values["full_address"] = full_address(values["city"], values["state"], values["country"])
    return joined.select(*[values[c].alias(c) if c in values else F.col(c) for c in table.columns])


def store_time(doc_oid: str = "doc_oid") -> Column:
    """Store time of a document: epoch seconds in the first 8 hex digits of its id."""
    return F.timestamp_seconds(F.conv(F.substring(F.col(doc_oid), 1, 8), 16, 10).cast("bigint"))


def retention_cutoff(as_of: dt.datetime, days: int) -> Column:
    """The instant ``days`` days before ``as_of``."""
    return F.lit(as_of - dt.timedelta(days=days))


def retain(df: DataFrame, ts: Column | str, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows stored at or after ``as_of`` minus ``days``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return df.filter(ts >= retention_cutoff(as_of, days))


def anonymise_expired(
    table: DataFrame, last_seen: str, as_of: dt.datetime, days: int, keep: Sequence[str]
) -> DataFrame:
    """Null every column but ``keep`` in rows last seen before the cutoff."""
    expired = F.col(last_seen) < retention_cutoff(as_of, days)
    return table.select(
        *[F.col(c) if c in keep or c == last_seen else F.when(~expired, F.col(c)).alias(c) for c in table.columns]
    )


def load_policy(policy: DataFrame, columns: Sequence[str]) -> dict[str, tuple[str, str, int | None]]:
    """The policy of ``columns`` as {column: (category, action, bucket_width)}: one row for each column of one table."""
    rows = policy.filter(F.col("column_name").isin(list(columns))).select("column_name", "category", "action", "bucket_width").distinct().collect()
    return {r.column_name: (r.category, r.action, r.bucket_width) for r in rows}


def apply_policy(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Keep, drop, hash or bucket each column by its policy row.

    hash: lower-case hex SHA-256 of the text as stored; bucket: an integer v
    becomes floor(v / width) * width. A column without a policy row is dropped.
    """
    rules = load_policy(policy, df.columns)
    out = []
    for c in df.columns:
        if c not in rules:
            continue
        _, action, width = rules[c]
        if action == "keep":
            out.append(F.col(c))
        elif action == "hash":
            out.append(pseudonymize(F.col(c).cast("string")).alias(c))
        elif action == "bucket":
            out.append((F.floor(F.col(c) / F.lit(width)) * F.lit(width)).cast(df.schema[c].dataType).alias(c))
        elif action != "drop":
            raise ValueError(f"unknown policy action {action!r} for column {c!r}")
    return df.select(*out)


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: Column) -> DataFrame:
    """AES-GCM encrypt ``columns`` (as text) to base64; a fresh IV per value."""
    return df.select(
        *[F.base64(F.aes_encrypt(F.col(c).cast("string"), key, F.lit("GCM"))).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: Column, types: dict[str, str] | None = None) -> DataFrame:
    """Inverse of ``encrypt_columns``; a wrong key or damaged text gives null."""
    types = types or {}

    def dec(c: str) -> Column:
        plain = F.try_aes_decrypt(F.unbase64(F.col(c)), key, F.lit("GCM")).cast("string")
        return (plain.cast(types[c]) if c in types else plain).alias(c)

    return df.select(*[dec(c) if c in columns else F.col(c) for c in df.columns])


def audit_columns(df: DataFrame, policy: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: policy category, non-null values, distinct values, digests.

    The table is unpivoted to (column_name, value) and counted per value
    first, so repeated values collapse map-side; the second aggregate then
    has one row per distinct value.
    """
    columns = list(columns or df.columns)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("kv")
    ).select("kv.*").filter(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(is_hex_digest("value"), F.col("n")).otherwise(F.lit(0))).alias("digest_values"),
    )
    rules = load_policy(policy, columns)
    names = df.sparkSession.createDataFrame(
        [(c, rules[c][0] if c in rules else None) for c in columns], "column_name string, category string"
    )
    return names.join(stats, "column_name", "left").select(
        "column_name",
        "category",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce("digest_values", F.lit(0)).cast("bigint").alias("digest_values"),
    )
