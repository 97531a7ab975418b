"""Log quality and identity jobs over the raw message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.functions import is_uuid
from profilekit.operators import messages as M
from profilekit.operators.drift import schema_drift
from profilekit.operators.identity import connected_components, link_edges, with_component_size
from profilekit.operators.quality import quality_report
from profilekit.plans.ingest import MESSAGE_CTES_SQL, messages, profiles
from profilekit.session import run_folder


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed key: messages, empty messages, documents, rejects, profiles,
    null and invalid ids, and replayed rows."""
    return quality_report(messages(spark, tables_dir))


def person_identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of valid ids whose versions share an email or a phone number."""
    flat = profiles(spark, tables_dir, ["uuid", "email", "phone"])
    versions = flat.filter(is_uuid("uuid")).select(F.lower("uuid").alias("id"), "email", "phone")
    components = connected_components(versions.select("id"), link_edges(versions), run_folder(spark, "identity"))
    return with_component_size(components)


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and JSON type that valid envelopes hold, and whether the ingest schema expects it."""
    documents = M.split_documents(M.decode(M.first_copies(messages(spark, tables_dir))))
    # Validity needs no more of a profile than one leaf.
    return schema_drift(M.parse_envelopes(documents, ["uuid"]).filter("is_valid"))


# DuckDB SQL over the stored tables stating what the jobs above return.
INGEST_QUALITY_REPORT_SQL = "WITH " + MESSAGE_CTES_SQL + """,
per_message AS (
    SELECT "partition", "offset", feed_key,
        (SELECT count(*) FROM documents d WHERE d."partition" = m."partition" AND d."offset" = m."offset") AS documents,
        (SELECT count(*) FROM documents d WHERE d."partition" = m."partition" AND d."offset" = m."offset" AND NOT d.is_envelope) AS rejected_documents,
        (SELECT count(*) FROM flat_profiles f WHERE f."partition" = m."partition" AND f."offset" = m."offset") AS profiles,
        (SELECT count(*) FROM flat_profiles f WHERE f."partition" = m."partition" AND f."offset" = m."offset" AND f.uuid IS NULL) AS null_ids,
        (SELECT count(*) FROM flat_profiles f WHERE f."partition" = m."partition" AND f."offset" = m."offset" AND f.uuid IS NOT NULL
            AND NOT regexp_matches(f.uuid, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$')) AS invalid_ids,
        (SELECT count(*) - 1 FROM profile_messages r WHERE r."partition" = m."partition" AND r."offset" = m."offset") AS replayed_rows
    FROM distinct_messages m
)
SELECT feed_key, count(*) AS messages, count(*) FILTER (WHERE documents = 0) AS empty_messages,
       sum(documents)::BIGINT AS documents, sum(rejected_documents)::BIGINT AS rejected_documents,
       sum(profiles)::BIGINT AS profiles, sum(null_ids)::BIGINT AS null_ids, sum(invalid_ids)::BIGINT AS invalid_ids,
       sum(replayed_rows)::BIGINT AS replayed_rows
FROM per_message GROUP BY feed_key
"""

MESSAGE_SCHEMA_DRIFT_SQL = "WITH " + MESSAGE_CTES_SQL + r""",
declared(path, types) AS (VALUES
    ('results', 'array'), ('results[]', 'object'), ('results[].gender', 'string'), ('results[].nat', 'string'),
    ('results[].name', 'object'), ('results[].name.title', 'string'), ('results[].name.first', 'string'), ('results[].name.last', 'string'),
    ('results[].location', 'object'), ('results[].location.street', 'object'), ('results[].location.street.number', 'number'),
    ('results[].location.street.name', 'string'), ('results[].location.city', 'string'), ('results[].location.state', 'string'),
    ('results[].location.country', 'string'), ('results[].location.postcode', 'number string'), ('results[].location.coordinates', 'object'),
    ('results[].location.coordinates.latitude', 'string'), ('results[].location.coordinates.longitude', 'string'),
    ('results[].email', 'string'), ('results[].login', 'object'), ('results[].login.uuid', 'string'), ('results[].login.username', 'string'),
    ('results[].login.password', 'string'), ('results[].dob', 'object'), ('results[].dob.date', 'string'), ('results[].dob.age', 'number'),
    ('results[].registered', 'object'), ('results[].registered.date', 'string'), ('results[].registered.age', 'number'),
    ('results[].phone', 'string'), ('results[].cell', 'string')
),
found AS (
    SELECT "partition", "offset", line_no, regexp_replace(regexp_replace(t.fullkey, '\[\d+\]', '[]', 'g'), '^\$\.', '') AS path,
        CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM valid_documents d, json_tree(d.document) t WHERE t.fullkey <> '$'
)
SELECT path, json_type, count(*) AS value_count, count(DISTINCT ("partition", "offset", line_no)) AS document_count,
       CASE WHEN types IS NULL THEN 'undeclared' WHEN json_type = 'null' OR contains(types, json_type) THEN 'declared' ELSE 'wrong_type' END AS status
FROM found LEFT JOIN declared USING (path) GROUP BY path, json_type, types
"""
