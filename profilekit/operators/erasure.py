"""Erasure of subjects from the message log and from what ingest makes of it.

Subjects are a table with ``kind`` (``id`` or ``email``) and ``value``, trimmed and
in lower case. A profile belongs to a subject if its id or its email is listed; a
document that is no valid envelope, if it names a listed id or email.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.functions import normalise_text_key
from profilekit.operators.messages import allow_repeated_fields, parse_results, typed_profile
from profilekit.operators.privacy import requests_of_kind
from profilekit.schemas import DOCUMENT_KEY, PROFILE_KEY

_MESSAGE_KEY = ["topic", "partition", "offset"]


def erasure_subjects(requests: DataFrame, kinds: tuple[str, ...] = ("id", "email")) -> DataFrame:
    """Who asked for erasure, by id and by email (or only one of ``kinds``); null and empty values name nobody."""
    named = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"subject_{kind}").alias("value")) for kind in kinds])
    return requests_of_kind(requests, "erasure").select(F.explode(named).alias("s")).select("s.*").filter("value <> ''").distinct()


def matching(rows: DataFrame, subjects: DataFrame, how: str, **columns: str) -> DataFrame:
    """Rows of which a column holds a listed subject; with ``how="left_anti"``, all others.

    ``columns`` names the column for each kind, ``id`` or ``email``. Values that match nobody, null ones above all, are
    spread over the tasks of the join.
    """
    found = []
    for kind, column in columns.items():
        listed = subjects.filter(F.col("kind") == kind).select(F.col("value").alias("_listed"))
        key = normalise_text_key(column)
        # A normalised value never starts with a space.
        key = F.when(key != "", key).otherwise(F.concat(F.lit(" "), F.xxhash64(*PROFILE_KEY).cast("string")))
        if how == "left_anti":
            rows = rows.join(listed, key == F.col("_listed"), "left_anti")
        else:
            found.append(rows.join(listed, key == F.col("_listed"), "left_semi"))
    return rows if how == "left_anti" else found[0] if len(found) == 1 else found[0].union(found[1]).distinct()


def named_subjects(document: Column) -> Column:
    """All ids and emails that a text names as JSON fields do, even if it is cut off or malformed."""
    field = lambda name: F.regexp_extract_all(document, F.lit(rf"""["']{name}["']\s*:\s*["']([^"']*)["']"""), 1)
    listed = lambda kind, values: F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), normalise_text_key(v).alias("value")))
    return F.concat(listed("id", field("uuid")), listed("email", field("email")))


def without_documents_of(documents: DataFrame, subjects: DataFrame) -> DataFrame:
    """Invalid documents, without those that name a listed subject."""
    named = documents.select(*DOCUMENT_KEY, F.explode(named_subjects(F.col("document"))).alias("s")).select(*DOCUMENT_KEY, "s.*")
    return documents.join(named.join(subjects, ["kind", "value"], "left_semi").select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "left_anti")


def lines_to_erase(messages: DataFrame, subjects: DataFrame) -> DataFrame:
    """``topic``, ``partition``, ``offset`` and ``erased``: of which lines which profiles go; position -1 is the whole line."""
    allow_repeated_fields(messages)
    lines = messages.select(*_MESSAGE_KEY, F.posexplode(F.split(F.col("value").cast("string"), "\n")).alias("line_no", "line"))
    profiles = parse_results(F.col("line"), ["uuid", "email"])
    lines = lines.select(*_MESSAGE_KEY, "line_no", F.coalesce(profiles, F.array(F.lit(None).cast("void"))).alias("profiles"), profiles.isNull().alias("invalid"), "line")
    valid = lines.filter("not invalid").select(*_MESSAGE_KEY, "line_no", F.posexplode("profiles").alias("position", "profile"))
    plain = typed_profile(F.col("profile"), ["uuid", "email"])
    subject = lambda kind, value: F.struct(F.lit(kind).alias("kind"), normalise_text_key(value).alias("value"))
    named = F.array(subject("id", plain["login"]["uuid"]), subject("email", plain["email"]))
    valid = valid.select(*_MESSAGE_KEY, "line_no", "position", F.explode(named).alias("s"))
    invalid = lines.filter("invalid").select(*_MESSAGE_KEY, "line_no", F.lit(-1).alias("position"), F.explode(named_subjects(F.col("line"))).alias("s"))
    # Values that are null or empty match nobody and need not be shuffled.
    all_named = valid.union(invalid).select(*_MESSAGE_KEY, "line_no", "position", "s.*").filter("value <> ''")
    hits = all_named.join(subjects, ["kind", "value"], "left_semi")
    return hits.groupBy(*_MESSAGE_KEY).agg(F.collect_set(F.struct("line_no", "position")).alias("erased"))


def without_profiles(line: Column, positions: Column) -> Column:
    """A valid envelope without the profiles at these positions, all else in it kept."""
    fields = F.map_entries(F.try_variant_get(F.try_parse_json(line), "$", "map<string,variant>"))
    # The name of a field as JSON text is that of a list of one, without the brackets.
    name = lambda field: F.regexp_replace(F.to_json(F.array(field["key"])), r"^\[|\]$", "")
    kept = lambda field: F.filter(F.variant_get(field["value"], "$", "array<variant>"), lambda _, at: ~F.array_contains(positions, at))
    value = lambda field: F.when(field["key"] == "results", F.to_json(kept(field))).otherwise(F.to_json(field["value"]))
    return F.concat(F.lit("{"), F.array_join(F.transform(fields, lambda field: F.concat(name(field), F.lit(":"), value(field))), ","), F.lit("}"))


def erase_from_log(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct messages without what ``lines`` (see ``lines_to_erase``) lists.

    A profile leaves its envelope, which keeps every other field and profile; a
    document that is no valid envelope leaves an empty line, so that lines keep
    their numbers. All other lines and messages stay byte for byte.
    """
    allow_repeated_fields(messages)
    of_line = lambda at: F.transform(F.filter("erased", lambda e: e["line_no"] == at), lambda e: e["position"])
    rewritten = lambda line, at: (
        F.when(F.size(of_line(at)) == 0, line).when(F.array_contains(of_line(at), -1), F.lit("")).otherwise(without_profiles(line, of_line(at)))
    )
    value = F.array_join(F.transform(F.split(F.col("value").cast("string"), "\n"), rewritten), "\n").cast("binary")
    columns = ["key", "value", *_MESSAGE_KEY, "timestamp"]
    # Copies of a message are equal in every column.
    joined = messages.distinct().join(lines, _MESSAGE_KEY, "left")
    return joined.withColumn("value", F.when(F.col("erased").isNull(), F.col("value")).otherwise(value)).select(*columns)
