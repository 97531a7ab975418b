"""Data-quality summary of the message log per feed key.

Every raw row (copies included) is reduced to one narrow row of counts in
the scan's stage; copies are then collapsed on (topic, partition, offset),
which shuffles only those counts, and the per-feed totals are a grouped sum
whose partial aggregation keeps a hot feed key cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.functions import is_uuid
from profilekit.operators.messages import parse_results, typed_profile

_NON_BLANK = r"(?U)\S"


def message_counts(messages: DataFrame) -> DataFrame:
    """Per raw row: feed key and the counts of its documents and profiles."""
    body = F.col("value").cast("string")
    # An empty array for a null body, so that sizes below are never null or -1.
    docs = F.coalesce(F.filter(F.split(body, "\n"), lambda line: line.rlike(_NON_BLANK)), F.array().cast("array<string>"))
    parsed = F.transform(docs, lambda d: parse_results(d, ["uuid"]))
    per_message = messages.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("feed_key"), docs.alias("_docs"), parsed.alias("_res")
    )
    valid = F.filter("_res", lambda r: r.isNotNull())
    ids = F.flatten(F.transform(valid, lambda r: F.transform(r, lambda p: typed_profile(p, ["uuid"]).getField("login").getField("uuid"))))
    return per_message.select(
        "topic",
        "partition",
        "offset",
        "feed_key",
        F.size("_docs").alias("documents"),
        F.coalesce(F.size(F.filter("_res", lambda r: r.isNull())), F.lit(0)).alias("rejected_documents"),
        F.coalesce(F.aggregate(valid, F.lit(0), lambda acc, r: acc + F.size(r)), F.lit(0)).alias("profiles"),
        F.coalesce(F.size(F.filter(ids, lambda i: i.isNull())), F.lit(0)).alias("null_ids"),
        F.coalesce(F.size(F.filter(ids, lambda i: i.isNotNull() & ~is_uuid(i))), F.lit(0)).alias("invalid_ids"),
    )


def quality_report(messages: DataFrame) -> DataFrame:
    """Per feed key: messages, empty messages, documents, rejects, profiles,
    null and invalid ids, and replayed rows (rows beyond the first per message).
    """
    counts = message_counts(messages)
    # Copies of a message agree in every column, so grouping by all of them
    # collapses copies while keeping a plain hash aggregate.
    per_message = counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("rows"))
    return per_message.groupBy("feed_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("documents") == 0, 1).otherwise(0)).cast("bigint").alias("empty_messages"),
        F.sum("documents").cast("bigint").alias("documents"),
        F.sum("rejected_documents").cast("bigint").alias("rejected_documents"),
        F.sum("profiles").cast("bigint").alias("profiles"),
        F.sum("null_ids").cast("bigint").alias("null_ids"),
        F.sum("invalid_ids").cast("bigint").alias("invalid_ids"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("replayed_rows"),
    )
