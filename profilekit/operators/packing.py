"""Producer-side framing: serialise profiles as envelopes and pack them into
messages of at most five documents per shard and ten-second bucket.

Documents are numbered within (shard, bucket) by ``rank_within_groups``,
which splits a hot shard-and-bucket over several tasks; each packed message
then gathers at most five documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.operators.ranking import rank_within_groups

MAX_DOCUMENTS = 5
BUCKET_SECONDS = 10


def to_envelope(profile: Column | str = "profile") -> Column:
    """One JSON envelope holding a single profile (declared fields only)."""
    p = F.col(profile) if isinstance(profile, str) else profile
    return F.to_json(F.struct(F.array(p).alias("results")))


def bucket_start(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the epoch-aligned ``seconds``-long bucket holding ``ts`` (UTC)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, f"{seconds} seconds").getField("start")


def pack_messages(
    docs: DataFrame,
    shard: str,
    ts: str,
    order: Sequence[str],
    work_dir: str,
    document: str = "document",
    max_docs: int = MAX_DOCUMENTS,
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Cut documents into messages of at most ``max_docs`` per shard and bucket.

    Within (shard, bucket) documents are ordered by ``order`` and cut into
    consecutive runs; ``message_seq`` counts runs from 0 and ``value`` joins a
    run's documents with line feeds, in order. ``work_dir`` is a shared
    folder for the numbering step.
    """
    bucketed = docs.select(
        F.col(shard).alias("shard"), bucket_start(ts, seconds).alias("window_start"), *order, F.col(document).alias("_doc")
    )
    numbered = rank_within_groups(bucketed, ["shard", "window_start"], list(order), work_dir, rank_col="_rn")
    runs = numbered.select(
        "shard",
        "window_start",
        F.floor(F.col("_rn") / max_docs).cast("int").alias("message_seq"),
        (F.col("_rn") % max_docs).cast("int").alias("_slot"),
        "_doc",
    )
    packed = runs.groupBy("shard", "window_start", "message_seq").agg(
        F.count(F.lit(1)).cast("int").alias("document_count"),
        F.array_sort(F.collect_list(F.struct("_slot", "_doc"))).alias("_docs"),
    )
    return packed.select(
        "shard",
        "window_start",
        "message_seq",
        "document_count",
        F.array_join(F.transform("_docs", lambda d: d.getField("_doc")), "\n").alias("value"),
    )
