"""Producer jobs: pack documents into messages and publish profile envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.operators import messages as M
from profilekit.operators.packing import pack_messages, to_envelope
from profilekit.plans.ingest import MESSAGE_CTES_SQL, messages
from profilekit.schemas import PROFILE_SCHEMA
from profilekit.session import run_folder
from profilekit.sources.sinks import write_messages


def message_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the log packed into messages of at most five per feed key
    and ten-second bucket of the message timestamp."""
    docs = M.split_documents(M.decode(messages(spark, tables_dir)), keep=["timestamp", "feed_key"])
    docs = M.distinct_messages(docs)
    order = ["timestamp", "partition", "offset", "line_no"]
    return pack_messages(docs, "feed_key", "timestamp", order, run_folder(spark, "packing"))


def profile_message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null profile re-serialised as its own envelope, packed by the
    source feed key and ten-second bucket, and published; returns the
    published messages read back."""
    docs = M.split_documents(M.decode(messages(spark, tables_dir)), keep=["timestamp", "feed_key"])
    profiles = M.explode_profiles(docs, keep=["timestamp", "feed_key"], nulls=False)
    profiles = M.distinct_messages(profiles)
    envelopes = profiles.withColumn("document", to_envelope(F.col("profile").cast(PROFILE_SCHEMA)))
    order = ["timestamp", "partition", "offset", "line_no", "position"]
    path = run_folder(spark, "published")
    packed = pack_messages(envelopes, "feed_key", "timestamp", order, f"{path}-work")
    packed.withColumnRenamed("shard", "key").write.parquet(path)
    write_messages(spark.read.parquet(path), f"{path}-topic")
    return spark.read.parquet(path).select("key", "window_start", "message_seq", "document_count", "value")


# DuckDB SQL over the stored tables stating what message_packing returns.
MESSAGE_PACKING_SQL = "WITH " + MESSAGE_CTES_SQL + """,
numbered AS (
    SELECT feed_key AS shard, time_bucket(INTERVAL 10 SECOND, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
           document, "timestamp", "partition", "offset", line_no,
           row_number() OVER (PARTITION BY feed_key, window_start ORDER BY "timestamp", "partition", "offset", line_no) - 1 AS rn
    FROM documents
)
SELECT shard, window_start, (rn // 5)::INTEGER AS message_seq, count(*)::INTEGER AS document_count,
       string_agg(document, chr(10) ORDER BY rn) AS value
FROM numbered GROUP BY shard, window_start, rn // 5
"""
