"""Consent-aware ingest: a record is stored only if its subject consented when their message was produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profilekit.functions import normalise_text_key
from profilekit.operators import messages as M
from profilekit.operators.profiles import ANALYTICS_LEAVES, analytics_view, require_valid_id
from profilekit.schemas import PROFILE_KEY
from profilekit.sources.sinks import write_append
from profilekit.streaming.ingest import dedup_messages


def granted_periods(consents: DataFrame, purpose: str = "analytics") -> DataFrame:
    """``subject``, ``granted_from``, ``granted_to``: when consent to ``purpose`` was in force.

    A decision holds from its own instant until the subject's next one; without a
    next one ``granted_to`` is null. Of decisions made at one instant that with the
    greatest id counts, null decisions do not.
    """
    events = consents.filter(F.col("granted").isNotNull() & (normalise_text_key("purpose") == purpose.strip().lower()))
    events = events.groupBy(normalise_text_key("id").alias("subject"), "decided_at").agg(F.max_by("granted", "consent_id").alias("granted"))
    until = F.lead("decided_at").over(Window.partitionBy("subject").orderBy("decided_at"))
    periods = events.select("subject", F.col("decided_at").alias("granted_from"), until.alias("granted_to"), "granted")
    return periods.filter("granted").drop("granted")


def consented_at(profiles: DataFrame, periods: DataFrame) -> DataFrame:
    """Profiles (``id`` in lower case, ``timestamp``) that lie in a period of their subject. Periods never overlap, so each profile stays once at most."""
    during = (F.col("timestamp") >= F.col("granted_from")) & (F.col("granted_to").isNull() | (F.col("timestamp") < F.col("granted_to")))
    return profiles.join(periods, (F.col("id") == F.col("subject")) & during, "left_semi")


def start_consented_append(stream: DataFrame, consents: DataFrame, path: str, checkpoint: str, purpose: str = "analytics", dedup: bool = True) -> StreamingQuery:
    """Append the analytics records of consenting people to ``path``, each batch exactly once, until the stream's present end.

    Every batch reads ``consents`` anew. A later decision changes nothing that was
    decided before, as only the one in force at a message's timestamp counts.
    """
    periods = granted_periods(consents, purpose)

    def append(batch: DataFrame, batch_id: int) -> None:
        docs = M.split_documents(M.decode(batch), keep=["timestamp"])
        leaves = ["uuid", *ANALYTICS_LEAVES]
        flat = M.flatten(M.explode_profiles(docs, leaves, keep=["timestamp"]), leaves, keep=["timestamp"])
        records = require_valid_id(analytics_view(flat, keep=["timestamp", F.col("uuid").alias("id")]))
        write_append(consented_at(records, periods).drop("id", "timestamp", *PROFILE_KEY), path, batch_id)

    writer = dedup_messages(stream, enabled=dedup).writeStream.foreachBatch(append)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_consented(spark: SparkSession, path: str) -> DataFrame:
    """The appended records."""
    return spark.read.schema("email string, nationality string, country string, age int").parquet(path).drop("batch_id")
