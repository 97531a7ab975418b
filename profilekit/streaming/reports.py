"""Stored stream reports: count and mean age per group over the message stream.

The aggregate state lives in the query's checkpoint; after each micro-batch
the complete result table is written to ``<target>/batch_id=<n>``, and
readers take the newest complete one. Replayed copies of a message are
dropped before aggregation, so no record is counted twice across batches,
replays or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profilekit.operators import messages as M
from profilekit.operators.profiles import ANALYTICS_LEAVES, analytics_view
from profilekit.sources.sinks import write_batch
from profilekit.streaming.ingest import dedup_messages


def stream_summary(
    stream: DataFrame, by: str = "nationality", dedup_horizon: str | None = None, dedup: bool = True
) -> DataFrame:
    """Streaming count and mean source age per ``by`` over analytics records."""
    flat = M.profiles_from_messages(dedup_messages(stream, dedup_horizon, dedup), ANALYTICS_LEAVES)
    records = analytics_view(flat)
    return records.groupBy(by).agg(F.count(F.lit(1)).alias("user_count"), F.avg("age").alias("avg_age"))


def start_stream_report(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    by: str = "nationality",
    available_now: bool = True,
    processing_time: str | None = None,
    dedup_horizon: str | None = None,
    keep_versions: int = 3,
    dedup: bool = True,
) -> StreamingQuery:
    """Start a complete-mode report query storing the full table per batch.

    Each batch writes a new version; the query keeps the newest
    ``keep_versions`` of the versions it wrote and removes the rest.
    """

    written: list[int] = []

    def store(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{target}/batch_id={batch_id}")
        if batch_id not in written:
            written.append(batch_id)
        # Drop older versions this query wrote itself, keeping the newest few
        # so that a reader of a previous version is not cut off.
        while len(written) > keep_versions:
            _remove(df.sparkSession, f"{target}/batch_id={written.pop(0)}")

    writer = (
        stream_summary(stream, by, dedup_horizon, dedup)
        .writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_stream_report(spark: SparkSession, target: str) -> DataFrame:
    """The newest stored complete report table."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            batches.append(int(name.split("=", 1)[1]))
    if not batches:
        raise FileNotFoundError(f"no complete report under {target}")
    return spark.read.parquet(f"{target}/batch_id={max(batches)}")
