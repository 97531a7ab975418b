"""The streaming ingest job.

One streaming query reads the message log, removes replayed copies of a
message (same topic, partition and offset), and hands each micro-batch to
``IngestBatch``, which parses it once and fans it out to every sink:

* rejected documents and rejected ids (quarantine tables),
* the append-only analytics table,
* the curated version log and the keyed curated table (upsert by id),
* a console or memory display of curated rows before the id filter.

All sinks share the query's single checkpoint. Each sink writes batch ``n``
once, to ``.../batch_id=n`` (or merges it idempotently into the keyed table),
so a batch replayed after a failure leaves every sink as if it had run once.
Erasure (see ``streaming.erasure``) replaces the append-only tables by a new
generation without the erased subjects, whose list keeps them out of every later
batch. The version log is the keyed table's source of truth: it is merged into the keyed table every ``merge_every`` batches (readers apply the
unmerged rest on read), and the table can always be rebuilt from it with
``rebuild_keyed_table``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profilekit.operators import messages as M
from profilekit.operators.erasure import matching, without_documents_of
from profilekit.operators.profiles import DEFAULT_AS_OF, analytics_view, curate, id_rejects, require_valid_id
from profilekit.operators.upsert import VERSION_COLUMNS, latest_per_key
from profilekit.schemas import CURATED_COLUMNS, CURATED_SCHEMA
from profilekit.sources.sinks import keyed_table_state, merge_into_keyed_table, read_keyed_table, replace_keyed_table, write_append, write_keyed_table
from profilekit.sources.tables import hadoop_path, is_directory


@dataclass(frozen=True)
class IngestLayout:
    """Where the ingest job keeps each of its tables under one root folder."""

    root: str
    generation: int = 0

    @property
    def tables(self) -> str:
        """The folder of the append-only tables; each erasure starts a new one."""
        return f"{self.root}/generation={self.generation}" if self.generation else self.root

    @property
    def erased(self) -> str:
        """The subjects that this generation has erased: ``kind`` and ``value``."""
        return f"{self.tables}/erased"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def document_rejects(self) -> str:
        return f"{self.tables}/rejects/documents"

    @property
    def id_rejects(self) -> str:
        return f"{self.tables}/rejects/ids"

    @property
    def analytics(self) -> str:
        return f"{self.tables}/analytics"

    @property
    def versions(self) -> str:
        return f"{self.tables}/curated_versions"

    @property
    def keyed(self) -> str:
        return f"{self.root}/curated"

    @property
    def merges(self) -> str:
        return f"{self.root}/_merged"


#: What the append-only tables hold, by their name in the layout; each also has its ``batch_id``.
_POSITION = "partition int, offset long, line_no int"
STORE_SCHEMAS = {
    "document_rejects": f"{_POSITION}, document string",
    "id_rejects": f"{_POSITION}, position int, id string, reason string",
    "analytics": f"{_POSITION}, position int, email string, nationality string, country string, age int",
    "versions": f"id string, timestamp timestamp, {_POSITION}, position int, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CURATED_SCHEMA[1:]),
}


def current_layout(spark: SparkSession, root: str) -> IngestLayout:
    """The layout with the newest complete generation of the tables under ``root``."""
    fs, path = hadoop_path(spark, f"{root}/_generations")
    done = [int(st.getPath().getName()) for st in fs.listStatus(path)] if fs.exists(path) else []
    return IngestLayout(root, max(done, default=0))


def read_store(spark: SparkSession, layout: IngestLayout, name: str) -> DataFrame:
    """An append-only table of the layout with its ``batch_id``; typed and without rows while nothing is stored."""
    schema = f"{STORE_SCHEMAS[name]}, batch_id long"
    path = getattr(layout, name)
    return spark.read.schema(schema).parquet(path) if is_directory(spark, path) else spark.createDataFrame([], schema)


def dedup_messages(stream: DataFrame, horizon: str | None = None, enabled: bool = True) -> DataFrame:
    """Drop replayed copies of a message across micro-batches.

    A live Kafka topic never delivers two records with one topic, partition
    and offset (re-reads after a failure are handled by the checkpoint), so
    ``enabled=False`` skips this filter, its shuffle and its state there; a
    log stored as files may hold copied rows and needs it.

    Without a ``horizon`` the state keeps every message key seen (exact, and
    only the keys are stored). With a horizon such as ``"7 days"`` the state
    is bounded by a watermark on the message timestamp; copies are identical
    in timestamp, so the key includes it and expired keys are evicted.
    """
    if not enabled:
        return stream
    if horizon is None:
        return stream.dropDuplicates(["topic", "partition", "offset"])
    return stream.withWatermark("timestamp", horizon).dropDuplicates(["topic", "partition", "offset", "timestamp"])


class IngestBatch:
    """The per-micro-batch fan-out of the ingest job (a ``foreachBatch`` function)."""

    def __init__(
        self,
        layout: IngestLayout,
        as_of: dt.date | None = DEFAULT_AS_OF,
        erased_ids: str | None = None,
        show: Callable[[DataFrame, int], None] | None = None,
        buckets: int | None = None,
        merge_every: int = 1,
    ) -> None:
        self.layout = layout
        self.as_of = as_of
        self.erased_ids = erased_ids
        self.show = show
        self.buckets = buckets
        self.merge_every = merge_every
        self._markers: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        layout = current_layout(spark, self.layout.root)
        erased = self._erased(spark, layout)
        docs = M.split_documents(M.decode(batch), keep=["timestamp"])
        parsed = M.parse_envelopes(docs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Run the batch (and its replay-filter state) once, even when every
            # sink already holds this batch and skips it.
            parsed.count()
            rejects = M.invalid_documents(parsed)
            flat = M.flatten(M.explode_profiles(parsed, keep=["timestamp"]), keep=["timestamp"])
            if erased is not None:
                rejects = without_documents_of(rejects, erased)
                flat = matching(flat, erased, "left_anti", id="uuid", email="email")
            write_append(rejects, layout.document_rejects, batch_id)
            write_append(analytics_view(flat), layout.analytics, batch_id)
            write_append(id_rejects(flat), layout.id_rejects, batch_id)
            curated = curate(flat, self.as_of, keep=["timestamp"])
            if self.show is not None:
                self.show(curated.select(*CURATED_COLUMNS), batch_id)
            versions = require_valid_id(curated).select("id", *VERSION_COLUMNS, *CURATED_COLUMNS[1:])
            write_append(versions, layout.versions, batch_id)
            if (batch_id + 1) % self.merge_every == 0:
                merge_pending(spark, layout, batch_id, self.buckets)
                self._prune_markers(spark, batch_id)
        finally:
            parsed.unpersist()

    def _prune_markers(self, spark: SparkSession, batch_id: int, keep: int = 2) -> None:
        """Remove older merge markers written by this query run, keeping ``keep``."""
        if batch_id not in self._markers:
            self._markers.append(batch_id)
        while len(self._markers) > keep:
            old = self._markers.pop(0)
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.layout.merges}/batch_id={old}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _erased(self, spark: SparkSession, layout: IngestLayout) -> DataFrame | None:
        """Subjects to keep out; a list that is due but missing is an error, as erased people would come back."""
        lists = []
        if self.erased_ids is not None:
            lists.append(spark.read.parquet(self.erased_ids).select(F.lit("id").alias("kind"), F.col("id").alias("value")))
        if layout.generation:
            lists.append(spark.read.parquet(layout.erased))
        return lists[0].unionByName(lists[1]) if len(lists) == 2 else lists[0] if lists else None


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the ``batch_id=<n>`` sub-folders of ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def merged_through(spark: SparkSession, layout: IngestLayout) -> int:
    """The last batch whose versions are merged into the keyed table, or -1."""
    done = _batch_ids(spark, layout.merges)
    return done[-1] if done else -1


def pending_versions(spark: SparkSession, layout: IngestLayout, upto: int | None = None) -> DataFrame | None:
    """Versions of batches logged but not yet merged (up to ``upto``), or None.

    With ``upto`` the candidate batch folders are checked one by one (at most
    ``merge_every`` of them in a running stream); without it the version log
    is listed once to find the latest batch.
    """
    start = merged_through(spark, layout)
    if upto is None:
        batches = [b for b in _batch_ids(spark, layout.versions) if b > start]
    else:
        batches = [b for b in range(start + 1, upto + 1) if is_directory(spark, f"{layout.versions}/batch_id={b}")]
    if not batches:
        return None
    paths = [f"{layout.versions}/batch_id={b}" for b in batches]
    return spark.read.option("basePath", layout.versions).parquet(*paths).drop("batch_id")


def merge_pending(spark: SparkSession, layout: IngestLayout, upto: int, buckets: int | None = None) -> None:
    """Merge every logged, unmerged batch up to ``upto`` into the keyed table.

    The marker ``_merged/batch_id=<upto>`` is written after the merge; a crash
    in between merges the same versions again on the next call, which changes
    nothing because a merge keeps the later of two versions.
    """
    pending = pending_versions(spark, layout, upto)
    if pending is not None:
        if keyed_table_state(spark, layout.keyed):
            merge_into_keyed_table(spark, layout.keyed, pending, buckets=buckets)
        else:
            write_keyed_table(pending, layout.keyed, buckets=buckets)
    spark.createDataFrame([(upto,)], "merged_through int").write.mode("overwrite").parquet(
        f"{layout.merges}/batch_id={upto}"
    )


def console_show(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """Display function printing the first ``rows`` curated rows of a batch."""

    def show(df: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        df.show(rows, truncate=False)

    return show


def memory_show(view: str = "curated_preview", rows: int = 20) -> Callable[[DataFrame, int], None]:
    """Display function that keeps the first ``rows`` curated rows of the
    latest batch in memory, as the global temporary view ``global_temp.<view>``.
    """

    def show(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        preview = spark.createDataFrame(df.limit(rows).collect(), df.schema)
        preview.createOrReplaceGlobalTempView(view)

    return show


def start_ingest(
    stream: DataFrame,
    layout: IngestLayout,
    as_of: dt.date | None = DEFAULT_AS_OF,
    erased_ids: str | None = None,
    show: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    dedup_horizon: str | None = None,
    buckets: int | None = None,
    merge_every: int = 1,
    dedup: bool = True,
) -> StreamingQuery:
    """Start the ingest query over a message stream (see ``read_message_stream``).

    ``dedup=False`` skips the replay filter for a live Kafka source (see
    ``dedup_messages``).

    ``merge_every`` batches, the logged versions are merged into the keyed
    table; in between, ``read_curated`` applies them on read. Merging less
    often bounds the rewrite cost per batch on a large table.
    """
    writer = (
        dedup_messages(stream, dedup_horizon, dedup)
        .writeStream.foreachBatch(IngestBatch(layout, as_of, erased_ids, show, buckets, merge_every))
        .option("checkpointLocation", layout.checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_curated(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The keyed curated table (17 columns), including batches not yet merged.

    Unmerged versions are applied on read: stored rows of the ids they touch
    are replaced by the latest version, all other rows are read as stored.
    """
    pending = pending_versions(spark, layout)
    has_base = keyed_table_state(spark, layout.keyed) is not None
    if pending is None:
        return read_keyed_table(spark, layout.keyed).select(*CURATED_COLUMNS)
    if not has_base:
        return latest_per_key(pending).select(*CURATED_COLUMNS)
    base = read_keyed_table(spark, layout.keyed)
    touched = pending.select("id").distinct()
    untouched = base.join(touched, "id", "left_anti")
    replaced = latest_per_key(base.join(touched, "id", "left_semi").unionByName(pending))
    return untouched.select(*CURATED_COLUMNS).unionByName(replaced.select(*CURATED_COLUMNS))


def read_analytics(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The append-only analytics table (email, nationality, country, age)."""
    return read_store(spark, layout, "analytics").select("email", "nationality", "country", "age")


def rebuild_keyed_table(spark: SparkSession, layout: IngestLayout) -> None:
    """Replace the keyed table, damaged or missing as it may be, by one built from the version log alone.

    Readers see the old table until the new one is complete; ingest goes on with the new one.
    """
    replace_keyed_table(read_store(spark, layout, "versions").drop("batch_id"), layout.keyed)
