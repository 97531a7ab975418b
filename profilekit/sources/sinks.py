"""Sinks: append-only tables, the keyed curated table, message topics, exports.

Offline every sink is Parquet (or JSON lines for exports) under a folder.
Batch writes by a streaming micro-batch go to a folder named after the batch
id and replace it, so replaying a batch after a failure writes the same
files again instead of adding rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.operators.upsert import latest_per_key
from profilekit.sources.tables import hadoop_path

BUCKET_COLUMN = "bucket"

# Session setting for the keyed table's bucket count. Size it so that a
# bucket holds a few hundred MB (table bytes / 512 MB, say); a merge rewrites
# whole buckets, so more buckets make small merges cheaper.
BUCKETS_SETTING = "spark.profilekit.keyedBuckets"
DEFAULT_BUCKETS = 16


def bucket_count(spark: SparkSession, buckets: int | None = None) -> int:
    """``buckets`` if given, else the session setting, else 16."""
    if buckets:
        return buckets
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", **options: str) -> None:
    """Write a whole new table; ``fmt`` and ``options`` pick another connector.

    By default an existing path is an error rather than being replaced.
    """
    df.write.format(fmt).mode(mode).options(**options).save(path)


def batch_done(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a completely written table (``_SUCCESS``)."""
    fs, hpath = hadoop_path(spark, f"{folder}/_SUCCESS")
    return bool(fs.exists(hpath))


def write_batch(df: DataFrame, folder: str, fmt: str = "parquet", **options: str) -> None:
    """Write one micro-batch's rows to its own ``folder``, exactly once.

    A folder already written completely is left as it is (a replayed batch
    produces the same rows); only the leftovers of a failed attempt at this
    same batch are replaced. A skipped batch is still run through the no-op
    sink, so that a streaming batch's state is committed.
    """
    if batch_done(df.sparkSession, folder):
        df.write.format("noop").mode("overwrite").save()
    else:
        df.write.format(fmt).mode("overwrite").options(**options).save(folder)


def write_append(df: DataFrame, path: str, batch_id: int | None = None, fmt: str = "parquet", **options: str) -> None:
    """Append rows with no key and no dedup.

    With a ``batch_id`` the rows go to ``<path>/batch_id=<id>`` once
    (``write_batch``), which makes the append idempotent per batch.
    """
    if batch_id is None:
        df.write.format(fmt).mode("append").options(**options).save(path)
    else:
        write_batch(df, f"{path}/batch_id={batch_id}", fmt, **options)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType | list[T.StructField], path: str, database: str | None = None) -> None:
    """Create the database and an external Parquet table if they are absent."""
    qualified = name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        qualified = f"`{database}`.`{name}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet LOCATION '{path}'")


def write_messages(df: DataFrame, path: str, key: str = "key", value: str = "value", fmt: str = "parquet", **options: str) -> None:
    """Publish key/value messages: a Kafka topic with ``fmt="kafka"``, else files."""
    out = df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
    if fmt == "kafka":
        out.write.format("kafka").options(**options).save()
    else:
        out.write.format(fmt).mode("errorifexists").options(**options).save(path)


def export_table(df: DataFrame, path: str) -> None:
    """Every field of every row as JSON lines under a new folder ``path`` (nulls omitted)."""
    df.write.mode("errorifexists").json(path)


def keyed_table_state(spark: SparkSession, path: str) -> dict | None:
    """What the newest published state of a keyed table says, or None without one.

    ``version`` counts publications, ``buckets`` is the table's bucket count,
    ``schema`` its columns, and ``folders`` names the folder that holds each
    bucket with rows.
    """
    fs, folder = hadoop_path(spark, f"{path}/_state")
    if not fs.exists(folder):
        return None
    versions = [int(name) for st in fs.listStatus(folder) if (name := st.getPath().getName()).isdigit()]
    if not versions:
        return None
    stream = fs.open(hadoop_path(spark, f"{path}/_state/{max(versions)}")[1])
    try:
        java = spark.sparkContext._jvm.java.io
        return json.loads(java.BufferedReader(java.InputStreamReader(stream)).readLine())
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, state: dict) -> None:
    """Make ``state`` the table's newest, in one rename; readers see the old state or the new one."""
    fs, draft = hadoop_path(spark, f"{path}/_state/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    if not fs.rename(draft, hadoop_path(spark, f"{path}/_state/{state['version']}")[1]):
        raise RuntimeError(f"another job changed the keyed table at {path}")


def _write_buckets(df: DataFrame, path: str) -> dict[str, str]:
    """Write rows by bucket to a new folder of the table; returns the folder of each bucket that has rows."""
    spark, folder = df.sparkSession, f"data-{uuid.uuid4().hex}"
    clustered(df).write.partitionBy(BUCKET_COLUMN).parquet(f"{path}/{folder}")
    fs, hpath = hadoop_path(spark, f"{path}/{folder}")
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return {n.split("=")[1]: folder for n in names if n.startswith(f"{BUCKET_COLUMN}=")}


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Adds the storage bucket of ``key``: a hash of the key modulo ``buckets``."""
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def clustered(df: DataFrame) -> DataFrame:
    """Rows grouped by bucket for writing, without one task per bucket.

    A rebalance lets AQE split a large bucket over several tasks (several
    files in its folder) and merge small ones, unlike a plain repartition.
    """
    return df.hint("rebalance", BUCKET_COLUMN)


def write_keyed_table(versions: DataFrame, path: str, key: str = "id", buckets: int | None = None) -> None:
    """Create the keyed table at a new ``path`` from versions: the latest per key, stored by bucket.

    The table keeps the version ordering columns so that later merges can
    tell whether an incoming version is newer.
    """
    spark = versions.sparkSession
    if keyed_table_state(spark, path):
        raise FileExistsError(f"there is a keyed table at {path}")
    buckets = bucket_count(spark, buckets)
    latest = latest_per_key(versions, key=key)
    folders = _write_buckets(with_bucket(latest, key, buckets), path)
    _publish(spark, path, {"version": 0, "buckets": buckets, "schema": latest.schema.jsonValue(), "folders": folders})


def read_keyed_table(spark: SparkSession, path: str, only_buckets: list[int] | None = None) -> DataFrame:
    """The keyed table with its version columns, or only some of its buckets; an empty table has no rows."""
    state = keyed_table_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"there is no keyed table at {path}")
    schema = T.StructType.fromJson(state["schema"])
    paths = [f"{path}/{folder}/{BUCKET_COLUMN}={b}" for b, folder in state["folders"].items() if only_buckets is None or int(b) in only_buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_into_keyed_table(
    spark: SparkSession, path: str, increment: DataFrame, key: str = "id", buckets: int | None = None
) -> None:
    """Upsert ``increment`` versions into the keyed table at ``path``.

    The table's own bucket count is used, so an id always meets its stored row.
    Only buckets that hold an incoming key are read and written anew, to a new
    folder; the merge takes effect when the table's new state is published. A
    merge that stops before leaves the table as it was. Within a bucket an
    incoming version replaces the stored row only if it orders later, so merging
    the same increment twice changes nothing. Replaced folders stay, for readers
    that still use them, until the owner of the table removes them.
    """
    state = keyed_table_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"there is no keyed table at {path}")
    if buckets and buckets != state["buckets"]:
        raise ValueError(f"table at {path} has {state['buckets']} buckets, not {buckets}")
    # Used twice (touched buckets, then the union); a lost cached block is
    # recomputed from lineage.
    incoming = with_bucket(latest_per_key(increment, key=key), key, state["buckets"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # At most as many small integers as the table has buckets.
        touched = [r[0] for r in incoming.select(BUCKET_COLUMN).distinct().collect()]
        if touched:
            stored = read_keyed_table(spark, path, touched)
            merged = latest_per_key(stored.unionByName(incoming.select(*stored.columns)), key=key)
            folders = _write_buckets(with_bucket(merged, key, state["buckets"]), path)
            _publish(spark, path, state | {"version": state["version"] + 1, "folders": state["folders"] | folders})
    finally:
        incoming.unpersist()


def change_keyed_table(spark: SparkSession, path: str, changed: DataFrame, removed: DataFrame, key: str = "id") -> None:
    """Replace rows of the keyed table at ``path`` by those of ``changed``, and delete those whose key ``removed`` lists.

    Unlike a merge this does not ask which row is newer. ``changed`` has the
    table's columns, one row per key. Only buckets that hold such a key are
    written anew; without any, the table stays as it is.
    """
    state = keyed_table_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"there is no keyed table at {path}")
    keys = with_bucket(changed.select(key).union(removed.select(key)).distinct(), key, state["buckets"])
    touched = [r[0] for r in keys.select(BUCKET_COLUMN).distinct().collect()]  # at most the table's buckets
    if touched:
        stored = read_keyed_table(spark, path, touched)
        rows = stored.join(keys.select(key), key, "left_anti").select(*stored.columns).unionByName(changed.select(*stored.columns))
        folders = _write_buckets(with_bucket(rows, key, state["buckets"]), path)
        others = {b: folder for b, folder in state["folders"].items() if int(b) not in touched}
        _publish(spark, path, state | {"version": state["version"] + 1, "folders": others | folders})


def ensure_keyed_table(spark: SparkSession, path: str, schema: T.StructType, buckets: int | None = None) -> None:
    """Create an empty keyed table with these columns at ``path``, unless there is one."""
    if keyed_table_state(spark, path) is None:
        _publish(spark, path, {"version": 0, "buckets": bucket_count(spark, buckets), "schema": schema.jsonValue(), "folders": {}})


def replace_keyed_table(versions: DataFrame, path: str, key: str = "id") -> None:
    """Replace the keyed table at ``path``, whatever its state, by the latest of ``versions`` per key, once that is completely written."""
    spark = versions.sparkSession
    state = keyed_table_state(spark, path) or {"version": -1, "buckets": bucket_count(spark)}
    latest = latest_per_key(versions, key=key)
    folders = _write_buckets(with_bucket(latest, key, state["buckets"]), path)
    _publish(spark, path, {"version": state["version"] + 1, "buckets": state["buckets"], "schema": latest.schema.jsonValue(), "folders": folders})
