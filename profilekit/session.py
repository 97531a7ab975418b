"""Session settings and the shared work folder of a run.

Jobs that must leave files behind (rejects, exports, rewritten tables) write
under the folder the cluster names in ``spark.checkpoint.dir``; every run gets
its own sub-folder, so no job ever deletes or overwrites another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "profilekit", **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and splits
    skewed join partitions; the session time zone is UTC because every stored
    timestamp is UTC. Streaming state (the message keys the ingest job has
    seen) lives in RocksDB on local disk with changelog checkpoints, not in
    the JVM heap, so it can grow with the log. On a cluster also size
    ``spark.sql.shuffle.partitions`` to about input bytes / 128 MB and let AQE
    coalesce from there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Session setting that remembers the folder a local session made for itself.
_OWN_ROOT_KEY = "spark.profilekit.scratchRoot"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh temporary folder; a cluster
    session without the setting is an error, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.conf.get(_OWN_ROOT_KEY, None)
    if not root:
        root = choose_root(None, sc.getCheckpointDir(), sc.master)
        spark.conf.set(_OWN_ROOT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def choose_root(configured: str | None, context_dir: str | None, master: str) -> str:
    """The configured folder, else the context's, else (local only) a new temporary one."""
    if configured:
        return configured
    if context_dir:
        return context_dir
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the cluster")
    return tempfile.mkdtemp(prefix="profilekit-checkpoints-")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/profilekit/{job}/{uuid.uuid4().hex}"
