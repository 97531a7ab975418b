"""Readers for the message log and the stored profile tables.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table.
Readers always pass an explicit schema or a column list so that Parquet
column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from profilekit.schemas import MESSAGE_SCHEMA, PROFILE_DOCS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Scan a stored table, keeping only ``columns`` when given.

    ``fmt`` and ``options`` select another connector (for example a document
    store's Spark format) without changing the callers.
    """
    reader = spark.read.format(fmt).options(**options)
    df = reader.load(table_path(tables_dir, name)) if fmt == "parquet" else reader.load()
    return df.select(*columns) if columns else df


def read_messages(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Batch read of the raw message log with its fixed schema (never inferred).

    ``spread`` deals the messages to that many partitions after the scan, at the
    cost of a shuffle of every body. It helps only a log in fewer row groups than
    there are cores, so it is off unless the caller asks for it.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return messages.repartition(spread) if spread else messages


def read_message_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Streaming read of the message log.

    Offline the log is a folder of Parquet files with the Kafka columns; pass
    ``fmt="kafka"`` and the broker options to read a live topic instead (add
    ``minPartitions`` to split busy topic partitions over more tasks and
    ``maxOffsetsPerTrigger`` to bound a micro-batch). Missing input (expired
    offsets, deleted files) is skipped rather than failing the query.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("failOnDataLoss", "false")
    else:
        reader = reader.schema(MESSAGE_SCHEMA).option("ignoreMissingFiles", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader = reader.options(**options)
    return reader.load(path) if fmt != "kafka" else reader.load()


def read_profile_docs(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The analytics collection as the dashboards read it."""
    df = spark.read.schema(PROFILE_DOCS_SCHEMA).parquet(table_path(tables_dir, "profile_docs"))
    return df.select(*columns) if columns else df


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a folder on its (Hadoop) file system."""
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def message_stream_of_table(spark: SparkSession, tables_dir: str, name: str = "profile_messages", **options: str) -> DataFrame:
    """Stream the stored message table, whether it is one file or a folder of files.

    A file stream reads folders, so a single-file table is streamed from its
    parent folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return read_message_stream(spark, path, **options)
    return read_message_stream(spark, tables_dir, pathGlobFilter=f"{name}.parquet", **options)
