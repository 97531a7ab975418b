"""What several operators need: stored tables, row carriers and totals over a global order.

Tables are written under the folder the session names in ``spark.checkpoint.dir``,
which every executor sees, so losing an executor never loses an intermediate
result and a row keeps the number and partition it was written with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilekit.session import run_folder

#: White space as every text contract here means it: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
#: One word, as a pattern Java and Python read alike.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back with its own schema, which an empty table keeps too."""
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(docs: DataFrame, keep: Sequence[str] | None) -> Column:
    """The columns ``keep`` (default: all) as one struct, so that no column of the caller can clash with an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("doc")


def addressed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``address``: the file and row where each of them is stored. What is no stored table yet is written first."""
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        docs = stored(docs, "addressed")
    return docs.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("address"))


def running_totals(df: DataFrame, order: Sequence[Column], sums: Sequence[str], job: str) -> DataFrame:
    """Adds ``position`` (rows before this one in the global order) and ``<c>_before`` (their total) for each of ``sums``.

    Rows are range-partitioned by ``order``, so no key, however frequent, has to
    fit one task. Only one row of totals per partition is ordered globally.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), job)
    before = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    counted = ["_one", *sums]
    local = ranged.withColumn("_one", F.lit(1).cast("long"))
    local = local.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_here") for c in counted])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.withColumn("_one", F.lit(1).cast("long")).groupBy("_part").agg(*[F.sum(c).alias(c) for c in counted])
    parts = parts.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_earlier") for c in counted])
    total = lambda c: (F.col(f"_{c}_here") + F.col(f"_{c}_earlier")).cast("long")
    return local.join(parts, "_part").select(*df.columns, total("_one").alias("position"), *[total(c).alias(f"{c}_before") for c in sums])
