"""Exact position of each row within its group, without one task per group.

A window ``row_number`` over ``partitionBy(group)`` sorts a whole group in one
task, which breaks when one group holds a large share of the rows. Here the
rows are range-partitioned by (group, order) instead, so a hot group is split
over several consecutive range partitions; each partition numbers its own
rows, and a row's position is its local number plus the rows of its group in
earlier partitions. The per-(partition, group) counts are small: about one
row per group plus one per partition boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    work_dir: str,
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank_col``: the 0-based position of each row in its group by ``order``.

    ``order`` must be unique within a group. Group columns may be null (null
    is a group of its own). The range-partitioned rows are written under
    ``work_dir`` once, so the partition a row belongs to is fixed even when
    tasks are retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Null-safe surrogate keys: (is null, value or a placeholder) per group column.
    keys = []
    keyed = df
    for i, c in enumerate(group):
        # A time as local text would be the same for two hours when clocks go back.
        value = F.unix_micros(c) if df.schema[c].dataType == T.TimestampType() else F.col(c)
        keyed = keyed.withColumn(f"_g{i}n", F.col(c).isNull()).withColumn(f"_g{i}v", F.coalesce(value.cast("string"), F.lit("")))
        keys += [f"_g{i}n", f"_g{i}v"]
    ranged = keyed.repartitionByRange(n, *[F.col(c) for c in group], *[F.col(c) for c in order])
    path = f"{work_dir}/ranged"
    ranged.withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)) - 1
    )
    counts = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_pid", *keys])
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset", *keys)
    )
