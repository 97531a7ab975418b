"""Counts of people who look alike, published only for groups of a least size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anonymous_groups(people: DataFrame, attributes: Sequence[str], k: int, work_dir: str) -> DataFrame:
    """``level``, ``attributes`` and ``people``: groups of at least ``k`` rows that agree in their attributes.

    Rows whose group is too small are compared anew, among themselves, without the
    first attribute (level 1), then also without the second, and so on. Attributes that
    are no longer compared are null. What is too small even as one group without any
    attribute is withheld. Nulls are equal to each other.

    People are counted once; every level then works on the combinations left over.
    """
    alike = people.groupBy(*attributes).agg(F.count(F.lit(1)).alias("people"))
    alike.write.parquet(f"{work_dir}/alike")
    left = people.sparkSession.read.parquet(f"{work_dir}/alike")
    released = None
    for level in range(len(attributes) + 1):
        groups = left.groupBy(*attributes[level:]).agg(F.sum("people").alias("people"))
        hidden = [F.lit(None).cast(people.schema[a].dataType).alias(a) for a in attributes[:level]]
        large = groups.filter(F.col("people") >= k).select(F.lit(level).alias("level"), *hidden, *attributes[level:], "people")
        released = large if released is None else released.union(large)
        left = groups.filter(F.col("people") < k)
    return released
