"""Filters that find the few rows worth shuffling before a join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.session import run_folder

#: Bits of the table behind ``likely_in``; its size does not grow with the data.
FILTER_BITS = 1 << 24


def likely_in(keys: DataFrame, key_col: str) -> Callable[[Column], Column]:
    """A test for columns that holds for every value in ``keys``, and for few others while there are fewer keys than ``FILTER_BITS``.

    Rows that fail it need not be shuffled to be joined with ``keys``.
    """
    word = lambda key: F.shiftrightunsigned(F.xxhash64(key), 6).bitwiseAND(FILTER_BITS // 64 - 1)
    bit = lambda key: F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63).cast("int"))
    words = keys.groupBy(word(F.col(key_col)).alias("of")).agg(F.bit_or(bit(F.col(key_col))).alias("bits"))
    table = keys.sparkSession.range(FILTER_BITS // 64).join(words, F.col("id") == F.col("of"), "left")
    table = table.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
    path = run_folder(keys.sparkSession, "filter")
    table.select(F.col("words.bits").alias("bits")).write.parquet(path)
    table = keys.sparkSession.read.schema("bits array<long>").parquet(path)
    return lambda key: F.get(table.scalar(), word(key).cast("int")).bitwiseAND(bit(key)) != 0
