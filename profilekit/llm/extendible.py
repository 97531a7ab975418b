"""Extendible hashing: a directory over the leading bits of a 64-bit hash.

A bucket of local depth ``d`` holds every hash that shares its first ``d``
bits. It is split on the next bit only while it holds more than the limit, so
buckets differ in depth and the directory, which has one slot for each value of
the first ``bits`` bits, points several slots at one shallow bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The directory has about this many slots for each full bucket.
SLOTS_PER_BUCKET = 32


def slot(key: Column, bits: int) -> Column:
    """The directory slot of a hash: its first ``bits`` bits."""
    return F.shiftrightunsigned(key, 64 - bits)


def build_directory(keys: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The directory for ``keys`` (``hash``, ``weight``) and its number of bits.

    One row per used slot: ``slot``, ``depth``, ``bucket`` (the first ``depth``
    bits as text, ``*`` for the root) and ``fits``. A slot above the limit on its
    own (one heavy key) is a bucket of full depth with ``fits`` false; what to do
    with it is the caller's decision.
    """
    total = keys.agg(F.sum("weight")).first()[0] or 0
    bits = min(40, max(1, math.ceil(math.log2(max(1, total / limit) * SLOTS_PER_BUCKET))))
    slots = keys.groupBy(slot(F.col("hash"), bits).alias("slot")).agg(F.sum("weight").alias("weight"))
    # Every slot adds its weight to each bucket that could hold it, from the root down to the slot itself.
    levels = slots.select("slot", "weight", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(slot, {bits} - depth)"))
    held = levels.groupBy("depth", "prefix").agg(F.sum("weight").alias("held"))
    fitting = held.filter(F.col("held") <= limit).select("depth", "prefix")
    # The shallowest bucket that fits is the one splitting stops at.
    stops = levels.join(fitting, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("stop"))
    depth = F.coalesce("stop", F.lit(bits))
    name = F.when(depth == 0, F.lit("*")).otherwise(F.expr(f"substring(lpad(bin(slot), {bits}, '0'), 1, coalesce(stop, {bits}))"))
    directory = slots.join(stops, "slot", "left").select("slot", depth.alias("depth"), name.alias("bucket"), F.col("stop").isNotNull().alias("fits"))
    return directory, bits


def split_further(keys: DataFrame, bits: int, limit: int) -> DataFrame:
    """Buckets for the ``keys`` (``hash``, ``weight``) of slots above the limit, split on the bits after the first ``bits``.

    One row per hash: ``hash``, ``depth``, ``bucket`` and ``fits``, which is false
    only for a hash that is above the limit on its own.
    """
    hashes = keys.groupBy("hash").agg(F.sum("weight").alias("weight"))
    levels = hashes.select("hash", "weight", F.explode(F.sequence(F.lit(bits), F.lit(64))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr("substring(lpad(bin(hash), 64, '0'), 1, depth)"))
    held = levels.groupBy("bucket").agg(F.sum("weight").alias("held"), F.count("*").alias("hashes"))
    # Splitting stops where the bucket fits, or where only one hash is left.
    stops = levels.join(held.filter((F.col("held") <= limit) | (F.col("hashes") == 1)), "bucket")
    return stops.groupBy("hash").agg(F.min_by(F.struct("depth", "bucket", (F.col("held") <= limit).alias("fits")), "depth").alias("stop")).select("hash", "stop.*")
