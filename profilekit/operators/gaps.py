"""Finds and repairs what an append-only collection lacks of its source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.operators.privacy import store_time
from profilekit.schemas import ANALYTICS_COLUMNS


def missing_records(log: DataFrame, docs: DataFrame) -> DataFrame:
    """Combinations of the analytics columns that ``log`` holds more often than ``docs``, with both numbers and their difference.

    Both sides are counted in one aggregate, for which nulls are equal; a frequent
    combination is one row per task before anything is shuffled.
    """
    side = lambda rows, in_log: rows.select(*ANALYTICS_COLUMNS, F.lit(in_log).alias("log"), F.lit(1 - in_log).alias("stored"))
    both = side(log, 1).union(side(docs, 0))
    counts = both.groupBy(*ANALYTICS_COLUMNS).agg(F.sum("log").alias("log_records"), F.sum("stored").alias("stored_records"))
    return counts.withColumn("missing_records", F.col("log_records") - F.col("stored_records")).filter("missing_records > 0")


def as_new_documents(missing: DataFrame, docs: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Each missing record as often as it is missing, under an id that no document of ``docs`` has.

    An id starts with the time of storing. The new ones are stored a second after the
    last one in ``docs`` at least, and are numbered from there.
    """
    last = docs.agg(F.max(F.unix_seconds(store_time()))).first()[0] or 0
    second = max(int((now or dt.datetime.now(dt.timezone.utc)).timestamp()), last + 1)
    copies = missing.select(*ANALYTICS_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "missing_records")))
    number = F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0")
    return copies.select(F.concat(F.lit(f"{second:08x}"), number).alias("doc_oid"), *ANALYTICS_COLUMNS)
