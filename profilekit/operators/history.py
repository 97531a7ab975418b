"""Periods in which the rows of a keyed table stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.operators.ranking import rank_within_groups
from profilekit.operators.upsert import VERSION_COLUMNS


def unchanged_periods(versions: DataFrame, payload: Sequence[str], work_dir: str, key: str = "id", order: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """One row per key and run of versions equal in ``payload``: ``period_no`` from 1, ``valid_from``, ``valid_to``, ``versions``.

    Versions are numbered within their key by an exact distributed rank, and so are
    the first ones of each period. Whatever compares two neighbours joins them
    on the key and that number, so a busy key is spread over many tasks.
    All this moves only the key, ``order`` and a digest of the payload; the payload
    itself is shuffled once, to join the first version of each period.
    ``valid_to`` is null for the period that still lasts. Nulls equal each other.
    ``versions`` is read twice; exact copies of a version count once.
    """
    # Fields that are null are left out of the JSON text, so it tells null from empty.
    content = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in payload])), 256))
    ranked = rank_within_groups(versions.select(key, *order, content.alias("_content")).distinct(), [key], order, f"{work_dir}/versions")
    before = ranked.select(F.col(key).alias("_key"), (F.col("rank") + 1).alias("_rank"), F.col("_content").alias("_before"))
    starts = ranked.join(before, (F.col(key) == F.col("_key")) & (F.col("rank") == F.col("_rank")), "left")
    starts = starts.filter(F.col("_before").isNull() | (F.col("_before") != F.col("_content"))).select(key, *order, F.col("rank").alias("_first"))
    starts = rank_within_groups(starts, [key], order, f"{work_dir}/periods", rank_col="_period")
    following = starts.select(F.col(key).alias("_key"), (F.col("_period") - 1).alias("_at"), F.col(order[0]).alias("valid_to"), F.col("_first").alias("_next"))
    total = ranked.groupBy(F.col(key).alias("_of")).agg((F.max("rank") + 1).alias("_total"))
    periods = starts.join(following, (F.col(key) == F.col("_key")) & (F.col("_period") == F.col("_at")), "left").join(total, F.col(key) == F.col("_of"))
    periods = periods.select(key, *order, "valid_to", "_period", (F.coalesce("_next", "_total") - F.col("_first")).alias("_versions"))
    # Copies of a version meet where it is joined, so removing them takes no shuffle of its own.
    rows = versions.select(F.struct(key, *order).alias("_version"), *payload).repartition("_version").distinct()
    return periods.join(rows, F.struct(key, *order) == F.col("_version")).select(
        key, (F.col("_period") + 1).cast("int").alias("period_no"), F.col(order[0]).alias("valid_from"), "valid_to", F.col("_versions").alias("versions"), *payload
    )
