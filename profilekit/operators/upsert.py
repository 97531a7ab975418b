"""Latest-version-per-key semantics of the keyed curated table.

A version is ordered by message timestamp, then partition, offset, line and
array position. Picking the latest is one grouped ``max`` over a struct that
leads with those ordering fields, so map-side partial aggregation collapses
a hot key to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_COLUMNS = ["timestamp", "partition", "offset", "line_no", "position"]


def latest_per_key(
    versions: DataFrame,
    key: str = "id",
    order: Sequence[str] = VERSION_COLUMNS,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the version greatest in ``order``, whole row replaced.

    Output columns are ``key``, the ``order`` columns, then ``payload``
    (default: every other column). Exact copies of a version tie and give the
    same row, so replayed input changes nothing.
    """
    if payload is None:
        payload = [c for c in versions.columns if c != key and c not in order]
    fields = [*order, *[c for c in payload if c != key]]
    latest = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    return versions.groupBy(key).agg(latest).select(key, *[F.col("_latest." + c).alias(c) for c in fields])


def strip_versions(table: DataFrame, order: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """The table without its ordering columns."""
    return table.drop(*order)
