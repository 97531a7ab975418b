"""How many people each place has month by month, and how they came and went."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilekit.operators.upsert import VERSION_COLUMNS


def monthly_movements(versions: DataFrame, place: str, work_dir: str, key: str = "id", order: Sequence[str] = VERSION_COLUMNS) -> DataFrame:
    """``month``, ``place``, ``people``, ``joined``, ``moved_in``, ``moved_out`` for each UTC month and place that has people then or had some the month before.

    A person is, in a month, where their latest version by its end says; null is a
    place of its own. Versions are reduced to one row per person and month before
    anything is compared, and people to changes per place and month, from which
    the number present follows by adding up. So nobody is repeated for the months
    in which nothing happens to them.
    """
    day = F.to_date(F.to_utc_timestamp(order[0], F.current_timezone()))
    latest = versions.groupBy(key, F.trunc(day, "month").alias("month")).agg(F.max(F.struct(*order, place)).alias("latest"))
    # Holds a row per month at most.
    person = Window.partitionBy(key).orderBy("month")
    states = latest.select(
        "month", F.col(f"latest.{place}").alias("now"), F.lag(f"latest.{place}").over(person).alias("before"), (F.row_number().over(person) == 1).alias("new")
    )
    moved = ~F.col("new") & ~F.col("now").eqNullSafe(F.col("before"))
    event = lambda at, joined, into, out: F.struct(F.col(at).alias(place), joined.cast("long").alias("joined"), into.cast("long").alias("moved_in"), out.cast("long").alias("moved_out"))
    no = F.lit(False)
    events = F.array_compact(F.array(event("now", F.col("new"), moved, no), F.when(moved, event("before", no, no, F.lit(True)))))
    changes = states.select("month", F.inline(events)).groupBy("month", place).agg(*[F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out")])
    changes.write.parquet(f"{work_dir}/changes")
    changes = versions.sparkSession.read.parquet(f"{work_dir}/changes")

    # Months without a change are filled in up to the place's next one, or the last month of all.
    in_place = Window.partitionBy(place).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_place), -1), changes.select(F.max("month")).scalar())
    months = changes.withColumn("until", until).withColumn("at", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    counts = [F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0).alias(c) for c in ("joined", "moved_in", "moved_out")]
    months = months.select(F.col("at").alias("month"), place, *counts)
    added = F.col("joined") + F.col("moved_in") - F.col("moved_out")
    months = months.withColumn("people", F.sum(added).over(in_place))
    return months.filter((F.col("people") > 0) | (F.col("people") - added > 0)).select("month", place, "people", "joined", "moved_in", "moved_out")
