"""Erasure from every table that the ingest job fills.

The append-only tables are written anew as a next generation, without what is
erased. It counts from the moment its marker is written; a run that stops
before leaves everything as it was. The list of erased subjects is part of the
generation, so later batches keep them out.

Replaced files stay until the owner of the storage removes them: they may have been
written by other runs, which a library should not delete. ``replaced_folders`` names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.operators.erasure import matching, without_documents_of
from profilekit.operators.upsert import latest_per_key
from profilekit.schemas import PROFILE_KEY
from profilekit.sources.sinks import change_keyed_table, keyed_table_state, read_keyed_table
from profilekit.sources.tables import hadoop_path
from profilekit.streaming.ingest import STORE_SCHEMAS, IngestLayout, current_layout, merge_pending, merged_through, read_store

#: Tables as the report names them.
STORES = {"versions": "versions", "analytics": "analytics", "document_rejects": "envelope_rejects", "id_rejects": "id_rejects"}


def erase_from_stores(spark: SparkSession, root: str, subjects: DataFrame) -> DataFrame:
    """Remove all that ``subjects`` (``kind``, ``value``) left in the tables under ``root``; returns ``store``, ``rows_before``, ``rows_after``.

    Run it between two runs of the ingest job. Where a person loses only some of
    their versions, the keyed table falls back to the latest that is left. Without
    anything to erase only the list of subjects changes.
    """
    old = current_layout(spark, root)
    new = IngestLayout(root, old.generation + 1)
    if old.generation:
        subjects = subjects.unionByName(spark.read.parquet(old.erased))
    subjects.distinct().write.parquet(new.erased)
    subjects = spark.read.parquet(new.erased)
    stores = {name: read_store(spark, old, name) for name in STORES}
    last = stores["versions"].agg(F.max("batch_id")).first()[0]
    if last is not None and last > merged_through(spark, old):
        merge_pending(spark, old, last)
    before = [_count("curated", read_keyed_table(spark, old.keyed) if keyed_table_state(spark, old.keyed) else None, spark)]
    before += [_count(shown, stores[name], spark) for name, shown in STORES.items()]
    before = _kept(before, f"{new.tables}/rows_before")

    # The plain email of a profile is in the analytics table only, its id in one of the others.
    gone = matching(stores["analytics"], subjects, "left_semi", email="email").select(*PROFILE_KEY)
    for name in ("versions", "id_rejects"):
        gone = gone.union(matching(stores[name], subjects, "left_semi", id="id").select(*PROFILE_KEY))
    gone.distinct().write.parquet(f"{new.tables}/erased_profiles")
    gone = spark.read.parquet(f"{new.tables}/erased_profiles")
    for name in STORES:
        kept = without_documents_of(stores[name], subjects) if name == "document_rejects" else stores[name].join(gone, PROFILE_KEY, "left_anti")
        columns = [*spark.createDataFrame([], STORE_SCHEMAS[name]).columns, "batch_id"]
        kept.select(*columns).write.partitionBy("batch_id").parquet(getattr(new, name))

    if keyed_table_state(spark, old.keyed):
        touched = stores["versions"].join(gone, PROFILE_KEY, "left_semi").select("id").distinct()
        left = read_store(spark, new, "versions").drop("batch_id").join(touched, "id", "left_semi")
        change_keyed_table(spark, old.keyed, latest_per_key(left), touched)
    fs, marker = hadoop_path(spark, f"{root}/_generations/{new.generation}")
    fs.mkdirs(marker)

    after = [_count("curated", read_keyed_table(spark, new.keyed) if keyed_table_state(spark, new.keyed) else None, spark)]
    after += [_count(shown, read_store(spark, new, name), spark) for name, shown in STORES.items()]
    after = _kept(after, f"{new.tables}/rows_after")
    return before.withColumnRenamed("rows", "rows_before").join(after.withColumnRenamed("rows", "rows_after"), "store")


def _count(store: str, rows: DataFrame | None, spark: SparkSession) -> DataFrame:
    counted = spark.createDataFrame([(0,)], "rows long") if rows is None else rows.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.lit(store).alias("store"), "rows")


def _kept(counts: list[DataFrame], path: str) -> DataFrame:
    """One small table of all counts, written so that later changes of the stores cannot alter it."""
    whole = counts[0]
    for more in counts[1:]:
        whole = whole.union(more)
    whole.write.parquet(path)
    return whole.sparkSession.read.parquet(path)


def replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders that no table under ``root`` uses any more and that may still hold erased people's data."""
    now = current_layout(spark, root)
    state = keyed_table_state(spark, now.keyed)
    fs, keyed = hadoop_path(spark, now.keyed)
    unused = []
    if state:
        names = [st.getPath().getName() for st in fs.listStatus(keyed)]
        unused = [f"{now.keyed}/{n}" for n in names if n.startswith("data-") and n not in state["folders"].values()]
        # A folder that still serves some buckets keeps replaced ones as well.
        for name in set(state["folders"].values()):
            held = [st.getPath().getName() for st in fs.listStatus(hadoop_path(spark, f"{now.keyed}/{name}")[1])]
            unused += [f"{now.keyed}/{name}/{b}" for b in held if "=" in b and state["folders"].get(b.split("=")[1]) != name]
    for generation in range(now.generation):
        earlier = IngestLayout(root, generation)
        unused += [getattr(earlier, name) for name in STORES] if generation == 0 else [earlier.tables]
    return sorted(unused)
