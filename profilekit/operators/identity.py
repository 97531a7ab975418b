"""Identity links: group profile ids whose versions share an email or phone.

The ids and the shared values form a bipartite graph; connected components
are found by min-label propagation that alternates between the two sides.
Each half-step is a grouped ``min`` (partial aggregation absorbs hub values
shared by very many ids) and a join (AQE splits skewed join partitions), so
no group is ever collected and no pairs of ids are enumerated. Labels are
written to a shared folder every round to cut the plan's lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_edges(versions: DataFrame, id_col: str = "id", attributes: tuple[str, ...] = ("email", "phone")) -> DataFrame:
    """Distinct (id, attr) edges; null and empty values link nothing. Values are digests: no contact data is stored with the edges."""
    pieces = [
        versions.select(F.col(id_col).alias("id"), F.sha2(F.concat(F.lit(a + ":"), F.col(a)), 256).alias("attr")).filter(
            F.col(a).isNotNull() & (F.col(a) != "")
        )
        for a in attributes
    ]
    edges = pieces[0]
    for piece in pieces[1:]:
        edges = edges.unionByName(piece)
    return edges.distinct()


def shared_edges(edges: DataFrame) -> DataFrame:
    """Edges whose value is shared by at least two ids; only these link anything."""
    degree = edges.groupBy("attr").agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") > 1)
    return edges.join(degree.select("attr"), "attr", "left_semi")


def connected_components(ids: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """(id, component_id) where component_id is the smallest id of its component.

    ``ids`` holds every vertex (one column ``id``); ``edges`` holds (id, attr).
    Values held by a single id are pruned first, so propagation runs only over
    ids that share something; every other id is its own component. Each
    round's labels are written under ``work_dir`` (a shared folder), which
    cuts the plan's lineage.
    """
    spark = ids.sparkSession
    shared_path = f"{work_dir}/edges"
    shared_edges(edges).write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)
    linked = shared.select("id").distinct()
    alone = ids.select("id").distinct().join(linked, "id", "left_anti").withColumn("component_id", F.col("id"))
    return propagate_labels(linked, shared, work_dir).unionByName(alone)


def propagate_labels(ids: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """Min-label propagation between ids and shared values until nothing changes.

    A round moves each id's label to the values it holds and back, then lets
    each id take its label's own label (pointer jumping), so long chains
    settle in far fewer rounds; labels only ever decrease, so this ends by itself.
    """
    spark = ids.sparkSession
    labels = ids.withColumn("label", F.col("id"))
    for round_no in itertools.count():
        attr_label = edges.join(labels, "id").groupBy("attr").agg(F.min("label").alias("label"))
        offered = edges.join(attr_label, "attr").select("id", "label", F.lit(None).cast("string").alias("own"))
        own = labels.select("id", "label", F.col("label").alias("own"))
        merged = offered.unionByName(own).groupBy("id").agg(F.min("label").alias("label"), F.min("own").alias("own"))
        # Pointer jump: a label is itself an id, whose label may be smaller.
        hop = merged.select(F.col("id").alias("label"), F.col("label").alias("_hop"))
        merged = merged.join(hop, "label", "left").select(
            "id", F.least("label", F.coalesce("_hop", "label")).alias("label"), "own"
        )
        path = f"{work_dir}/labels/round={round_no}"
        merged.write.parquet(path)
        merged = spark.read.parquet(path)
        labels = merged.select("id", "label")
        if merged.filter(F.col("label") < F.col("own")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component_id")


def with_component_size(components: DataFrame) -> DataFrame:
    """Adds component_size: ids per component (an aggregate joined back)."""
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component_id").select("id", "component_id", "component_size")
