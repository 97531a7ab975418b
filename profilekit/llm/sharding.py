"""Deals documents into shards of bounded size by extendible hashing of their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.extendible import build_directory, slot, split_further
from profilekit.llm.shared import carried, read_documents, running_totals, stored

SHARD_BYTES = 64 * 1024 * 1024


def shard(docs: DataFrame, shard_bytes: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``bytes``, ``shard``, ``depth``.

    ``shard`` is the hash prefix all its documents share, so a document's shard
    can be found from its id alone. No shard holds more than ``shard_bytes`` of
    UTF-8 text. Where splitting cannot help (a document above the limit, one id
    on very many rows), the bucket holds one hash and continues in numbered pages
    that each fit; a single document above the limit has a page to itself.

    Null texts count no bytes; null ids share one hash; an empty table gives no rows.
    """
    rows = docs.select(
        carried(docs, keep),
        F.xxhash64(F.col(id_col)).alias("hash"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "shard_rows")
    directory, bits = build_directory(rows.select("hash", F.col("bytes").alias("weight")), shard_bytes)
    directory = stored(directory, "shard_directory")
    narrow = rows.select("row", "hash", "bytes", slot(F.col("hash"), bits).alias("slot")).join(directory, "slot")
    full = narrow.filter(~F.col("fits")).select("row", "hash", "bytes")
    deeper = stored(split_further(full.select("hash", F.col("bytes").alias("weight")), bits, shard_bytes), "shard_deeper")
    columns = ["row", "hash", "bytes", "depth", "bucket", "fits"]
    narrow = narrow.filter("fits").select(columns).union(full.join(deeper, "hash").select(columns))
    # Pages of a bucket that no further bit makes small enough: its rows are laid end to end and cut every
    # shard_bytes; the row across a cut has a page of its own.
    over = running_totals(narrow.filter(~F.col("fits")).select("row", "bucket", "depth", "hash", "bytes"), [F.col("bucket"), F.col("hash"), F.col("row")], ["bytes"], "shard_pages")
    page = F.floor(F.col("bytes_before") / shard_bytes)
    across = F.col("bytes_before") + F.col("bytes") > (page + 1) * shard_bytes
    over = over.select("row", F.concat("bucket", F.lit("-"), page.cast("string"), F.when(across, F.lit("+")).otherwise(F.lit(""))).alias("shard"), "depth")
    placed = narrow.filter("fits").select("row", F.col("bucket").alias("shard"), "depth").union(over)
    return rows.select("row", "doc", "bytes").join(placed, "row").drop("row")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the shard it goes to: ``doc_id``, ``bytes``, ``shard``, ``depth``."""
    return shard(read_documents(spark, tables_dir), keep=["doc_id"]).select("doc.doc_id", "bytes", "shard", "depth")
