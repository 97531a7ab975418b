"""Removes documents whose texts are equal but for white space.

The index is an extendible hash table on shared files. Every document has an
entry with the hash of its normalised text. Hashes that occur once need no
further look. The others are dealt to buckets by a directory that doubles, and
splits overfull buckets, until each holds a bounded number of hashes; each
bucket is a range of keys. Within a hash, texts are chained: rows join a chain
only if their bytes are equal, so two texts that share a hash stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.extendible import build_directory, slot
from profilekit.llm.shared import SPACES, carried, read_documents, stored
from profilekit.operators.filters import likely_in

BUCKET_HASHES = 50_000

DOCUMENT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS norm
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       sha256(norm) AS text_sha256
FROM d
WINDOW w AS (PARTITION BY norm ORDER BY n DESC, doc_id)
"""


def normalised(text: Column) -> Column:
    """The text without its white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_hashes: int = BUCKET_HASHES, keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the longest original text stays, then the
    smallest id (null ids last); of rows that agree in both, exactly one. Null and
    white-space texts count as empty and equal each other. An empty table gives no rows.
    """
    carry = docs.columns if keep is None else keep
    entries = docs.select(carried(docs, carry), F.col(id_col).alias("id"), F.col(text_col).alias("text"), normalised(F.col(text_col)).alias("norm"))
    entries = entries.select(
        F.monotonically_increasing_id().alias("row"), "doc", "id", "text",
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.xxhash64("norm").alias("hash"), F.sha2("norm", 256).alias("digest"),
    )
    if text_col in carry:
        entries = entries.drop("text")
    entries = stored(entries, "copies_index")
    text = F.col(f"doc.`{text_col}`") if text_col in carry else F.col("text")

    repeated = stored(entries.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash"), "copies_repeated")
    directory, bits = build_directory(repeated.withColumn("weight", F.lit(1).cast("long")), bucket_hashes)
    # Has a few slots for each bucket; once stored, its size is known and every task can have it.
    directory = stored(directory.select("slot", "bucket"), "copies_directory")

    # Texts whose hash occurs once stay where they are; only the others are shuffled.
    suspect = likely_in(repeated, "hash")(F.col("hash"))
    # Equal bytes only: the text itself is a grouping key, and copies merge before they are shuffled.
    suspects = entries.filter(suspect).select("hash", "digest", "id", "row", "n_chars", normalised(text).alias("norm"))
    suspects = suspects.join(directory, slot(F.col("hash"), bits) == F.col("slot"))
    best = F.max(F.struct("n_chars", F.bitwise_not("id").alias("id"), F.bitwise_not("row").alias("row")))
    chains = suspects.groupBy("bucket", "hash", "norm", "digest").agg(F.count(F.lit(1)).alias("size"), best.alias("best"))
    chains = stored(chains.select(F.col("digest").alias("of"), "size", F.bitwise_not("best.id").alias("best_id"), F.bitwise_not("best.row").alias("best_row")), "copies_chains")

    one = F.lit(1).cast("long")
    alone = entries.filter(~suspect).select("doc", F.col("id").alias("keep_id"), one.alias("group_size"), F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    met = entries.filter(suspect).join(chains, F.col("digest") == F.col("of"), "left")
    single = F.col("of").isNull()
    met = met.select("doc", F.when(single, F.col("id")).otherwise(F.col("best_id")), F.coalesce("size", one), single | (F.col("row") == F.col("best_row")), "digest")
    return alone.union(met)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(read_documents(spark, tables_dir), keep=["doc_id"]).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
