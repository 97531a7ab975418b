"""Groups documents whose SimHash fingerprints differ in at most two bits, by multi-index hashing.

A fingerprint is cut into two segments of 32 bits. If two fingerprints differ in
at most two bits, then either their first segments differ in at most one, or
their second segments are equal. So each fingerprint looks up, in a table of
first segments, its own and those one bit away, and, in a table of second
segments, its own; whatever it meets there is compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.components import components
from profilekit.llm.fingerprints import SHINGLE_WORDS, fingerprint
from profilekit.llm.shared import carried, read_documents, stored
from profilekit.operators.filters import likely_in

MAX_BITS = 2

#: A segment value that more fingerprints share is not compared pair by pair.
CROWDED = 256


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer; null is like an empty text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def links_within_two_bits(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``u``, ``v`` between distinct fingerprints (``f``) that connect whatever lies within two bits.

    Fingerprints that meet at a crowded segment value are not paired. Each names
    the 65 values within one bit of itself; two fingerprints differ in at most
    two bits exactly if they name a common value, and all that name one are tied to
    the smallest of them.
    """
    first, second = F.shiftrightunsigned("f", 32), F.col("f").bitwiseAND(0xFFFFFFFF) + F.lit(1 << 32)
    table = stored(prints.select("f", F.explode(F.array(first, second)).alias("key")), "prints_table")
    # Of two segments one bit apart, the one without the bit looks up the other.
    flipped = [F.when(first.bitwiseAND(1 << bit) == 0, first + (1 << bit)) for bit in range(32)]
    probes = prints.select(F.col("f").alias("g"), F.explode(F.array_compact(F.array(first, second, *flipped))).alias("key"))

    full = stored(table.groupBy("key").count().filter(F.col("count") > crowded).select(F.col("key").alias("full")), "prints_crowded")
    met = probes.join(table.join(full, F.col("key") == F.col("full"), "left_anti"), "key")
    same_segment = (F.shiftrightunsigned("g", 32) == F.shiftrightunsigned("f", 32)) | (F.col("g").bitwiseAND(0xFFFFFFFF) == F.col("f").bitwiseAND(0xFFFFFFFF))
    pairs = met.filter((F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= MAX_BITS) & ((F.col("f") < F.col("g")) | ~same_segment))

    crowd = probes.join(full, F.col("key") == F.col("full"), "left_semi").select(F.col("g").alias("f")).distinct()
    named = [F.col("f"), *[F.col("f").bitwiseXOR(F.lit(bit - (1 << 64) if bit >> 63 else bit)) for bit in (1 << k for k in range(64))]]
    balls = stored(crowd.select("f", F.explode(F.array(*named)).alias("value")), "prints_balls")
    least = stored(balls.groupBy("value").agg(F.min("f").alias("low"), F.count(F.lit(1)).alias("n")).filter("n > 1").withColumnRenamed("value", "at"), "prints_least")
    tied = balls.join(least, F.col("value") == F.col("at")).filter("f <> low").select(F.col("f").alias("u"), F.col("low").alias("v"))
    return pairs.select(F.col("f").alias("u"), F.col("g").alias("v")).union(tied)


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None, crowded: int = CROWDED) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``fingerprint``, ``component_id`` and ``kept``.

    Documents are in one component if a chain of fingerprints, each within two
    bits of the next, joins them. ``component_id`` is its smallest document id;
    the row with that id stays, and of several exactly one. Null ids come last.
    Null, empty and white-space texts have fingerprint 0. An empty table gives no rows.
    """
    rows = docs.select(carried(docs, keep), F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("f"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "near_copies")
    lowest = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    prints = stored(rows.groupBy("f").agg(lowest.alias("best"), F.count(F.lit(1)).alias("n")), "near_copies_prints")
    roots = stored(components(links_within_two_bits(prints.select("f"), crowded)), "near_copies_roots")
    rooted = prints.join(roots, F.col("f") == F.col("node"), "left").select("f", "best", "n", F.coalesce("root", "f").alias("root"), F.col("root").isNotNull().alias("linked"))
    best = rooted.filter("linked").groupBy(F.col("root").alias("of_root")).agg(F.min("best").alias("least"))
    # Fingerprints that one document has to itself need no look-up.
    shared = rooted.filter("linked or n > 1").join(best, F.col("root") == F.col("of_root"), "left")
    shared = stored(shared.select(F.col("f").alias("shared"), F.coalesce("least", "best").alias("best")), "near_copies_shared")
    met = likely_in(shared, "shared")(F.col("f"))
    alone = rows.filter(~met).select("doc", F.col("f").alias("fingerprint"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = rows.filter(met).join(shared, F.col("f") == F.col("shared"), "left")
    single = F.col("shared").isNull()
    found = found.select("doc", "f", F.when(single, F.col("id")).otherwise(F.col("best.id")), single | (F.col("row") == F.col("best.row")))
    return alone.union(found)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the component of near copies it belongs to."""
    found = near_copies(read_documents(spark, tables_dir), keep=["doc_id"])
    return found.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
