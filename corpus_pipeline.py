"""Turns a table of documents into packed training sequences.

Good documents are kept, copies and near copies removed, the sources mixed to
their weights, and what the mix takes is packed. Every stage is written as a
table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.exact_dedup import exact_copies
from profilekit.llm.mixing import mix, word_count
from profilekit.llm.near_dedup import near_copies
from profilekit.llm.packing import pack_documents
from profilekit.llm.quality_model import THRESHOLD, learn_quality, score_quality
from profilekit.llm.shared import addressed, read_documents, stored
from profilekit.operators.filters import likely_in


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).filter(F.col("score") >= THRESHOLD).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_copies(docs).filter("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    docs = addressed(docs)
    # Only where the copies are is stored, and only what may be one of them is shuffled.
    copies = stored(near_copies(docs, keep=["address"]).filter("not kept").select("doc.address"), "near_copies_dropped")
    suspect = likely_in(copies, "address")(F.col("address"))
    met = docs.filter(suspect).join(copies, "address", "left_anti").select(docs.columns)
    return docs.filter(~suspect).union(met).drop("address")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, from never to three times."""
    mixed = mix(docs, word_count(F.col("text"))).filter("times > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
