"""Scores the quality of every document with a classifier learned from labelled ones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.shared import carried, read_documents
from profilekit.llm.subword_model import SubwordClassifier, train

#: The classifier learns from at most this many labelled documents, drawn by a hash of their ids.
TRAINING_ROWS = 3000
#: Ids are dealt to this many folds; the first is never learned from.
FOLDS = 5
THRESHOLD = 0.3


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: its id as text has a CRC-32 divisible by ``FOLDS``. Null is like an empty id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SubwordClassifier:
    """A classifier of ``labels.quality``, from at most ``rows`` documents outside the held-out fold."""
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("of"), "quality").distinct()
    drawn = known.orderBy(F.xxhash64("of"), "of", "quality").limit(rows)
    sample = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("of")).select("doc_id", "text", "quality").toPandas()
    sample = sample.sort_values(["doc_id", "quality", "text"], kind="stable")
    return train(sample["text"].tolist(), sample["quality"].tolist())


def score_quality(docs: DataFrame, model: SubwordClassifier, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (its columns) and ``score``, from its whole text alone. Null is like an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.select(carried(docs, keep), score(F.col(text_col)).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality score, the class this makes, and whether its label was held out."""
    docs = read_documents(spark, tables_dir)
    model = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
