"""Writes the token ids of all documents to compressed files, in order of document id, and reads them back.

The files are two Parquet tables in one folder: ``frequencies`` has the count of
every token over all documents, ``blocks`` the coded ids (see ``range_coder``)
with the ids and lengths of the documents in each block. Blocks share the table
but nothing else, so each can be read on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.llm.range_coder import FrequencyTable, decode_segments, encode_block
from profilekit.llm.shared import read_documents, stored
from profilekit.llm.tokens import encoder, vocabulary
from profilekit.session import run_folder

#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 20

VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def write_token_files(docs: DataFrame, folder: str, vocabulary_text: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Writes the ids of every whole text, each followed by ``end_id`` if given, to the new ``folder``.

    Documents are in ascending order of their id, null ids first; rows that share an id
    follow each other in an order that depends on their texts alone. Null and
    empty texts have only the end id. An empty table gives files without blocks.
    """
    end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType
    head = T.StructType().add("part", T.IntegerType()).add("block", T.IntegerType()).add("n_ids", "long").add("doc_ids", T.ArrayType(id_type)).add("lengths", T.ArrayType(T.LongType()))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, block = encoder(vocabulary_text), TaskContext.get().partitionId(), 0
        doc_ids, texts, held, kind = [], [], 0, None

        def full() -> pa.RecordBatch:
            values = [[part], [block], [held], [doc_ids], [[len(t) // 4 for t in texts]], [b"".join(texts)]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], [*head.names, "ids"])

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= block_ids:
                    yield full()
                    doc_ids, texts, held, block = [], [], 0, block + 1
        if doc_ids:
            yield full()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        tokens = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts[tokens])], ["token", "n"])

    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = keyed.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    plain = stored(ordered.mapInArrow(gather, T.StructType([*head.fields, T.StructField("ids", T.BinaryType())])), "token_blocks")
    counts = plain.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(_frequency_table(spark, folder))

    @F.arrow_udf("binary")
    def code(blocks: pa.Array) -> pa.Array:
        return pa.array([encode_block(np.frombuffer(ids.as_py(), "<u4"), table.value) for ids in blocks], pa.binary())

    plain.select(*head.names, code("ids").alias("code")).write.option("compression", "none").parquet(f"{folder}/blocks")


def _frequency_table(spark: SparkSession, folder: str) -> FrequencyTable:
    """Has at most one row for each token of the vocabulary."""
    counts = spark.read.schema("token long, n long").parquet(f"{folder}/frequencies").toPandas()
    return FrequencyTable(counts["token"].to_numpy(), counts["n"].to_numpy())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    table = spark.sparkContext.broadcast(_frequency_table(spark, folder))
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    # Only the totals of the files are ordered as a whole; blocks add up within their file.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"), F.lit(0).alias("block"))
    parts = parts.select(F.col("part").alias("of"), F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("here"))
    places = places.join(parts, F.col("part") == F.col("of")).select(F.col("part").alias("_part"), F.col("block").alias("_block"), (F.col("here") + F.col("earlier")).alias("start"))
    placed = blocks.join(places, (F.col("part") == F.col("_part")) & (F.col("block") == F.col("_block"))).select("start", "doc_ids", "lengths", "code")
    schema = T.StructType().add("doc_id", blocks.schema["doc_ids"].dataType.elementType).add("start", "long").add("ids", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, code = (batch.column(c)[row] for c in range(4))
                ids = decode_segments(code.as_py(), table.value).astype("<u4").tobytes()
                ends = np.cumsum(np.asarray(lengths.as_py(), np.int64))
                starts = ends - lengths.values.to_numpy()
                texts = pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(starts + start.as_py()), texts], schema.names)

    return placed.mapInArrow(decode, schema)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token files of all documents and returns, as read from them, each document's place, length and checksum."""
    folder = run_folder(spark, "token_files")
    write_token_files(read_documents(spark, tables_dir), folder, vocabulary(VOCABULARY, tokenizer_dir), END_ID)
    read = read_token_files(spark, folder)
    return read.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
