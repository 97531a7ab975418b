"""Packs documents into as few fixed-length training sequences as possible.

Every text is tokenised whole; only documents longer than a sequence are cut.
The plan is made from the count of each piece length (see ``packing_plan``), so
it is as small for a large corpus as for a small one. Pieces are then numbered in
order of length, and the plan says which numbers go to which sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.llm.packing_plan import Pattern, plan_sequences
from profilekit.llm.shared import read_documents, running_totals, stored
from profilekit.llm.tokens import encoder, vocabulary

SEQUENCE_TOKENS = 2048
VOCABULARY = "byte_bpe_50k.json"
END_ID = 0


def cut_pieces(docs: DataFrame, vocabulary_text: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit) and their CRC-32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary_text), np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows, at = [], []
            for k, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                # All pieces but the first are full.
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    part = ids[4 * a : 4 * b]
                    rows.append((piece, a, b - a, part, zlib.crc32(part)))
                    at.append(k)
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *map(pa.array, columns, types)], schema.names)

    schema = T.StructType().add("doc_id", docs.schema[id_col].dataType).add("piece", T.IntegerType()).add("start", "long").add("length", "long").add("ids", "binary").add("ids_crc32", "long")
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (see ``cut_pieces``) with the sequence each goes to and its ``offset`` there.

    Sequences are filled from 0 without gaps. Rows that repeat are pieces of
    their own. An empty table gives no rows.
    """
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pack_pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    places = _places(plan_sequences(counts), counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(position: pd.Series) -> pd.DataFrame:
        position = position.to_numpy()
        of = np.searchsorted(places["position"], position, "right") - 1
        found = places[of]
        sequence, slot = np.divmod(position - found["position"], found["each"])
        return pd.DataFrame({"sequence_id": found["sequence"] + sequence, "offset": found["offset"] + slot * found["length"]})

    ranked = running_totals(pieces.select("row", "length"), [F.col("length"), F.col("row")], [], "pack_ranks")
    placed = ranked.select(F.col("row").alias("of"), place("position").alias("place"))
    return pieces.join(placed, F.col("row") == F.col("of")).select(*[c for c in pieces.columns if c != "row"], "place.*")


def _places(patterns: list[Pattern], counts: np.ndarray) -> np.ndarray:
    """For runs of pieces in order of length: the first one's position, sequence and offset, and how many go to each sequence."""
    position, sequence, runs = np.cumsum(counts) - counts, 0, []
    for lengths, times in patterns:
        offset = 0
        for length, each in lengths.items():
            runs.append((position[length], sequence, offset, each, length))
            position[length] += each * times
            offset += each * length
        sequence += times
    return np.sort(np.array(runs, [(k, np.int64) for k in ("position", "sequence", "offset", "each", "length")]), order="position")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` (little-endian unsigned 32-bit) and the ids of their documents in order."""
    held = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("held"))
    joined = F.aggregate("held", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return held.select("sequence_id", joined.alias("ids"), F.col("held.doc_id").alias("doc_ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of ``docs`` goes, without its ids."""
    return pack(cut_pieces(docs, vocabulary(VOCABULARY, tokenizer_dir)).drop("ids"))


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_dir)
