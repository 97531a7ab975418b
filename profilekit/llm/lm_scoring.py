"""Scores documents by cross-entropy difference: how much better a language model of wanted texts predicts them than one of the whole corpus.

Both models are word bigram models counted over all their documents, with one
vocabulary and the same smoothing; the background's counts are scaled to the size
of the target's.

Words and pairs are counted exactly, in tables that grow with the corpus. Documents
are handled in blocks: a block asks once for each word and pair it holds, so that a
common one counts once per block and not once per document. What it asks for travels
in packed rows, one for each part of all words or pairs.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from profilekit.llm.ngram_model import losses, pair_keys, split_words, word_keys
from profilekit.llm.shared import addressed, carried, read_documents, stored

#: The models know the words that occur this often in the target texts; all others count as one unknown word.
LEAST_USES = 2

#: A block ends after the document that brings it to this many words.
BLOCK_WORDS = 1 << 21
_ROWS = 256

#: All words, and all keys of words and pairs, are counted in at least so many parts.
PARTS = 1024


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes, after how many bytes each takes. Bytes of one weight stand together, as high ones are mostly zero."""
    kind = np.min_scalar_type(numbers.max(initial=0))
    return bytes([kind.itemsize]) + zlib.compress(numbers.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{data[0]}").ravel().astype(np.int64)


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All items, and the number of items of each list."""
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)


def _by_part(parts: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that brings the items of each part together, and where in it each part lies."""
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    return order, [(int(part), slice(a, b)) for part, a, b in zip(found, starts, [*starts[1:], len(parts)], strict=True)]


def _shared(rows: pa.Table, sizes: list[int]) -> list[tuple[int, int, slice]]:
    """Block and part of each row, and the place of its items among those of all rows."""
    ends = np.cumsum([0, *sizes])
    return [(of, part, slice(a, b)) for of, part, a, b in zip(rows["block"].to_pylist(), rows["part"].to_pylist(), ends, ends[1:], strict=False)]


def cut_blocks(docs: DataFrame) -> DataFrame:
    """Documents (``doc``, ``text``, ``in_target``) in blocks, as numbers into a list of words that each block has of its own.

    A row is either a document (``block``, ``doc``, ``in_target``, ``ids``) or those
    words of a block that fall into one part of all words (``block``, ``part``,
    ``words``, ``uses``: how often the block's target texts have each). The numbers
    follow the parts, and within a part the order of its words.
    """
    schema = StructType().add("doc", docs.schema["doc"].dataType).add("in_target", "boolean").add("ids", ArrayType(IntegerType()))
    for name, kind in (("block", "long"), ("part", "integer"), ("words", "binary"), ("uses", "binary")):
        schema = schema.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        numbers, held, size = defaultdict(count().__next__), [], 0

        def rows(height: int, **columns: pa.Array) -> pa.RecordBatch:
            kinds = {"doc": doc_type, "in_target": pa.bool_(), "ids": pa.list_(pa.int32()), "block": pa.int64(), "part": pa.int32(), "words": pa.binary(), "uses": pa.binary()}
            columns["block"] = pa.array(np.full(height, block))
            return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(height, kind) for c, kind in kinds.items()], list(kinds))

        def whole() -> Iterator[pa.RecordBatch]:
            words = list(numbers)
            order, parts = _by_part(np.fromiter((zlib.crc32(w) % PARTS for w in words), np.int32, len(words)))
            places = np.empty(len(words), np.int32)
            places[order] = np.arange(len(words), dtype=np.int32)
            uses = np.zeros(len(words), np.int64)
            for docs, in_target, ids, sizes in held:
                ids = places[ids]
                uses += np.bincount(ids[np.repeat(in_target.to_numpy(zero_copy_only=False).astype(bool), sizes)], minlength=len(words))
                ends = np.cumsum([0, *sizes]).astype(np.int32)
                yield rows(len(docs), doc=docs, in_target=in_target, ids=pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
            if words:
                texts = [zlib.compress(b" ".join([words[i] for i in order[at]]), 1) for _, at in parts]
                yield rows(len(parts), part=pa.array([part for part, _ in parts], pa.int32()), words=pa.array(texts, pa.binary()), uses=pa.array([_packed(uses[at]) for _, at in parts], pa.binary()))

        for batch in batches:
            doc_type = batch.column("doc").type
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                found = [split_words(text.as_py()) for text in part.column("text")]
                sizes = [len(words) for words in found]
                ids = np.fromiter((numbers[w] for words in found for w in words), np.int32, sum(sizes))
                held.append((part.column("doc"), part.column("in_target"), ids, sizes))
                # Documents without words take room too.
                size += sum(sizes) + len(sizes)
                if size >= BLOCK_WORDS:
                    yield from whole()
                    block, numbers, held, size = block + 1, defaultdict(count().__next__), [], 0
        if held:
            yield from whole()

    return docs.select("doc", "text", "in_target").mapInArrow(cut, schema)


def number_words(blocks: DataFrame, least: int = LEAST_USES) -> DataFrame:
    """For each block and part, the numbers (``counts``) of its words, in their order; and ``known``, how many words the part knows, once for each part.

    Words that the target has at least ``least`` times have numbers of their own, from
    1; all others share 0, the unknown word.
    """

    def number(rows: pa.Table) -> pa.Table:
        texts = [zlib.decompress(words).split(b" ") for words in rows["words"].to_pylist()]
        places = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
        known = np.bincount(places, np.concatenate([_unpacked(uses) for uses in rows["uses"].to_pylist()])) >= least
        numbers = np.where(known, np.cumsum(known) * PARTS - PARTS + 1 + rows["part"][0].as_py(), 0)[places]
        found = [(of, part, _packed(numbers[at])) for of, part, at in _shared(rows, [len(words) for words in texts])]
        of, part, counts = zip(*found, strict=True)
        return pa.table([pa.array(of, pa.int64()), pa.array(part, pa.int32()), pa.array(counts, pa.binary()), pa.array([int(known.sum())] + [0] * (len(of) - 1), pa.int64())], ["block", "part", "counts", "known"])

    words = blocks.filter("part is not null").select("block", "part", "words", "uses")
    return words.groupBy("part").applyInArrow(number, "block long, part int, counts binary, known long")


def _in_order(rows: pa.Table, column: str) -> np.ndarray:
    """All items of the packed ``column``, by part."""
    rows = rows.sort_by("part")
    return np.concatenate([np.zeros(0, np.int64), *map(_unpacked, rows[column].to_pylist())])


def _uses(docs: pa.Table, numbers: pa.Table) -> tuple[np.ndarray, ...]:
    """A block's words and pairs: the distinct keys in order, how often the block and its target texts have each, the place of every use's key, which words come first in their document, and the size of each document.

    The uses are those of all words, then of the pair that each makes with the one
    before it; a first word makes none.
    """
    ids, sizes = _flat(docs["ids"].combine_chunks())
    ids = _in_order(numbers, "counts")[ids]
    first = np.zeros(len(ids), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    keys, places = np.unique(np.concatenate([word_keys(ids), pair_keys(ids)[~first[1:]]]), return_inverse=True)
    wanted = np.repeat(docs["in_target"].to_numpy().astype(bool), sizes)
    wanted = np.concatenate([wanted, wanted[~first]])
    return keys, np.bincount(places, minlength=len(keys)), np.bincount(places[wanted], minlength=len(keys)), places, first, sizes


def _key_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key. Pairs that share a word are spread over all parts."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts


def count_pairs(docs: DataFrame, numbers: DataFrame, parts: int) -> DataFrame:
    """For each block and part of all keys: how much more often the whole corpus (``counts``) and its target texts (``wanted``) have each word and pair of the block than the block itself."""

    def uses(docs: pa.Table, numbers: pa.Table) -> pa.Table:
        keys, n, n_target, *_ = _uses(docs, numbers)
        order, found = _by_part(_key_parts(keys, parts))
        keys, n, n_target = keys[order], n[order], n_target[order]
        # Keys ascend within a part, so the steps between their upper halves are small.
        upper = lambda at: np.diff(keys[at] >> 32, prepend=-1)
        columns = [[_packed(x) for x in (upper(at), keys[at] & 0xFFFFFFFF, n[at], n_target[at])] for _, at in found]
        binary = [pa.array([c[i] for c in columns], pa.binary()) for i in range(4)]
        block = docs["block"][0].as_py()
        return pa.table([pa.array([block] * len(found), pa.int64()), pa.array([part for part, _ in found], pa.int32()), *binary], ["block", "part", "upper", "lower", "n", "n_target"])

    def total(rows: pa.Table) -> pa.Table:
        upper = [np.cumsum(_unpacked(x)) - 1 for x in rows["upper"].to_pylist()]
        keys = np.concatenate(upper) << 32 | np.concatenate([_unpacked(x) for x in rows["lower"].to_pylist()])
        places = np.unique(keys, return_inverse=True)[1]
        columns = []
        for name in ("n", "n_target"):
            here = np.concatenate([_unpacked(x) for x in rows[name].to_pylist()])
            columns.append(np.bincount(places, here).astype(np.int64)[places] - here)
        found = [(of, part, *[_packed(c[at]) for c in columns]) for of, part, at in _shared(rows, [len(x) for x in upper])]
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["block", "part", "counts", "wanted"])

    found = docs.groupBy("block").cogroup(numbers.groupBy("block")).applyInArrow(uses, "block long, part int, upper binary, lower binary, n binary, n_target binary")
    return found.groupBy("part").applyInArrow(total, "block long, part int, counts binary, wanted binary")


def score_by_difference(docs: DataFrame, text_col: str = "text", target_col: str = "in_target", keep: list[str] | None = None, least: int = LEAST_USES) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``n_words``, the mean loss per word under each model, and ``difference``.

    The target's model is learned from the documents where ``target_col`` is true,
    the background's from all. The lower the difference, the more a text is like the
    target. Null, empty and white-space texts have no words, and zero in every column.
    """
    rows = docs.select(carried(docs, keep), F.col(text_col).alias("text"), F.coalesce(F.col(target_col), F.lit(False)).alias("in_target"))
    blocks = stored(cut_blocks(rows), "lm_blocks")
    docs = blocks.filter("part is null").select("block", "doc", "in_target", "ids")
    words = F.size("ids").cast("long")
    total, in_target = (x or 0 for x in docs.agg(F.sum(words), F.sum(F.when(F.col("in_target"), words))).first())
    scale = in_target / total if total else 1.0
    numbers = stored(number_words(blocks, least), "lm_numbers")
    known = (numbers.agg(F.sum("known")).first()[0] or 0) + 1
    numbers = numbers.select("block", "part", "counts")
    parts = max(PARTS, total // BLOCK_WORDS)

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        of_pairs = found["wanted"].is_valid()
        counts = found.filter(of_pairs)
        keys, n, n_target, places, first, sizes = _uses(docs, found.filter(pc.invert(of_pairs)))
        order, _ = _by_part(_key_parts(keys, parts))
        n[order] += _in_order(counts, "counts")
        n_target[order] += _in_order(counts, "wanted")
        word = places[: len(first)]
        pair = np.zeros(len(first), np.int64)
        pair[~first] = places[len(first) :]
        loss = lambda n: losses(n[word], n[np.roll(word, 1)], n[pair], first, in_target, known)
        of = np.repeat(np.arange(len(sizes)), sizes)
        mean = lambda x: pa.array(np.bincount(of, x, len(sizes)) / np.maximum(sizes, 1))
        a, b = loss(n_target), loss(n * scale)
        return pa.table([docs["doc"], pa.array(sizes.astype(np.int64)), mean(a), mean(b), mean(a - b)], ["doc", "n_words", "target_loss", "background_loss", "difference"])

    schema = StructType([docs.schema["doc"]]).add("n_words", "long").add("target_loss", "double").add("background_loss", "double").add("difference", "double")
    found = numbers.withColumn("wanted", F.lit(None).cast("binary")).union(count_pairs(docs, numbers, parts))
    return docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, schema)


def mark_target(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The stored documents with ``in_target``: whether their label says that they are of good quality.

    The labels are joined to the ids alone. What comes back to the texts is one bit
    for each document, by its place in the stored table, so no text is shuffled.
    """
    file, row = F.col("address.file"), F.col("address.row")
    docs = addressed(docs)
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("of")).distinct()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), row.bitwiseAND(63).cast("int"))
    marks = docs.select("doc_id", "address").join(good, F.col("doc_id") == F.col("of"))
    marks = marks.groupBy(file.alias("file"), F.shiftright(row, 6).alias("rows")).agg(F.bit_or(bit).alias("bits"))
    marked = docs.join(F.broadcast(marks), (file == F.col("file")) & (F.shiftright(row, 6) == F.col("rows")), "left")
    return marked.select("doc_id", "text", (F.coalesce("bits", F.lit(0)).bitwiseAND(bit) != 0).alias("in_target"))


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much more it is like those labelled good than like the corpus as a whole."""
    docs = mark_target(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_by_difference(docs, keep=["doc_id"]).select("doc.doc_id", "n_words", "target_loss", "background_loss", "difference")
