"""Finds the documents that match queries best, by BM25 scores in whole numbers.

An index of bit-sliced signatures (see ``signatures``) gives every document an upper
bound of its score for every query. The best bounds of a query are scored exactly first;
the last of these scores is one that the result needs at least. Then every document
whose bound does not exclude it is scored exactly, so nothing is missed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profilekit.llm.shared import read_documents, running_totals, stored
from profilekit.llm.signatures import LEVELS, build_slices, elements, hash_functions, may_hold, signature_bits
from profilekit.operators.filters import likely_in

BEST = 10
#: Queries that are compared with the index at a time.
QUERIES_AT_ONCE = 500
#: A block of the index ends when its signatures have this many bits. Its documents have up to 1.5 times as many terms as each other.
BLOCK_BITS = 1 << 24
_GROWTH = 1.5
#: The first documents scored for a query are this many times as many as it returns, as some owe their bound to bits set wrongly.
FIRST_EACH = 4
#: Documents whose bounds are worked out at a time.
_DOCS = 1024

#: Terms are made of ASCII letters and digits and of all other characters beyond ASCII; A to Z count as lower case.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(terms, documents: int, all_terms: int):
    """100 for a document of mean length, less for shorter ones."""
    return 25 + 75 * terms * documents // all_terms


def _key(id_col: str, text_col: str) -> Column:
    """Names a row by what it says, so that it can be found again in another read of the table."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bits: int = BLOCK_BITS) -> DataFrame:
    """Blocks of signatures: ``keys`` and ``lengths`` (terms) of the documents, ``hashes``, ``bits`` and ``slices``. Documents without terms are in none."""
    hashes = hash_functions(docs.count())
    bits = lambda size: signature_bits(_GROWTH**size, hashes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks = defaultdict(list)

        def full(size: int) -> pa.RecordBatch:
            keys, lengths, found = zip(*open_blocks.pop(size), strict=True)
            slices = build_slices(found, bits(size), hashes)
            return pa.RecordBatch.from_pydict({"keys": [keys], "lengths": [lengths], "hashes": [hashes], "bits": [len(slices)], "slices": [slices.tobytes()]}, schema=kind)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms = split_terms(text.as_py())
                if terms:
                    counts = Counter(terms)
                    names = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))
                    found = elements(names, np.fromiter(counts.values(), np.int64, len(counts)))
                    size = math.ceil(math.log(len(found), _GROWTH))
                    open_blocks[size].append((key, len(terms), found))
                    if len(open_blocks[size]) * bits(size) >= block_bits:
                        yield full(size)
        for size in list(open_blocks):
            yield full(size)

    kind = pa.schema([("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("hashes", pa.int32()), ("bits", pa.int32()), ("slices", pa.binary())])
    return docs.select(_key(id_col, text_col), text_col).mapInArrow(index, "keys array<long>, lengths array<long>, hashes int, bits int, slices binary")


def document_frequencies(docs: DataFrame, wanted: frozenset[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How many documents hold each of the ``wanted`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(wanted.intersection(split_terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    counted = docs.select(text_col).mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r["term"]): r["n"] for r in counted.collect()}  # at most one row for each wanted term


class Queries:
    """A bounded number of queries with the weights of their terms."""

    def __init__(self, queries: list[Counter], frequencies: dict[bytes, int], documents: int, all_terms: int):
        self.documents, self.all_terms = documents, all_terms
        weight = {term: term_weight(documents, n) for term, n in frequencies.items()}
        # Terms that no document holds add nothing.
        self.queries = [{t: n * weight[t] for t, n in query.items() if t in weight} for query in queries]
        terms = sorted(weight)
        place = {t: k for k, t in enumerate(terms)}
        self.terms = np.array([xxhash.xxh64_intdigest(t) for t in terms], np.uint64)
        self.weights = np.zeros((len(queries), len(terms)), np.float32)
        for k, query in enumerate(self.queries):
            for term, w in query.items():
                self.weights[k, place[term]] = w

    def bounds(self, slices: np.ndarray, lengths: np.ndarray, hashes: int) -> Iterator[tuple[int, np.ndarray]]:
        """Upper bounds of the scores for some documents at a time: the first one's place, and a row for each query."""
        factor = 8.0 * length_factor(lengths, self.documents, self.all_terms)
        # The most that a term can add whose frequency stays below the next level.
        most = [1e9 * f / (1000 * f + factor) for f in LEVELS[1:] - 1] + [np.full(len(lengths), 1e6)]
        for at in range(0, len(lengths), _DOCS):
            here, total = slice(at, at + _DOCS), 0.0
            part = np.ascontiguousarray(slices[:, at // 8 : (at + _DOCS) // 8])
            terms, held, below = np.arange(len(self.terms)), 255, 0.0
            for level, add in enumerate(most):
                held = may_hold(part, self.terms[terms], level, hashes) & held
                some = held.any(1)
                terms, held = terms[some], held[some]
                if not len(terms):
                    break
                marks = np.unpackbits(held, axis=1, count=len(add[here])).astype(np.float32)
                total = total + (self.weights[:, terms] @ marks) * (add[here] - below)
                below = add[here]
            # Sums are rounded to about seven digits.
            yield at, np.broadcast_to(total * (1 + 1e-5), (len(self.weights), len(add[here])))

    def score(self, terms: list[bytes], query: int) -> int:
        factor, counts = 8 * length_factor(len(terms), self.documents, self.all_terms), Counter(t for t in terms if t in self.queries[query])
        return sum(self.queries[query][t] * (1_000_000_000 * n // (1000 * n + factor)) for t, n in counts.items())


def best_bounds(index: DataFrame, queries: Queries, best: int) -> DataFrame:
    """``query``, ``key``: the documents with the ``best`` highest bounds of each query, at least."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, keys = np.zeros((2, len(queries.weights), 0))
        keys = keys.astype(np.int64)
        for block in _blocks(batches):
            for at, bounds in queries.bounds(*block[1:]):
                top = np.concatenate([top, bounds], axis=1)
                keys = np.concatenate([keys, np.broadcast_to(block[0][at : at + bounds.shape[1]], bounds.shape)], axis=1)
                kept = np.argsort(-top, axis=1, kind="stable")[:, :best]
                top, keys = np.take_along_axis(top, kept, 1), np.take_along_axis(keys, kept, 1)
        query, place = np.nonzero(top > 0)
        yield _pairs(query, keys[query, place], top[query, place])

    found = index.mapInArrow(find, "query int, key long, bound double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "key")))
    return ranked.filter(F.col("rank") <= best).select("query", "key")


def not_excluded(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """``query``, ``key``: every document whose bound reaches what its query's result needs at least."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for at, bounds in queries.bounds(*block[1:]):
                query, place = np.nonzero(bounds >= least[:, None])
                yield _pairs(query, block[0][at + place], bounds[query, place])

    return index.mapInArrow(find, "query int, key long, bound double").select("query", "key")


def _pairs(query: np.ndarray, key: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(key), pa.array(bound)], ["query", "key", "bound"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Keys, slices, lengths and the number of hash functions of each block."""
    for batch in batches:
        for row in range(batch.num_rows):
            keys, lengths, hashes, bits, slices = (batch.column(c)[row] for c in ("keys", "lengths", "hashes", "bits", "slices"))
            yield keys.values.to_numpy(), np.frombuffer(slices.as_buffer(), np.uint8).reshape(bits.as_py(), -1), lengths.values.to_numpy(), hashes.as_py()


def score_exactly(docs: DataFrame, wanted: DataFrame, queries: Queries, best: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``query``, ``rank``, ``doc_id``, ``score``: the ``best`` of the ``wanted`` documents (``query``, ``key``) of each query."""
    wanted = stored(wanted.groupBy(F.col("key").alias("of")).agg(F.collect_set("query").alias("queries")), "search_wanted")
    # Only documents that some query wants are shuffled.
    rows = docs.select(_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.filter(likely_in(wanted, "of")(F.col("key"))).join(wanted, F.col("key") == F.col("of")).select("id", "text", "queries")
    schema = StructType().add("query", "integer").add("doc_id", docs.schema[id_col].dataType).add("score", "long")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, (text, asked) in enumerate(zip(batch.column(1), batch.column(2).to_pylist(), strict=True)):
                terms = split_terms(text.as_py())
                found += [(q, at, s) for q in asked if (s := queries.score(terms, q)) > 0]
            query, at, scores = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), batch.column(0).take(pa.array(at)), pa.array(scores)], schema.names)

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = rows.mapInArrow(score, schema).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= best).select("query", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bits: int = BLOCK_BITS, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Only scores above 0 count; equal ones are ranked by document id, null last.
    Null and empty texts have no terms, so such items find nothing and such
    documents are not found. Documents that repeat are found once each; items that
    repeat in id and text are one item. Without documents or items there are no rows.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    items = stored(running_totals(items, [F.col("item_id"), F.col("text")], [], "search_order"), "search_items")
    result = spark.createDataFrame([], StructType().add("item_id", items.schema["item_id"].dataType).add("rank", "integer").add("doc_id", docs.schema[id_col].dataType).add("score", "long"))
    index = stored(build_index(docs, id_col, text_col, block_bits), "search_index")
    documents, all_terms = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    for start in range(0, items.count() if documents else 0, at_once):
        mine = items.filter(F.col("position").between(start, start + at_once - 1)).withColumn("query", (F.col("position") - start).cast("int"))
        texts = mine.orderBy("query").select("text").collect()  # at_once rows at most
        terms = [Counter(split_terms(r["text"])) for r in texts]
        queries = Queries(terms, document_frequencies(docs, frozenset().union(*terms), text_col), documents, all_terms)
        first = score_exactly(docs, best_bounds(index, queries, FIRST_EACH * best), queries, best, id_col, text_col)
        least = np.ones(len(terms))
        for query, score in first.filter(F.col("rank") == best).select("query", "score").collect():
            least[query] = score
        found = score_exactly(docs, not_excluded(index, queries, least), queries, best, id_col, text_col)
        result = result.union(stored(found.join(mine, "query").select("item_id", "rank", "doc_id", "score"), "search_found"))
    return result


def document_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
