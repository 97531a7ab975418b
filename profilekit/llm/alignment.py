"""Aligns the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, a text falls into groups; the tokens of
a group stand for the same bytes. Ends are merged by merge path (see
``merge_path``). Tokens of one group are linked, and how many documents link two
ids says how well they stand for each other.

Documents are handled in blocks: a block asks once for each pair of ids that it
links, so that a common pair costs a row per block and not one per document.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profilekit.llm.merge_path import common_groups
from profilekit.llm.shared import carried, read_documents, stored
from profilekit.llm.tokens import encoder, vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

#: Ids of both tokenizers are below 2 to the power of this, so that a pair of ids and the document's place fit one number.
ID_BITS = 21
_ID = (1 << ID_BITS) - 1
#: Documents whose tokens are merged at a time, and links after which a block ends.
_ROWS = 256
BLOCK_LINKS = 1 << 21

#: How byte-level vocabularies cut a text into words. Only runs of white space are ever tried again, which takes stack for each character.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Texts with more white space in a row are cut by another library, which remembers this many pieces a table.
SPACE_RUN = 100_000
MEMO_PIECES = 300_000

_SUMS = ("n_a", "n_b", "n_groups", "n_links")


def piece_model(name: str = PIECE_MODEL, folder: str | None = None) -> bytes:
    """A sentence-piece model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _byte_tokens(vocabulary_text: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, which spells each byte as a printable character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ids = json.loads(vocabulary_text)["model"]["vocab"]
    return [bytes(byte[c] for c in token) for token in sorted(ids, key=ids.get)]


def _byte_encoder(vocabulary_text: str, tokens: list[bytes]) -> Callable[[str], np.ndarray]:
    """Encodes a text by a byte-level vocabulary. Special tokens in it are text like any other.

    Where ids ascend in the order of the merges, as in published vocabularies, they are all
    that merging needs. This takes no longer for words that never came before.
    """
    import tiktoken

    merging = json.loads(vocabulary_text)["model"]
    merged = [merging["vocab"]["".join(pair).replace(" ", "")] for pair in merging["merges"]]
    general = lambda text: np.frombuffer(encoder(vocabulary_text, specials=False, memo_pieces=MEMO_PIECES)(text), "<u4")
    if merged != sorted(merged):
        return general
    ranks = {token: i for i, token in enumerate(tokens) if len(token) == 1} | {tokens[i]: i for i in merged}
    by_rank = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if len(text) > SPACE_RUN and max(map(len, re.findall(r"\s+", text)), default=0) > SPACE_RUN:
            return general(text)
        return by_rank.encode_to_numpy(text, disallowed_special=())

    return encode


class _Tokenizers:
    """Encodes texts with both tokenizers."""

    def __init__(self, vocabulary_text: str, model: bytes):
        import sentencepiece

        second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(i, second.id_to_piece(i)) for i in range(second.get_piece_size())]
        bytes_a = _byte_tokens(vocabulary_text)
        bytes_b = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.encode_a, self.encode_b = _byte_encoder(vocabulary_text, bytes_a), second.encode_as_numpy
        self.bytes_a, self.bytes_b = (pa.array(t, pa.large_binary()) for t in (bytes_a, bytes_b))
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (bytes_a, bytes_b))
        # How a token is written before another of its own kind, and as the last of its group.
        self.names_a, self.names_b = (np.array([[f"{i}{mark}" for i in range(len(t))] for mark in marks], object) for t, marks in ((bytes_a, ",|"), (bytes_b, ",;")))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many tokens each text has of both kinds, then the ids of all. A text has none unless both kinds spell a space and the text."""
        none = np.zeros(0, np.int64)
        found = [(self.encode_a(" " + text), self.encode_b(text)) if text else (none, none) for text in texts]
        n_a, n_b = (np.array([len(ids[k]) for ids in found], np.int64) for k in (0, 1))
        a, b = (np.concatenate([none, *[ids[k] for ids in found]]).astype(np.int64) for k in (0, 1))
        want = [(" " + text).encode() if text else b"" for text in texts]
        spelled = np.array(_spelled(self.bytes_a, self.sizes_a, a, n_a, want)) & _spelled(self.bytes_b, self.sizes_b, b, n_b, want)
        return n_a * spelled, n_b * spelled, a[np.repeat(spelled, n_a)], b[np.repeat(spelled, n_b)]


def _spelled(tokens: pa.Array, sizes: np.ndarray, ids: np.ndarray, n: np.ndarray, want: list[bytes]) -> list[bool]:
    """Whether the next ``n`` tokens are the bytes wanted, for each text."""
    ends = np.append(0, np.cumsum(sizes[ids]))[np.cumsum(n)].tolist()
    # An array keeps the bytes of its values one after the other.
    joined = memoryview(tokens.take(pa.array(ids)).buffers()[2] or b"")
    return [bytes(joined[start:end]) == text for start, end, text in zip([0, *ends], ends, want, strict=False)]


@functools.lru_cache(maxsize=1)
def _tokenizers(vocabulary_text: str, model: bytes) -> _Tokenizers:
    return _Tokenizers(vocabulary_text, model)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in ascending order, with the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def link_ids(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, doc_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of ids that a document links, as one number with the document's place, and the number of these links.

    Within a group each id counts once with its number of tokens, so a long run of
    equal tokens makes one pair and not one for each two of them.
    """
    (a, n_a), (b, n_b) = (_summed(group << ID_BITS | ids, np.ones(len(ids), np.int64)) for group, ids in ((group_a, a), (group_b, b)))
    partners = np.bincount(b >> ID_BITS, minlength=len(doc_of_group))
    of = a >> ID_BITS
    each = partners[of]
    left = np.repeat(np.arange(len(a)), each)
    right = np.arange(len(left)) - np.repeat(_starts(each) - _starts(partners)[of], each)
    pairs = doc_of_group[of[left]] << 2 * ID_BITS | (a[left] & _ID) << ID_BITS | b[right] & _ID
    return _summed(pairs, n_a[left] * n_b[right])


def _align(texts: list[str | None], tokenizers: _Tokenizers) -> tuple[dict[str, np.ndarray], list[str | None], np.ndarray, np.ndarray]:
    """Per text its numbers of tokens, groups and links, and its groups as text; then all links as ``link_ids`` has them."""
    n_a, n_b, a, b = tokenizers.encode(texts)
    if not len(a):
        zeros = np.zeros(len(texts), np.int64)
        return dict.fromkeys(_SUMS, zeros), [None] * len(texts), a, a
    # All texts are merged as one: each ends at a byte where both tokenizers have an end.
    group_a, group_b = common_groups(np.cumsum(tokenizers.sizes_a[a]), np.cumsum(tokenizers.sizes_b[b]))
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    doc_of_group = np.empty(len(in_a), np.int64)
    doc_of_group[group_a] = np.repeat(np.arange(len(texts)), n_a)
    per_doc = lambda x: np.bincount(doc_of_group, x, len(texts)).astype(np.int64)

    # In the text of the groups, each group has its tokens of the first kind, then those of the second.
    names = np.empty(len(a) + len(b), object)
    last = lambda group: np.append(group[1:] != group[:-1], True).astype(np.int64)
    names[np.arange(len(a)) + _starts(in_b)[group_a]] = tokenizers.names_a[last(group_a), a]
    names[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = tokenizers.names_b[last(group_b), b]
    ends = np.cumsum(n_a + n_b)
    groups = ["".join(names[start:end].tolist())[:-1] if end > start else None for start, end in zip(ends - n_a - n_b, ends, strict=True)]
    counts = {"n_a": n_a, "n_b": n_b, "n_groups": per_doc(None), "n_links": per_doc(in_a * in_b)}
    return counts, groups, *link_ids(group_a, a, group_b, b, doc_of_group)


def link_tokens(docs: DataFrame, vocabulary_text: str, model: bytes, text_col: str = "text", keep: list[str] | None = None, block_links: int = BLOCK_LINKS) -> DataFrame:
    """The links within each document, in blocks that have a list of the pairs they link.

    A row is either a document (``block``, ``doc``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups``, ``links``) or a pair of ids (``block``, ``pair``, ``at``,
    ``n``: its place in the list and the block's documents that link it). ``links``
    holds the places of the pairs and how often each is linked, compressed.
    """
    rows = docs.select(carried(docs, keep), F.col(text_col).alias("text"))
    schema = StructType().add("block", "long").add("doc", rows.schema["doc"].dataType)
    for name, kind in (*((c, "long") for c in _SUMS), ("groups", "string"), ("links", "binary"), ("n_pairs", "integer"), ("pair", "long"), ("at", "integer"), ("n", "long")):
        schema = schema.add(name, kind)
    kinds = dict.fromkeys(schema.names, pa.int64()) | {"groups": pa.string(), "links": pa.binary(), "n_pairs": pa.int32(), "at": pa.int32()}

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, block, held, size = _tokenizers(vocabulary_text, model), TaskContext.get().partitionId() << 32, [], 0

        def full() -> Iterator[pa.RecordBatch]:
            kinds["doc"] = held[0][0].type

            def batch(height: int, **columns: pa.Array) -> pa.RecordBatch:
                columns["block"] = pa.array(np.full(height, block))
                return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(height, kinds[c]) for c in schema.names], schema.names)

            pairs, places, n = np.unique(np.concatenate([keys & (1 << 2 * ID_BITS) - 1 for *_, keys, _ in held]), return_inverse=True, return_counts=True)
            yield batch(len(pairs), pair=pa.array(pairs), at=pa.array(np.arange(len(pairs), dtype=np.int32)), n=pa.array(n))
            for doc, counts, groups, keys, weights in held:
                mine, places = places[: len(keys)], places[len(keys) :]
                bounds = np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(doc) + 1))
                links = [_pack(mine[s:e], weights[s:e]) for s, e in zip(bounds, bounds[1:], strict=False)]
                yield batch(len(doc), doc=doc, groups=pa.array(groups, pa.string()), links=pa.array(links, pa.binary()), n_pairs=pa.array(np.diff(bounds).astype(np.int32)), **{c: pa.array(x) for c, x in counts.items()})

        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                part = whole.slice(at, _ROWS)
                held.append((part.column(0), *_align(part.column(1).to_pylist(), tokenizers)))
                size += len(held[-1][-1])
                if size >= block_links:
                    yield from full()
                    block, held, size = block + 1, [], 0
        if held:
            yield from full()

    return rows.mapInArrow(link, schema)


def _pack(places: np.ndarray, weights: np.ndarray) -> bytes:
    """Ascending places as their distances, which compress well, then the weights."""
    return pa.compress(np.concatenate([np.diff(places, prepend=0), weights]).astype("<i8").tobytes(), "zstd", asbytes=True)


def _unpack(links: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(pa.decompress(links, 16 * n, "zstd", asbytes=True), "<i8")
    return np.cumsum(both[:n]), both[n:]


def align(docs: DataFrame, vocabulary_text: str, model: bytes, text_col: str = "text", keep: list[str] | None = None, shown: Callable[[Column], Column] = lambda groups: groups, block_links: int = BLOCK_LINKS) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    ``groups`` lists the ids of both tokenizers, as ``a1,a2|b1;a3|b2,b3``; ``shown``
    may shorten it before it is stored. A link joins two tokens of one group, its
    count is the number of documents that link their ids. ``count_sum`` adds the
    counts of all links, ``n_best`` counts the links to the partner that the first
    token's id is linked with most, ties included.

    Null and empty texts, and those that either tokenizer does not spell as they are,
    have zeros and null ``groups``. Rows that repeat count one by one. An empty table gives no rows.
    """
    linked = link_tokens(docs, vocabulary_text, model, text_col, keep, block_links)
    linked = stored(linked.withColumn("groups", shown(F.col("groups"))), "alignment_links")
    pairs = linked.filter("pair is not null").select("block", "pair", "at", "n")
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "alignment_totals")
    first = F.shiftright("pair", ID_BITS)
    most = totals.groupBy(first.alias("of")).agg(F.max("total").alias("most"))
    # One row at most for each id of the first tokenizer, so every task can have it.
    totals = totals.join(F.broadcast(most), first == F.col("of")).select(F.col("pair").alias("of_pair"), "total", (F.col("total") == F.col("most")).alias("best"))
    counts = pairs.join(totals, F.col("pair") == F.col("of_pair")).select(F.col("block").alias("of_block"), "at", "total", "best")
    aligned = linked.filter("pair is null").select("block", "doc", *_SUMS, "groups", "links", "n_pairs")
    schema = StructType().add(aligned.schema["doc"])
    for name in (*_SUMS, "n_best", "count_sum"):
        schema = schema.add(name, "long")

    def count(docs: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros((2, counts.num_rows), np.int64)
        at = counts["at"].to_numpy()
        total[at], best[at] = counts["total"].to_numpy(), counts["best"].to_numpy()
        sums = []
        for links, n in zip(docs["links"], docs["n_pairs"].to_pylist(), strict=True):
            places, weights = _unpack(links.as_py(), n)
            sums.append((weights @ best[places], weights @ total[places]))
        n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
        return pa.table([docs["doc"], *[docs[c] for c in _SUMS], pa.array(n_best), pa.array(count_sum), docs["groups"]], [*schema.names, "groups"])

    return aligned.groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(count, StructType([*schema.fields, aligned.schema["groups"]]))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of every document align."""
    docs = read_documents(spark, tables_dir)
    digest = lambda groups: F.coalesce(F.sha2(groups, 256), F.lit(""))
    found = align(docs, vocabulary(BYTE_VOCABULARY, tokenizer_dir), piece_model(folder=tokenizer_dir), keep=["doc_id"], shown=digest)
    return found.select("doc.doc_id", *_SUMS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
