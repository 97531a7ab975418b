"""Finds secrets in texts: by the forms that keys and passwords take, and by strings that look random.

Three patterns catch assigned values, access keys and long hexadecimal strings.
Beyond them, any long run of key characters is compared under two character
Markov models, one of random strings and one of ordinary words of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.markov import RandomnessModel, count_pairs, random_strings
from profilekit.llm.shared import SPACES, WORD, carried, read_documents

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_REST_OF_WORD = re.compile(f"(?:{WORD})?")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

#: A run counts as random from this log-likelihood ratio per character.
RANDOM_RATIO = 0.5

RANDOM_STRINGS = 5000


class Span(NamedTuple):
    """A secret from ``start`` to before ``end``, in code points."""

    start: int
    kind: str
    end: int


def base_spans(text: str) -> list[Span]:
    """What the three patterns find; matches of one kind never overlap."""
    found = [Span(m.start(), "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [Span(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [Span(m.start(), "hex", m.end()) for m in HEXADECIMAL.finditer(text)]
    return found


def _apart(pattern: re.Pattern, text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Matches that overlap none of the spans."""
    ahead, reach = sorted(spans, reverse=True), 0
    for m in pattern.finditer(text):
        while ahead and ahead[-1].start < m.end():
            reach = max(reach, ahead.pop().end)
        if reach <= m.start():
            yield m


def find_secrets(text: str | None, model: RandomnessModel, least: float = RANDOM_RATIO) -> list[Span]:
    """All spans by start, then kind. Runs that a pattern has caught already are not listed again as random."""
    text = text or ""
    found = base_spans(text)
    found += [Span(m.start(), "random", m.end()) for m in _apart(CANDIDATE, text, found) if model.ratio(m[0]) >= least]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def ordinary_text(text: str) -> Iterator[str]:
    """The text without the words that hold, or touch, what the patterns catch."""
    at = 0
    for span in sorted(base_spans(text)):
        if span.end > at:
            yield text[at : max(at, 1 + max(text.rfind(c, at, span.start) for c in SPACES))]
            at = _REST_OF_WORD.match(text, span.end).end()
    yield text[at:]


def learn_randomness(docs: DataFrame, text_col: str = "text") -> RandomnessModel:
    """The two models, the ordinary one from the words of all documents. Without documents, all ordinary strings are equally likely."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = count_pairs([])
        for batch in batches:
            pairs += count_pairs(part for text in batch.column(0) if text.is_valid for part in ordinary_text(text.as_py()))
        places = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(pairs.flat[places])], ["place", "n"])

    # At most one row for each pair of characters.
    found = docs.select(F.col(text_col)).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    pairs = count_pairs([])
    for place, n in found:
        pairs.flat[place] = n
    return RandomnessModel(random_strings(RANDOM_STRINGS), pairs)


def secrets(docs: DataFrame, model: RandomnessModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (its columns) and ``spans`` (``kind``, ``start``, ``end``) of its whole text. Null texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_secrets(text.as_py(), model)] for text in texts], kind)

    return docs.select(carried(docs, keep), spans(F.col(text_col)).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many secrets of each form it holds, and where."""
    docs = read_documents(spark, tables_dir)
    found = secrets(docs, learn_randomness(docs), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc.doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"), count("random"))
