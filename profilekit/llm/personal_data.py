"""Finds personal data in texts: by the forms it takes, and by the words it stands between.

Patterns catch email addresses, IP addresses, payment cards and phone numbers.
These are the seeds of a bootstrap: the two words before a seed, and the two after it,
are a context, and other strings with several digits may stand in the same one. Contexts
and strings form a graph. A context is as good as the share of its occurrences in the
corpus that hold an identifier, and a string is likely to be one if its contexts are
good; each is worked out from the other a few times. Strings in good contexts are then
reported as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.shared import carried, read_documents, stored

# Runs are only looked at from their first character, so that a long one takes no longer than its length.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "context")
BASE_KINDS = KINDS[:4]

#: What may be an identifier beside the base kinds: a word with this many digits, without the punctuation around it.
CANDIDATE = re.compile(r"\w(?:\S*\w)?")
CANDIDATE_DIGITS = 4

#: A context needs this many different seeds, and this share of all places where a seed has a context. So there are at most
#: ``1 / LEAST_SHARE`` contexts, whatever the size of the corpus.
LEAST_SEEDS = 3
LEAST_SHARE = 1 / 50_000
#: A good context holds an identifier in this share of its occurrences.
GOOD = 0.5
ROUNDS = 3

#: Side of the identifier and the two words there, in lower case.
Context = tuple[str, str, str]


class Span(NamedTuple):
    """Personal data from ``start`` to before ``end``, in code points."""

    start: int
    kind: str
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the four patterns find, by start; matches of one kind never overlap."""
    found, end = [], 0
    for m in EMAIL_HOST.finditer(text) if "@" in text else ():
        name = text[end : m.start()]
        start = end + len(name.rstrip(EMAIL_NAME_CHARS))
        if start < m.start():
            end = m.end()
            found.append(Span(start, "email", end))
    found += [Span(m.start(), "ip", m.end()) for m in IP_ADDRESS.finditer(text) if all(len(p) < 4 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split(".")))]
    found += [Span(m.start(), "card", m.end()) for m in CARD.finditer(text) if 14 <= len(d := _NO_DIGIT.sub("", m[0])) <= 19 and passes_luhn(d)]
    found += [Span(m.start(), "phone", m.end()) for m in PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return _sorted(found)


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


class _Words:
    """The words of a text in lower case, with what the patterns catch as one word, None, for each run of overlapping spans."""

    def __init__(self, text: str, spans: list[Span]):
        self.text, self.words, self.gaps, self.seeds, at = text, [], [], {}, 0
        for span in [*spans, Span(len(text), "", len(text))]:
            if span.start >= at:
                self.gaps.append((len(self.words), at, span.start))
                self.words += text[at : span.start].lower().split()
                if span.kind:
                    self.seeds[len(self.words)] = text[span.start : span.end].lower()
                    self.words.append(None)
            at = max(at, span.end)

    def contexts(self, place: int) -> Iterator[Context]:
        for side, at in (("before", place - 2), ("after", place + 1)):
            words = self.words[at : at + 2] if at >= 0 else ()
            if len(words) == 2 and None not in words:
                yield side, *words

    def candidates(self) -> Iterator[tuple[int, str]]:
        """Places of words that may be identifiers, and these without the punctuation around them."""
        for place, word in enumerate(self.words):
            if word and sum(map(word.count, "0123456789")) >= CANDIDATE_DIGITS and (m := CANDIDATE.search(word)):
                yield place, m[0]

    def span(self, place: int) -> Span:
        """Where the candidate at a place is in the text."""
        first, start, end = max(g for g in self.gaps if g[0] <= place and g[1] < g[2])
        word = [m for m in re.finditer(r"\S+", self.text[start:end])][place - first]
        inner = CANDIDATE.search(word[0])
        return Span(start + word.start() + inner.start(), "context", start + word.start() + inner.end())


def find_personal_data(text: str | None, good: frozenset[Context]) -> list[Span]:
    """All spans by start, then kind."""
    text = text or ""
    found = base_spans(text)
    if good:
        words = _Words(text, found)
        found += [words.span(place) for place, _ in words.candidates() if not good.isdisjoint(words.contexts(place))]
    return _sorted(found)


def context_graph(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``context``, ``instance``, ``seed``, ``n``: how often each string that is or may be an identifier stands in each context."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).drop_null().to_pylist():
                words = _Words(text, base_spans(text))
                found.update((context, seed, True) for place, seed in words.seeds.items() for context in words.contexts(place))
                found.update((context, word, False) for place, word in words.candidates() for context in words.contexts(place))
            contexts, instances, seeds = zip(*found, strict=True) if found else ((), (), ())
            context = pa.StructArray.from_arrays([pa.array([c[k] for c in contexts], pa.string()) for k in range(3)], ["side", "first", "second"])
            yield pa.RecordBatch.from_arrays([context, pa.array(instances, pa.string()), pa.array(seeds, pa.bool_()), pa.array(found.values(), pa.int64())], ["context", "instance", "seed", "n"])

    found = docs.select(text_col).mapInArrow(edges, "context struct<side: string, first: string, second: string>, instance string, seed boolean, n long")
    return found.groupBy("context", "instance", "seed").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame, wanted: frozenset[tuple[str, str]], text_col: str = "text") -> DataFrame:
    """``first``, ``second``, ``total``: how often the ``wanted`` pairs of words occur at all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0).drop_null().to_pylist():
                words = _Words(text, base_spans(text)).words
                found.update(filter(wanted.__contains__, zip(words, words[1:], strict=False)))
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.string()) for k in (0, 1)] + [pa.array(found.values(), pa.int64())], ["first", "second", "total"])

    return docs.select(text_col).mapInArrow(count, "first string, second string, total long").groupBy("first", "second").agg(F.sum("total").alias("total"))


def score_contexts(edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``context`` and ``score``, the likely share of its occurrences that hold an identifier. ``edges`` also has the ``total`` of its context."""
    sure = F.col("seed").cast("double")
    rate = lambda held: F.least(F.lit(1.0), F.sum(F.col("n") * held) / F.first("total"))
    scores = edges.groupBy("context").agg(rate(sure).alias("score"))
    for _ in range(rounds):
        scores = stored(scores, "contexts_scored").withColumnRenamed("context", "of")
        # A string is no identifier only if each of its contexts holds something else there.
        doubt = edges.filter("not seed").join(F.broadcast(scores), F.col("context") == F.col("of"))
        doubt = doubt.groupBy(F.col("instance").alias("named")).agg(F.product(1 - F.col("score")).alias("doubt"))
        likely = edges.join(doubt, (F.col("instance") == F.col("named")) & ~F.col("seed"), "left")
        scores = likely.groupBy("context").agg(rate(F.when(F.col("seed"), 1.0).otherwise(1 - F.col("doubt"))).alias("score"))
    return scores


def learn_contexts(docs: DataFrame, text_col: str = "text", least_seeds: int = LEAST_SEEDS, least_share: float = LEAST_SHARE, good: float = GOOD) -> frozenset[Context]:
    """The contexts that mostly hold identifiers, in all documents. Without seeds there are none."""
    edges = stored(context_graph(docs, text_col), "contexts_edges")
    seeds = edges.filter("seed")
    mentions = seeds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = seeds.groupBy("context").agg(F.count("*").alias("seeds"), F.sum("n").alias("held"))
    known = stored(known.filter((F.col("seeds") >= least_seeds) & (F.col("held") >= least_share * mentions)).select("context"), "contexts_known")
    pairs = frozenset((r["first"], r["second"]) for r in known.select("context.first", "context.second").distinct().collect())  # 1 / least_share at most
    if not pairs:
        return frozenset()
    totals = stored(count_contexts(docs, pairs, text_col), "contexts_totals")
    known = known.join(F.broadcast(totals), (F.col("context.first") == F.col("first")) & (F.col("context.second") == F.col("second"))).select(F.col("context").alias("of"), "total")
    edges = stored(edges.join(F.broadcast(known), F.col("context") == F.col("of")).drop("of"), "contexts_graph")
    return frozenset(tuple(r["context"]) for r in score_contexts(edges).filter(F.col("score") >= good).collect())


def personal_data(docs: DataFrame, good: frozenset[Context], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (its columns) and ``spans`` (``kind``, ``start``, ``end``) of its whole text.

    ``good`` are contexts from ``learn_contexts``. Null and empty texts have no spans;
    rows that repeat are searched one by one; an empty table gives no rows.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_personal_data(text.as_py(), good)] for text in texts], kind)

    return docs.select(carried(docs, keep), spans(F.col(text_col)).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much personal data of each form it holds, and where."""
    docs = read_documents(spark, tables_dir)
    found = personal_data(docs, learn_contexts(docs), keep=["doc_id"])
    of_kind = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind([kind])).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc.doc_id", *counts[:4], F.sha2(listed(of_kind(BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4])
