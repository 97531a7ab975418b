"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from profilekit.llm.search import document_search, search, split_terms
from profilekit.llm.signatures import LEVELS, build_slices, elements, may_hold, signature_bits
from tests.helpers import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, best=10):
    """docs and items as (id, text); ids sort with None last."""
    terms = [(i, Counter(plain_terms(t))) for i, t in docs]
    terms = [(i, c, sum(c.values())) for i, c in terms if c]
    size, total = len(terms), sum(n for *_, n in terms)
    holding = Counter(t for _, c, _ in terms for t in c)
    for item, text in items:
        scored = []
        for doc, counts, n in terms:
            m = 100 - 75 + (75 * n * size) // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1))) * ((1000000000 * counts[t]) // (1000 * counts[t] + 8 * m)) for t in plain_terms(text) if counts[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        for rank, (score, _, _, doc) in enumerate(sorted(scored)[:best], 1):
            yield item, rank, doc, -score


def test_terms():
    text = "It's ÉTÉ_2024, naïve日本 \x00A-Z\x85\xa0 {x}~"
    assert [t.decode() for t in split_terms(text)] == plain_terms(text)
    assert split_terms(None) == []


def test_signatures_miss_no_document():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 63, 300, np.uint64)
    counts = [dict(zip(rng.choice(300, 60, False), rng.integers(1, 50, 60), strict=True)) for _ in range(21)]
    slices = build_slices([elements(hashes[list(c)], np.array(list(c.values()))) for c in counts], signature_bits(60 * len(LEVELS), 15), 15)
    wrong = 0
    for level, least in enumerate(LEVELS):
        held = np.unpackbits(may_hold(slices, hashes, level, 15), axis=1, count=21)
        want = np.array([[c.get(t, 0) >= least for c in counts] for t in range(300)])
        assert (held >= want).all()
        wrong += (held > want).sum()
    assert wrong < held.size * len(LEVELS) / 2000


@pytest.mark.parametrize("block_bits,at_once", [(1, 3), (1 << 24, 500)])
def test_ranks_and_scores(spark, block_bits, at_once):
    rng = random.Random(block_bits)
    words = [f"w{k}" for k in range(80)] + ["the"] * 60 + ["Été", "x-ray"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    docs = list(enumerate([None, "", "!!", *texts, *texts[:20], "the " * 5000, "w1 w2 " + "w3 " * 700])) + [(None, texts[0]), (3, texts[0]), (3, texts[0])]
    items = [(1, texts[0]), (2, "the w1"), (3, None), (4, "nowhere"), (None, "w5 w5 w6"), (6, "été X"), (1, texts[0])]
    got = search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), block_bits=block_bits, at_once=at_once,
    ).collect()
    assert Counter(map(tuple, got)) == Counter(plain_search(docs, items[:-1]))


def test_nothing_to_search(spark):
    docs, none = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([(1, "a")], []))
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(none, items).collect() == []
    assert search(docs, items.limit(0)).collect() == []


def test_benchmark_items(spark):
    tables = data_dir("sf0.001")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert Counter(map(tuple, document_search(spark, tables).collect())) == Counter(plain_search(docs, items))
