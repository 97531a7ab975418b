"""The mix comes near its targets, which are shares of the budget by weight, held at three times a source's size."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from profilekit.llm.mixing import EPOCHS, mix, word_count


def plain_targets(sizes, weights, budget):
    """Shares by weight; what is above a source's limit is shared anew among the others."""
    held = {}
    while True:
        open_sources = [s for s in sizes if s not in held]
        left = budget - sum(held.values())
        share = {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
        over = {s: EPOCHS * sizes[s] for s in open_sources if share[s] > EPOCHS * sizes[s]}
        if not over:
            return held | share
        held |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    rows = []
    for source, n in (("web", 900), ("Books", 300), ("code", 20), ("é", 60), (None, 150), ("", 40)):
        rows += [(len(rows) + k, " ".join(["w"] * rng.randint(1, 50)), source, 0) for k in range(n)]
    rows += [(5, "again", "web", 0), (None, None, "web", 0), (None, "", "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    run = lambda: mix(docs, word_count(F.col("text"))).collect()
    got = run()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        source = r["doc"]["source"]
        assert r["size"] == len((r["doc"]["text"] or "").split()) and r["taken"] == r["times"] * r["size"] <= EPOCHS * r["size"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    ordered = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    want = plain_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(ordered)}, sum(sizes.values()))
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 100
    key = lambda r: (str(r["doc"]), r["taken"])
    assert sorted(map(key, got)) == sorted(map(key, run()))


def test_a_long_document_in_line_does_not_leave_its_source_short(spark):
    rng = random.Random(5)
    sizes = {"a": [300, *[20] * 30], "b": [1000, *[10] * 120], "c": [rng.randint(1, 400) for _ in range(20)]}
    rows = [(k * 100 + i, " ".join(["w"] * n), source) for k, (source, of_source) in enumerate(sizes.items()) for i, n in enumerate(of_source)]
    for shift in range(5):
        docs = spark.createDataFrame([(i * 7 + shift, *rest) for i, *rest in rows], "doc_id long, text string, source string")
        mixed = mix(docs, word_count(F.col("text"))).groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
        for r in mixed.collect():
            assert abs(r["taken"] - r["target"]) <= max(sizes[r["source"]]) / 2 + 1


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [r["taken"] for r in mix(docs, word_count(F.col("text"))).collect()] == [0, 0]
    assert mix(docs.limit(0), word_count(F.col("text"))).collect() == []
