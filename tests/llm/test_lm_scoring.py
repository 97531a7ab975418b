"""Cross-entropy difference against counts made in plain Python, and its sign on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from profilekit.llm import lm_scoring
from profilekit.llm.lm_scoring import score_by_difference
from profilekit.llm.ngram_model import SMOOTHING


def plain_losses(text, corpus, known, scale):
    number = lambda t: [w if w in known else None for w in (t or "").lower().split()]
    words, pairs = Counter(), Counter()
    for t in corpus:
        ids = number(t)
        words.update(ids)
        pairs.update(zip(ids, ids[1:]))
    n = sum(words.values())
    chance = lambda w: (words[w] * scale + SMOOTHING / (len(known) + 1)) / (n * scale + SMOOTHING)
    ids = number(text)
    first = [-math.log(chance(w)) for w in ids[:1]]
    return first + [-math.log((pairs[a, b] * scale + SMOOTHING * chance(b)) / (words[a] * scale + SMOOTHING)) for a, b in zip(ids, ids[1:])]


def check_scores(docs, rows, least=2):
    everything, wanted = [r[1] for r in rows], [r[1] for r in rows if r[2]]
    uses = Counter(w for t in wanted for w in t.lower().split())
    known = {w for w, n in uses.items() if n >= least}
    scale = sum(uses.values()) / sum(len((t or "").split()) for t in everything)
    got = score_by_difference(docs, least=least).collect()
    assert len(got) == len(rows)
    for r in got:
        text, n = r["doc"]["text"], max(1, r["n_words"])
        assert r["n_words"] == len((text or "").split())
        assert r["target_loss"] == pytest.approx(sum(plain_losses(text, wanted, known, 1)) / n, abs=1e-9)
        assert r["background_loss"] == pytest.approx(sum(plain_losses(text, everything, known, scale)) / n, abs=1e-9)
        assert r["difference"] == pytest.approx(r["target_loss"] - r["background_loss"], abs=1e-9)
    return got


def test_scores(spark):
    rng = random.Random(4)
    wanted = [" ".join(rng.choices(["the", "River", "runs", "deep", "green"], k=30)) for _ in range(20)] + ["once"]
    others = [" ".join(rng.choices(["the", "sale", "buy", "now", "runs", "rare"], k=30)) for _ in range(40)]
    rows = [(i, t, i < 21, 0) for i, t in enumerate(wanted + others)] + [(61, None, False, 0), (62, "", False, 0), (None, "the the", False, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, in_target boolean, n_words int").repartition(4)
    for r in check_scores(docs, rows):
        if r["n_words"] == 30:
            assert (r["difference"] < 0) == r["doc"]["in_target"]


def test_blocks_share_their_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_WORDS", 50)
    monkeypatch.setattr(lm_scoring, "_ROWS", 3)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 20))), i % 3 == 0) for i in range(100)]
    check_scores(spark.createDataFrame(rows, "doc_id long, text string, in_target boolean").repartition(3), rows, least=40)


def test_rare_words_and_pairs_keep_their_own_counts(spark):
    """More words than 50,000 and more pairs than 2^21 are told apart."""
    n, width = 60_000, 40
    word = lambda c: F.concat(F.lit("w"), (c % n).cast("string"))
    # Word k is followed by k + step, with another step in each document, so every pair occurs once.
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: word(k * F.col("step"))), " ")
    docs = spark.range(width).select("id", F.element_at(F.array(*[F.lit(s) for s in [s for s in range(1, 1000) if math.gcd(s, n) == 1][:width]]), F.col("id").cast("int") + 1).cast("long").alias("step"))
    docs = docs.select("id", text.alias("text"), F.lit(True).alias("in_target"))
    single = (width + SMOOTHING / (n + 1)) / (n * width + SMOOTHING)
    loss = -((n - 1) * math.log((1 + SMOOTHING * single) / (width + SMOOTHING)) + math.log(single)) / n
    got = score_by_difference(docs, keep=["id"]).collect()
    assert [r["target_loss"] for r in got] == pytest.approx([loss] * width, abs=1e-9)


def test_texts_stay_in_place_when_labels_are_joined(spark, tmp_path):
    ids = [*range(1000), None, 7]
    spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    labels = spark.createDataFrame([(i, i % 3 % 2) for i in range(0, 1000, 2)] + [(4, 1), (4, 1), (None, 1)], "doc_id long, quality int")
    docs, limit = spark.read.parquet(f"{tmp_path}/docs"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = lm_scoring.mark_target(docs, labels)
        plan = marked._jdf.queryExecution().sparkPlan().toString()
        found = marked.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    good = {i for i in range(0, 1000, 2) if i % 3 == 1} | {4}
    assert sorted((r["doc_id"] or -1, r["text"], r["in_target"]) for r in found) == sorted((i or -1, f"text {i}", i in good) for i in ids)
    # Only the join of the ids with the labels sorts and shuffles.
    assert plan.splitlines()[1].strip().startswith("+- BroadcastHashJoin")


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, in_target boolean")
    assert score_by_difference(docs).collect() == []
