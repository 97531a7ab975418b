"""The classifier on made-up texts of two kinds, judged on texts it has not seen."""

import random

import numpy as np

from profilekit.llm import subword_model
from profilekit.llm.quality_model import learn_quality, score_quality
from profilekit.llm.subword_model import features, train


def texts(n, seed):
    rng = random.Random(seed)
    parts = ["ta", "ri", "mo", "len", "sha", "ku", "der"]
    word = lambda: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    good = [" ".join(word() for _ in range(rng.randint(20, 80))) for _ in range(n)]
    bad = [" ".join([word().upper() + "!!" for _ in range(30)] if k % 2 else [word()] * 40) for k in range(n)]
    return good + bad, [1] * n + [0] * n


def test_unseen_texts():
    model = train(*texts(150, 1))
    unseen, labels = texts(100, 2)
    assert np.mean([(model.score(t) >= 0.5) == label for t, label in zip(unseen, labels, strict=True)]) > 0.97
    assert 0 < model.score("") == model.score(None) == model.score(" \n") < 1


def test_without_examples():
    assert train([], []).score("any text") == 0.5
    assert train(["good text"] * 20, [1] * 20).score("any text") > 0.5


def test_parts_have_the_features_of_the_whole(monkeypatch):
    text = " a  bb\nccc dddd éé a a a 𝒳yz " * 30
    whole = np.sort(np.concatenate(list(features(text))))
    monkeypatch.setattr(subword_model, "PART_CHARS", 7)
    parts = list(features(text))
    assert len(parts) > 10
    assert np.sort(np.concatenate(parts)).tolist() == whole.tolist()


def test_documents(spark):
    all_texts, quality = texts(60, 3)
    rows = [(i, t, 0.5, "x") for i, t in enumerate([*all_texts, None, "", all_texts[0]])] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, of string")
    labels = spark.createDataFrame([*enumerate(quality), (5, 1), (None, 1), (7, None), (999, 1)], "doc_id long, quality int")
    got = score_quality(docs, learn_quality(docs, labels)).select("doc.doc_id", "score").collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    right = [(r["score"] >= 0.5) == quality[r["doc_id"]] for r in got if r["doc_id"] is not None and r["doc_id"] < len(quality)]
    assert np.mean(right) > 0.9
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels)).collect() == []
