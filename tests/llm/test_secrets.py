"""Secrets are found where they are, and ordinary words are left alone. All keys and passwords here are made up."""

import random
import re
import string

from profilekit.llm.markov import RandomnessModel, random_strings
from profilekit.llm.secrets import RANDOM_STRINGS, base_spans, find_secrets, learn_randomness, secrets

WORDS = ["configuration", "handler_for_requests", "understanding", "get_user_profile", "data-processing", "internationalisation", "README", "2024-01-05"] * 20
MODEL = RandomnessModel(random_strings(500), WORDS)


def found(text):
    return [(s.kind, text[s.start : s.end]) for s in find_secrets(text, MODEL)]


def test_patterns():
    assert found('é Password: "hunter2-x" ok') == [("assign", 'Password: "hunter2-x')]
    assert found("token=token:abcdefgh") == []  # the first match takes "token" as its value, which is too short
    assert found("api_key=abcdef APIKEY = 123456") == [("assign", "api_key=abcdef"), ("assign", "APIKEY = 123456")]
    assert found("\N{KELVIN SIGN}ey to\N{KELVIN SIGN}en=abcdefg") == []
    assert found("AKIA" + "B" * 16 + " AKIA" + "B" * 15) == [("access", "AKIA" + "B" * 16)]
    assert found("x" + "a1" * 12 + " " + "a1" * 9) == [("hex", "a1" * 12)]
    assert found("secret=" + "ab" * 12) == [("assign", "secret=" + "ab" * 12), ("hex", "ab" * 12)]
    assert find_secrets(None, MODEL) == find_secrets("", MODEL) == []


def test_random_strings_stand_out():
    rng = random.Random(1)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    assert sum(found(f"see {k} there") == [("random", k)] for k in keys) >= 195
    assert not any(found(f"see {a}_{b} there") for a in WORDS[:8] for b in WORDS[:8])


def test_documents(spark):
    rows = [(1, "passwd=abc123def", [1], "x"), (1, "passwd=abc123def", [1], "x"), (2, None, None, None), (None, "", [2], "y"), (3, "plain words here " * 2000, [1], "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans array<int>, kind string")
    got = secrets(docs, learn_randomness(docs)).collect()
    assert sorted(len(r["spans"]) for r in got) == [0, 0, 0, 1, 1]
    assert {tuple(r["spans"][0]) for r in got if r["spans"]} == {("assign", 0, 16)}
    empty = docs.limit(0)
    assert secrets(empty, learn_randomness(empty)).collect() == []


def test_all_documents_teach_ordinary_words(spark):
    """Each document has words of its own, among made-up secrets that are no ordinary words."""
    rng = random.Random(3)
    parts = lambda: ["".join(rng.choices(string.ascii_letters + "_é", k=rng.randint(1, 12))), "x;token = abcdefgh;y", "(" + "a1" * 12 + ")", "AKIA" + "B" * 16, "\t", "\xa0", "secret=" + "ab" * 12]
    texts = [" ".join(rng.choices(parts(), k=8)) for _ in range(1500)] + [None, ""]
    ordinary = []
    for text in filter(None, texts):
        spans = base_spans(text)
        ordinary += [m[0] for m in re.finditer(r"[^ \t\n\v\f\r]+", text) if not any(s.start < m.end() and m.start() < s.end for s in spans)]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string").repartition(3)
    assert (learn_randomness(docs).ratios == RandomnessModel(random_strings(RANDOM_STRINGS), ordinary).ratios).all()
