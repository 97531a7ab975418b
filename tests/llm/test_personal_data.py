"""Personal data by form against the plain patterns, and by context on made-up texts."""

import hashlib
import random
import re

import pytest

from profilekit.llm.personal_data import base_spans, document_personal_data, find_personal_data, learn_contexts, personal_data
from tests.helpers import data_dir

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, "email", m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, "card", m.end()) for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_find_what_the_plain_ones_do():
    rng = random.Random(0)
    parts = ["a", "b.c", "@", ".", "-", "+1", "+", " ", "(", ")", "1", "255", "256", "007", "4111111111111111", "4111 1111-1111 1111", "x@y.z", "%", "é", "\n", "0", "99"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [(s.kind, s.start, s.end) for s in base_spans(text)] == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 150_000, "a.b@c" * 60_000])
def test_long_runs_take_no_time(text):
    assert len(base_spans(text)) < len(text)


def made_up_texts():
    """Numbers, names and addresses here are made up for the test."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [f"{word()} {word()} please call me at +1 555 {rng.randint(1000000, 9999999)} {word()} {word()}" for _ in range(30)]
    texts += [f"{word()} in the year {rng.randint(1000, 2024)} {word()}" for _ in range(30)]
    # The year's context also has seeds, but mostly other words.
    texts += [f"{word()} in the year {word()}{k}@mail.example {word()}" for k in range(4)]
    return [*texts, "Call me at (020-7946-0018), or at home", "call me at noon", "in the year 198419", None, ""]


def test_contexts_of_seeds_find_other_identifiers(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    good = learn_contexts(docs)
    assert ("before", "me", "at") in good and ("before", "the", "year") not in good
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data(docs, good).select("doc.doc_id", "spans").collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        extra = [("context", 12, 25)] if text and text.startswith("Call") else []
        assert found[k] == plain_spans(text or "") + extra


def test_places_beside_seeds():
    text = "x@y.zz,\tid no: AB-12345; x@y.zz id no:  «77665»"
    found = find_personal_data(text, frozenset({("before", "id", "no:")}))
    assert [text[s.start : s.end] for s in found] == ["x@y.zz", "AB-12345", "x@y.zz", "77665"]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert learn_contexts(docs) == frozenset()
    assert personal_data(docs, frozenset()).collect() == []


def test_columns_of_all_documents(spark):
    tables = data_dir("sf0.01")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_personal_data(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r["doc_id"]])
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(k == kind for k, *_ in want) for kind in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("context")) == listed
