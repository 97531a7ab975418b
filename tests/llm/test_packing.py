"""Packing keeps every token, fills sequences without gaps and needs hardly more of them than the total length."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from profilekit.llm.packing import END_ID, VOCABULARY, cut_pieces, pack, sequences
from profilekit.llm.packing_plan import plan_sequences
from profilekit.llm.tokens import vocabulary


@pytest.mark.parametrize("times", [1, 40])
def test_plan_covers_every_piece(times):
    rng = np.random.default_rng(times)
    counts = np.bincount(rng.lognormal(5, 1, 2000).astype(int).clip(1, 512), minlength=513) * times
    used = np.zeros(513, int)
    plan = plan_sequences(counts)
    for lengths, n in plan:
        assert sum(size * each for size, each in lengths.items()) <= 512
        for size, each in lengths.items():
            used[size] += each * n
    assert used.tolist() == counts.tolist()
    least = -(-int(counts @ np.arange(513)) // 512)
    assert sum(n for _, n in plan) <= 1.01 * least + 1


def test_plan_finds_exact_fits():
    """Longest first wastes room here: 6 and 4 fill a sequence of 10, as do 5, 3 and 2."""
    counts = np.zeros(11, int)
    counts[[6, 4, 5, 3, 2]] = 100
    assert sum(n for _, n in plan_sequences(counts)) <= 201


def test_documents_come_back_from_their_sequences(spark):
    texts = ["", None, "one two", "one two", "word " * 100, "x", "many words of a long text " * 40]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(2, "one two", "clash", 0), (None, "no id", "clash", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row int")
    packed = pack(cut_pieces(docs, vocabulary(VOCABULARY), capacity=64), capacity=64)
    pieces = packed.collect()
    by_sequence: dict[int, list] = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for held in by_sequence.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == np.cumsum([0, *[p["length"] for p in held]])[:-1].tolist()
        assert sum(p["length"] for p in held) <= 64
    for s in sequences(packed).collect():
        assert s["ids"] == b"".join(p["ids"] for p in by_sequence[s["sequence_id"]])
    whole = Tokenizer.from_str(vocabulary(VOCABULARY))
    for doc_id, text in [(i, t) for i, t in enumerate(texts) if i != 2] + [(None, "no id")]:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert all(p["length"] == 64 for p in own[1:])
    assert sum(p["doc_id"] == 2 for p in pieces) == 2


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(cut_pieces(docs, vocabulary(VOCABULARY))).collect() == []
