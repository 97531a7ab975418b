"""The columns of the queries over ``documents``, against plain Python that follows their definitions.

The folder ``odd`` has nulls, empty and very long texts.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from profilekit.llm.mixing import document_mix
from profilekit.llm.near_dedup import document_near_copies
from profilekit.llm.packing import document_packing
from profilekit.llm.quality_model import document_quality
from profilekit.llm.quality_rules import document_quality_rules
from profilekit.llm.secrets import document_secrets
from profilekit.llm.token_files import document_token_files
from tests.helpers import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text", "source").collect()
    assert any(r.text is None for r in rows) and len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in sorted(rows)}


def results(spark, query):
    return query(spark, data_dir("odd")).collect()


def checksum(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def encode_all(docs, name, end):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    return {d: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end] for d, r in docs.items()}


def test_quality_rules(spark, docs):
    want = set()
    for doc_id, row in docs.items():
        text = row.text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.add((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    got = results(spark, document_quality_rules)
    assert {tuple(r)[:7] for r in got} == want and len(got) == len(docs)
    assert not any(r.base_failed and r.kept for r in got) and any(r.kept for r in got)


def test_secrets(spark, docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    forms = {"assign": (assign, lambda m: len(m[2]) >= 6), "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)}
    got = results(spark, document_secrets)
    assert len(got) == len(docs)
    for row in got:
        text = docs[row.doc_id].text or ""
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (form, holds)) in enumerate(forms.items()) for m in form.finditer(text) if holds(m)]
        counts = Counter(kind for _, _, kind, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[k] for k in forms)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_token_files(spark, docs):
    ids = encode_all(docs, "word_bpe_49k.json", 1)
    starts = itertools.accumulate(map(len, ids.values()), initial=0)
    want = {(d, start, len(of), checksum(of)) for (d, of), start in zip(ids.items(), starts)}
    got = results(spark, document_token_files)
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(docs)


def test_packing(spark, docs):
    ids = encode_all(docs, "byte_bpe_50k.json", 0)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(results(spark, document_packing), key=lambda r: (r.doc_id, r.piece)):
        assert row.ids_crc32 == checksum(ids[row.doc_id][row.start : row.start + row.length])
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == ids.keys()
    for doc_id, held in pieces.items():
        assert [p.piece for p in held] == list(range(len(held))) and len(held) == -(-len(ids[doc_id]) // 2048)
        assert [p.start for p in held] + [len(ids[doc_id])] == list(itertools.accumulate((p.length for p in held), initial=0))
        assert all(p.length == 2048 for p in held[1:])
    for held in sequences.values():
        ends = list(itertools.accumulate((length for _, length in sorted(held)), initial=0))
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 2048


def test_near_copies(spark, docs):
    prints = {}
    for doc_id, row in docs.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or ""))
        shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    component = {}
    for doc_id in prints:  # ascending
        waiting = [doc_id] if doc_id not in component else []
        while waiting:
            at = waiting.pop()
            if at not in component:
                component[at] = doc_id
                waiting += [d for d, f in prints.items() if d not in component and (f ^ prints[at]).bit_count() <= 2]
    got = results(spark, document_near_copies)
    assert {tuple(r)[:3] for r in got} == {(d, f"{f:016x}", component[d]) for d, f in prints.items()} and len(got) == len(docs)


def test_mix(spark, docs):
    sizes = {d: len(WORD.findall(r.text or "")) for d, r in docs.items()}
    held = Counter()
    for doc_id, row in docs.items():
        held[row.source] += sizes[doc_id]
    weights = {s: 1 + n % 3 for n, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    full, targets = set(), {}
    while True:
        left = sum(held.values()) - sum(3 * held[s] for s in full)
        total = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3.0 * held[s] if s in full else left * w / total for s, w in weights.items()}
        over = {s for s in held if s not in full and targets[s] > 3 * held[s]}
        if not over:
            break
        full |= over
    got = results(spark, document_mix)
    assert sorted((r.doc_id, r.size, r.source_size) for r in got) == [(d, sizes[d], held[r.source]) for d, r in docs.items()]
    taken, longest = Counter(), Counter()
    for row in got:
        source = docs[row.doc_id].source
        assert row.target == pytest.approx(targets[source]) and row.taken in {n * row.size for n in range(4)}
        taken[source] += row.taken
        longest[source] = max(longest[source], row.size)
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in targets)


def test_quality(spark, docs):
    got = results(spark, document_quality)
    assert sorted(r.doc_id for r in got) == list(docs)
    for row in got:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
