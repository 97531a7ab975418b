"""Near-copy components against a comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from profilekit.llm.components import components
from profilekit.llm.fingerprints import fingerprint
from profilekit.llm.near_dedup import links_within_two_bits, near_copies


def roots(nodes, links):
    """The smallest node that each is connected with."""
    root = {n: n for n in nodes}
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints():
    texts = [None, "", " \n", "One", "one TWO", "one two three", "Ä ä K three", "a b c a b c a b c d", "w x\ty\nz " * 50]
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowded", [1, 4, 256])
def test_links_connect_what_is_within_two_bits(spark, crowded):
    rng = random.Random(crowded)
    prints = {0, -1, 1 << 62}
    for _ in range(30):
        base = rng.getrandbits(64)
        for _ in range(12):
            near = base
            for _ in range(rng.randint(0, 4)):
                near ^= 1 << rng.randrange(64)
            prints.add(near - (1 << 64) if near >> 63 else near)
    prints = sorted(prints)
    within = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    found = links_within_two_bits(spark.createDataFrame([(p,) for p in prints], "f long"), crowded)
    got = {r["node"]: r["root"] for r in components(found).collect()}
    assert {p: got.get(p, p) for p in prints} == roots(prints, within)


def test_components_of_a_long_chain(spark):
    chain = spark.range(500).select((F.col("id") * 7919 % 500).alias("u"), ((F.col("id") + 1) * 7919 % 500).alias("v")).filter("id < 499")
    got = components(chain).collect()
    assert len(got) == 500 and {r["root"] for r in got} == {0}


def test_one_of_each_group_stays(spark):
    long = [f"word{i}" for i in range(400)]
    texts = {0: " ".join(long), 1: " ".join(long), 2: " ".join([*long[:-1], "other"]), 3: "something else here", 4: None, 5: "", 6: "one more text with other words"}
    rows = [(i, t, 1, "x") for i, t in texts.items()] + [(3, texts[3], 2, "x"), (None, texts[6], 3, "x")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string, f int, best string")).select("doc.*", "fingerprint", "component_id", "kept").collect()
    assert len(got) == len(rows)
    prints = {(r["doc_id"], r["f"]): r["fingerprint"] & (1 << 64) - 1 for r in got}
    want = roots(range(7), [(a, b) for a in range(7) for b in range(7) if (prints[a, 1] ^ prints[b, 1]).bit_count() <= 2])
    for r in got:
        assert r["component_id"] == want[6 if r["doc_id"] is None else r["doc_id"]]
    assert sum(r["kept"] for r in got) == len(set(want.values()))
    assert all(r["doc_id"] == r["component_id"] for r in got if r["kept"])


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
