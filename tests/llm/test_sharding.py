"""No shard is above its limit, and only full buckets are split."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from profilekit.llm.sharding import shard


def test_shards_fit(spark):
    rng = random.Random(2)
    texts = ["x" * int(rng.lognormvariate(4, 1)) for _ in range(2000)] + ["long" * 700, "é" * 400, None, ""]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(7, "same id and text " * 20, "x", 0)] * 40 + [(None, "no id", "x", 0)] * 2
    limit = 2000
    got = shard(spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int"), limit).collect()
    assert len(got) == len(rows)
    held = defaultdict(list)
    for r in got:
        assert r["bytes"] == len((r["doc"]["text"] or "").encode())
        held[r["shard"]].append(r["bytes"])
    assert all(sum(sizes) <= limit or len(sizes) == 1 for sizes in held.values())
    # The two halves of a split bucket never fit one shard together.
    whole = {s: sum(sizes) for s, sizes in held.items() if s.strip("01") == ""}
    for s, size in whole.items():
        other = s[:-1] + "10"[int(s[-1])]
        assert size + sum(v for t, v in ((t, sum(x)) for t, x in held.items()) if t.startswith(other)) > limit


def test_small_and_empty_tables_have_one_shard(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert {r["shard"] for r in shard(docs).collect()} == {"*"}
    assert shard(docs.limit(0)).collect() == []


def test_long_documents_are_found_by_their_hash_alone(spark):
    """Some of these share a slot of the directory, and no two fit one shard."""
    docs = spark.createDataFrame([(i, "x" * 1500) for i in range(400)], "doc_id long, text string")
    bits = docs.select("doc_id", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0").alias("bits"))
    got = shard(docs, 2000, keep=["doc_id"]).select("doc.doc_id", "shard", "depth").join(bits, "doc_id").collect()
    assert len({r["shard"] for r in got}) == len(got) == 400
    assert all(r["shard"] == r["bits"][: r["depth"]] for r in got)
