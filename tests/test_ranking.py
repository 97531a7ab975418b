"""Exact ranks within groups, including a group holding most rows and a null group."""

import random

from profilekit.operators.ranking import rank_within_groups
from profilekit.session import run_folder


def test_ranks_match_sorted_positions(spark):
    rng = random.Random(7)
    rows = [("hot", i * 3 % 1000, i) for i in range(1000)]
    rows += [(rng.choice(["a", "b", None]), rng.randrange(50), 10_000 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, k int")
    got = {r.k: r.rank for r in rank_within_groups(df, ["g"], ["t", "k"], run_folder(spark, "test-rank"), partitions=6).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            want[r[2]] = pos
    assert got == want
