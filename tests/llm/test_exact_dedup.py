"""Exact copies against SQL over the test tables and against groups made in Python."""

from collections import defaultdict

import duckdb
import pytest

from profilekit.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, exact_copies
from tests.helpers import data_dir, diff, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["sf0.01"])
def test_against_sql(spark, name):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(name)}/documents.parquet')")
    got = document_copies(spark, data_dir(name))
    have, want = spark_rows(got), duck_rows(con, DOCUMENT_COPIES_SQL, got.columns)
    assert have == want, diff(have, want)


@pytest.mark.parametrize("bucket_hashes", [1, 50_000])
def test_one_of_each_text_stays(spark, bucket_hashes):
    texts = ["a b", "ab", "a\tb ", "ab\xa0", None, "", " \n", "x", "y" * 70_000, "y" * 70_000 + " "] + [f"t{k % 40}" for k in range(120)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, "a b", "x", 1), (None, "x", "x", 1), (None, "only here", "x", 1)]
    got = exact_copies(spark.createDataFrame(rows, "doc_id long, text string, hash string, row int"), bucket_hashes=bucket_hashes).collect()
    groups = defaultdict(list)
    for r in got:
        groups["".join((r["doc"]["text"] or "").split(" ")).replace("\t", "").replace("\n", "")].append(r)
    assert len(got) == len(rows)
    for group in groups.values():
        best = min(group, key=lambda r: (-len(r["doc"]["text"] or ""), r["doc"]["doc_id"] is None, r["doc"]["doc_id"]))
        assert {(r["keep_id"], r["group_size"]) for r in group} == {(best["doc"]["doc_id"], len(group))}
        kept = [r for r in group if r["kept"]]
        assert len(kept) == 1 and kept[0]["doc"]["doc_id"] == best["doc"]["doc_id"] and kept[0]["doc"]["text"] == best["doc"]["text"]


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
