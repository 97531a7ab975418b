"""Ingest quality report against a plain-Python count over the same log."""

import collections
import json
import re

from profilekit.plans import quality
from tests.helpers import data_dir

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")


def brute_force(rows):
    copies = collections.Counter((r.topic, r.partition, r.offset) for r in rows)
    seen = set()
    out = collections.defaultdict(lambda: collections.Counter())
    for r in rows:
        k = (r.topic, r.partition, r.offset)
        if k in seen:
            continue
        seen.add(k)
        key = None if r.key is None else bytes(r.key).decode()
        c = out[key]
        c["messages"] += 1
        c["replayed_rows"] += copies[k] - 1
        lines = [] if r.value is None else [ln for ln in bytes(r.value).decode().split("\n") if ln.strip()]
        c["empty_messages"] += 0 if lines else 1
        for ln in lines:
            c["documents"] += 1
            try:
                env = json.loads(ln)
            except ValueError:
                env = None
            if not isinstance(env, dict) or not isinstance(env.get("results"), list):
                c["rejected_documents"] += 1
                continue
            for p in env["results"]:
                c["profiles"] += 1
                uuid = ((p or {}).get("login") or {}).get("uuid")
                if uuid is None:
                    c["null_ids"] += 1
                elif not UUID.fullmatch(uuid):
                    c["invalid_ids"] += 1
    return out


def test_quality_report_matches_brute_force(spark):
    tables = data_dir("odd")
    rows = spark.read.parquet(f"{tables}/profile_messages.parquet").collect()
    want = brute_force(rows)
    got = {r.feed_key: r for r in quality.ingest_quality_report(spark, tables).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        for col in ("messages", "empty_messages", "documents", "rejected_documents", "profiles", "null_ids", "invalid_ids", "replayed_rows"):
            assert r[col] == want[key][col], (key, col)
        assert r.documents >= r.rejected_documents
