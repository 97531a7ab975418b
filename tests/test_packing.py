"""Producer framing: packing laws and the publish round trip."""

import collections
import json

from pyspark.sql import functions as F

from profilekit.operators import messages as M
from profilekit.plans import ingest, producer
from profilekit.schemas import PROFILE_LEAVES
from tests.helpers import data_dir


def test_packing_laws(spark):
    tables = data_dir("odd")
    packed = producer.message_packing(spark, tables).collect()
    docs = ingest.message_documents_split(spark, tables).collect()
    assert all(1 <= r.document_count <= 5 for r in packed)
    assert all(len(r.value.split("\n")) == r.document_count for r in packed)
    assert all(r.window_start.second % 10 == 0 and r.window_start.microsecond == 0 for r in packed)
    per_group = collections.defaultdict(list)
    for r in packed:
        per_group[(r.shard, r.window_start)].append(r.message_seq)
    assert all(sorted(s) == list(range(len(s))) for s in per_group.values())
    got = collections.Counter(line for r in packed for line in r.value.split("\n"))
    assert got == collections.Counter(d.document for d in docs)


def test_publish_round_trip_gives_back_every_profile(spark):
    tables = data_dir("odd")
    published = producer.profile_message_publish(spark, tables)
    assert all(1 <= r.document_count <= 5 for r in published.collect())
    decoded = published.select(F.col("value").alias("body"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    docs = decoded.select("partition", "offset", F.posexplode(F.split("body", "\n")).alias("line_no", "document"))
    back = M.flatten(M.explode_profiles(docs)).drop("partition", "offset", "line_no", "position")
    source = ingest.profile_flatten(spark, tables).drop("partition", "offset", "line_no", "position")
    non_null = source.filter(" OR ".join(f"{c} IS NOT NULL" for c in PROFILE_LEAVES))
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, non_null.collect()))
    # One envelope per line, holding exactly one profile.
    for r in published.limit(20).collect():
        for line in r.value.split("\n"):
            assert len(json.loads(line)["results"]) == 1
