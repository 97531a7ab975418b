"""Identity links against a union-find over the same versions."""

from pyspark.sql import functions as F

from profilekit.functions import is_uuid
from profilekit.operators.identity import connected_components, link_edges, with_component_size
from profilekit.plans import ingest, quality
from profilekit.session import run_folder
from tests.helpers import data_dir


def union_find(versions):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, _, _ in versions:
        parent.setdefault(i, i)
    owner = {}
    for i, email, phone in versions:
        for key in (("e", email), ("p", phone)):
            if key[1] is None or key[1] == "":
                continue
            if key in owner:
                a, b = find(i), find(owner[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = i
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_small_graph_with_hub_chain_and_blanks(spark):
    # Made-up ids and contacts: a hub email shared by four ids, a chain of
    # phones, empty and null values that must link nothing.
    versions = [
        ("a", "hub@x", None), ("b", "hub@x", "1"), ("c", "hub@x", ""), ("d", "hub@x", None),
        ("e", None, "1"), ("f", "", "2"), ("g", None, "2"), ("g", "z@x", None), ("h", "z@x", "3"),
        ("i", "", ""), ("j", None, None), ("k", "solo@x", "9"),
    ]
    df = spark.createDataFrame(versions, "id string, email string, phone string")
    comps = with_component_size(connected_components(df.select("id"), link_edges(df), run_folder(spark, "test-identity")))
    got = {r.id: (r.component_id, r.component_size) for r in comps.collect()}
    assert got == union_find(versions)


def test_links_match_union_find_on_odd_tables(spark):
    tables = data_dir("odd")
    flat = ingest.profiles(spark, tables, ["uuid", "email", "phone"])
    versions = [tuple(r) for r in flat.filter(is_uuid("uuid")).select(F.lower("uuid"), "email", "phone").collect()]
    got = {r.id: (r.component_id, r.component_size) for r in quality.person_identity_links(spark, tables).collect()}
    assert got == union_find(versions)
