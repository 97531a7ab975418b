"""Which fields and JSON types documents hold, compared with the schema they are read by."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.operators.messages import NUMBER_OR_TEXT
from profilekit.schemas import PROFILE_SCHEMA

_JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}

#: Counts are handed on when a task holds this many paths, so that documents with ever new field names don't fill its memory.
_HELD_PATHS = 1 << 16


def json_paths(document: str) -> Counter[tuple[str, str]]:
    """How many values a JSON document has of each path and JSON type, itself not counted.

    Paths are field names joined by dots, with ``[]`` for the elements of an array. Of
    a repeated name the last value counts.
    """
    found = Counter()
    waiting = [(None, json.loads(document, strict=False, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            below = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            below = [(f"{path or ''}[]", v) for v in value]
        else:
            continue
        found.update((p, _JSON_TYPES[type(v)]) for p, v in below)
        waiting += below
    return found


def count_json_paths(documents: DataFrame, column: str = "document") -> DataFrame:
    """``path``, ``json_type``, ``value_count`` and ``document_count`` over valid JSON documents.

    Documents nest to any depth, which no fixed set of column expressions can follow, so
    each is walked once in Python. Tasks add up their own documents; only these sums
    are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, holders = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            text = lambda k: pa.array([key[k].encode(errors="replace").decode() for key in values], pa.string())
            sums = [pa.array([of[key] for key in values], pa.int64()) for of in (values, holders)]
            return pa.RecordBatch.from_arrays([text(0), text(1), *sums], ["path", "json_type", "value_count", "document_count"])

        for batch in batches:
            for document in batch.column(0):
                found = json_paths(document.as_py())
                values.update(found)
                holders.update(found.keys())
                if len(values) >= _HELD_PATHS:
                    yield rows()
                    values.clear()
                    holders.clear()
        yield rows()

    counts = documents.select(column).mapInArrow(count, "path string, json_type string, value_count long, document_count long")
    return counts.groupBy("path", "json_type").agg(F.sum("value_count").alias("value_count"), F.sum("document_count").alias("document_count"))


def declared_types(kind: T.DataType = PROFILE_SCHEMA, path: str = "results[]") -> dict[str, list[str]]:
    """The JSON types that each path of an envelope may have by the profile schema."""
    if isinstance(kind, T.StructType):
        found = {"results": ["array"]} if kind is PROFILE_SCHEMA else {}
        found[path] = ["object"]
        for field in kind.fields:
            found |= declared_types(field.dataType, f"{path}.{field.name}")
        return found
    if path.endswith(NUMBER_OR_TEXT):
        return {path: ["number", "string"]}
    return {path: ["string" if kind == T.StringType() else "number"]}


def schema_drift(documents: DataFrame) -> DataFrame:
    """``count_json_paths`` of valid envelopes with ``status``: ``declared``, ``wrong_type`` or ``undeclared``. Null fits every type."""
    declared = declared_types()
    fitting = [f"{path} {kind}" for path, kinds in declared.items() for kind in [*kinds, "null"]]
    status = F.when(~F.col("path").isin(list(declared)), "undeclared").when(F.concat_ws(" ", "path", "json_type").isin(fitting), "declared")
    return count_json_paths(documents).withColumn("status", status.otherwise("wrong_type"))
