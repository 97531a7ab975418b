"""From raw messages to flat profile rows.

decode -> split into documents -> parse envelopes -> explode profiles ->
flatten leaves. Every step is a narrow projection or generator, so the whole
chain runs inside the scan's stage without a shuffle. Removing replayed
copies of a message (same topic, partition and offset) is left to the
caller, on the narrowest projection it needs, so that the shuffle it costs
carries keys and a few fields rather than whole message bodies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.schemas import DOCUMENT_KEY, PROFILE_LEAVES, PROFILE_SCHEMA

# A line that holds at least one non-white-space character.
_NON_BLANK = r"(?U)\S"

# The one text leaf that producers also write as a number.
NUMBER_OR_TEXT = ".location.postcode"


def decode(messages: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Message bytes to text: ``feed_key`` and ``body`` as UTF-8, nulls kept."""
    return messages.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("feed_key"),
        F.col("value").cast("string").alias("body"),
        *extra,
    )


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message.

    Replayed copies of a message share topic, partition and offset and are
    equal in every column, so anything derived from them row by row is equal
    too: a whole-row ``distinct`` removes them. It plans as a hash aggregate
    on the derived columns (no sort, and no ``first`` buffers), and callers
    apply it to the narrowest projection they need.
    """
    return df.distinct()


def first_copies(log: DataFrame) -> DataFrame:
    """One row per message of a stored log, with all columns.

    Repeated messages are found by their keys, and only they are shuffled; the
    bodies of all others stay in the scan's stage.
    """
    key = ["topic", "partition", "offset"]
    repeated = log.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select(*key)
    return log.join(repeated, key, "left_anti").unionByName(log.join(repeated, key, "left_semi").distinct()).select(log.columns)


def split_documents(decoded: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per non-blank line of ``body``; lines are numbered from 0.

    Blank lines keep their number but give no row; a null body gives none.
    The document is the line exactly as written.
    """
    lines = F.split(F.col("body"), "\n")
    return decoded.select(
        "partition", "offset", *keep, F.posexplode(lines).alias("line_no", "document")
    ).filter(F.col("document").rlike(_NON_BLANK))


def whole_message_documents(decoded: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The first JSON value of each non-null body as a single document (``line_no`` 0).

    This reproduces a consumer that parses a whole message as one JSON value, which
    silently drops all but the first envelope. Use it only to compare with such a
    consumer's output.
    """
    allow_repeated_fields(decoded)
    return decoded.filter(F.col("body").isNotNull()).select(
        "partition", "offset", *keep, F.lit(0).alias("line_no"), F.to_json(F.try_parse_json("body")).alias("document")
    )


def profile_schema_for(leaves: Iterable[str] | None = None) -> T.StructType:
    """The profile schema narrowed to the flat ``leaves`` wanted.

    A narrower schema parses the same values for the leaves it keeps (a type
    error only ever nulls its own leaf), and skips converting the rest.
    """
    if leaves is None:
        return PROFILE_SCHEMA
    paths = [PROFILE_LEAVES[leaf].split(".") for leaf in leaves]

    def narrow(struct: T.StructType, wanted: list[list[str]]) -> T.StructType:
        fields = []
        for field in struct.fields:
            below = [p[1:] for p in wanted if p[0] == field.name]
            if not below:
                continue
            if any(not rest for rest in below):
                fields.append(field)
            else:
                fields.append(T.StructField(field.name, narrow(field.dataType, below)))
        return T.StructType(fields)

    return narrow(PROFILE_SCHEMA, paths)


def parse_results(document: Column, leaves: Iterable[str] | None = None) -> Column:
    """The profiles of a valid envelope, as an array of structs of ``leaves``; null for any other document.

    A document is valid if it is one JSON object, with nothing after it, whose
    ``results`` field is an array. The text is parsed once. Leaves are variants, which
    keep the JSON type of their value (see ``typed_profile``); an element that is no
    object gives a null struct.
    """
    # Parsing stops after the first whole value, so the text is followed by a value that must be found behind it.
    last = F.xxhash64(document)
    parsed = F.try_parse_json(F.concat(F.lit("["), document, F.lit(","), last, F.lit("]")))
    alone = lambda v: (F.try_variant_get(v, "$[1]", "long") == last) & F.try_variant_get(v, "$[2]", "variant").isNull()
    profiles = f"array<{_as_variants(profile_schema_for(leaves))}>"
    return F.get(F.transform(F.array(parsed), lambda v: F.when(alone(v), F.try_variant_get(v, "$[0].results", profiles))), 0)


def _as_variants(kind: T.DataType) -> str:
    if not isinstance(kind, T.StructType):
        return "variant"
    return f"struct<{', '.join(f'{f.name}: {_as_variants(f.dataType)}' for f in kind.fields)}>"


def typed_profile(profile: Column, leaves: Iterable[str] | None = None) -> Column:
    """A profile of ``parse_results`` with plain values, each null unless it has its JSON type. Objects that are missing give structs of nulls."""

    def typed(found: Column, kind: T.DataType, path: str) -> Column:
        if isinstance(kind, T.StructType):
            return F.struct(*[typed(found[f.name], f.dataType, f"{path}.{f.name}").alias(f.name) for f in kind.fields])
        json_type = F.schema_of_variant(found)
        if path == NUMBER_OR_TEXT:
            fits = json_type.rlike("^(STRING|BIGINT|DECIMAL|DOUBLE)")
        else:
            fits = json_type == ("STRING" if kind == T.StringType() else "BIGINT")
        return F.when(fits, F.try_variant_get(found, "$", kind.simpleString()))

    return typed(profile, profile_schema_for(leaves), "")


def allow_repeated_fields(df: DataFrame) -> None:
    """JSON objects may repeat a field; the last one counts. By default Spark refuses them as variants."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_envelopes(documents: DataFrame, leaves: Iterable[str] | None = None) -> DataFrame:
    """Adds ``results`` (see ``parse_results``) and ``is_valid`` to each document. Empty arrays and null elements are valid."""
    allow_repeated_fields(documents)
    return documents.withColumn("results", parse_results(F.col("document"), leaves)).withColumn("is_valid", F.col("results").isNotNull())


def invalid_documents(parsed: DataFrame) -> DataFrame:
    """Documents that are not profile envelopes, as written."""
    return parsed.filter(~F.col("is_valid")).select(*DOCUMENT_KEY, "document")


def explode_profiles(documents: DataFrame, leaves: Iterable[str] | None = None, keep: Iterable[str] = (), nulls: bool = True) -> DataFrame:
    """One row per element of ``results`` of each valid envelope, ``position`` from 0; null elements only with ``nulls``.

    The parse feeds the generator directly: an invalid document has null
    ``results`` and yields no row, and Catalyst infers no extra filter that
    would parse it a second time. ``documents`` may hold their ``results`` already.
    """
    allow_repeated_fields(documents)
    results = F.col("results") if "results" in documents.columns else parse_results(F.col("document"), leaves)
    found = documents.select(*DOCUMENT_KEY, *keep, F.posexplode(results).alias("position", "profile"))
    found = found if nulls else found.filter(F.col("profile").isNotNull())
    return found.withColumn("profile", typed_profile(F.col("profile"), leaves))


def leaf(name: str) -> Column:
    """The profile leaf ``name`` (a key of ``PROFILE_LEAVES``) of column ``profile``."""
    return F.col("profile." + PROFILE_LEAVES[name]).alias(name)


def flatten(profiles: DataFrame, leaves: Iterable[str] | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Profile structs to flat leaf columns (all 23 when ``leaves`` is None)."""
    names = list(PROFILE_LEAVES) if leaves is None else list(leaves)
    return profiles.select(*DOCUMENT_KEY, "position", *keep, *[leaf(n) for n in names])


def profiles_from_messages(
    messages: DataFrame, leaves: Iterable[str] | None = None, keep: Iterable[str] = (), split_lines: bool = True
) -> DataFrame:
    """Raw messages to flat profiles: decode, split, parse, explode, flatten.

    ``keep`` carries message columns (``timestamp``, ``feed_key``) along.
    ``split_lines=False`` parses each message as one document instead (see
    ``whole_message_documents``). Replayed copies of a message are not
    removed here.
    """
    keep = list(keep)
    decoded = decode(messages)
    documents = split_documents(decoded, keep=keep) if split_lines else whole_message_documents(decoded, keep=keep)
    return flatten(explode_profiles(documents, leaves, keep=keep), leaves, keep=keep)
