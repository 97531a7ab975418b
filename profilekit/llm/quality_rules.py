"""Judges documents by a table of thresholds on what can be counted in their texts.

The table is compiled into one projection of Spark's own functions, so a scan
is all it takes, and the thresholds can be changed without touching code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.shared import SPACES, WORD, carried, read_documents


class Rule(NamedTuple):
    """A document passes if ``least <= measure <= most``; a missing bound always holds."""

    measure: str
    least: float | None
    most: float | None


#: Rules every corpus applies.
BASE_RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_percent", None, 50),
)

#: Limits that running prose in the languages below keeps with room to spare.
PROSE_RULES = (
    Rule("mean_word_length", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
)

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "auf das dem den der des die ein ist mit nicht sich und von zu "
    "au dans des du en est et la le les pour que qui sur un une "
    "con de del el es las los no para por se su una y"
).split()

SYMBOLS = "#*$%&|<>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` and its inner functions refer to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words within windows of three that the text has at least twice."""
    starts = lambda w: F.sequence(F.lit(1), F.size(w) - 2)
    window = lambda w, i: [F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)]

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(starts(w), lambda i: F.struct(F.concat_ws(" ", *window(w, i)).alias("words"), i.alias("at"))))
        same = lambda o, k, other: F.coalesce(F.get(o, k)["words"] == F.get(o, other)["words"], F.lit(False))
        repeated = _with(ordered, lambda o: F.filter(o, lambda _, k: same(o, k, k - 1) | same(o, k, k + 1)))
        places = F.sort_array(F.transform(repeated, lambda r: r["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        step = lambda seen, at: F.struct((seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words"), at.alias("last"))
        return F.aggregate(places, start, step, lambda seen: seen["words"])

    def count(w: Column) -> Column:
        # Most texts repeat no window, which distinct hashes prove; only the others compare the words.
        hashes = F.transform(starts(w), lambda i: F.xxhash64(*window(w, i)))
        return F.when(F.size(w) < 3, 0).otherwise(_with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(w))))

    return _with(words, count)


def measures(text: Column) -> dict[str, Column]:
    """What the rules can refer to, by name, as columns over a text. Null is like an empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": _repeated_window_words(words),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def ratios() -> dict[str, Column]:
    """Measures derived from the counts; zero where there is nothing to divide by."""
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return {
        "repeat_percent": 100 * part("n_repeat_words", "n_words"),
        "mean_word_length": part("word_chars", "n_words"),
        "symbols_per_word": part("n_symbols", "n_words"),
        "stop_word_ratio": part("n_stop_words", "n_words"),
        "dup_line_ratio": part("n_dup_lines", "n_lines"),
    }


def passes(rules: Sequence[Rule]) -> Column:
    """One condition from a table of rules."""
    bounds = [F.col(r.measure) >= r.least for r in rules if r.least is not None] + [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(Column.__and__, bounds, F.lit(True))


def judge(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = PROSE_RULES, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (its columns), every measure, ``base_failed`` and ``kept``.

    Null, empty and white-space texts have no words and so fail the base rules.
    """
    counted = docs.select(carried(docs, keep), *[c.alias(name) for name, c in measures(F.col(text_col)).items()])
    measured = counted.select("*", *[c.alias(name) for name, c in ratios().items()])
    return measured.select("*", (~passes(base)).alias("base_failed"), (passes(base) & passes(rules)).alias("kept"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and the verdict of the rules."""
    judged = judge(read_documents(spark, tables_dir), keep=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words")
