"""Mixes document sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to
``epochs`` times. A document's virtual finish time is the number of tokens its
source has served with it, divided by the source's weight. Taking all documents
in the order of their finish times, until the budget is spent, serves every
source in proportion to its weight; a source that runs out leaves its share to
the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.shared import WORD, carried, read_documents, running_totals, stored

EPOCHS = 3
CYCLE = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Number of words; null counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weigh_in_turn(sources: DataFrame, cycle: Sequence[float] = CYCLE) -> DataFrame:
    """Adds ``weight``: sources in code-point order, null last, take the weights of ``cycle`` in turn."""
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (F.col("position") % len(cycle) + 1).cast("int")))


def fair_level(sources: DataFrame, budget: int, epochs: int) -> float:
    """The virtual time at which the sources have served ``budget`` tokens together.

    Starts from plain shares; sources that cannot fill theirs are held at
    ``epochs`` times their size and the rest is shared anew, until none is above.
    """
    level, most = 0.0, F.col("source_size") * epochs
    while True:
        full = F.col("weight") * level >= most
        held, open_weight = sources.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if not open_weight:
            return level
        raised = (budget - held) / open_weight
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def mix(docs: DataFrame, size: Column, weigh=weigh_in_turn, epochs: int = EPOCHS, budget: int | None = None, id_col: str = "doc_id", source_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``size``, ``source_size``, ``target``, ``times`` and ``taken``.

    ``target`` is what its source should give, ``times`` how often the mix takes
    the document (0 to ``epochs``) and ``taken`` the tokens this makes. The budget
    defaults to the size of all documents; each source may pass its target by up to
    half a document, where that is nearer than staying below. ``weigh`` gets one row
    per source (``source``, ``source_size``, ``position``) and adds ``weight``.

    A null source is a source like any other. Documents without tokens are taken
    with their neighbours and add nothing. The order is drawn from a hash of the
    id, so reruns agree; rows that repeat an id and size go together. An empty table gives no rows.
    """
    # Read twice, rather than stored with all their columns.
    rows = docs.select(carried(docs, keep), F.col(source_col).alias("source"), size.alias("size"), F.col(id_col).alias("id"))
    in_order = [F.col("source").isNull(), F.col("source")]
    place = F.struct(F.xxhash64("id").alias("shuffle"), "id", "size")
    sizes = stored(rows.select("source", "size", place.alias("place")), "mix_sizes")
    sources = running_totals(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), in_order, ["source_size"], "mix_sources")
    sources = stored(weigh(sources), "mix_weights")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    budget = total if budget is None else min(budget, epochs * total)
    level = fair_level(sources, budget, epochs)
    sources = sources.select(F.col("source").alias("of"), "source_size", "source_size_before", "weight", F.least(F.col("weight") * level, F.col("source_size") * float(epochs)).alias("target"))

    shuffled = running_totals(sizes, [*in_order, F.col("place")], ["size"], "mix_queues")
    queued = shuffled.join(sources, F.col("source").eqNullSafe(F.col("of")))
    served = F.col("size_before") - F.col("source_size_before") + F.col("size")
    queued = stored(queued.select("source", "place", "size", "source_size", "weight", "position", served.alias("served")), "mix_queued")

    finish = lambda turn: (turn * F.col("source_size") + F.col("served")) / F.col("weight")
    copies = queued.select("position", "size", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("turn"), "source_size", "served", "weight")
    copies = copies.select(finish(F.col("turn")).alias("finish"), F.col("position").alias("queue_position"), "turn", "size")
    served_all = running_totals(copies, [F.col("finish"), F.col("queue_position"), F.col("turn")], ["size"], "mix_served")
    cut = served_all.filter(F.col("size_before") + F.col("size") <= budget).agg(F.max(F.struct("finish", "queue_position", "turn"))).first()[0]
    last = F.struct(F.lit(cut[0]), F.lit(cut[1]).cast("long"), F.lit(cut[2])) if cut else None

    # In each turn a source gives its queue up to some place, so one row per source says it all and no text moves.
    taken = lambda turn: F.struct(finish(F.lit(turn)), F.col("position"), F.lit(turn)) <= last if cut else F.lit(False)
    following = F.struct("position", "place", "size", "served")
    ends = queued.groupBy(F.col("source").alias("ends_of")).agg(
        *[F.max(F.when(taken(turn), F.col("place"))).alias(f"end{turn}") for turn in range(epochs)],
        *[F.min(F.when(~taken(turn), following)).alias(f"next{turn}") for turn in range(epochs)],
    )
    # The next document in line is taken as well if that brings its source nearer to the target.
    after = F.coalesce(*[F.when(F.col(f"next{turn}").isNotNull(), F.struct(F.lit(turn).alias("turn"), f"next{turn}.*", (turn * F.col("source_size") + F.col(f"next{turn}.served")).alias("total"))) for turn in range(epochs)])
    given = sources.join(ends, F.col("of").eqNullSafe(F.col("ends_of"))).withColumn("after", after)
    nearer = F.abs(F.col("after.total") - F.col("target")) < F.abs(F.col("after.total") - F.col("after.size") - F.col("target"))
    end = lambda turn: F.when(nearer & (F.col("after.turn") == turn), F.col("after.place")).otherwise(F.col(f"end{turn}")).alias(f"end{turn}")
    given = stored(given.select("of", "source_size", "target", *map(end, range(epochs))), "mix_given")
    times = sum(F.coalesce(place <= F.col(f"end{turn}"), F.lit(False)).cast("int") for turn in range(epochs))
    mixed = rows.join(given, F.col("source").eqNullSafe(F.col("of"))).select("doc", "size", "source_size", "target", times.alias("times"))
    return mixed.withColumn("taken", F.col("times") * F.col("size"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes, counted in words."""
    mixed = mix(read_documents(spark, tables_dir), word_count(F.col("text")), keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "times")
