"""Mixing sources to target weights: how often each document is repeated so that sources meet their shares.

Targets come from capped water-filling: every source gets words in proportion to
its weight, a source is clamped at a maximum of epochs, and what it cannot give
goes to the others by weight until none is above its cap.  A source then takes
each document a whole number of times, and a seeded part of its documents once
more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import join_lookup
from .ranking import hash_range, totals_before
from .storage import stored

#: A plan of up to this many sources (some 15 MB) is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 100_000
#: Documents above this share of their source's words are chosen first, so that the many small ones even out the rest.
LONG_SHARE = 0.01


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: str) -> Column:
    """A source's name as a join key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """key and weight of every source: ``weights`` in turn over the sources by code point, NULL last."""
    names = docs.select("source").distinct().orderBy(F.col("source").isNull(), "source")
    # The id holds a sorted row's partition in its upper bits and its place there in the lower 33.
    placed = stored(names.withColumn("id", F.monotonically_increasing_id()), "names").withColumn("part", F.shiftright("id", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("held"))
    parts = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)
    weight = F.get(F.lit([float(w) for w in weights]), (rank % len(weights)).cast("int"))
    return placed.join(F.broadcast(parts), "part").select(source_key("source").alias("key"), weight.alias("weight"))


def water_filled(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (key, source_size, weight) with ``target``: shares of all words, at most ``max_epochs`` times the own.

    Only sums reach the caller's process.  Each pass clamps the sources above
    their cap at the present level and raises the level for the others.
    """
    cap = F.col("source_size") * float(max_epochs)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        now, given, open_weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if now == clamped or not open_weight:
            break
        level, clamped = (budget - given) / open_weight, now
    return sources.withColumn("target", F.least(cap, F.col("weight") * level) if open_weight else cap)


def _last_taken(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """Where each source's seeded order is cut so that the rows before the cut hold about ``wanted`` words.

    ``rows``: key, size, order.  Gives key and a struct of the range and the
    last order value taken in it.  Only rows of the one range that holds the
    cut are put in order.
    """
    border = (
        totals_before(rows, "key", "order", "size")
        .join(wanted, "key")
        .where((F.col("before") < F.col("wanted")) & (F.col("wanted") <= F.col("before") + F.col("total")))
        .select("key", "range", "before", "wanted")
    )
    earlier = Window.partitionBy("key", "range").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(earlier) - F.col("size") / 2
    inside = rows.withColumn("range", hash_range("order")).join(border, ["key", "range"]).withColumn("middle", middle)
    last = F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("order")))
    return inside.groupBy("key", "range").agg(last.alias("last")).select("key", F.struct("range", "last").alias(name))


def _taken(cut: str) -> Column:
    """Whether a row lies before its source's cut; without a cut none does."""
    span = hash_range("order")
    return F.coalesce((span < F.col(cut)["range"]) | ((span == F.col(cut)["range"]) & (F.col("order") <= F.col(cut)["last"])), F.lit(False))


def mixture(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 1) -> DataFrame:
    """doc (all columns of ``docs``), size, source_size, target and repeats, the times that the mix takes each document.

    ``weights`` has a ``key`` (see ``source_key``) and ``weight`` for every
    source.  NULL is a source of its own; NULL texts have no words.  A source's
    repeats sum to its target within half a document, as far as its documents
    allow, and no document is taken more than ``max_epochs`` times.  The order
    in which documents are chosen depends on the seed and doc_id alone, so
    reruns agree, and repeated rows are taken together.
    """
    measures = {"key": source_key("source"), "size": word_count("text"), "order": F.xxhash64("doc_id", F.lit(seed))}
    sized = stored(docs.select(*(c.alias(n) for n, c in measures.items())), "sizes")
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size")).join(weights, "key")
    plan = water_filled(stored(sources, "sources"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.floor(epochs))
    plan = plan.withColumn("long_size", F.col("source_size") * LONG_SHARE)
    plan = stored(plan.drop("weight"), "targets")

    ranked = _with_plan(sized, plan.select("key", "long_size")).withColumn("long", F.col("size") > F.col("long_size"))
    long_rows, other_rows = ranked.where("long"), ranked.where("not long")
    long_totals = long_rows.groupBy("key").agg(F.sum("size").alias("long_total"))
    wanted = plan.join(long_totals, "key").select("key", (F.col("part") * F.col("long_total")).alias("wanted"))
    long_cut = stored(_last_taken(long_rows, wanted, "long_cut"), "long-cuts")
    long_taken = _with_plan(long_rows, long_cut).where(_taken("long_cut")).groupBy("key").agg(F.sum("size").alias("got"))
    rest = F.col("part") * F.col("source_size") - F.coalesce("got", F.lit(0))
    room = F.col("source_size") - F.coalesce("long_total", F.lit(0))
    wanted = reduce(lambda a, b: a.join(b, "key", "left"), (plan, long_totals, long_taken)).select(
        "key", F.least(rest, room).alias("wanted")
    )
    other_cut = _last_taken(other_rows, wanted, "other_cut")
    plan = stored(plan.join(long_cut, "key", "left").join(other_cut, "key", "left"), "mixture")

    rows = _with_plan(docs.select(F.struct(*docs.columns).alias("doc"), *(c.alias(n) for n, c in measures.items())), plan)
    extra = F.when(F.col("size") > F.col("long_size"), _taken("long_cut")).otherwise(_taken("other_cut"))
    repeats = (F.col("whole") + extra.cast("long")).cast("long")
    return rows.select("doc", "size", "source_size", "target", repeats.alias("repeats"))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row with its source's line of the plan; the line is broadcast while the plan is known to be small."""
    if plan.count() <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(plan), "key", "left")
    return join_lookup(rows, plan, "key", "left")


def mixed_documents(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with the columns of ``docs``, whatever their names."""
    taken = mixture(docs, weights, max_epochs, seed)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("repeats").cast("int")))).select("doc.*")
