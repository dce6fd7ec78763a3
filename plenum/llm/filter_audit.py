"""What each of several document filters removes, alone, in any order, and by its fair share.

The filters play a removal game: a coalition of filters is worth the documents
that at least one of them removes.  One pass counts the documents by the set of
filters they fail, which gives the worth of every coalition.  The game's
Hart-Mas-Colell potentials follow recursively from the smaller coalitions to the
larger, and a filter's Shapley value is the potential of all filters minus that
of all others.  What a step of an order removes is the difference between two
coalitions, so no order is ever run.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.skew import join_lookup
from .storage import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
#: Filters of documents by letter, in the order of their bits.
FILTERS = "ABCDE"
REPEATED = "E"
#: Documents counted in each game: all of them, those of good quality, and toxic ones.
TALLIES = ("n", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short, too repetitive, too many capitals, markup characters."""
    words = F.filter(F.split(text, WORD_BREAK), lambda word: word != "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, source and ``failed``, the bits of the filters that each document fails.

    The last filter fails a document whose text a document with a smaller id
    has too.  NULL texts count as empty.  NULL ids are neither smaller nor
    larger than others, so those rows never fail it.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(failure, 1 << FILTERS.index(name)).otherwise(0) for name, failure in text_failures(text).items()]
    rows = docs.select("doc_id", "source", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), sum(bits[1:], bits[0]).alias("failed"))
    rows = stored(rows, "filters")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = F.when(F.col("doc_id") > F.col("first_id"), 1 << FILTERS.index(REPEATED)).otherwise(0)
    joined = join_lookup(rows, stored(firsts.drop("copies"), "firsts"), "digest", "left")
    return joined.select("doc_id", "source", (F.col("failed") + repeated).alias("failed"))


def _counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed and the documents of each tally; only labelled documents are matched with their labels."""
    failed = stored(failed.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "failed"), "failed")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marked = join_lookup(failed, marks.where("good = 1 OR toxic = 1"), "doc_id").select("part", "failed", F.lit(0).alias("n"), "good", "toxic")
    rows = failed.select("part", "failed", F.lit(1).alias("n"), F.lit(0).alias("good"), F.lit(0).alias("toxic")).unionByName(marked)
    return rows.groupBy("part", "failed").agg(*(F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in TALLIES))


def coalition_worths(counts: DataFrame, filters: int) -> DataFrame:
    """part, its documents and, for each tally, an array of what every coalition (its bits are the index) removes."""

    def worths(tally: str) -> Column:
        caught = (F.col("failed").bitwiseAND(coalition) != 0 for coalition in range(1 << filters))
        return F.array(*(F.sum(F.when(hit, F.col(tally)).otherwise(0)) for hit in caught))

    return counts.groupBy("part").agg(F.sum("n").alias("documents"), *(worths(t).alias(t) for t in TALLIES))


def potentials(worth: Column, filters: int) -> Column:
    """Potential of every coalition, times ``filters`` factorial, which makes all of them whole numbers.

    A coalition's potential is its worth plus the potentials that it has
    without each of its members, divided by its size.
    """

    def extended(known: Column, coalition: Column) -> Column:
        def without(bit: int) -> Column:
            inside = coalition.bitwiseAND(1 << bit) != 0
            return F.when(inside, F.get(known, coalition.bitwiseXOR(F.lit(1 << bit)))).otherwise(0)

        total = factorial(filters) * F.get(worth, coalition) + sum((without(bit) for bit in range(1, filters)), without(0))
        return F.array_append(known, (total / F.bit_count(coalition)).cast("long"))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), extended)


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (source), filter order and step: what the step's filter removes there, and what only it would.

    Columns: part (NULL sources count as the empty string), filter_order, step
    (from 1), kept, removed, redundant (fails the filter, gone before),
    unique_fails (fails no other filter), good_lost and toxic_lost (labelled
    documents removed), and shapley, the filter's removals summed over all
    orders.  Documents in repeated rows count once for each row; repeated
    labels count once.  Without documents there are no rows.
    """
    size = len(FILTERS)
    everyone = (1 << size) - 1
    games = coalition_worths(_counts(failed_filters(docs), labels), size).withColumn("potential", potentials(F.col("n"), size))
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)]))
    steps = games.withColumn("filter_order", orders).withColumn("step", F.explode(F.lit(list(range(1, size + 1)))))

    def members(letters: Column) -> Column:
        held = [F.when(F.instr(letters, name) > 0, 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)]
        return sum(held[1:], held[0])

    steps = steps.withColumns({
        "own": members(F.substring("filter_order", F.col("step"), F.lit(1))),
        "before": members(F.substring("filter_order", F.lit(1), F.col("step") - 1)),
    })
    others = F.lit(everyone).bitwiseXOR(F.col("own"))

    def gained(tally: str) -> Column:
        return F.get(tally, F.col("before") + F.col("own")) - F.get(tally, F.col("before"))

    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.get("n", F.col("before") + F.col("own"))).alias("kept"),
        gained("n").alias("removed"),
        (F.get("n", F.col("own")) - gained("n")).alias("redundant"),
        (F.get("n", F.lit(everyone)) - F.get("n", others)).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - F.get("potential", others)).alias("shapley"),
    )
