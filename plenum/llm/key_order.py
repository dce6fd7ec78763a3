"""Rows in the order of a whole-number key across partitions, cut at the same places in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys looked at per partition to place the cuts; with the partition count this bounds what the caller's process reads.
SAMPLED_KEYS = 64


#: Characters of the second key that count where ranges are cut.
TIE_CHARS = 64


def _place(key: str, tie: str) -> Column:
    """A string that sorts like ``key``, NULL first, and then like the beginning of ``tie``."""
    digits = F.lpad(F.hex(F.col(key).cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(F.concat(F.lit("1"), digits), F.lit("0")), F.coalesce(F.substring(tie, 1, TIE_CHARS), F.lit("")))


def in_key_order(rows: DataFrame, key: str, tie: str, *more: str) -> DataFrame:
    """``rows`` with ``part``, their partition: later parts hold later rows by key and tie, and each is sorted by all columns named.

    The cuts are quantiles of the places whose hash falls in a fixed class, so
    equal tables are cut alike, which Spark's own random sampling does not
    promise.  NULL keys come first.  Many rows of one key, or without one, are
    spread over neighbouring parts by their ``tie``, a text.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    classes = max(1, rows.count() // (parts * SAMPLED_KEYS))
    places = rows.select(_place(key, tie).alias("place"))
    sampled = places.where(F.pmod(F.xxhash64("place"), F.lit(classes)) == 0).distinct()
    found = sorted((row["place"] for row in sampled.toLocalIterator()), key=str.encode)
    cuts = sorted({found[len(found) * i // parts] for i in range(1, parts)}, key=str.encode) if found else []
    return (
        rows.withColumn("part", _cuts_up_to(_place(key, tie), cuts))
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", key, tie, *more)
    )


def _cuts_up_to(key: Column, cuts: list) -> Column:
    """How many of the sorted cuts are at most the key, by binary search."""
    if not cuts:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(len(cuts).bit_length()))))
    table = F.lit(cuts)

    def step(found: Column, more: Column) -> Column:
        further = found + more
        passed = F.when(further <= len(cuts), F.element_at(table, further) <= key).otherwise(False)
        return F.when(passed, further).otherwise(found)

    return F.aggregate(steps, F.lit(0), step)
