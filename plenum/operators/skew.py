"""Joins of many rows to one row per key, when a few keys hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner", hot_rows: int = 100_000) -> DataFrame:
    """Join ``facts`` to ``lookup`` (one row per key) without gathering a hot key in one task.

    The keys with the most rows (at most ``HOT_KEYS`` of them, each above
    ``hot_rows``) get their lookup row by broadcast, whose size that count
    bounds; their rows stay where they are.  A key outside that set holds at
    most one row in ``HOT_KEYS`` of the total, or ``hot_rows``, and takes the
    ordinary shuffled join.  ``how`` is "inner" or "left"; NULL keys match
    nothing.
    """
    hot = (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > hot_rows)
        .orderBy(F.col("_rows").desc(), key)
        .limit(HOT_KEYS)
        .select(key)
    )
    spread = facts.join(F.broadcast(hot), key, "left_semi").join(
        F.broadcast(lookup.join(F.broadcast(hot), key, "left_semi")), key, how
    )
    rest = facts.join(F.broadcast(hot), key, "left_anti").join(lookup, key, how)
    return spread.unionByName(rest)
