"""Author identities across the author dimension and the version history."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components


@lru_cache(maxsize=1)
def _casefold_udf():
    # A local function is shipped to the executors by value, so they need
    # only pandas, not this package.
    def casefold_batch(names: pd.Series) -> pd.Series:
        return names.str.casefold()

    return F.pandas_udf(casefold_batch, "string")


def casefold(col):
    """Full Unicode case folding ("Straße" and "STRASSE" fold alike), one Arrow batch at a time.

    Spark's own lower and upper map one code point at a time and cannot
    expand "ß" to "ss"; callers apply this to distinct names only.
    """
    return _casefold_udf()(col)


def normalized_name(name: str = "author_name"):
    """Name with outer white space trimmed, inner runs collapsed and case folded; NULL if empty."""
    collapsed = F.regexp_replace(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.nullif(casefold(collapsed), F.lit(""))


def author_identity_resolution(authors: DataFrame, versions: DataFrame) -> DataFrame:
    """Join author ids that appear with the same normalized name, transitively.

    Each normalized name is a hub linking every id seen with it, in either
    table; components are closed by label propagation.  Ids whose names link
    nothing form identities of their own.  Names are normalised after the
    (id, name) pairs are made distinct, so the folding runs once per spelling.
    """
    pairs = authors.select("author_id", "author_name").unionByName(
        versions.select("author_id", "author_name")
    ).where(F.col("author_id").isNotNull()).distinct()
    named = pairs.select(F.col("author_id").alias("node"), normalized_name().alias("hub")).where(
        F.col("hub").isNotNull()
    ).distinct()
    comps = connected_components(named)
    ids = pairs.select(F.col("author_id").alias("node")).distinct()
    labelled = ids.join(comps, "node", "left").select(
        F.col("node").alias("author_id"), F.coalesce("component", "node").alias("identity_id")
    )
    sizes = labelled.groupBy("identity_id").agg(F.count(F.lit(1)).alias("ids_in_identity"))
    return labelled.join(sizes, "identity_id").select("author_id", "identity_id", "ids_in_identity")
