"""Running totals over rows in hash order, in many small windows instead of one per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group's rows are cut into this many ranges of the hash.
RANGES_LOG2 = 12


def hash_range(order: str) -> Column:
    return F.shiftright(order, 64 - RANGES_LOG2)


def totals_before(rows: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """group, range and ``before``: what ``value`` sums to in the group's earlier ranges of ``order``, a 64-bit hash."""
    totals = rows.groupBy(group, hash_range(order).alias("range")).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(group, "range", "total", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
