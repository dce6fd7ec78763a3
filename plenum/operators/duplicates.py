"""Same-day duplicates: articles visible on the same day under the same author and title."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import dup_key
from ..sources.tables import day_in_range
from .graph import connected_components


def article_keys(articles: DataFrame, key_mode: str = "concat") -> DataFrame:
    """Current duplicate key per article id; articles without a key are left out."""
    key = dup_key("author_name", "title", key_mode)
    return articles.select(F.col("id").alias("article_id"), key.alias("dup_key")).where(F.col("dup_key").isNotNull())


def keyed_visibility(
    articles: DataFrame, visibility: DataFrame, calendar_days: DataFrame, start: str | dt.date, end: str | dt.date,
    key_mode: str = "concat",
) -> DataFrame:
    """Visibility rows of the range on calendar days, with the article's current key.

    Every joined row is kept: a repeated visibility row counts twice.  The
    calendar is a bounded day dimension and is broadcast as a semi-join filter.
    """
    days = F.broadcast(calendar_days.where(day_in_range("day_date", start, end)).select("day_date"))
    rows = (
        visibility.where(day_in_range("day_date", start, end))
        .select("article_id", "day_date")
        .join(days, "day_date", "left_semi")
    )
    return rows.join(article_keys(articles, key_mode), "article_id")


def duplicate_groups(
    articles: DataFrame, visibility: DataFrame, calendar_days: DataFrame, start: str | dt.date, end: str | dt.date,
    key_mode: str = "concat",
) -> DataFrame:
    """(day_date, dup_key) groups with more than one joined visibility row.

    The count is an algebraic aggregate, so a very common key (a desk's daily
    briefing title) is combined map-side before the shuffle.
    """
    keyed = keyed_visibility(articles, visibility, calendar_days, start, end, key_mode)
    return (
        keyed.groupBy("day_date", "dup_key")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .where(F.col("article_count") > 1)
    )


def duplicate_group_sizes(groups: DataFrame) -> DataFrame:
    """Number of groups and distinct keys per group size."""
    return groups.groupBy("article_count").agg(
        F.count(F.lit(1)).alias("groups"), F.countDistinct("dup_key").alias("distinct_keys")
    )


def heavy_hitter_dup_keys(
    articles: DataFrame, visibility: DataFrame, start: str | dt.date, end: str | dt.date, k: int = 50
) -> DataFrame:
    """The k keys with the most article-day visibility rows in the range.

    Weights are exact: a map-side combined count per key is as cheap as a
    sketch here, because the number of keys is bounded by the number of
    articles.  The top k is taken per partition and merged (a top-k report is
    the purpose, so the limit is the feature).
    """
    rows = visibility.where(day_in_range("day_date", start, end)).select("article_id")
    weights = rows.join(article_keys(articles), "article_id").groupBy("dup_key").agg(
        F.count(F.lit(1)).alias("weight")
    )
    return weights.orderBy(F.desc("weight"), "dup_key").limit(k)


def duplicate_components(
    articles: DataFrame, visibility: DataFrame, calendar_days: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Duplicate families: articles linked by sharing a key on some day, closed transitively.

    Each (day, key) group is a hub node, so a group of n articles adds n edges
    rather than n * (n - 1) / 2 pairs.  Only groups with at least two distinct
    articles link anything; articles without links are left out.
    """
    keyed = keyed_visibility(articles, visibility, calendar_days, start, end).select(
        "article_id", "day_date", "dup_key"
    ).distinct()
    linked_groups = (
        keyed.groupBy("day_date", "dup_key")
        .agg(F.min("article_id").alias("_lo"), F.max("article_id").alias("_hi"))
        .where(F.col("_lo") < F.col("_hi"))
        .select("day_date", "dup_key")
    )
    members = keyed.join(linked_groups, ["day_date", "dup_key"], "left_semi").select(
        F.col("article_id").alias("node"), F.struct("day_date", "dup_key").alias("hub")
    )
    comps = connected_components(members)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("article_id"), F.col("component").alias("family_id"), "family_size"
    )
