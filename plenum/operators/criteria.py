"""The eight completeness criteria of a snapshot version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

CRITERIA_KEYS = (
    "article_id", "is_premium", "date_last_status", "last_visible_day", "period_id", "author_id",
    "dup_key", "article_source",
)
VERSION_FLAGS = C.FLAGS[:5]


def version_criteria(snapshot: DataFrame, key_mode: str = "concat") -> DataFrame:
    """Duplicate key, source label and the five version-level flags per snapshot row.

    Accepts a snapshot carrying either ``content`` or its precomputed
    ``clean_length``.  Identical output rows collapse to one; the distinct
    runs on narrow rows because the content is already projected away.
    """
    length = F.col("clean_length") if "clean_length" in snapshot.columns else C.clean_text_length("content")
    return snapshot.select(
        "article_id",
        "is_premium",
        "date_last_status",
        "last_visible_day",
        "period_id",
        "author_id",
        C.dup_key("author_name", "title", key_mode).alias("dup_key"),
        C.source_label("source").alias("article_source"),
        C.is_reasonable_length(length).alias("is_reasonable_length"),
        C.is_display_friendly_title("title").alias("is_display_friendly_title"),
        C.is_mobile_friendly("is_gframe").alias("is_mobile_friendly"),
        C.reader_rating_shown("rating").alias("reader_rating_shown"),
        C.is_featured("prominence").alias("is_featured"),
    ).distinct()


def completeness_flags(
    criteria: DataFrame, authors: DataFrame, categories: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Adds author_bio_shown, article_category_detected and no_duplicates; never drops a row.

    * every authors row of the author yields its own output row; no match gives 0;
    * the category flag comes from ``categories`` (id, article_category_detected);
    * no_duplicates is 0 when ``duplicates`` has the row's key on its last
      visible day, else 1 (a NULL key never matches).

    All three lookups are left joins whose build sides are one row per key
    (authors may repeat by design); Spark broadcasts them when they are small
    and otherwise shuffles, splitting hot authors or keys with adaptive skew
    handling.
    """
    bio = authors.select("author_id", F.col("author_bio_flag").alias("_bio"))
    cats = categories.select(F.col("id").alias("article_id"), F.col("article_category_detected").alias("_cat"))
    dups = duplicates.select(
        F.col("dup_key").alias("_dk"), F.col("day_date").alias("_dd"), F.lit(True).alias("_dup")
    )
    joined = (
        criteria.join(bio, "author_id", "left")
        .join(cats, "article_id", "left")
        .join(dups, (F.col("dup_key") == F.col("_dk")) & (F.col("last_visible_day") == F.col("_dd")), "left")
    )
    return joined.select(
        *CRITERIA_KEYS,
        *VERSION_FLAGS,
        C.author_bio_shown("_bio").alias("author_bio_shown"),
        C.flag(F.coalesce(F.col("_cat"), F.lit(0)) != 0).alias("article_category_detected"),
        C.flag(F.col("_dup").isNull()).alias("no_duplicates"),
    )
