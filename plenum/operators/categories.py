"""Category detection: was an article category found in an article's title or tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CATEGORY_ENTITY


def category_rows(entities: DataFrame) -> DataFrame:
    """Article ids of exact category entity rows (repeats kept).

    The type is compared as stored, so case or blank variants do not count.
    The equality filter is pushed to the Parquet scan.
    """
    return entities.where(F.col("entity_type") == F.lit(CATEGORY_ENTITY)).select(F.col("article_id").alias("id"))


def category_ids(entities: DataFrame) -> DataFrame:
    """Distinct article ids with an exact category entity row."""
    return category_rows(entities).distinct()


def category_detected(visible: DataFrame, title_entities: DataFrame, tag_entities: DataFrame) -> DataFrame:
    """One row per visible article id: article_category_detected 1 or 0.

    Both entity tables are reduced to distinct ids before one left join, which
    avoids the title-by-tag fan-out of joining them one after the other.
    """
    hits = category_rows(title_entities).unionByName(category_rows(tag_entities)).distinct()
    return visible.select("id").join(hits.withColumn("_hit", F.lit(1)), "id", "left").select(
        "id", F.coalesce(F.col("_hit"), F.lit(0)).alias("article_category_detected")
    )


def category_detection_sources(
    visible: DataFrame, title_entities: DataFrame, tag_entities: DataFrame
) -> DataFrame:
    """Visible articles by where their category was found: title_only, tag_only, both or none.

    One aggregate computes all four counts, and ``stack`` turns them into four
    rows, so every class is listed even when its count is zero.
    """
    t = category_ids(title_entities).withColumn("_t", F.lit(1))
    g = category_ids(tag_entities).withColumn("_g", F.lit(1))
    v = visible.select("id").join(t, "id", "left").join(g, "id", "left")
    has_t, has_g = F.col("_t").isNotNull(), F.col("_g").isNotNull()
    counts = v.agg(
        F.count_if(has_t & ~has_g).alias("title_only"),
        F.count_if(~has_t & has_g).alias("tag_only"),
        F.count_if(has_t & has_g).alias("both"),
        F.count_if(~has_t & ~has_g).alias("none"),
        F.count(F.lit(1)).alias("total"),
    )
    rows = counts.selectExpr(
        "stack(4, 'title_only', title_only, 'tag_only', tag_only, 'both', both, 'none', none) "
        "AS (detected_by, articles)",
        "total",
    )
    return rows.select(
        "detected_by",
        F.col("articles").cast("long").alias("articles"),
        F.try_divide("articles", "total").alias("share"),
    )


def category_code_variants(title_entities: DataFrame, tag_entities: DataFrame) -> DataFrame:
    """Entity types that look like the category code but differ from it exactly.

    A type counts when it is not exactly the code but equals it after trimming
    white space and ignoring case.  Such rows do not count as detected, so this
    report shows how many articles an upstream spelling problem costs.
    """
    both = title_entities.select(F.lit("title").alias("entity_table"), "article_id", "entity_type").unionByName(
        tag_entities.select(F.lit("tag").alias("entity_table"), "article_id", "entity_type")
    )
    folded = F.lower(F.regexp_replace("entity_type", r"(?U)^\s+|\s+$", ""))
    variants = both.where((F.col("entity_type") != F.lit(CATEGORY_ENTITY)) & (folded == F.lit(CATEGORY_ENTITY.lower())))
    return variants.groupBy("entity_table", "entity_type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("article_id").alias("articles")
    )
