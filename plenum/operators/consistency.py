"""Where two inputs that describe the same fact disagree about an analysed article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SOURCE_LABELS
from .duplicates import article_keys

PREMIUM_LABEL, CRAWLED_LABEL = SOURCE_LABELS["PC"], SOURCE_LABELS["cr"]


def source_premium_mismatch(flags: DataFrame) -> DataFrame:
    """Flag rows whose live version's source contradicts the premium flag, per period.

    A paid-customer source with a not-paid flag, or a crawled source with a
    paid flag, means one of the two inputs is wrong, and the article is
    reported in the wrong segment.
    """
    src, prem = F.col("article_source"), F.col("is_premium")
    bad = flags.where(((src == PREMIUM_LABEL) & (prem == 0)) | ((src == CRAWLED_LABEL) & (prem == 1)))
    return bad.groupBy("period_id", "article_source", "is_premium").agg(
        F.countDistinct("article_id").alias("articles"), F.count(F.lit(1)).alias("flag_rows")
    )


def retitled_duplicate_escapes(flags: DataFrame, articles: DataFrame) -> DataFrame:
    """Flag rows whose live version's duplicate key differs from the article's current key.

    Same-day duplicate groups are formed from current authors and titles,
    but a flag row is matched with the key of its live version; where the
    two differ (a retitled article, a renamed author), the no-duplicates flag
    judges a key the groups never saw.
    """
    current = article_keys(articles).withColumnRenamed("dup_key", "current_key")
    rows = flags.select("period_id", "article_id", "last_visible_day", F.col("dup_key").alias("live_key")).distinct()
    return rows.join(current, "article_id", "left").where(~F.col("live_key").eqNullSafe(F.col("current_key"))).select(
        "period_id", "article_id", "last_visible_day", "live_key", "current_key"
    )
