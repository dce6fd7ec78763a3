"""Operators over the daily visibility facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import day_in_range


def visible_ids(visibility: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Distinct article ids with a visibility row in the inclusive range.

    The distinct runs as a partial aggregate before its shuffle, so an article
    that is visible every day (a live ticker) ships one row per map task.
    """
    return (
        visibility.where(day_in_range("day_date", start, end))
        .select(F.col("article_id").alias("id"))
        .distinct()
    )


def visible_articles(
    articles: DataFrame, visibility: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Current articles (by id) visible at least once in the inclusive range.

    Written as a semi join: Catalyst does not turn an inner join plus
    DISTINCT into one, and a semi join never multiplies rows.
    """
    return articles.select("id").join(visible_ids(visibility, start, end), "id", "left_semi")


def last_visible_day(
    visibility: DataFrame, calendar: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Greatest visible day per article and period inside the inclusive range.

    A plain aggregate, not a window maximum followed by DISTINCT (which
    Catalyst would keep as a sort and a window).  Days missing from the
    calendar are dropped by the broadcast join.
    """
    cal = F.broadcast(calendar.where(day_in_range("day_date", start, end)).select("day_date", "period_id"))
    rows = visibility.where(day_in_range("day_date", start, end)).select("article_id", "day_date")
    return rows.join(cal, "day_date").groupBy("article_id", "period_id").agg(
        F.max("day_date").alias("last_visible_day")
    )


def upstream_coverage(
    visibility: DataFrame, calendar_days: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Visibility rows per calendar day of the range; days with none are flagged.

    Every calendar day of the range is listed.  The per-day counts are bounded
    by the number of days in the range, so that side is broadcast.
    """
    days = calendar_days.where(day_in_range("day_date", start, end)).select("day_date")
    counts = visibility.where(day_in_range("day_date", start, end)).groupBy("day_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    row_count = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return days.join(F.broadcast(counts), "day_date", "left").select(
        "day_date", row_count.alias("row_count"), (row_count == 0).alias("is_empty")
    )


def visibility_streaks(visibility: DataFrame) -> DataFrame:
    """Maximal runs of consecutive visible days per article.

    Gaps and islands: within an article, day minus its rank is constant along
    a run.  The window partition of one article holds at most one row per
    calendar day, so even an article visible every day stays small.
    """
    days = visibility.select("article_id", "day_date").distinct()
    rank = F.row_number().over(Window.partitionBy("article_id").orderBy("day_date"))
    islands = days.withColumn("island", F.date_sub("day_date", rank))
    return islands.groupBy("article_id", "island").agg(
        F.min("day_date").alias("streak_start"),
        F.max("day_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("island")


#: Sketches of 2^12 registers estimate distinct counts with a standard error of 1.6 percent.
SKETCH_LOG2 = 12


def visible_sketches(visibility: DataFrame) -> DataFrame:
    """day_date and a mergeable distinct-count sketch of the articles visible on that day, a few kilobytes each.

    Stored once per day, sketches answer for any period without the visibility
    rows.  Rows of a later load make further sketches of the same days, which
    merge with the stored ones; articles counted twice do no harm.
    """
    return visibility.groupBy("day_date").agg(F.hll_sketch_agg("article_id", SKETCH_LOG2).alias("articles"))


def approx_visible_articles(sketches: DataFrame, calendar: DataFrame) -> DataFrame:
    """About how many articles were visible in each period (NULL day_date) and on each of its days, from daily sketches."""
    dated = sketches.join(F.broadcast(calendar.select("day_date", "period_id")), "day_date")
    count = F.hll_sketch_estimate(F.hll_union_agg("articles")).alias("visible_articles")
    days = dated.groupBy("period_id", "day_date").agg(count)
    periods = dated.groupBy("period_id").agg(count)
    return periods.select("period_id", F.lit(None).cast("date").alias("day_date"), "visible_articles").unionByName(days)
