"""Pass rates kept current load by load, from the differences that each load makes.

What an article adds to the rates is its share: one row per flag row, in its
segment and period.  A share holds from the load that made it to the load that
replaces it, so each share is added once and taken out once.  Summing these
signed shares by load gives the rates after every load at once; no load is ever
analysed again from scratch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import FLAGS, clean_text_length
from ..operators import criteria, history, metrics
from ..operators.duplicates import article_keys
from ..operators.snapshot import VERSION_COLUMNS, saved_before
from ..sources.tables import Sources, day_in_range, periods
from .analysis import CompletenessPlan
from .workspace import computed_once

REVISION_KEY = ("load_day", "inv_category", "period_id")


def _states(plan: CompletenessPlan) -> DataFrame:
    """article_id, period_id, last_visible_day and date_last_status with the loads ``since`` and ``until`` they held.

    A new state begins with every load that brought the article a visible day
    of the period, or a version saved by its end.
    """
    s = plan.sources
    cal = F.broadcast(plan.calendar.select("day_date", "period_id", "period_end_day"))
    days = s.visibility_daily.where(day_in_range("day_date", plan.start, plan.end)).join(cal, "day_date")
    article = ["article_id", "period_id", "period_end_day"]
    seen = days.groupBy(*article, F.to_date("loaded_at").alias("since")).agg(F.max("day_date").alias("day"))

    versions = saved_before(s.article_versions, plan.end).select(
        F.col("id").alias("article_id"), F.to_date("updated_at").alias("saved"), F.to_date("loaded_at").alias("loaded"),
        F.when(F.col("visibility_aspects") == 0, F.col("updated_at")).alias("visible"),
    )
    saves = computed_once(versions.groupBy("article_id", "saved", "loaded").agg(F.max("visible").alias("visible")))
    spans = seen.groupBy(*article).agg(F.min("since").alias("first"))
    later = spans.join(saves, "article_id").where((F.col("loaded") > F.col("first")) & (F.col("saved") <= F.col("period_end_day")))
    loads = seen.unionByName(later.select(*article, F.col("loaded").alias("since"), F.lit(None).cast("date").alias("day")))
    loads = loads.groupBy("article_id", "period_id", "since").agg(F.max("day").alias("day"))

    by_load = Window.partitionBy("article_id", "period_id").orderBy("since")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = loads.select("article_id", "period_id", "since", F.lead("since").over(by_load).alias("until"), F.max("day").over(so_far).alias("last_visible_day"))
    known = (F.col("loaded") <= F.col("since")) & (F.col("saved") <= F.col("last_visible_day"))
    newest = states.join(saves, "article_id").where(known & F.col("visible").isNotNull())
    return newest.groupBy(*states.columns).agg(F.max("visible").alias("date_last_status"))


def _duplicated_since(plan: CompletenessPlan) -> DataFrame:
    """dup_key, last_visible_day and ``duplicated``, the load that brought the key its second row of the day."""
    s = plan.sources
    days = s.visibility_daily.where(day_in_range("day_date", plan.start, plan.end)).join(F.broadcast(plan.calendar), "day_date", "left_semi")
    rows = days.join(article_keys(s.articles, plan.key_mode), "article_id")
    counts = rows.groupBy("day_date", "dup_key", F.to_date("loaded_at").alias("load")).agg(F.count(F.lit(1)).alias("rows"))
    so_far = F.sum("rows").over(Window.partitionBy("day_date", "dup_key").orderBy("load"))
    groups = counts.withColumn("so_far", so_far).where(F.col("so_far") > 1).groupBy("dup_key", F.col("day_date").alias("last_visible_day"))
    return groups.agg(F.min("load").alias("duplicated"))


def _shares(plan: CompletenessPlan) -> DataFrame:
    """The flag rows of every state, with ``since``, ``until`` and ``duplicated``."""
    s = plan.sources
    length = F.col("clean_length") if "clean_length" in s.article_versions.columns else clean_text_length("content")
    versions = saved_before(s.article_versions, plan.end).select(
        F.col("id").alias("article_id"), F.col("updated_at").alias("date_last_status"), F.to_date("loaded_at").alias("loaded"),
        *(c for c in VERSION_COLUMNS if c != "content"), length.alias("clean_length"),
    )
    live = versions.join(_states(plan), ["article_id", "date_last_status"]).where(F.col("loaded") <= F.col("since"))
    # The criteria carry the period through unread, so it can hold the loads as well.
    typed = live.join(s.article_types.select("article_id", "is_premium"), "article_id").withColumn("period_id", F.struct("period_id", "since", "until"))
    groups = _duplicated_since(plan)
    no_groups = groups.where("false").select("dup_key", F.col("last_visible_day").alias("day_date"))
    flags = criteria.completeness_flags(criteria.version_criteria(typed, plan.key_mode), s.authors, plan.categories, no_groups)
    return flags.join(groups, ["dup_key", "last_visible_day"], "left").select("period_id.*", "is_premium", "duplicated", *FLAGS)


def _signed(sign: int, load: Column, unique: Column, whole: bool = True) -> Column:
    """What a share adds to the sums at a load; of a share that only became a duplicate, the other sums stay."""
    others = (F.col(f) * sign if whole else F.lit(0) for f in FLAGS[:-1])
    sums = [c.cast("long").alias(f) for c, f in zip((*others, unique.cast("int") * sign), FLAGS)]
    return F.struct(load.alias("load_day"), F.lit(sign if whole else 0).cast("long").alias("n"), *sums)


def rate_revisions(sources: Sources, grain: str, start, end) -> DataFrame:
    """The rate rows that each load added or changed, with their new values.

    A load is all version and visibility rows whose ``loaded_at`` falls on one
    day (``load_day``); the other tables count whole from the start.  For every
    segment and period, the row of the latest load is its current rate row.
    """
    plan = CompletenessPlan(sources, grain, start, end)
    since, until, duplicated = F.col("since"), F.col("until"), F.col("duplicated")
    unique_at = lambda load: F.coalesce(duplicated > load, F.lit(True))
    turns = (duplicated > since) & F.coalesce(duplicated < until, F.lit(True))
    parts = F.array_compact(F.array(
        _signed(1, since, unique_at(since)),
        F.when(turns, _signed(-1, duplicated, F.lit(True), whole=False)),
        F.when(until.isNotNull(), _signed(-1, until, F.coalesce(duplicated >= until, F.lit(True)))),
    ))
    signed = _shares(plan).select("period_id", metrics.segment_labels().alias("inv_category"), parts.alias("parts"))
    changes = signed.select("period_id", "inv_category", F.inline("parts")).groupBy("period_id", "inv_category", "load_day")
    sums = changes.agg(*(F.sum(c).alias(c) for c in ("n", *FLAGS)))

    by_load = Window.partitionBy("period_id", "inv_category").orderBy("load_day")
    rates = [(F.sum(f).over(by_load) / F.sum("n").over(by_load)).alias(f"perc_{f}") for f in FLAGS]
    after = sums.select(*REVISION_KEY, F.sum("n").over(by_load).alias("nr_articles_total"), *rates)
    values = F.struct("nr_articles_total", *(f"perc_{f}" for f in FLAGS))
    changed = after.withColumn("_before", F.lag(values).over(by_load)).where(~values.eqNullSafe(F.col("_before")))
    return changed.join(F.broadcast(periods(plan.calendar)), "period_id").select(
        *REVISION_KEY, "period_start_day", "period_end_day", "nr_articles_total", *(f"perc_{f}" for f in FLAGS)
    )


def record_revisions(sources: Sources, grain: str, start, end, path: str) -> DataFrame:
    """Append the revisions of the loads after the last recorded one to the table at ``path``, and return the whole table.

    The rows of one call appear together, so a stopped call leaves what was
    there, and the next one goes on after the last finished load.
    """
    spark = sources.spark
    new = rate_revisions(sources, grain, start, end)
    recorded = history.read_if_exists(spark, path, new.schema)
    last = recorded.agg(F.max("load_day")).first()[0] if recorded is not None else None
    (new if last is None else new.where(F.col("load_day") > F.lit(last))).write.mode("append").parquet(path)
    return spark.read.schema(new.schema).parquet(path)


def rates_after(revisions: DataFrame, load_day: dt.date | None = None) -> DataFrame:
    """The rates as they were after the load of a day; by default, as they are now."""
    known = revisions if load_day is None else revisions.where(F.col("load_day") <= F.lit(load_day))
    return history.latest_rows(known.withColumnRenamed("load_day", "computed_at"))
