"""Stream reports: each keeps a table up to date as source rows arrive.

Every report is a stateful streaming aggregate with an upsert sink (see
``sinks``).  No row is dropped for lateness: the aggregates are algebraic
(max, min, count, sum), so a late row simply updates its key, and there is
no watermark to discard it.  State size is bounded by the number of keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ALL_INVENTORY, segment
from ..operators.checks import late_load_limit
from ..operators.duplicates import article_keys
from .sinks import compact, current_rows, upsert_stream


@dataclass(frozen=True)
class StreamReport:
    """A streaming aggregate and how to upsert it."""

    aggregate: DataFrame
    keys: list[str]
    partition_by: str

    def run(self, target: str, checkpoint: str, name: str | None = None, state_partitions: int | None = None):
        return upsert_stream(self.aggregate, target, checkpoint, self.keys, self.partition_by, name, state_partitions)

    def current(self, target: str) -> DataFrame:
        """The maintained table: newest row per key of the change table at ``target``."""
        return current_rows(self.aggregate.sparkSession, target, self.keys)

    def compact(self, target: str) -> None:
        """Fold the changes so far into a base, keeping later reads short."""
        compact(self.aggregate.sparkSession, target, self.keys)


def last_visible_day_stream(visibility: DataFrame, calendar: DataFrame) -> StreamReport:
    """Greatest visible day per (article, period), over every calendar day."""
    cal = F.broadcast(calendar.select("day_date", "period_id"))
    agg = visibility.join(cal, "day_date").groupBy("article_id", "period_id").agg(
        F.max("day_date").alias("last_visible_day")
    )
    return StreamReport(agg, ["article_id", "period_id"], "period_id")


def duplicate_groups_stream(visibility: DataFrame, articles: DataFrame, calendar_days: DataFrame) -> StreamReport:
    """Same-day groups of one author-and-title key, over every calendar day, against current articles.

    Counts only grow, so a group that reached two rows never has to be
    removed; groups of one row are kept out of the table.
    """
    days = F.broadcast(calendar_days.select("day_date"))
    rows = visibility.select("article_id", "day_date").join(days, "day_date", "left_semi")
    agg = (
        rows.join(article_keys(articles), "article_id")
        .groupBy("day_date", "dup_key")
        .agg(F.count(F.lit(1)).alias("article_count"))
        .where(F.col("article_count") > 1)
    )
    return StreamReport(agg, ["day_date", "dup_key"], "day_date")


ID_BUCKETS = 64


def current_version_stream(versions: DataFrame) -> StreamReport:
    """Newest visible version per article; a late, older version never replaces a newer one."""
    newest = versions.where(F.col("visibility_aspects") == 0).groupBy("id").agg(
        F.max(F.struct("updated_at", "title", "author_id", "prominence", "is_gframe")).alias("v")
    )
    agg = newest.select(
        "id", "v.updated_at", "v.title", "v.author_id", "v.prominence", "v.is_gframe",
        F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).cast("int").alias("id_bucket"),
    )
    return StreamReport(agg, ["id"], "id_bucket")


def upstream_coverage_stream(visibility: DataFrame) -> StreamReport:
    """Rows, late rows and the last load time per visible day, updated with every load."""
    agg = visibility.groupBy("day_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("loaded_at") > late_load_limit()).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return StreamReport(agg, ["day_date"], "day_date")


def daily_engagement_stream(engagement: DataFrame, article_types: DataFrame) -> StreamReport:
    """Running views, reads and shares per day and premium segment.

    PAID and NOT PAID count an engagement row once per matching type row;
    ALL INVENTORY counts every engagement row once, typed or not.
    """
    measures = ["views", "reads", "shares"]
    types = article_types.where(F.col("is_premium").isin(0, 1)).select(
        "article_id", segment("is_premium").alias("inv_category")
    )
    typed = engagement.join(types, "article_id").select("day_date", "inv_category", *measures)
    total = engagement.select("day_date", F.lit(ALL_INVENTORY).alias("inv_category"), *measures)
    agg = typed.unionByName(total).groupBy("day_date", "inv_category").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    return StreamReport(agg, ["day_date", "inv_category"], "day_date")


def late_row_monitor_stream(versions: DataFrame, visibility: DataFrame) -> StreamReport:
    """Rows loaded per night and table, and how many were for days more than one day back."""

    def tagged(df: DataFrame, table: str, event_day) -> DataFrame:
        load_day = F.to_date("loaded_at")
        return df.select(
            F.lit(table).alias("source_table"),
            load_day.alias("load_day"),
            (event_day < F.date_sub(load_day, 1)).alias("late"),
        )

    rows = tagged(versions, "article_versions", F.to_date("updated_at")).unionByName(
        tagged(visibility, "visibility_daily", F.col("day_date"))
    )
    agg = rows.groupBy("source_table", "load_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows")
    )
    return StreamReport(agg, ["source_table", "load_day"], "load_day")
