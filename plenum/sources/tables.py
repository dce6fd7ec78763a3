"""Source tables: declared schemas, readers and the reporting calendar.

Every source is read with its declared schema so that a file whose column
types drifted fails at the scan instead of deep inside a join, and so that
Parquet readers never have to infer anything.  Readers are lazy: nothing is
scanned until an action runs, and Catalyst prunes columns and pushes filters
down to each scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the source tables, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "article_versions": (
        "id BIGINT, updated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
        "visibility_aspects INT, author_id BIGINT, author_name STRING, title STRING, "
        "source STRING, content STRING, is_gframe INT, rating DOUBLE, prominence INT"
    ),
    "articles": "id BIGINT, author_name STRING, title STRING",
    "visibility_daily": "article_id BIGINT, day_date DATE, loaded_at TIMESTAMP_NTZ",
    "article_types": "article_id BIGINT, is_premium INT",
    "authors": "author_id BIGINT, author_name STRING, author_bio_flag INT",
    "title_entities": "article_id BIGINT, entity_type STRING, entity_value STRING, confidence DOUBLE",
    "tag_entities": "article_id BIGINT, entity_type STRING, entity_value STRING, confidence DOUBLE",
    "engagement_daily": "article_id BIGINT, day_date DATE, views BIGINT, reads BIGINT, shares BIGINT",
    "calendar_days": (
        "day_date DATE, week_id INT, week_start_day DATE, week_end_day DATE, "
        "month_id INT, month_start_day DATE, month_end_day DATE"
    ),
}

# Columns a loaded table may carry beyond the declared ones, computed once at
# load time (see ``ingest_article_versions``); readers keep them when present.
DERIVED_COLUMNS: dict[str, tuple[str, ...]] = {"article_versions": ("clean_length",)}

GRAINS = ("WEEK", "MONTH")


def check_grain(grain: str) -> str:
    """Normalise a reporting grain to ``WEEK`` or ``MONTH``."""
    g = grain.upper()
    if g not in GRAINS:
        raise ValueError(f"grain must be WEEK or MONTH, got {grain!r}")
    return g


def as_date(value: str | dt.date) -> dt.date:
    """Accept ISO strings or dates for range arguments."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Sources:
    """Lazy handles on the source tables of one data folder.

    Any table can be replaced by passing a DataFrame, which is how tests feed
    small hand-built inputs through the same code paths as real data.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] | None = None
    database: str | None = None
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Sources":
        """Source tables registered in the session catalog under ``database``."""
        return cls(spark, database=database)

    def table(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; each file is listed once per ``Sources``."""
        if self.overrides and name in self.overrides:
            return self.overrides[name]
        if name not in self._read:
            if self.database is not None:
                table = self.spark.table(f"{self.database}.{name}")
                cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
                cols += [c for c in DERIVED_COLUMNS.get(name, ()) if c in table.columns]
                self._read[name] = table.select(*cols)
            elif self.root is not None:
                self._read[name] = read_table(self.spark, self.root, name)
            else:
                raise ValueError(f"no folder, catalog or DataFrame given for {name}")
        return self._read[name]

    def with_tables(self, **frames: DataFrame) -> "Sources":
        merged = dict(self.overrides or {})
        merged.update(frames)
        return Sources(self.spark, self.root, merged, self.database)

    @property
    def article_versions(self) -> DataFrame:
        return self.table("article_versions")

    @property
    def articles(self) -> DataFrame:
        return self.table("articles")

    @property
    def visibility_daily(self) -> DataFrame:
        return self.table("visibility_daily")

    @property
    def article_types(self) -> DataFrame:
        return self.table("article_types")

    @property
    def authors(self) -> DataFrame:
        return self.table("authors")

    @property
    def title_entities(self) -> DataFrame:
        return self.table("title_entities")

    @property
    def tag_entities(self) -> DataFrame:
        return self.table("tag_entities")

    @property
    def engagement_daily(self) -> DataFrame:
        return self.table("engagement_daily")

    @property
    def calendar_days(self) -> DataFrame:
        return self.table("calendar_days")


def period_calendar(calendar_days: DataFrame, grain: str) -> DataFrame:
    """Day-to-period map for a grain: day_date, period_id, period_start_day, period_end_day.

    The calendar is a day dimension: its size is bounded by the number of
    days ever reported (a few thousand rows), never by data volume, so joins
    against it are broadcast.
    """
    g = check_grain(grain)
    prefix = "week" if g == "WEEK" else "month"
    return calendar_days.select(
        "day_date",
        F.col(f"{prefix}_id").alias("period_id"),
        F.col(f"{prefix}_start_day").alias("period_start_day"),
        F.col(f"{prefix}_end_day").alias("period_end_day"),
    )


def periods(calendar: DataFrame) -> DataFrame:
    """One row per period of a day-to-period map (period id, start, end).

    The map is a bounded day dimension, so it is read as one partition and
    deduplicated there without a shuffle.
    """
    return calendar.coalesce(1).groupBy("period_id").agg(
        F.min("period_start_day").alias("period_start_day"), F.max("period_end_day").alias("period_end_day")
    )


def generate_calendar(spark: SparkSession, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Build a calendar_days table for a day range from date arithmetic alone.

    Week ids are ISO week-year * 100 + ISO week (Monday to Sunday); month ids
    are yyyymm.  Useful where no calendar table is maintained.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first)), F.lit(as_date(last)))).alias("day_date")
    )
    week_start = F.to_date(F.date_trunc("week", "day_date"))  # the Monday of the ISO week
    return days.select(
        "day_date",
        (F.expr("extract(YEAROFWEEK FROM day_date)") * 100 + F.weekofyear("day_date")).cast("int").alias("week_id"),
        week_start.alias("week_start_day"),
        F.date_add(week_start, 6).alias("week_end_day"),
        (F.year("day_date") * 100 + F.month("day_date")).cast("int").alias("month_id"),
        F.trunc("day_date", "month").alias("month_start_day"),
        F.last_day("day_date").alias("month_end_day"),
    )


def day_in_range(col: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive day-range predicate with date literals, so it reaches the Parquet scan."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(as_date(start)), F.lit(as_date(end)))
