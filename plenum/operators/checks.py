"""Data checks: row-count gates and data-quality reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RowCountError(ValueError):
    """A produced table has fewer rows than its minimum."""


def row_counts(tables: list[tuple[str, DataFrame, int]]) -> DataFrame:
    """table_name, row_count, min_rows, passed (equal to the minimum passes)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long"),
            F.lit(int(minimum)).cast("long").alias("min_rows"),
        )
        for name, df, minimum in tables
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("row_count") >= F.col("min_rows"))


def row_count_check(tables: list[tuple[str, DataFrame, int]]) -> DataFrame:
    """Count each table against its minimum; raise ``RowCountError`` if any falls short.

    Only one small row per table reaches the driver.  The error names every
    failing table with its count and minimum, so a stopped run says why.
    """
    result = row_counts(tables)
    rows = result.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['table_name']}: {r['row_count']} rows, minimum {r['min_rows']}" for r in failed)
        raise RowCountError(f"row-count check failed: {detail}")
    spark = result.sparkSession
    return spark.createDataFrame(rows, result.schema)


def _as_checks(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of named counts into (check_name, failed_rows) rows."""
    parts = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {parts}) AS (check_name, failed_rows)").select(
        "check_name", F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long").alias("failed_rows")
    )


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 96-bit fingerprint of a whole row (two independent hashes).

    Grouping by (id, updated_at, fingerprint) finds exact repeats without
    shuffling the wide text columns; a false match would need two different
    rows of one article and timestamp to collide in both hashes.
    """
    cols = [F.col(c) for c in df.columns]
    nulls = [c.isNull() for c in cols]  # Spark's hashes skip NULLs, so their places are hashed too
    return F.struct(F.xxhash64(*cols, *nulls).alias("h1"), F.hash(*cols, *nulls).alias("h2"))


ROW_RULES = (
    "null_author_id", "null_title", "empty_title", "null_content", "null_source", "unknown_source",
    "hidden_code", "gframe_out_of_domain", "rating_out_of_range", "prominence_out_of_range",
)


def validate_article_versions(versions: DataFrame) -> DataFrame:
    """Rows failing each domain rule the completeness analysis relies on (repeats count).

    One pass over the table: each row gets its rule outcomes and a
    fingerprint, and rows are counted per (id, updated_at, fingerprint).
    Identical rows share every outcome, so rule totals, exact repeats and
    timestamp ties all come from those narrow counts, and the wide text
    columns are read once and never shuffled.  All checks are listed, zeros
    included.
    """
    c = F.col
    src = c("source")
    rules = {
        "null_author_id": c("author_id").isNull(),
        "null_title": c("title").isNull(),
        "empty_title": c("title") == "",
        "null_content": c("content").isNull(),
        "null_source": src.isNull(),
        "unknown_source": src.isNotNull() & ~src.isin("PC", "cr"),
        "hidden_code": c("visibility_aspects") != 0,
        "gframe_out_of_domain": c("is_gframe").isNotNull() & ~c("is_gframe").isin(0, 1),
        "rating_out_of_range": c("rating").isNotNull() & ~c("rating").between(0, 5),
        "prominence_out_of_range": c("prominence").isNotNull() & ~c("prominence").between(1, 6),
        "late_load": c("loaded_at") > c("updated_at") + F.expr("INTERVAL 24 HOURS"),
    }
    marked = versions.select(
        "id", "updated_at", row_fingerprint(versions).alias("fp"),
        *[F.when(cond, 1).otherwise(0).alias(name) for name, cond in rules.items()],
    )
    per_row = marked.groupBy("id", "updated_at", "fp").agg(
        F.count(F.lit(1)).alias("n"), *[F.max(name).alias(name) for name in rules]
    )
    per_time = per_row.groupBy("id", "updated_at").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("extra"),
        *[F.sum(F.col("n") * F.col(name)).alias(name) for name in rules],
    )
    totals = per_time.agg(
        *[F.sum(name).alias(name) for name in rules],
        F.sum("extra").alias("exact_repeat"),
        F.sum(F.when(F.col("variants") > 1, F.col("rows"))).alias("timestamp_tie"),
    )
    return _as_checks(totals, [*ROW_RULES, "exact_repeat", "timestamp_tie", "late_load"])


def late_load_limit(day: str = "day_date"):
    """Midnight starting the day two days after ``day``: rows loaded later are late."""
    return F.to_timestamp_ntz(F.date_add(F.col(day), 2))


def validate_visibility_daily(visibility: DataFrame, articles: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Repeats, reloads, late loads, orphans and off-calendar days of the visibility facts."""
    ids = articles.select(F.col("id").alias("_id"), F.lit(True).alias("_known")).distinct()
    days = F.broadcast(calendar_days.select(F.col("day_date").alias("_day"), F.lit(True).alias("_on_cal")))
    tagged = visibility.join(ids, F.col("article_id") == F.col("_id"), "left").join(
        days, F.col("day_date") == F.col("_day"), "left"
    )
    rows = tagged.agg(
        F.count_if(F.col("loaded_at") > late_load_limit()).alias("late_load"),
        F.count_if(F.col("_known").isNull()).alias("orphan"),
        F.count_if(F.col("_on_cal").isNull()).alias("off_calendar"),
    )
    per_load = visibility.groupBy("article_id", "day_date", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_load.groupBy("article_id", "day_date").agg(
        F.sum(F.col("n") - 1).alias("repeat"), (F.count(F.lit(1)) - 1).alias("reload")
    )
    keyed = per_day.agg(F.sum("repeat").alias("exact_repeat"), F.sum("reload").alias("reload"))
    return _as_checks(keyed, ["exact_repeat", "reload"]).unionByName(
        _as_checks(rows, ["late_load", "orphan", "off_calendar"])
    )


def referential_integrity_check(links: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per link (name, child, child key, parent, parent key): child, orphan, orphan-key and NULL-key counts.

    Both sides are reduced to one row per key before they meet, so repeated
    parent rows never multiply children, and a key that holds much of the
    child table travels as one counted row per task.
    """
    parts = []
    for name, child, ckey, parent, pkey in links:
        keys = parent.select(F.col(pkey).alias("_pk")).distinct().withColumn("_hit", F.lit(True))
        counted = child.groupBy(F.col(ckey).alias("_ck")).agg(F.count(F.lit(1)).alias("_rows"))
        missing = F.col("_ck").isNull()
        orphan = ~missing & F.col("_hit").isNull()
        parts.append(
            counted.join(keys, F.col("_ck") == F.col("_pk"), "left").agg(
                F.sum("_rows").alias("child_rows"),
                F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_rows"),
                F.count_if(orphan).alias("orphan_keys"),
                F.sum(F.when(missing, F.col("_rows"))).alias("null_keys"),
            ).na.fill(0).select(F.lit(name).alias("link"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def author_dimension_conflicts(authors: DataFrame) -> DataFrame:
    """Author ids with more than one dimension row, and whether their bio flags disagree.

    NULL counts as a flag value of its own.
    """
    per = authors.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.coalesce(F.col("author_bio_flag").cast("string"), F.lit("\u0000null"))).alias("distinct_flags"),
    )
    return per.where(F.col("row_count") > 1).select(
        "author_id", F.col("row_count").cast("long"), F.col("distinct_flags").cast("long"),
        (F.col("distinct_flags") > 1).alias("conflicting"),
    )
