"""Point-in-time reads of the version history.

The history has one row per saved version and no end time.  The questions
asked of it are "as of day d, which version was newest?" (an as-of join) and
"when did each version stop being current?" (a lead).  One live-ticker
article can hold a large share of all versions, so both are computed on
per-(article, day) or per-(article, hour) summaries first: a window or join
keyed by article alone then sees at most one row per day of history for any
article, however often it was saved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_text_length, ntz
from ..sources.tables import as_date, day_in_range

VERSION_COLUMNS = (
    "author_id", "author_name", "title", "source", "content", "is_gframe", "rating", "prominence",
)


def saved_before(versions: DataFrame, end: str | dt.date | None) -> DataFrame:
    """Versions saved no later than the end of day ``end``.

    No version saved after the last day of a range can be live on a day of
    it, so this bound is safe to push to the scan.  There is no lower bound:
    an article may be live on a version saved long before the range.
    """
    if end is None:
        return versions
    limit = dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time())
    return versions.where(F.col("updated_at") < ntz(limit))


def as_of_latest(events: DataFrame, probes: DataFrame, key: str, value: str) -> DataFrame:
    """For each probe (key, day), the ``value`` of the latest event with event day <= day.

    ``events`` has columns key, ``day`` and a non-NULL struct ``value``, at
    most one row per (key, day); ``probes`` has key and ``day``.  Events and
    probes are unioned and sorted per key, events before probes on the same
    day, and the last event value is carried forward: linear in the input
    instead of pairing every probe with every earlier event.  Probes with no
    earlier event get NULL.
    """
    ev = events.select(key, "day", F.lit(0).alias("_probe"), F.col(value).alias("_v"))
    vtype = events.schema[value].dataType
    pr = probes.select(key, "day", F.lit(1).alias("_probe"), F.lit(None).cast(vtype).alias("_v"))
    w = (
        Window.partitionBy(key)
        .orderBy("day", "_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = ev.unionByName(pr).select(key, "day", "_probe", F.last("_v", ignorenulls=True).over(w).alias(value))
    return carried.where(F.col("_probe") == 1).drop("_probe")


def last_visible_status(
    versions: DataFrame, last_days: DataFrame, end: str | dt.date | None = None
) -> DataFrame:
    """Newest visible version time saved on or before each article's last visible day.

    ``last_days`` has article_id and last_visible_day.  Only versions with
    visibility_aspects = 0 count; the whole last day counts; articles with no
    such version are dropped.  One row per distinct (article_id, last_visible_day).
    """
    visible = saved_before(versions, end).where(F.col("visibility_aspects") == 0)
    per_day = visible.groupBy(F.col("id").alias("article_id"), F.to_date("updated_at").alias("day")).agg(
        F.struct(F.max("updated_at").alias("ts")).alias("latest")
    )
    # A day lies in one period, so (article, last visible day) pairs are already distinct.
    probes = last_days.select("article_id", F.col("last_visible_day").alias("day"))
    found = as_of_latest(per_day, probes, "article_id", "latest")
    return found.where(F.col("latest").isNotNull()).select(
        "article_id", F.col("day").alias("last_visible_day"), F.col("latest.ts").alias("date_last_status")
    )


def version_snapshot(
    versions: DataFrame,
    status: DataFrame,
    types: DataFrame,
    calendar: DataFrame,
    end: str | dt.date | None = None,
    content_as_length: bool = False,
    few_status: bool = False,
) -> DataFrame:
    """The full version row live on each article's last visible day.

    Every version with id = article_id and updated_at = date_last_status
    matches, whatever its visibility (timestamp ties fan out), times every
    type row of the article (no row drops the article; repeats fan out), with
    the period of the last visible day.

    Content should not move for versions that do not match.  A caller that
    knows ``status`` to be small says so with ``few_status``, and it is sent to
    the scan of the versions instead.  A version table bucketed by id and time
    (see ``bucketed_versions``) is read in place, whatever the size of
    ``status``.

    With ``content_as_length`` the content is replaced by its clean length
    (``clean_length``); the completeness flags need nothing else from it.  A
    version table that already carries ``clean_length`` (stored once per
    version at load time) is read without its content; otherwise the length is
    taken before the join moves a row, or after it where no row moves.
    """
    join_keys = ["article_id", "date_last_status"]
    kept = [c for c in VERSION_COLUMNS if not (content_as_length and c == "content")]
    v = saved_before(versions, end).withColumnsRenamed({"id": "article_id", "updated_at": "date_last_status"})
    length = F.col("clean_length") if "clean_length" in versions.columns else clean_text_length("content")
    measured = [length.alias("clean_length")] if content_as_length else []
    if few_status:
        live = v.join(F.broadcast(status), join_keys).select(*join_keys, "last_visible_day", *kept, *measured)
    else:
        live = v.select(*join_keys, *kept, *measured).join(status, join_keys)
    cal = F.broadcast(calendar.select(F.col("day_date").alias("last_visible_day"), "period_id"))
    typed = live.join(cal, "last_visible_day").join(types.select("article_id", "is_premium"), "article_id")
    kept += ["clean_length"] if content_as_length else []
    return typed.select("article_id", "period_id", "last_visible_day", "date_last_status", "is_premium", *kept)


def hidden_on_visible_days(
    visibility: DataFrame, versions: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Visible article-days whose newest version saved by that day was hidden.

    For each distinct (article_id, day_date) in the range, the versions with
    the greatest updated_at on or before that day are read; the pair is
    reported when none of them is visible, with that time and the least
    hidden code.  Pairs with no version at all are reported with NULLs.
    """
    v = saved_before(versions, end)
    per_day = v.groupBy(F.col("id").alias("article_id"), F.to_date("updated_at").alias("day")).agg(
        F.max(F.struct("updated_at", (-F.col("visibility_aspects")).alias("neg_min"))).alias("a"),
        F.max(F.struct("updated_at", (F.col("visibility_aspects") == 0).alias("any_visible"))).alias("b"),
    ).select(
        "article_id",
        "day",
        F.struct(
            F.col("a.updated_at").alias("ts"),
            (-F.col("a.neg_min")).alias("min_aspects"),
            F.col("b.any_visible").alias("any_visible"),
        ).alias("latest"),
    )
    probes = visibility.where(day_in_range("day_date", start, end)).select(
        "article_id", F.col("day_date").alias("day")
    ).distinct()
    found = as_of_latest(per_day, probes, "article_id", "latest")
    return found.where(F.col("latest").isNull() | ~F.col("latest.any_visible")).select(
        "article_id",
        F.col("day").alias("day_date"),
        F.col("latest.ts").alias("latest_update"),
        F.col("latest.min_aspects").alias("aspects"),
    )


def version_validity_intervals(versions: DataFrame) -> DataFrame:
    """Validity interval of each distinct (id, updated_at, visibility_aspects).

    valid_to is the next greater updated_at of the same article (NULL for the
    newest).  The lead is taken in two levels so no window holds all versions
    of a hot article: first within (id, hour), then, for the last time of each
    hour, the first time of the article's next non-empty hour.
    """
    distinct = versions.select("id", "updated_at", "visibility_aspects").distinct()
    times = distinct.select("id", "updated_at").distinct().withColumn("hour", F.date_trunc("hour", "updated_at"))
    in_hour = Window.partitionBy("id", "hour").orderBy("updated_at")
    local_next = times.withColumn("next_in_hour", F.lead("updated_at").over(in_hour))
    hours = times.groupBy("id", "hour").agg(F.min("updated_at").alias("first_ts"))
    next_hour = hours.withColumn(
        "next_hour_first", F.lead("first_ts").over(Window.partitionBy("id").orderBy("hour"))
    ).select("id", "hour", "next_hour_first")
    nexts = local_next.join(next_hour, ["id", "hour"]).select(
        "id", "updated_at", F.coalesce("next_in_hour", "next_hour_first").alias("valid_to")
    )
    return distinct.join(nexts, ["id", "updated_at"]).select(
        "id",
        "visibility_aspects",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def version_churn(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Re-saves and hidings per period of the update day and article.

    Exact repeated rows count once: versions are distinct (updated_at,
    visibility_aspects) pairs.  All aggregates are algebraic, so a hot article
    is combined map-side.
    """
    cal = F.broadcast(calendar.select("day_date", "period_id"))
    distinct = versions.select("id", "updated_at", "visibility_aspects").distinct()
    return (
        distinct.join(cal, F.to_date(distinct["updated_at"]) == cal["day_date"])
        .groupBy("period_id", "id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("visibility_aspects") != 0).alias("hidden_versions"),
            F.min("updated_at").alias("first_update"),
            F.max("updated_at").alias("last_update"),
        )
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Author and title of each article's newest version (greatest updated_at, then loaded_at)."""
    newest = versions.groupBy("id").agg(
        F.max(F.struct("updated_at", "loaded_at", "author_name", "title")).alias("v")
    )
    return newest.select("id", F.col("v.author_name").alias("author_name"), F.col("v.title").alias("title"))


def current_articles_merge(articles: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert of the current-article table from the newest version of each id.

    Ids with versions take that version's author and title (NULLs included);
    ids only in ``articles`` keep their row.  Applying it to its own output
    changes nothing.
    """
    newest = newest_versions(versions).select(
        "id", F.col("author_name").alias("_na"), F.col("title").alias("_nt"), F.lit(True).alias("_hit")
    )
    merged = articles.select("id", "author_name", "title").join(newest, "id", "full_outer")
    hit = F.col("_hit").isNotNull()
    return merged.select(
        "id",
        F.when(hit, F.col("_na")).otherwise(F.col("author_name")).alias("author_name"),
        F.when(hit, F.col("_nt")).otherwise(F.col("title")).alias("title"),
    )
