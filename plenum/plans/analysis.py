"""The completeness analysis as one composable plan over the source tables.

``CompletenessPlan`` names every stage of the analysis for one grain and
inclusive day range.  Stages are lazy DataFrames built from the operators;
a stage can be replaced by a stored table (``with_stage``), which is how the
jobs resume from what an earlier step wrote instead of recomputing it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ntz
from ..operators import categories, criteria, duplicates, engagement, metrics, snapshot, visibility, within_article
from ..sources.tables import Sources, as_date, check_grain, day_in_range, period_calendar


#: A status table of up to this many rows, some 50 MB in memory, is sent to every scan of the versions.
BROADCAST_STATUS = 1_000_000

# What each stage is built from; replacing a stage drops every cached stage built on it.
DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "categories": ("visible",),
    "last_days": ("calendar",),
    "status": ("last_days",),
    "criteria": ("status", "calendar"),
    "flags": ("criteria", "categories", "duplicates"),
    "rates": ("flags", "calendar"),
    "scores": ("flags",),
    "summary": ("scores", "calendar"),
    "report": ("rates", "summary"),
}


def _downstream(replaced: set[str]) -> set[str]:
    stale, changed = set(), True
    while changed:
        changed = False
        for stage, inputs in DEPENDS_ON.items():
            if stage not in stale and any(i in replaced or i in stale for i in inputs):
                stale.add(stage)
                changed = True
    return stale - replaced


@dataclass
class CompletenessPlan:
    sources: Sources
    grain: str
    start: dt.date
    end: dt.date
    stages: dict[str, DataFrame] = field(default_factory=dict)
    key_mode: str = "concat"

    def __post_init__(self):
        self.grain = check_grain(self.grain)
        self.start, self.end = as_date(self.start), as_date(self.end)

    def with_stage(self, **frames: DataFrame) -> "CompletenessPlan":
        """A plan whose named stages are the given frames (for example stored tables)."""
        stale = _downstream(set(frames))
        merged = {k: v for k, v in self.stages.items() if k not in stale}
        merged.update(frames)
        return CompletenessPlan(self.sources, self.grain, self.start, self.end, merged, self.key_mode)

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self.stages:
            self.stages[name] = build()
        return self.stages[name]

    # -- inputs -----------------------------------------------------------
    @property
    def calendar(self) -> DataFrame:
        return self._stage("calendar", lambda: period_calendar(self.sources.calendar_days, self.grain))

    # -- category and duplicate steps ------------------------------------
    @property
    def visible(self) -> DataFrame:
        s = self.sources
        return self._stage("visible", lambda: visibility.visible_articles(s.articles, s.visibility_daily, self.start, self.end))

    @property
    def categories(self) -> DataFrame:
        s = self.sources
        return self._stage(
            "categories", lambda: categories.category_detected(self.visible, s.title_entities, s.tag_entities)
        )

    @property
    def duplicates(self) -> DataFrame:
        s = self.sources
        return self._stage(
            "duplicates",
            lambda: duplicates.duplicate_groups(
                s.articles, s.visibility_daily, s.calendar_days, self.start, self.end, self.key_mode
            ),
        )

    # -- analysis ---------------------------------------------------------
    @property
    def last_days(self) -> DataFrame:
        s = self.sources
        return self._stage(
            "last_days", lambda: visibility.last_visible_day(s.visibility_daily, self.calendar, self.start, self.end)
        )

    @property
    def status(self) -> DataFrame:
        return self._stage(
            "status", lambda: snapshot.last_visible_status(self.sources.article_versions, self.last_days, self.end)
        )

    def snapshot(self, content_as_length: bool = False) -> DataFrame:
        s = self.sources
        # An article has at most one status for each of its visible days, and files tell their row counts without a scan.
        few_status = s.visibility_daily.count() <= BROADCAST_STATUS
        return snapshot.version_snapshot(
            s.article_versions, self.status, s.article_types, self.calendar, self.end, content_as_length, few_status
        )

    @property
    def criteria(self) -> DataFrame:
        return self._stage(
            "criteria", lambda: criteria.version_criteria(self.snapshot(content_as_length=True), self.key_mode)
        )

    @property
    def flags(self) -> DataFrame:
        return self._stage(
            "flags",
            lambda: criteria.completeness_flags(self.criteria, self.sources.authors, self.categories, self.duplicates),
        )

    # -- reports ----------------------------------------------------------
    @property
    def rates(self) -> DataFrame:
        return self._stage("rates", lambda: metrics.criterion_rates(self.flags, self.calendar))

    @property
    def scores(self) -> DataFrame:
        return self._stage("scores", lambda: metrics.completeness_scores(self.flags))

    @property
    def summary(self) -> DataFrame:
        return self._stage("summary", lambda: metrics.score_summary(self.scores, self.calendar))

    @property
    def report(self) -> DataFrame:
        return self._stage("report", lambda: metrics.completeness_report(self.rates, self.summary))

    def engagement(self) -> DataFrame:
        """Engagement rows of the range, tagged with their period."""
        cal = F.broadcast(self.calendar.select("day_date", "period_id"))
        rows = self.sources.engagement_daily.where(day_in_range("day_date", self.start, self.end))
        return rows.join(cal, "day_date")


def daily_calendar(calendar_days: DataFrame) -> DataFrame:
    """A day-to-period map in which every day is its own period (id yyyymmdd)."""
    return calendar_days.select(
        "day_date",
        (F.year("day_date") * 10000 + F.month("day_date") * 100 + F.dayofmonth("day_date")).cast("int").alias("period_id"),
        F.col("day_date").alias("period_start_day"),
        F.col("day_date").alias("period_end_day"),
    )


def daily_plan(sources: Sources, start, end) -> CompletenessPlan:
    """The whole analysis with a calendar in which each day is a period.

    The last visible day is the day itself, the version is read as of it and
    duplicates are those of that day; categories cover the whole range.
    """
    plan = CompletenessPlan(sources, "WEEK", start, end)
    return plan.with_stage(calendar=daily_calendar(sources.calendar_days))


def daily_completeness_rates(sources: Sources, start, end) -> DataFrame:
    """Pass rates per visible day, each article judged by the version live that day."""
    plan = daily_plan(sources, start, end)
    return plan.rates.select(
        F.col("period_start_day").alias("day_date"), "inv_category", "nr_articles_total",
        *[c for c in plan.rates.columns if c.startswith("perc_")],
    )


def within_article_effects(sources: Sources, start, end) -> DataFrame:
    """What each criterion adds to an article's daily log views, from articles that gained or lost it.

    Article-days are those of the daily rates; those whose rows disagree on a
    criterion, or without engagement rows, are left out.
    """
    plan = daily_plan(sources, start, end)
    days = plan.calendar.select("period_id", F.col("period_start_day").alias("day_date"))
    rows = engagement.training_rows(plan.flags, plan.engagement()).join(F.broadcast(days), "period_id")
    return within_article.within_article_effects(within_article.article_ages(rows, sources.visibility_daily))


def loaded_by(sources: Sources, cutoff: dt.datetime) -> Sources:
    """The sources as a run at ``cutoff`` saw them: versions and visibility rows loaded by then, other tables whole."""
    limit = ntz(cutoff)
    return sources.with_tables(
        article_versions=sources.article_versions.where(F.col("loaded_at") <= limit),
        visibility_daily=sources.visibility_daily.where(F.col("loaded_at") <= limit),
    )


def late_rows_impact(sources: Sources, grain: str, start, end, cutoff: dt.datetime) -> DataFrame:
    """How rows loaded after ``cutoff`` restate the rates of each period and segment.

    The rates are computed twice, once from the versions and visibility rows
    loaded by the cutoff and once from all rows (other tables whole both
    times), and compared key by key.
    """
    before = CompletenessPlan(loaded_by(sources, cutoff), grain, start, end).rates.alias("b")
    after = CompletenessPlan(sources, grain, start, end).rates.alias("a")
    j = before.join(after, ["inv_category", "period_id"], "full_outer")
    n_before = F.coalesce(F.col("b.nr_articles_total"), F.lit(0)).cast("long")
    n_after = F.coalesce(F.col("a.nr_articles_total"), F.lit(0)).cast("long")
    changed = n_before != n_after
    for c in before.columns:
        if c.startswith("perc_"):
            changed = changed | ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    return j.select("inv_category", "period_id", n_before.alias("n_before"), n_after.alias("n_after"), changed.alias("changed"))
