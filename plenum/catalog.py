"""Named reports over a data folder, each runnable as ``report(spark, folder)``.

Every function reads the source tables under ``folder`` and runs one report
with the standard parameters: the whole span of visible days in the data
(first to last ``visibility_daily`` day), monthly grain unless the report is
about weeks, and fixed run stamps so that reruns are reproducible.  Reports
that store tables do so in a fresh workspace under the session's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import (
    anomalies,
    authors,
    categories,
    checks,
    duplicates,
    engagement,
    history,
    metrics,
    periods,
    repairs,
    snapshot,
    versions,
    visibility,
)
from .plans import analysis, archive, corrections, jobs, revisions
from .plans.analysis import CompletenessPlan
from .plans.published import described_tables
from .plans.workspace import Workspace, fresh_workspace
from .sources.tables import Sources, period_calendar

# Run stamps of the standard reports (one per run, never taken per row).
FIRST_RUN_AT = dt.datetime(2025, 1, 2, 12, 0)
SECOND_RUN_AT = dt.datetime(2025, 1, 9, 12, 0)
# Sample folders hold far fewer rows than a production period (a sparse one
# can even have a week without visible articles), so the standard reports
# lower the row-count gates to zero; the gates still count and report.
SAMPLE_MINIMUMS = jobs.Minimums(categories=0, duplicates=0, flags=0)


def sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(spark, folder)


def data_span(src: Sources) -> tuple[dt.date, dt.date]:
    """First and last visible day in the data (one small aggregate)."""
    row = src.visibility_daily.agg(F.min("day_date").alias("lo"), F.max("day_date").alias("hi")).first()
    return row["lo"], row["hi"]


def _plan(spark: SparkSession, folder: str, grain: str = "MONTH") -> CompletenessPlan:
    src = sources(spark, folder)
    start, end = data_span(src)
    return CompletenessPlan(src, grain, start, end)


def _as_of(src: Sources) -> dt.date:
    """The day after the last visible day: the scheduled runs then report the last full period."""
    return data_span(src)[1] + dt.timedelta(days=1)


# -- periods and visibility ------------------------------------------------
def period_slice(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return periods.period_slice(src.calendar_days, "MONTH", _as_of(src))


def attach_period(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return periods.attach_period(p.sources.visibility_daily, p.calendar, p.start, p.end)


def visible_articles(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).visible


def upstream_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return visibility.upstream_coverage(p.sources.visibility_daily, p.sources.calendar_days, p.start, p.end)


def visibility_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return visibility.visibility_streaks(sources(spark, folder).visibility_daily)


def approx_visible_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Months and their days, merged from stored daily sketches."""
    src = sources(spark, folder)
    stored = history.replace_table(visibility.visible_sketches(src.visibility_daily), fresh_workspace(spark, "sketches").table("all", "visible"))
    return visibility.approx_visible_articles(stored, period_calendar(src.calendar_days, "MONTH"))


# -- categories and duplicates ----------------------------------------------
def category_detected(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).categories


def category_detection_sources(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return categories.category_detection_sources(p.visible, p.sources.title_entities, p.sources.tag_entities)


def category_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return categories.category_code_variants(src.title_entities, src.tag_entities)


def category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.category_suggestions_job(*_span_workspace(spark, folder, "suggestions"))[0]


def category_suggestion_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.category_suggestions_job(*_span_workspace(spark, folder, "suggestions"))[1]


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).duplicates


def duplicate_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.duplicate_group_sizes(_plan(spark, folder).duplicates)


def heavy_hitter_dup_keys(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return duplicates.heavy_hitter_dup_keys(p.sources.articles, p.sources.visibility_daily, p.start, p.end)


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    s = p.sources
    return duplicates.duplicate_components(s.articles, s.visibility_daily, s.calendar_days, p.start, p.end)


# -- the analysis stages ----------------------------------------------------
def last_visible_day(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).last_days


def last_visible_status(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).status


def version_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).snapshot()


def version_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).criteria


def completeness_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).flags


def criterion_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).rates


def completeness_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).scores


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).summary


def completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).report


def daily_completeness_rates(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    start, end = data_span(src)
    return analysis.daily_completeness_rates(src, start, end)


# -- version history --------------------------------------------------------
def source_label(spark: SparkSession, folder: str) -> DataFrame:
    return versions.source_labels(sources(spark, folder).article_versions)


def clean_text_length(spark: SparkSession, folder: str) -> DataFrame:
    return versions.clean_lengths(sources(spark, folder).article_versions)


def content_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return versions.content_length_profile(sources(spark, folder).article_versions)


def approx_content_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return versions.approx_content_length_quantiles(sources(spark, folder).article_versions)


def hidden_on_visible_days(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return snapshot.hidden_on_visible_days(p.sources.visibility_daily, p.sources.article_versions, p.start, p.end)


def version_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.version_validity_intervals(sources(spark, folder).article_versions)


def criterion_repair_times(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.criterion_repair_times(sources(spark, folder).article_versions)


def version_churn(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return snapshot.version_churn(src.article_versions, period_calendar(src.calendar_days, "MONTH"))


def current_articles_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest versions into a stored copy of the current table, twice.

    The second merge reads the generation the first one wrote, which shows
    the merge is idempotent.
    """
    src = sources(spark, folder)
    path = fresh_workspace(spark, "current").table("all", "articles")
    current = history.replace_table(src.articles, path)
    for _ in range(2):
        current = history.replace_table(snapshot.current_articles_merge(current, src.article_versions), path)
    return current


def archive_superseded_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version table after two runs; the second finds nothing to move."""
    ws = fresh_workspace(spark, "archive")
    table, old = ws.table("all", "article_versions"), ws.table("all", "superseded_versions")
    history.replace_table(sources(spark, folder).article_versions, table)
    archive.archive_superseded_versions(spark, table, old)
    return archive.archive_superseded_versions(spark, table, old)


# -- reports on the flags ---------------------------------------------------
def rates_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rates_by_source(_plan(spark, folder).flags)


def author_completeness_ranking(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return metrics.author_completeness_ranking(p.scores, p.flags)


def criteria_failure_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.criteria_failure_pairs(_plan(spark, folder).flags)


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.score_histogram(_plan(spark, folder).scores)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.score_quantiles(_plan(spark, folder).scores)


def editor_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.editor_worklist(_plan(spark, folder).flags)


def period_over_period_change(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return metrics.period_over_period_change(p.report, p.calendar)


def premium_gap(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.premium_gap(_plan(spark, folder).rates)


def criteria_gap_by_author_bio(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.criteria_gap_by_author_bio(_plan(spark, folder).flags)


def rate_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return metrics.rate_change_causes(p.flags, p.calendar)


def sampled_criterion_rates(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return metrics.criterion_rates(metrics.sampled_flags(p.flags, 0.1), p.calendar)


def criteria_engagement_lift(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return metrics.criteria_engagement_lift(p.flags, p.engagement())


def engagement_regression(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return engagement.engagement_regression(spark, engagement.training_rows(p.flags, p.engagement()))


def partial_dependence_criteria(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return engagement.partial_dependence(spark, engagement.training_rows(p.flags, p.engagement()))


def permutation_importance_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """Which criteria the engagement model relies on, as the R squared lost when one is shuffled."""
    p = _plan(spark, folder)
    return engagement.permutation_importance(spark, engagement.training_rows(p.flags, p.engagement()))


def engagement_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The last month of the span, predicted by all earlier ones."""
    p = _plan(spark, folder)
    return engagement.engagement_forecast(p.flags, p.engagement(), p.calendar, p.end.replace(day=1))


def within_article_engagement_effects(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return analysis.within_article_effects(src, *data_span(src))


def completeness_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks whose figures break from the eight weeks before."""
    p = _plan(spark, folder, "WEEK")
    return anomalies.completeness_anomalies(p.report, p.calendar, p.start, p.end)


def late_rows_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded after the midnight ending the last visible day count as late."""
    src = sources(spark, folder)
    start, end = data_span(src)
    cutoff = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return analysis.late_rows_impact(src, "MONTH", start, end, cutoff)


# -- data quality -----------------------------------------------------------
def validate_article_versions(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validate_article_versions(sources(spark, folder).article_versions)


def validate_visibility_daily(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return checks.validate_visibility_daily(src.visibility_daily, src.articles, src.calendar_days)


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    s = sources(spark, folder)
    arts = s.articles
    links = [
        ("article_versions.id -> articles.id", s.article_versions, "id", arts, "id"),
        ("visibility_daily.article_id -> articles.id", s.visibility_daily, "article_id", arts, "id"),
        ("article_types.article_id -> articles.id", s.article_types, "article_id", arts, "id"),
        ("title_entities.article_id -> articles.id", s.title_entities, "article_id", arts, "id"),
        ("tag_entities.article_id -> articles.id", s.tag_entities, "article_id", arts, "id"),
        ("engagement_daily.article_id -> articles.id", s.engagement_daily, "article_id", arts, "id"),
        ("article_versions.author_id -> authors.author_id", s.article_versions, "author_id", s.authors, "author_id"),
    ]
    return checks.referential_integrity_check(links)


def author_dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.author_dimension_conflicts(sources(spark, folder).authors)


def author_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return authors.author_identity_resolution(src.authors, src.article_versions)


# -- jobs and runs ----------------------------------------------------------
def row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    m = SAMPLE_MINIMUMS
    return checks.row_count_check(
        [
            ("category_flags", p.categories, m.categories),
            ("duplicate_groups", p.duplicates, m.duplicates),
            ("completeness_flags", p.flags, m.flags),
        ]
    )


def _span_workspace(spark: SparkSession, folder: str, label: str):
    src = sources(spark, folder)
    start, end = data_span(src)
    return src, start, end, fresh_workspace(spark, label)


def category_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    src, start, end, ws = _span_workspace(spark, folder, "categories")
    return jobs.category_flags_job(src, "MONTH", start, end, ws, SAMPLE_MINIMUMS.categories)


def category_flags_weekly_write(spark: SparkSession, folder: str) -> DataFrame:
    """Saved twice to the same named table: the second run replaces the first."""
    src, start, end, ws = _span_workspace(spark, folder, "weekly-categories")
    path = ws.table("WEEK", "category_flags")
    jobs.category_flags_write(src, start, end, path)
    return jobs.category_flags_write(src, start, end, path)


def duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    src, start, end, ws = _span_workspace(spark, folder, "duplicates")
    return jobs.duplicate_groups_job(src, "MONTH", start, end, ws, SAMPLE_MINIMUMS.duplicates)


def completeness_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    src, start, end, ws = _span_workspace(spark, folder, "analysis")
    m = SAMPLE_MINIMUMS
    jobs.category_flags_job(src, "MONTH", start, end, ws, m.categories)
    jobs.duplicate_groups_job(src, "MONTH", start, end, ws, m.duplicates)
    return jobs.completeness_analysis_job(src, "MONTH", start, end, ws, m.flags)


def _analysed_workspace(spark: SparkSession, folder: str, label: str):
    src, start, end, ws = _span_workspace(spark, folder, label)
    jobs.completeness_run_range(src, "MONTH", start, end, FIRST_RUN_AT, ws, SAMPLE_MINIMUMS, stop_after="analysis")
    return src, start, end, ws


def criterion_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    src, _, _, ws = _analysed_workspace(spark, folder, "rates")
    jobs.criterion_rates_job(src, "MONTH", ws, FIRST_RUN_AT)
    return jobs.criterion_rates_job(src, "MONTH", ws, FIRST_RUN_AT)


def score_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    src, _, _, ws = _analysed_workspace(spark, folder, "scores")
    jobs.score_summary_job(src, "MONTH", ws, FIRST_RUN_AT)
    return jobs.score_summary_job(src, "MONTH", ws, FIRST_RUN_AT)


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """The rate history after one run and a retry of it (the retry adds nothing)."""
    src, start, end, ws = _span_workspace(spark, folder, "history")
    plan = CompletenessPlan(src, "MONTH", start, end)
    path = ws.history("MONTH", "rates")
    history.append_history(plan.rates, path, FIRST_RUN_AT)
    return history.append_history(plan.rates, path, FIRST_RUN_AT)


def _two_runs(spark: SparkSession, folder: str, label: str) -> tuple:
    """Full span at the first stamp, then the span's last month again, whole, at the second stamp."""
    src, start, end, ws = _span_workspace(spark, folder, label)
    last_month = max(start, end.replace(day=1))
    for lo, stamp in ((start, FIRST_RUN_AT), (last_month, SECOND_RUN_AT)):
        _record(src, ws, lo, end, stamp)
    return src, ws


def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    src, ws = _two_runs(spark, folder, "latest-rates")
    hist = jobs.rate_history(src, "MONTH", ws)
    return history.replace_table(history.latest_rates(hist), ws.table("MONTH", "latest_rates")).orderBy(
        F.desc("period_id"), "inv_category"
    )


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    src, ws = _two_runs(spark, folder, "latest-scores")
    hist = jobs.score_history(src, "MONTH", ws)
    return history.replace_table(history.latest_scores(hist), ws.table("MONTH", "latest_scores")).orderBy(
        F.desc("period_id"), "inv_category"
    )


def _record(src: Sources, ws, start: dt.date, end: dt.date, stamp: dt.datetime) -> None:
    """Append the monthly figures of one run to both histories."""
    plan = CompletenessPlan(src, "MONTH", start, end)
    history.append_history(plan.rates, ws.history("MONTH", "rates"), stamp)
    history.append_history(plan.summary, ws.history("MONTH", "scores"), stamp)


def retract_faulty_run(spark: SparkSession, folder: str) -> DataFrame:
    """A run over the whole span, then one that missed the second half of the last month, which is withdrawn."""
    src, start, end, ws = _span_workspace(spark, folder, "retraction")
    month = max(start, end.replace(day=1))
    _record(src, ws, start, end, FIRST_RUN_AT)
    _record(src, ws, month, month + (end - month) // 2, SECOND_RUN_AT)
    return corrections.retract_run(src, "MONTH", ws, SECOND_RUN_AT)


def restate_late_periods(spark: SparkSession, folder: str) -> DataFrame:
    """A run that saw what was loaded by the end of the last visible day, restated with all rows."""
    src, start, end, ws = _span_workspace(spark, folder, "restatement")
    _record(analysis.loaded_by(src, dt.datetime.combine(end + dt.timedelta(days=1), dt.time())), ws, start, end, FIRST_RUN_AT)
    return corrections.restate_periods(src, "MONTH", start, end, ws, SECOND_RUN_AT)


def rate_revisions_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded twice: with what was loaded by the middle of the span, and then with all loads."""
    src, start, end, ws = _span_workspace(spark, folder, "revisions")
    path = ws.history("MONTH", "revisions")
    middle = start + (end - start) // 2
    first = analysis.loaded_by(src, dt.datetime.combine(middle, dt.time(23, 59, 59, 999_999)))
    revisions.record_revisions(first, "MONTH", start, end, path)
    return revisions.record_revisions(src, "MONTH", start, end, path)


def publish_completeness_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of a full run in a new database of the catalog, with their columns and sizes."""
    src, start, end, ws = _span_workspace(spark, folder, "published")
    database = f"completeness_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    jobs.completeness_run_range(src, "MONTH", start, end, FIRST_RUN_AT, Workspace(ws.root, database), SAMPLE_MINIMUMS)
    return described_tables(spark, database)


def monthly_completeness_run(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    ws = fresh_workspace(spark, "monthly")
    return jobs.completeness_run(src, "MONTH", _as_of(src), FIRST_RUN_AT, ws, minimums=SAMPLE_MINIMUMS)


def weekly_completeness_run(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    ws = fresh_workspace(spark, "weekly")
    return jobs.completeness_run(src, "WEEK", _as_of(src), FIRST_RUN_AT, ws, minimums=SAMPLE_MINIMUMS)


def completeness_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every week of the span in one run."""
    src, start, end, ws = _span_workspace(spark, folder, "backfill")
    return jobs.completeness_run_range(src, "WEEK", start, end, FIRST_RUN_AT, ws, SAMPLE_MINIMUMS)


# -- loading and near duplicates --------------------------------------------
def ingest_article_versions(spark: SparkSession, folder: str) -> DataFrame:
    from .sources.ingest import ingest_article_versions as ingest
    from .sources.tables import table_path

    ws = fresh_workspace(spark, "ingest-versions")
    return ingest(spark, table_path(folder, "article_versions"), ws.table("all", "article_versions"),
                  ws.table("all", "article_versions_quarantine"))


def ingest_visibility_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly batches of load time; the first run stops after two batches and a second run resumes."""
    from .sources.ingest import load_visibility_increments

    src = sources(spark, folder)
    ws = fresh_workspace(spark, "ingest-visibility")
    target, state = ws.table("all", "visibility"), ws.table("all", "visibility_load_state")
    month = dt.timedelta(days=30)
    load_visibility_increments(src.visibility_daily, target, state, month, max_batches=2)
    return load_visibility_increments(src.visibility_daily, target, state, month)


def near_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    from .operators.near_duplicates import near_duplicate_articles as near

    return near(sources(spark, folder).article_versions)


# -- input consistency ------------------------------------------------------
def source_premium_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    from .operators.consistency import source_premium_mismatch as mismatch

    return mismatch(_plan(spark, folder).flags)


def retitled_duplicate_escapes(spark: SparkSession, folder: str) -> DataFrame:
    from .operators.consistency import retitled_duplicate_escapes as escapes

    p = _plan(spark, folder)
    return escapes(p.flags, p.sources.articles)
