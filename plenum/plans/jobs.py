"""The completeness jobs: each step stores its tables, gates their size and feeds the next.

A full run is: upstream coverage, category and duplicate steps (each stored
and gated), the analysis step (four stored tables, gated on the flags), then
the rate and score steps, which append to their histories and publish the
newest row per segment and period.  A failed gate raises before anything is
appended.  Every step is safe to repeat: replaced tables are rewritten,
history appends skip rows already stored for the run's ``computed_at``, and
published tables are rebuilt from the whole history.  So a run that stopped
part way is resumed by running it again with the same ``computed_at``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import FLAGS
from ..operators import category_model, history, metrics, visibility
from ..operators.checks import row_count_check
from ..operators.periods import period_bounds
from ..sources.tables import Sources, as_date, check_grain, period_calendar
from .analysis import CompletenessPlan
from .workspace import Workspace, computed_once


@dataclass(frozen=True)
class Minimums:
    """Row-count minimums of the gated tables.

    A clean period may have no duplicate groups, so that minimum is 0.
    """

    categories: int = 100_000
    duplicates: int = 0
    flags: int = 100_000


HISTORY_COMMENTS = {
    "inv_category": "PAID, NOT PAID or ALL INVENTORY",
    "computed_at": "time of the run that computed the row",
    **{f"perc_{flag}": f"share of the articles that pass {flag}" for flag in FLAGS},
}


def _store(df: DataFrame, workspace: Workspace, grain: str, name: str) -> DataFrame:
    return history.replace_table(df, workspace.table(grain, name), name=workspace.name(grain, name))


def _append(rows: DataFrame, workspace: Workspace, grain: str, name: str, computed_at: dt.datetime) -> DataFrame:
    whole = history.append_history(rows, workspace.history(grain, name), computed_at)
    name_history(whole, workspace, grain, name)
    return whole


def name_history(whole: DataFrame, workspace: Workspace, grain: str, name: str) -> None:
    """Let the catalog show the current rows of the history ``rates`` or ``scores``, if the workspace has a database."""
    if title := workspace.name(grain, f"{name.removesuffix('s')}_history"):
        history.name_in_catalog(whole, history.history_folder(whole.sparkSession, workspace.history(grain, name)), title, HISTORY_COMMENTS)


def publish_latest(whole: DataFrame, workspace: Workspace, grain: str, name: str) -> DataFrame:
    """Replace the table of the newest ``rates`` or ``scores`` row per segment and period."""
    return _store(history.latest_rows(whole), workspace, grain, f"latest_{name}").orderBy(F.desc("period_id"), "inv_category")


def _gate(name: str, stored: DataFrame, minimum: int) -> None:
    row_count_check([(name, stored, minimum)])


def category_flags_job(
    sources: Sources, grain: str, start, end, workspace: Workspace, min_rows: int = Minimums.categories
) -> DataFrame:
    """Flag every article visible in the range, store the grain's category table and gate it."""
    plan = CompletenessPlan(sources, grain, start, end)
    stored = _store(plan.categories, workspace, plan.grain, "category_detected")
    _gate("category_flags", stored, min_rows)
    return stored


def category_flags_write(sources: Sources, start, end, path: str) -> DataFrame:
    """Compute the category flags of a range and save them to the table at ``path``, replacing it."""
    plan = CompletenessPlan(sources, "WEEK", start, end)
    return history.replace_table(plan.categories, path)


def category_suggestions_job(sources: Sources, start, end, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Categories suggested to the range's visible articles without one, and how often such suggestions are right.

    The accuracy comes from a second model that has not seen a fifth of the
    categorised articles; both tables are stored, so readers of the
    suggestions can see how far to trust them.
    """
    s = sources
    labels = computed_once(category_model.article_categories(s.title_entities, s.tag_entities))
    words = computed_once(category_model.article_words(s.article_versions))
    detected = CompletenessPlan(s, "MONTH", start, end).categories
    accuracy = category_model.suggestion_accuracy(words, labels)
    suggestions = category_model.category_suggestions(detected, words, labels)
    return (
        history.replace_table(suggestions, workspace.table("all", "category_suggestions")),
        history.replace_table(accuracy, workspace.table("all", "category_suggestion_accuracy")),
    )


def duplicate_groups_job(
    sources: Sources, grain: str, start, end, workspace: Workspace, min_rows: int = Minimums.duplicates
) -> DataFrame:
    """Same-day duplicate groups of the range, stored as the grain's duplicate table and gated."""
    plan = CompletenessPlan(sources, grain, start, end)
    stored = _store(plan.duplicates, workspace, plan.grain, "duplicate_groups")
    _gate("duplicate_groups", stored, min_rows)
    return stored


def _stored(sources: Sources, workspace: Workspace, grain: str, name: str) -> DataFrame:
    title = workspace.name(grain, name)
    if title and sources.spark.catalog.tableExists(title):
        return sources.spark.table(title)
    df = history.current_table(sources.spark, workspace.table(grain, name))
    if df is None:
        raise RuntimeError(f"table {name} of grain {grain} is missing in {workspace.root}; run its step first")
    return df


def completeness_analysis_job(
    sources: Sources, grain: str, start, end, workspace: Workspace, min_rows: int = Minimums.flags
) -> DataFrame:
    """Last visible days, last status, criteria and flags, each stored; then gate the flags.

    Reads the category and duplicate tables the earlier steps stored for the
    same grain.  Each stored table is read back before the next step uses it,
    so no stage is computed twice and a failure resumes from stored tables.
    """
    g = check_grain(grain)
    plan = CompletenessPlan(sources, g, start, end).with_stage(
        categories=_stored(sources, workspace, g, "category_detected"),
        duplicates=_stored(sources, workspace, g, "duplicate_groups"),
    )
    plan = plan.with_stage(last_days=_store(plan.last_days, workspace, g, "last_visible_day"))
    status = _store(plan.status, workspace, g, "last_visible_status")
    plan = plan.with_stage(status=status)
    plan = plan.with_stage(criteria=_store(plan.criteria, workspace, g, "version_criteria"))
    flags = _store(plan.flags, workspace, g, "completeness_flags")
    _gate("completeness_flags", flags, min_rows)
    return flags


def criterion_rates_job(sources: Sources, grain: str, workspace: Workspace, computed_at: dt.datetime) -> DataFrame:
    """Rates of the stored flags appended to the rate history; newest rows published and returned."""
    g = check_grain(grain)
    flags = _stored(sources, workspace, g, "completeness_flags")
    rates = metrics.criterion_rates(flags, period_calendar(sources.calendar_days, g))
    return publish_latest(_append(rates, workspace, g, "rates", computed_at), workspace, g, "rates")


def score_summary_job(sources: Sources, grain: str, workspace: Workspace, computed_at: dt.datetime) -> DataFrame:
    """Scores of the stored flags stored; their summary appended to the score history; newest rows published."""
    g = check_grain(grain)
    flags = _stored(sources, workspace, g, "completeness_flags")
    scores = _store(metrics.completeness_scores(flags), workspace, g, "completeness_scores")
    summary = metrics.score_summary(scores, period_calendar(sources.calendar_days, g))
    return publish_latest(_append(summary, workspace, g, "scores", computed_at), workspace, g, "scores")


STEPS = ("coverage", "categories", "duplicates", "analysis", "rates", "scores")


def completeness_run_range(
    sources: Sources,
    grain: str,
    start,
    end,
    computed_at: dt.datetime,
    workspace: Workspace,
    minimums: Minimums = Minimums(),
    max_empty_days: int | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """The full run over an inclusive range; returns the report computed from the stored flags.

    The range may span many periods (a backfill): every period gets its rows
    in both histories under the one ``computed_at``.  ``max_empty_days``
    turns the coverage table into a gate.  ``stop_after`` names the last step
    to run, for partial runs.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"stop_after must be one of {STEPS}, got {stop_after!r}")
    g = check_grain(grain)
    start, end = as_date(start), as_date(end)
    coverage = visibility.upstream_coverage(sources.visibility_daily, sources.calendar_days, start, end)
    cov = history.replace_table(coverage, workspace.table(g, "upstream_coverage"))
    if max_empty_days is not None:
        empty = cov.where(F.col("is_empty")).count()
        if empty > max_empty_days:
            raise RuntimeError(f"{empty} days of {start}..{end} have no visibility rows (limit {max_empty_days})")
    if stop_after == "coverage":
        return cov
    category_flags_job(sources, g, start, end, workspace, minimums.categories)
    duplicate_groups_job(sources, g, start, end, workspace, minimums.duplicates)
    if stop_after in ("categories", "duplicates"):
        return _stored(sources, workspace, g, "duplicate_groups")
    flags = completeness_analysis_job(sources, g, start, end, workspace, minimums.flags)
    if stop_after == "analysis":
        return flags
    criterion_rates_job(sources, g, workspace, computed_at)
    if stop_after == "rates":
        return flags
    score_summary_job(sources, g, workspace, computed_at)
    cal = period_calendar(sources.calendar_days, g)
    scores = _stored(sources, workspace, g, "completeness_scores")
    return metrics.completeness_report(metrics.criterion_rates(flags, cal), metrics.score_summary(scores, cal))


def completeness_run(
    sources: Sources, grain: str, as_of, computed_at: dt.datetime, workspace: Workspace, **options
) -> DataFrame:
    """The scheduled run: the full run for the week or month before ``as_of``."""
    start, end = period_bounds(grain, as_of)
    return completeness_run_range(sources, grain, start, end, computed_at, workspace, **options)


def stored_table(sources: Sources, grain: str, workspace: Workspace, name: str) -> DataFrame:
    """The current generation of a table a job stored (for example ``latest_rates``)."""
    return _stored(sources, workspace, check_grain(grain), name)


def rate_history(sources: Sources, grain: str, workspace: Workspace) -> DataFrame:
    return _stored_history(sources, workspace, grain, "rates")


def score_history(sources: Sources, grain: str, workspace: Workspace) -> DataFrame:
    return _stored_history(sources, workspace, grain, "scores")


def _stored_history(sources: Sources, workspace: Workspace, grain: str, name: str) -> DataFrame:
    df = history.read_history(sources.spark, workspace.history(check_grain(grain), name))
    if df is None:
        raise RuntimeError(f"no {name} history for {grain} in {workspace.root}")
    return df
