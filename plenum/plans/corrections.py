"""Correcting what runs have recorded: withdrawing a faulty run, and restating periods that late data changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ..operators import history
from ..sources.tables import Sources, check_grain
from .analysis import CompletenessPlan
from .jobs import name_history, publish_latest
from .workspace import Workspace

HISTORIES = ("rates", "scores")


def _republish(sources: Sources, grain: str, workspace: Workspace) -> dict[str, DataFrame]:
    published = {}
    for name in HISTORIES:
        whole = history.read_history(sources.spark, workspace.history(grain, name))
        name_history(whole, workspace, grain, name)
        published[name] = publish_latest(whole, workspace, grain, name)
    return published


def retract_run(sources: Sources, grain: str, workspace: Workspace, computed_at: dt.datetime) -> DataFrame:
    """Withdraw the run stamped ``computed_at`` from both histories and publish the newest rows that remain.

    Each history is copied whole before it changes.  Segments and periods that
    only that run had disappear.  Returns the published rates with the mean and
    median score of the same segment and period.  A stamp that no row has, or a
    second call, changes neither the histories nor the copies.
    """
    g = check_grain(grain)
    for name in HISTORIES:
        history.retract(sources.spark, workspace.history(g, name), computed_at)
    latest = _republish(sources, g, workspace)
    scores = latest["scores"].select("inv_category", "period_id", "mean_score", "median_score")
    return latest["rates"].join(scores, ["inv_category", "period_id"], "left")


def restate_periods(sources: Sources, grain: str, start, end, workspace: Workspace, computed_at: dt.datetime) -> DataFrame:
    """Record new figures for exactly the segments and periods of the range whose figures changed; return the new rate rows.

    ``computed_at`` must be later than every stamp in the histories, which have
    to exist.  Both latest tables are published again.  A second call finds
    nothing changed and records nothing.
    """
    g = check_grain(grain)
    plan = CompletenessPlan(sources, g, start, end)
    restated = history.append_changes(plan.rates, workspace.history(g, "rates"), computed_at)
    history.append_changes(plan.summary, workspace.history(g, "scores"), computed_at)
    _republish(sources, g, workspace)
    return restated
