"""Rates after every load, from signed differences, against a full run over what was loaded by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden as G
from datasets import data_folder, needs_data
from plenum import catalog
from plenum.plans import revisions
from plenum.plans.analysis import CompletenessPlan, loaded_by

VALUES = slice(4, None)


def full_runs(src, grain, start, end, loads):
    """Revisions by running the whole analysis after each load and comparing with the one before."""
    before, out = {}, {}
    for load in loads:
        seen = loaded_by(src, dt.datetime.combine(load, dt.time(23, 59, 59, 999_999)))
        now = {tuple(r)[:2]: tuple(r) for r in CompletenessPlan(seen, grain, start, end).rates.collect()}
        out.update({(load, *key): row[VALUES] for key, row in now.items() if before.get(key) != row})
        before = now
    return out


def load_days(src):
    rows = src.article_versions.select("loaded_at").unionByName(src.visibility_daily.select("loaded_at"))
    return sorted(r[0] for r in rows.select(F.to_date("loaded_at")).distinct().collect())


def found(df):
    return {tuple(r)[:3]: tuple(r)[5:] for r in df.collect()}


def test_revisions_of_the_golden_week(spark, scratch):
    src = G.sources(spark)
    # A tie of article 2's live version, hidden and mobile unfriendly, arrives days later.
    late = src.article_versions.where("id = 2 AND updated_at < '2024-01-01'").withColumns(
        {"loaded_at": F.lit("2024-01-13 05:00:00").cast("timestamp_ntz"), "is_gframe": F.lit(1), "visibility_aspects": F.lit(4)}
    )
    src = src.with_tables(article_versions=src.article_versions.unionByName(late))
    want = full_runs(src, "WEEK", G.START, G.END, load_days(src))
    assert found(revisions.rate_revisions(src, "WEEK", G.START, G.END)) == want

    path = f"{scratch}/revisions"
    for stop in (10, 10, 12):
        revisions.record_revisions(loaded_by(src, dt.datetime(2024, 1, stop, 23, 59)), "WEEK", G.START, G.END, path)
    whole = revisions.record_revisions(src, "WEEK", G.START, G.END, path)
    assert whole.count() == len(want) and found(whole) == want
    rates = CompletenessPlan(src, "WEEK", G.START, G.END).rates
    now = revisions.rates_after(whole).select(*rates.columns)
    assert sorted(map(repr, now.collect())) == sorted(map(repr, rates.collect()))
    early = revisions.rates_after(whole, dt.date(2024, 1, 11)).select(*rates.columns)
    then = CompletenessPlan(loaded_by(src, dt.datetime(2024, 1, 11, 23, 59)), "WEEK", G.START, G.END).rates
    assert sorted(map(repr, early.collect())) == sorted(map(repr, then.collect()))


@needs_data
@pytest.mark.parametrize("grain", ["WEEK", "MONTH"])
def test_revisions_end_at_the_current_rates(spark, grain):
    src = catalog.sources(spark, data_folder("odd"))
    start, end = catalog.data_span(src)
    got = revisions.rate_revisions(src, grain, start, end)
    rates = CompletenessPlan(src, grain, start, end).rates
    assert sorted(map(repr, revisions.rates_after(got).select(*rates.columns).collect())) == sorted(map(repr, rates.collect()))


@needs_data
def test_revisions_of_the_sample_equal_full_runs(spark):
    src = catalog.sources(spark, data_folder("odd"))
    start, end = catalog.data_span(src)
    got = found(revisions.rate_revisions(src, "MONTH", start, end))
    loads = load_days(src)
    # Two loads in a row at several places: the second one's changes are what its revisions say.
    for at in range(20, len(loads), len(loads) // 4):
        pair = full_runs(src, "MONTH", start, end, loads[at - 1 : at + 1])
        second = {key: row for key, row in pair.items() if key[0] == loads[at]}
        assert {key: row for key, row in got.items() if key[0] == loads[at]} == second
