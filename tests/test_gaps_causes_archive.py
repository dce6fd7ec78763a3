"""Author-bio gaps, causes of rate changes and the version archive against plain Python on the dirty sample folder."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import golden as G
from datasets import data_folder, needs_data
from plenum import catalog
from plenum.functions.columns import FLAGS
from plenum.operators import history, metrics
from plenum.plans import archive
from plenum.plans.analysis import CompletenessPlan


@pytest.fixture(scope="module")
def flags(spark):
    plan = catalog._plan(spark, data_folder("odd"))
    frame = spark.createDataFrame(plan.flags.collect(), plan.flags.schema)
    return plan, frame, frame.collect()


def rate(rows, flag):
    return sum(r[flag] for r in rows) / len(rows) if rows else None


@needs_data
def test_gap_by_author_bio(flags):
    _, frame, rows = flags
    got = {tuple(r)[:2]: tuple(r)[2:] for r in metrics.criteria_gap_by_author_bio(frame).collect()}
    periods = {r["period_id"] for r in rows}
    assert len(got) == 7 * len(periods)
    for (period, flag), row in got.items():
        bio, none = ([r for r in rows if r["period_id"] == period and r["author_bio_shown"] == b] for b in (1, 0))
        rates = rate(bio, flag), rate(none, flag)
        assert row == (len(bio), len(none), *map(pytest.approx, rates), pytest.approx(rates[0] - rates[1]) if None not in rates else None)


@needs_data
def test_causes_add_up_to_the_change(flags):
    plan, frame, rows = flags
    groups = defaultdict(list)
    for r in rows:
        for dimension in metrics.CAUSES:
            groups[r["period_id"], dimension, None if r[dimension] is None else str(r[dimension])].append(r)
    by_period = defaultdict(list)
    for r in rows:
        by_period[r["period_id"]].append(r)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in metrics.rate_change_causes(frame, plan.calendar).collect()}
    want = {}
    for period in by_period:
        previous = period - 1  # the sample lies within one year
        if previous in by_period:
            for _, dimension, member in {k for k in groups if k[0] in (period, previous)}:
                old, new = groups.get((previous, dimension, member), []), groups.get((period, dimension, member), [])
                for flag in FLAGS:
                    base, part = rate(by_period[previous], flag), 0.0
                    part += len(new) / len(by_period[period]) * (rate(new, flag) - base) if new else 0
                    part -= len(old) / len(by_period[previous]) * (rate(old, flag) - base) if old else 0
                    want[period, flag, dimension, member] = (len(old), len(new), rate(old, flag), rate(new, flag), part)
    assert got.keys() == want.keys() and want
    assert all(got[key] == pytest.approx(row, abs=1e-12) for key, row in want.items())


def everything(df):
    return Counter(map(repr, map(tuple, df.collect())))


@needs_data
def test_archive_moves_only_what_no_report_reads(spark, scratch):
    src = catalog.sources(spark, data_folder("odd"))
    versions, middle = src.article_versions, dt.datetime(2024, 10, 1)
    rows = versions.collect()
    last = {}
    for r in rows:
        if r["visibility_aspects"] == 0:
            key = r["id"], r["updated_at"].date()
            last[key] = max(last.get(key, r["updated_at"]), r["updated_at"])
    stays = Counter(repr(tuple(r)) for r in rows if r["updated_at"] >= last.get((r["id"], r["updated_at"].date()), r["updated_at"]))

    def run(name, *loads):
        table, old = f"{scratch}/{name}", f"{scratch}/{name}-old"
        for load in loads:
            known = history.current_table(spark, table)
            history.replace_table(load if known is None else known.unionByName(load), table)
            archive.archive_superseded_versions(spark, table, old)
        before = history.current_folder(spark, table)
        left = archive.archive_superseded_versions(spark, table, old)
        assert history.current_folder(spark, table) == before  # nothing more to move
        return left, archive.archived_versions(spark, old)

    left, old = run("once", versions)
    assert everything(left) == stays and everything(left) + everything(old) == everything(versions)
    steps, old_steps = run("steps", versions.where(versions["loaded_at"] < middle), versions.where(versions["loaded_at"] >= middle))
    assert everything(steps) == stays and everything(old_steps) == everything(old)
    for grain in ("WEEK", "MONTH"):
        whole, rest = (CompletenessPlan(src.with_tables(article_versions=v), grain, "2024-08-03", "2024-11-20").snapshot() for v in (versions, left))
        assert everything(whole) == everything(rest)


def test_interrupted_archiving_is_finished_once(spark, scratch):
    versions = G.sources(spark).article_versions
    table, old = f"{scratch}/t", f"{scratch}/old"
    earlier = versions.where("id = 1").selectExpr("id", "updated_at - INTERVAL 1 SECOND AS updated_at", *versions.columns[2:])
    first = versions.unionByName(earlier)
    history.replace_table(first, table)
    folder = history.current_folder(spark, table)
    marked = archive.marked_superseded(spark.read.parquet(folder))
    # The rows reached the archive, and the process stopped before the table was replaced.
    history.replace_table(marked.where("superseded").drop("superseded"), f"{old}/{folder.rsplit('=', 1)[1]}")
    left = archive.archive_superseded_versions(spark, table, old)
    assert everything(left) + everything(archive.archived_versions(spark, old)) == everything(first)
    assert left.count() < first.count()
