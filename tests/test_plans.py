"""Plan shape: built-in expressions only, no Cartesian products, filters and pruning at the scans."""

import pytest

from datasets import data_folder, needs_data
from plenum import catalog

pytestmark = needs_data


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # print scan filters in full
    return catalog._plan(spark, data_folder("sf0.001"))


def test_flags_plan_has_no_python_and_no_cartesian_product(plan):
    text = executed(plan.report)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_day_range_reaches_the_visibility_scan(plan):
    text = plan.last_days._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(day_date), GreaterThanOrEqual(day_date" in text


def test_status_scan_reads_no_content(plan):
    text = plan.status._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "article_versions" in line and "ReadSchema" in line]
    assert scans and all("content" not in line for line in scans)
    assert any("EqualTo(visibility_aspects,0)" in line for line in scans)


def lines_above(text, marker):
    """The operators between the root of a plan and its first scan that reads ``marker``; deeper lines are indented further."""
    lines = text.split("== Initial Plan ==")[0].splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and marker in line.split("ReadSchema")[-1])
    depth, above = len(lines[at]) - len(lines[at].lstrip(" :+-*")), []
    for line in reversed(lines[:at]):
        own = len(line) - len(line.lstrip(" :+-*"))
        if own < depth:
            depth = own
            above.append(line)
    return above


def test_snapshot_reads_versions_twice_and_moves_no_unmatched_content(plan):
    text = executed(plan.snapshot())
    final = text.split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "article_versions" in line for line in final.splitlines()) == 2
    above = lines_above(text, "content:string")
    first_join = next(i for i, line in enumerate(above) if "Join" in line)
    assert "BroadcastHashJoin [article_id" in above[first_join] and "date_last_status" in above[first_join]
    assert not any("Exchange" in line for line in above[:first_join])


def test_bucketed_versions_are_joined_in_place(spark, plan, scratch, monkeypatch):
    from plenum.plans import analysis
    from plenum.plans.analysis import CompletenessPlan
    from plenum.sources import ingest

    monkeypatch.setattr(ingest, "FILE_ROWS", 100)
    monkeypatch.setattr(analysis, "BROADCAST_STATUS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        versions = plan.sources.article_versions
        stored = ingest.bucketed_versions(versions.unionByName(versions.limit(50)), "versions_in_buckets", scratch)
        assert stored.count() == versions.distinct().count()
        bucketed = CompletenessPlan(plan.sources.with_tables(article_versions=stored), plan.grain, plan.start, plan.end)
        above = lines_above(executed(bucketed.snapshot()), "content:string")
        first_join = next(i for i, line in enumerate(above) if "Join" in line)
        assert "SortMergeJoin [article_id" in above[first_join]
        assert not any("Exchange" in line for line in above[:first_join])
        want = CompletenessPlan(plan.sources.with_tables(article_versions=versions.distinct()), plan.grain, plan.start, plan.end)
        assert sorted(map(repr, bucketed.snapshot().collect())) == sorted(map(repr, want.snapshot().collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
