"""The golden week: every stage against hand-derived results."""

import pytest

import golden as G
from plenum.functions.columns import FLAGS
from plenum.plans.analysis import CompletenessPlan


@pytest.fixture(scope="module")
def plan(spark):
    return CompletenessPlan(G.sources(spark), "WEEK", G.START, G.END)


def test_visible_and_categories(plan):
    got = {r["id"]: r["article_category_detected"] for r in plan.categories.collect()}
    assert got == G.EXPECTED_CATEGORIES


def test_duplicates(plan):
    got = {(r["day_date"], r["dup_key"], r["article_count"]) for r in plan.duplicates.collect()}
    assert got == G.EXPECTED_DUPLICATES


def test_last_visible_day_and_status(plan):
    days = {r["article_id"]: (r["period_id"], r["last_visible_day"]) for r in plan.last_days.collect()}
    assert days[1] == (202402, G.day(10))
    assert 11 not in days
    status = {r["article_id"]: r["date_last_status"] for r in plan.status.collect()}
    assert status[2] == G.ts("2023-12-20 09:00:00")  # the hidden version of day 9 is skipped
    assert 10 not in status  # its only version is saved after its last visible day


def test_flags(plan):
    rows = plan.flags.collect()
    assert len(rows) == len(G.EXPECTED_FLAGS)
    for r in rows:
        last_day, status, label, flags = G.EXPECTED_FLAGS[r["article_id"]]
        assert r["period_id"] == 202402
        assert (r["last_visible_day"], r["date_last_status"], r["article_source"]) == (last_day, status, label)
        assert tuple(r[f] for f in FLAGS) == flags, r["article_id"]


def test_scores(plan):
    scores = {r["article_id"]: r["article_completeness_score"] for r in plan.scores.collect()}
    assert scores == {k: sum(v[3]) for k, v in G.EXPECTED_FLAGS.items()}


def test_report(plan):
    rows = {r["inv_category"]: r for r in plan.report.collect()}
    assert set(rows) == set(G.EXPECTED_REPORT)
    for seg, (n, counts, mean, median) in G.EXPECTED_REPORT.items():
        r = rows[seg]
        assert r["nr_articles_total"] == n
        assert r["period_id"] == 202402
        assert (r["period_start_day"], r["period_end_day"]) == (G.START, G.END)
        for f, c in zip(FLAGS, counts):
            assert r[f"perc_{f}"] == pytest.approx(c / n)
        assert (r["mean_score"], r["median_score"]) == (mean, median)


def test_mean_of_rates_equals_unrounded_mean_score(plan):
    # With unique keys every flag row is one scored article.
    r = {row["inv_category"]: row for row in plan.rates.collect()}["ALL INVENTORY"]
    mean_rate = sum(r[f"perc_{f}"] for f in FLAGS) / len(FLAGS)
    scores = [row["article_completeness_score"] for row in plan.scores.collect()]
    assert mean_rate == pytest.approx(sum(scores) / (8 * len(scores)))
