"""Within-article effects against least squares with a constant for every article and every age."""

import datetime as dt

import numpy as np
import pytest

from datasets import data_folder, needs_data
from plenum import catalog
from plenum.functions.columns import FLAGS
from plenum.operators.engagement import training_rows
from plenum.operators.within_article import article_ages, within_article_effects
from plenum.plans.analysis import daily_plan

SCHEMA = "article_id bigint, age int, y double, " + ", ".join(f"{f} int" for f in FLAGS)


def brute_force(rows):
    """(coefficient or None, switching articles) per flag, from the whole design matrix."""
    articles, ages = sorted({r["article_id"] for r in rows}), sorted({r["age"] for r in rows})
    x = np.array([
        [*(r[f] for f in FLAGS), *(r["article_id"] == a for a in articles), *(r["age"] == a for a in ages)] for r in rows
    ], dtype=float)
    solution = np.linalg.lstsq(x, np.array([r["y"] for r in rows]), rcond=None)[0]
    rank = np.linalg.matrix_rank(x)
    out = {}
    for i, f in enumerate(FLAGS):
        told = np.linalg.matrix_rank(np.vstack([x, np.eye(x.shape[1])[i]])) == rank
        values = {(r["article_id"], r[f]) for r in rows}
        out[f] = solution[i] if told else None, len(values) - len(articles)
    return out


def check(got, rows):
    want = brute_force(rows)
    assert [r["criterion"] for r in got] == list(FLAGS)
    for r in got:
        coefficient, switching = want[r["criterion"]]
        assert (r["switching_articles"], r["article_days"]) == (switching, len(rows))
        assert r["coefficient"] == (None if coefficient is None else pytest.approx(coefficient, abs=1e-7)), r
    return want


def made_up_days(spark, seed, articles=60, days=12):
    """Article-days with gaps; one flag is constant in each article, one copies another, one follows age."""
    rng = np.random.default_rng(seed)
    rows = []
    for article in range(articles):
        flags = rng.integers(0, 2, len(FLAGS))
        for age in sorted(rng.choice(days, rng.integers(1, days), replace=False)):
            flags = np.where(rng.random(len(FLAGS)) < 0.3, 1 - flags, flags)
            flags[0], flags[2], flags[3] = article % 2, flags[1], age > 5
            rows.append((article, int(age), float(flags @ np.arange(8) + article + age**2 + rng.normal()), *map(int, flags)))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("seed", [1, 2])
def test_effects_equal_least_squares(spark, seed):
    days = made_up_days(spark, seed)
    want = check(within_article_effects(days).collect(), days.collect())
    assert [c is None for c, _ in want.values()] == [True] * 4 + [False] * 4


def test_article_with_one_day_changes_no_coefficient(spark):
    days = made_up_days(spark, 3)
    more = days.unionByName(spark.createDataFrame([(999, 500, 7.0, *[1] * 8), (998, 0, 9.0, *[0] * 8)], SCHEMA))
    before, after = within_article_effects(days).collect(), within_article_effects(more).collect()
    for a, b in zip(before, after):
        assert a["coefficient"] == (None if b["coefficient"] is None else pytest.approx(b["coefficient"], abs=1e-9))
        assert b["article_days"] == a["article_days"] + 2 and b["switching_articles"] == a["switching_articles"]


def test_no_article_days(spark):
    got = within_article_effects(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(f, None, 0, 0) for f in FLAGS]


def test_age_counts_from_the_first_day_of_the_whole_table(spark):
    day = dt.date(2024, 7, 1)
    visible = spark.createDataFrame([(1, day), (1, day + dt.timedelta(9))], "article_id bigint, day_date date")
    assert article_ages(visible.where("day_date > '2024-07-05'"), visible).first()["age"] == 9


@needs_data
def test_report_on_sample_folder(spark):
    src = catalog.sources(spark, data_folder("odd"))
    plan = daily_plan(src, *catalog.data_span(src))
    first = {}
    for article, day in src.visibility_daily.select("article_id", "day_date").collect():
        first[article] = min(day, first.get(article, day))
    rows = []
    for r in training_rows(plan.flags, plan.engagement()).collect():
        day = dt.datetime.strptime(str(r["period_id"]), "%Y%m%d").date()
        rows.append({**r.asDict(), "age": (day - first[r["article_id"]]).days})
    check(catalog.within_article_engagement_effects(spark, data_folder("odd")).collect(), rows)
