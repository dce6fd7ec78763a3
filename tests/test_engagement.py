"""The engagement model on invented rows: importance against all orderings, forecasts against least squares."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from plenum.functions.columns import FLAGS
from plenum.operators import engagement
from plenum.sources.tables import generate_calendar, period_calendar


def training(spark, n=4000):
    """Views depend strongly on the first criterion, weakly on the second, not on the others; the last is constant."""
    bits = {f: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(2)).cast("int") for i, f in enumerate(FLAGS)}
    bits[FLAGS[-1]] = F.lit(1)
    rows = spark.range(n).select(F.col("id").alias("article_id"), F.lit(1).alias("period_id"), *(c.alias(f) for f, c in bits.items()))
    return rows.withColumn("y", 3.0 * F.col(FLAGS[0]) + F.col(FLAGS[1]))


def test_importance_of_each_criterion(spark):
    got = {r["criterion"]: r for r in engagement.permutation_importance(spark, training(spark)).collect()}
    # Shuffling a fair 0/1 flag of weight c adds c * c / 2 to an error of 0; the variance of y is (9 + 1) / 4.
    assert got[FLAGS[0]]["importance"] == pytest.approx(4.5 / 2.5, abs=0.01)
    assert got[FLAGS[1]]["importance"] == pytest.approx(0.5 / 2.5, abs=0.01)
    assert all(got[f]["importance"] == pytest.approx(0, abs=1e-6) for f in FLAGS[2:])
    assert all(r["r2"] == pytest.approx(1) for r in got.values())


def test_importance_is_the_mean_over_all_orderings(spark):
    # Seven rows have few enough orderings to try them all; four flags stay constant.
    rng = np.random.default_rng(3)
    x = np.array([[1, 0, 1], [0, 0, 1], [1, 1, 0], [0, 1, 0], [1, 1, 1], [0, 0, 0], [0, 1, 1]])
    y = rng.normal(size=7)
    rows = [(i, 1, *map(int, own), 1, 1, 0, 0, 0, float(v)) for i, (own, v) in enumerate(zip(x, y))]
    columns = ", ".join(["article_id long, period_id int", *(f"{f} int" for f in FLAGS), "y double"])
    got = {r["criterion"]: r for r in engagement.permutation_importance(spark, spark.createDataFrame(rows, columns)).collect()}
    design = np.c_[np.ones(7), x]
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    spread = ((y - y.mean()) ** 2).sum()
    r2 = 1 - ((y - design @ coef) ** 2).sum() / spread
    for flag in range(3):
        shuffled = []
        for order in itertools.permutations(range(7)):
            changed = design.copy()
            changed[:, flag + 1] = x[list(order), flag]
            shuffled.append(1 - ((y - changed @ coef) ** 2).sum() / spread)
        assert got[FLAGS[flag]]["importance"] == pytest.approx(r2 - np.mean(shuffled), abs=1e-9)
        assert got[FLAGS[flag]]["r2"] == pytest.approx(r2)


def test_importance_without_rows_or_variation(spark):
    for rows in (training(spark, 0), training(spark, 9).withColumn("y", F.lit(1.7))):
        out = engagement.permutation_importance(spark, rows).collect()
        assert [(r["importance"], r["r2"]) for r in out] == [(None, None)] * len(FLAGS)


def test_forecast_equals_least_squares_on_collected_rows(spark):
    # Invented flags of 300 articles over three months; some have no views, one has rows that disagree.
    cal = period_calendar(generate_calendar(spark, "2024-01-01", "2024-03-31"), "MONTH")
    bit = lambda i: F.pmod(F.xxhash64("article_id", "period_id", F.lit(i)), F.lit(2)).cast("int")
    months = F.explode(F.array(*map(F.lit, (202401, 202402, 202403))))
    flags = spark.range(300).select(F.col("id").alias("article_id"), months.alias("period_id")).withColumns({f: bit(i) for i, f in enumerate(FLAGS)})
    flags = flags.unionByName(flags.where("article_id = 7").withColumn(FLAGS[0], 1 - F.col(FLAGS[0]))).unionByName(flags.where("article_id = 8"))
    views = (F.exp(2.0 + F.col(FLAGS[0]) + F.col(FLAGS[3]) / 2) * (1 + F.rand(4))).cast("long")
    views = flags.where("article_id % 10 > 0").dropDuplicates(["article_id", "period_id"]).select("article_id", "period_id", views.alias("views")).cache()
    got = {(r["article_id"], r["period_id"]): tuple(r)[2:] for r in engagement.engagement_forecast(flags, views, cal, dt.date(2024, 3, 1)).collect()}

    seen = {(r["article_id"], r["period_id"]): np.log1p(r["views"]) for r in views.collect()}
    own = {(r["article_id"], r["period_id"]): [1] + [r[f] for f in FLAGS] for r in flags.where("article_id <> 7").collect()}
    past = [k for k in own if k[1] < 202403 and k in seen]
    coef = np.linalg.lstsq(np.array([own[k] for k in past]), np.array([seen[k] for k in past]), rcond=None)[0]
    later = [k for k in own if k[1] == 202403]
    assert got.keys() == set(later)
    known = [k for k in later if k in seen]
    actual, guess = np.array([seen[k] for k in known]), np.array([own[k] for k in known]) @ coef
    r2 = 1 - ((actual - guess) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    for key in later:
        assert got[key] == (pytest.approx(np.dot(own[key], coef)), pytest.approx(seen[key]) if key in seen else None, pytest.approx(r2))
    nothing = engagement.engagement_forecast(flags, views, cal, dt.date(2024, 1, 1)).collect()
    assert len(nothing) == 3 * len(later) and all(r["predicted_log_views"] is None and r["holdout_r2"] is None for r in nothing)
