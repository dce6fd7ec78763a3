"""Engagement against completeness: a linear model of log views on the eight criteria.

The model is ordinary least squares on an intercept and eight 0/1 flags.
Its sufficient statistics (X'X, X'y, y'y and n) are one distributed
aggregate of 57 sums, whatever the number of training rows; only that one
row reaches the driver, where a 9 x 9 system is solved.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import FLAGS
from ..plans.workspace import computed_once
from ..sources.tables import periods

TERMS = ("intercept", *FLAGS)


def article_periods(flags: DataFrame, engagement: DataFrame) -> DataFrame:
    """One row per (article, period) with consistent flags and y = ln(1 + views in the period), NULL without engagement rows.

    An article-period whose flag rows disagree is dropped.  ``engagement``
    holds the range's engagement rows tagged with their period.
    """
    per = flags.select("article_id", "period_id", *FLAGS).distinct()
    consistent = per.groupBy("article_id", "period_id").agg(
        F.count(F.lit(1)).alias("_variants"), *[F.first(f).alias(f) for f in FLAGS]
    ).where(F.col("_variants") == 1).drop("_variants")
    views = engagement.groupBy("article_id", "period_id").agg(F.sum("views").alias("_views"))
    return consistent.join(views, ["article_id", "period_id"], "left").select(
        "article_id", "period_id", *FLAGS, F.log1p(F.col("_views").cast("double")).alias("y")
    )


def training_rows(flags: DataFrame, engagement: DataFrame) -> DataFrame:
    """The article-periods that have engagement rows."""
    return article_periods(flags, engagement).where(F.col("y").isNotNull())


def _moments(rows: DataFrame) -> dict:
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in FLAGS]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy"), F.var_pop("y").alias("variance")]
    for i in range(len(xs)):
        aggs.append(F.sum(xs[i] * F.col("y")).alias(f"xy_{i}"))
        for j in range(i, len(xs)):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
    return rows.agg(*aggs).first().asDict()


def fit(rows: DataFrame) -> dict:
    """OLS fit from the aggregated moments.

    Flags that are constant over all rows are left out of the model and get a
    NULL coefficient.  Returns coefficients per term, n, R squared, the
    variance of y and the flag means.
    """
    m = _moments(rows)
    n = int(m["n"] or 0)
    k = len(TERMS)
    xx = np.zeros((k, k))
    xy = np.zeros(k)
    for i in range(k):
        xy[i] = m[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xx[i, j] = xx[j, i] = m[f"xx_{i}_{j}"] or 0.0
    means = xx[0] / n if n else np.zeros(k)
    keep = [0] + [i for i in range(1, k) if n and 0.0 < means[i] < 1.0]
    coef: list[float | None] = [None] * k
    r2 = None
    if n:
        a = xx[np.ix_(keep, keep)]
        b = np.linalg.lstsq(a, xy[keep], rcond=None)[0]
        for idx, val in zip(keep, b):
            coef[idx] = float(val)
        sse = float(m["yy"] - 2 * b @ xy[keep] + b @ a @ b)
        r2 = 1.0 - sse / (n * m["variance"]) if m["variance"] > 0 else None
    return {"coef": coef, "n": n, "r2": r2, "variance": m["variance"], "means": [float(x) for x in means]}


def engagement_regression(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """term, coefficient, n and adjusted R squared of the engagement model."""
    model = fit(rows)
    n, r2 = model["n"], model["r2"]
    adj = None
    if r2 is not None and n - len(TERMS) > 0:
        adj = 1.0 - (1.0 - r2) * (n - 1) / (n - len(TERMS))
    data = [(t, c, n, adj) for t, c in zip(TERMS, model["coef"])]
    return spark.createDataFrame(data, "term string, coefficient double, n bigint, adjusted_r2 double")


def partial_dependence(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Mean prediction over the training rows with one flag forced to 0 or 1.

    For a linear model this is the intercept plus every other term at its
    mean, plus the forced flag's coefficient times the forced value.
    """
    model = fit(rows)
    coef, means = model["coef"], model["means"]
    out = []
    base = sum((c or 0.0) * (means[i] if i else 1.0) for i, c in enumerate(coef)) if model["n"] else None
    for i, name in enumerate(FLAGS, start=1):
        for v in (0, 1):
            if base is None:
                out.append((name, v, None))
                continue
            c = coef[i] or 0.0
            out.append((name, v, float(base - c * means[i] + c * v)))
    return spark.createDataFrame(out, "criterion string, value int, mean_prediction double")


def permutation_importance(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """criterion, importance and r2: how much R squared the model loses, on average, when the criterion's values are shuffled.

    The mean over all orderings is exact and needs no shuffle.  Two values
    drawn from a 0/1 flag with pass rate p differ with probability 2p(1 - p),
    each difference adds the squared coefficient to the error, and all else
    cancels, because the residuals of a least-squares fit are unrelated to the
    flags.  A constant criterion loses nothing; without rows, or if all have
    the same views, both figures are NULL.
    """
    model = fit(rows)
    losses = []
    for name, c, p in zip(FLAGS, model["coef"][1:], model["means"][1:]):
        loss = None if model["r2"] is None else 2 * (c or 0.0) ** 2 * p * (1 - p) / model["variance"]
        losses.append((name, loss, model["r2"]))
    return spark.createDataFrame(losses, "criterion string, importance double, r2 double")


def engagement_forecast(flags: DataFrame, engagement: DataFrame, calendar: DataFrame, split: dt.date) -> DataFrame:
    """Log views of every article in the periods from ``split`` on, predicted from its criteria by the periods before it.

    Columns: article_id, period_id, predicted_log_views, actual_log_views
    (NULL without engagement rows) and holdout_r2, the fit over the predicted
    rows with an actual value, equal on all rows.  A period that holds the
    split in its middle is neither learned from nor predicted.
    """
    bounds = F.broadcast(periods(calendar))
    rows = computed_once(article_periods(flags, engagement)).join(bounds, "period_id")
    coef = fit(rows.where((F.col("period_end_day") < F.lit(split)) & F.col("y").isNotNull()))["coef"]
    terms = (F.col(flag) * (c or 0.0) for flag, c in zip(FLAGS, coef[1:]))
    predicted = sum(terms, F.lit(coef[0]).cast("double"))
    later = rows.where(F.col("period_start_day") >= F.lit(split)).select(
        "article_id", "period_id", predicted.alias("predicted_log_views"), F.col("y").alias("actual_log_views")
    )
    error = F.sum((F.col("actual_log_views") - F.col("predicted_log_views")) ** 2)
    told = F.when(F.col("predicted_log_views").isNotNull(), F.col("actual_log_views"))
    fitted = later.agg(error.alias("error"), (F.var_pop(told) * F.count(told)).alias("spread")).first()
    r2 = 1 - fitted["error"] / fitted["spread"] if fitted["spread"] else None
    return later.withColumn("holdout_r2", F.lit(r2).cast("double"))
