"""How an article's daily views change when it gains or loses a criterion, each article compared with itself.

Log views of every article-day are explained by the eight criteria, one
constant per article and one per age.  The article constants drop out once
every value is taken as its difference from the article's mean, so however
many articles there are, the model comes down to the criteria and the ages.
Ages are days, so what reaches the driver is bounded by the length of the
range: one row per pair of ages that some article has in common.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import FLAGS
from ..plans.workspace import computed_once

VALUES = (*FLAGS, "y")
#: Share of a criterion's own variation below which what is left of it counts as rounding.
NEGLIGIBLE = 1e-8


def article_ages(days: DataFrame, visibility: DataFrame) -> DataFrame:
    """Adds ``age``: days from the article's first visible day, in the whole table, to ``day_date``."""
    first = visibility.groupBy("article_id").agg(F.min("day_date").alias("_first"))
    return days.join(first, "article_id").withColumn("age", F.date_diff("day_date", "_first")).drop("_first")


def within_article_effects(days: DataFrame) -> DataFrame:
    """criterion, coefficient, switching_articles and article_days, one row per criterion.

    ``days`` has one row per article and day with the eight flags, ``y`` and
    ``age``.  A coefficient is NULL where the data cannot tell it: the
    criterion never changes within an article, or only together with others
    or with age.  Without rows all coefficients are NULL and all counts 0.
    """
    article = Window.partitionBy("article_id")
    differences = [(F.col(v) - F.avg(v).over(article)).alias(v) for v in VALUES]
    rows = computed_once(days.select("article_id", "age", *differences))
    products = {(a, b): F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FLAGS) for b in VALUES[i:]}
    article_days, *sums = rows.agg(F.count(F.lit(1)), *products.values()).first()
    within = np.zeros((len(VALUES), len(VALUES)))
    for (a, b), total in zip(products, sums):
        i, j = VALUES.index(a), VALUES.index(b)
        within[i, j] = within[j, i] = total or 0.0
    coefficients = _coefficients(within, _explained_by_age(rows))
    changes = rows.groupBy("article_id").agg(*[F.max(F.col(f) != 0).alias(f) for f in FLAGS])
    switching = changes.agg(*[F.count_if(f) for f in FLAGS]).first()
    return days.sparkSession.createDataFrame(
        [(f, c, s, article_days) for f, c, s in zip(FLAGS, coefficients, switching)],
        "criterion string, coefficient double, switching_articles bigint, article_days bigint",
    )


def _explained_by_age(rows: DataFrame) -> np.ndarray:
    """The part of the products of the values that constants per age account for.

    Two ages can be compared as far as articles have both: an article of n
    days links each pair of its ages with weight 1/n.  Articles with the same
    ages are counted first, so the pairs are formed once for all of them, and
    an article has at most one row per day of the range.
    """
    patterns = rows.groupBy("article_id").agg(F.sort_array(F.collect_list("age")).alias("ages")).groupBy("ages").count()
    links = (
        patterns.select("ages", (F.col("count") / F.size("ages")).alias("weight"), F.explode("ages").alias("a"))
        .select("a", "weight", F.explode("ages").alias("b"))
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    if not links.num_rows:
        return np.zeros((len(VALUES), len(VALUES)))
    a, b, weight = (links[c].to_numpy() for c in ("a", "b", "weight"))
    ages = np.unique(np.concatenate([a, b]))
    linked = np.zeros((len(ages), len(ages)))
    linked[np.searchsorted(ages, a), np.searchsorted(ages, b)] = -weight
    linked += linked.T
    degree = -linked.sum(axis=1)
    np.fill_diagonal(linked, degree)
    totals = {age: sums for age, *sums in rows.groupBy("age").agg(*[F.sum(v) for v in VALUES]).collect()}
    scale = 1 / np.sqrt(degree)[:, None]
    by_age = np.array([totals[age] for age in ages]) * scale
    return by_age.T @ np.linalg.lstsq(linked * scale * scale.T, by_age, rcond=1e-11)[0]


def _coefficients(within: np.ndarray, explained: np.ndarray) -> list[float | None]:
    """Least squares on what age leaves of the criteria; None for those that the data cannot tell apart."""
    k = len(FLAGS)
    found: list[float | None] = [None] * k
    changing = np.flatnonzero(np.diag(within)[:k])
    if len(changing):
        left = within - explained
        scale = 1 / np.sqrt(np.diag(within)[changing])
        strength, directions = np.linalg.eigh(left[np.ix_(changing, changing)] * np.outer(scale, scale))
        told = strength > NEGLIGIBLE
        unknown = np.abs(directions[:, ~told]).max(axis=1, initial=0.0) > np.sqrt(NEGLIGIBLE)
        known = directions[:, told]
        solution = scale * (known @ (known.T @ (left[changing, k] * scale) / strength[told]))
        for i, value, open_ in zip(changing, solution, unknown):
            found[i] = None if open_ else float(value)
    return found
