"""Periods whose figures break from those before them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import FLAGS
from ..plans.workspace import computed_once
from ..sources.tables import periods

COUNTED = "nr_articles_total"
METRICS = (COUNTED, *(f"perc_{flag}" for flag in FLAGS), "mean_score")
#: Differences up to this are rounding.
TOLERANCE = 1e-9


def completeness_anomalies(
    report: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date, window: int = 8, min_periods: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Every metric of the report per segment and period, against the ``window`` calendar periods before it.

    Only periods wholly inside the range count.  A period without a report row
    has 0 articles and no other values, so an outage is seen and later
    baselines still span calendar time.  The baseline is NULL with fewer than
    ``min_periods`` values, and so is the verdict.  Nothing looks ahead: a
    later ``end`` only adds rows.
    """
    whole = periods(calendar).where((F.col("period_start_day") >= F.lit(start)) & (F.col("period_end_day") <= F.lit(end)))
    # The calendar is bounded by days, so its periods fit a literal.
    ids = [row["period_id"] for row in whole.orderBy("period_start_day").collect()]
    values = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in METRICS)
    known = report.selectExpr("inv_category", "period_id", f"stack({len(METRICS)}, {values}) AS (metric, value)")
    known = computed_once(known.where(F.col("period_id").isin(ids)))
    grid = known.select("inv_category", "metric").distinct().select("*", F.posexplode(F.lit(ids).cast("array<int>")).alias("_place", "period_id"))
    filled = grid.join(known, ["inv_category", "metric", "period_id"], "left")
    value = F.when(F.col("metric") == COUNTED, F.coalesce("value", F.lit(0.0))).otherwise(F.col("value"))
    before = Window.partitionBy("inv_category", "metric").orderBy("_place").rowsBetween(-window, -1)
    enough = F.count("value").over(before) >= min_periods
    judged = filled.withColumn("value", value).select(
        "inv_category",
        "period_id",
        "metric",
        "value",
        F.when(enough, F.avg("value").over(before)).alias("baseline_mean"),
        F.when(enough, F.stddev_samp("value").over(before)).alias("baseline_sd"),
    )
    far = F.abs(F.col("value") - F.col("baseline_mean")) > threshold * F.col("baseline_sd") + TOLERANCE
    return judged.withColumn("is_anomaly", far)
