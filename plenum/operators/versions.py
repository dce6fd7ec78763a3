"""Per-version views: source labels, clean content length and its distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

LENGTH_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def source_labels(versions: DataFrame) -> DataFrame:
    """id, updated_at, source and its label for every version row (repeats kept)."""
    return versions.select("id", "updated_at", "source", C.source_label("source").alias("article_source"))


def clean_lengths(versions: DataFrame) -> DataFrame:
    """id, updated_at and the clean content length of every version row (repeats kept)."""
    return versions.select("id", "updated_at", C.clean_text_length("content").alias("clean_length"))


def _labelled_lengths(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("content").isNotNull()).select(
        C.source_label("source").alias("article_source"), C.clean_text_length("content").alias("clean_length")
    )


def content_length_profile(versions: DataFrame) -> DataFrame:
    """Exact clean-length summary per source label over versions with content.

    The exact median keeps a count per distinct length, and lengths are
    bounded by the content size limit, so its memory does not grow with the
    number of versions.
    """
    rows = _labelled_lengths(versions)
    n = F.col("clean_length")
    return rows.groupBy("article_source").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(n).alias("min_len"),
        F.max(n).alias("max_len"),
        F.avg(n).alias("mean_len"),
        F.median(n).cast("double").alias("median_len"),
        (F.count_if(n.between(C.MIN_CLEAN_LENGTH, C.MAX_CLEAN_LENGTH)) / F.count(F.lit(1))).alias("in_range_share"),
    )


def approx_content_length_quantiles(
    versions: DataFrame, percentiles: tuple[float, ...] = LENGTH_PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate clean-length percentiles per source label (rank error at most n / accuracy).

    ``percentile_approx`` keeps a mergeable quantile sketch, so a large label
    group is summarised map-side.
    """
    rows = _labelled_lengths(versions)
    qs = rows.groupBy("article_source").agg(
        F.percentile_approx("clean_length", list(percentiles), accuracy).alias("qs")
    )
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    return qs.select("article_source", F.explode(F.arrays_zip(ps.alias("p"), F.col("qs").alias("v"))).alias("z")).select(
        "article_source", F.col("z.p").alias("p"), F.col("z.v").cast("int").alias("clean_length")
    )
