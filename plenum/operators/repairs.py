"""How long articles fail a criterion before a later version repairs them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..plans.workspace import computed_once
from .criteria import VERSION_FLAGS

#: The exact median lies between these quantiles of a sketch whose rank error is a tenth of their distance.
BRACKET, SKETCH_ACCURACY = (0.499, 0.501), 10_000


def criteria_by_time(versions: DataFrame) -> DataFrame:
    """id, updated_at and ``passed``: the bits of the version criteria that any row of that article and time passes."""
    length = F.col("clean_length") if "clean_length" in versions.columns else C.clean_text_length("content")
    flags = (
        C.is_reasonable_length(length),
        C.is_display_friendly_title("title"),
        C.is_mobile_friendly("is_gframe"),
        C.reader_rating_shown("rating"),
        C.is_featured("prominence"),
    )
    bits = [flag * (1 << bit) for bit, flag in enumerate(flags)]
    rows = versions.select("id", "updated_at", sum(bits[1:], bits[0]).alias("passed"))
    return rows.groupBy("id", "updated_at").agg(F.bit_or("passed").alias("passed"))


def beside(rows: DataFrame, keys: list[str], value: str, name: str, later: bool) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the next earlier (or later) row of the same keys by ``updated_at``.

    A window holds one hour of a key at most; what lies beyond the hour comes
    from a summary with one row for each hour, so an article that is saved a
    million times never fills one task.
    """
    shift = F.lead if later else F.lag
    pick = F.min if later else F.max
    timed = rows.withColumn("_hour", F.date_trunc("hour", "updated_at"))
    edges = timed.groupBy(*keys, "_hour").agg(pick(F.struct("updated_at", value)).alias("_edge"))
    beyond = shift(F.col("_edge")[value]).over(Window.partitionBy(*keys).orderBy("_hour"))
    edges = edges.select(*keys, "_hour", beyond.alias("_beyond"))
    inside = shift(value).over(Window.partitionBy(*keys, "_hour").orderBy("updated_at"))
    found = timed.withColumn("_inside", inside).join(edges, [*keys, "_hour"])
    return found.select(*rows.columns, F.coalesce("_inside", "_beyond").alias(name))


def failures(versions: DataFrame) -> DataFrame:
    """criterion, id, begin and end (NULL while it lasts) of every failure.

    A failure begins where an article fails a criterion first or right after
    passing it, and ends at the next time that passes.
    """
    timed = beside(computed_once(criteria_by_time(versions)), ["id"], "passed", "before", later=False)
    changes = []
    for bit, name in enumerate(VERSION_FLAGS):
        passes = F.getbit("passed", F.lit(bit)) == 1
        passed = F.getbit("before", F.lit(bit)) == 1
        changed = F.when(F.col("before").isNull(), ~passes).otherwise(passes != passed)
        changes.append(F.when(changed, F.struct(F.lit(name).alias("criterion"), passes.alias("repaired"))))
    events = timed.select("id", "updated_at", F.explode(F.array_compact(F.array(*changes))).alias("e")).select("id", "updated_at", "e.*")
    # Failures and repairs take turns, so what follows a failure is its repair.
    paired = beside(events.withColumn("at", F.col("updated_at")), ["id", "criterion"], "at", "end", later=True)
    return paired.where(~F.col("repaired")).select("criterion", "id", F.col("updated_at").alias("begin"), "end")


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """key and the exact median of ``value``, of groups of any size.

    A sketch brackets the middle; only the distinct values inside the bracket,
    about a five-hundredth of the rows, are put in order.
    """
    edges = F.percentile_approx(value, list(BRACKET), SKETCH_ACCURACY)
    spans = rows.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"), edges.alias("_edges"))
    near = rows.join(F.broadcast(spans), key).where(F.col(value) <= F.col("_edges")[1])
    below = F.when(F.col(value) >= F.col("_edges")[0], F.col(value))
    counts = near.groupBy(key, "_n", below.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    up_to = F.sum("_rows").over(Window.partitionBy(key).orderBy(F.col("_value").asc_nulls_first()))
    ranked = counts.withColumn("_up_to", up_to)

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > place, F.col("_value")))

    middle = (at(F.floor((F.col("_n") - 1) / 2)) + at(F.floor(F.col("_n") / 2))) / 2
    return ranked.groupBy(key).agg(middle.alias("median"))


def criterion_repair_times(versions: DataFrame) -> DataFrame:
    """criterion, failures, repaired and median_hours from failure to repair, for each of the five version criteria.

    Hidden versions count.  The median is NULL where nothing was repaired.
    """
    seconds = (F.col("end") - F.col("begin")).cast("interval second").cast("decimal(20, 6)")
    found = computed_once(failures(versions).select("criterion", (seconds.cast("double") / 3600).alias("hours")))
    counts = found.groupBy("criterion").agg(F.count(F.lit(1)).alias("failures"), F.count("hours").alias("repaired"))
    every = versions.sparkSession.createDataFrame([(name,) for name in VERSION_FLAGS], "criterion string")
    told = every.join(F.broadcast(counts), "criterion", "left").join(F.broadcast(exact_medians(found, "criterion", "hours")), "criterion", "left")
    return told.select(
        "criterion", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("failures", "repaired")), F.col("median").alias("median_hours")
    )
