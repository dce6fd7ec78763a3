"""Stream reports: a restart from the checkpoint and late rows give the batch result."""

import datetime as dt

from pyspark.sql import functions as F

import golden as G
from plenum.operators.visibility import last_visible_day
from plenum.sources.tables import period_calendar
from plenum.streaming import reports
from plenum.streaming.feeds import table_stream
from plenum.streaming.sinks import compact, current_rows, upsert


def drops(spark, scratch, late_article=4, late_day=9):
    """The golden visibility rows as two loads; the second holds a late row for an earlier day."""
    vis = G.tables(spark)["visibility_daily"]
    late = spark.createDataFrame(
        [(late_article, G.day(late_day), dt.datetime(2024, 1, 20, 3))], "article_id long, day_date date, loaded_at timestamp_ntz"
    )
    first = vis.where(F.col("day_date") <= G.day(10))
    second = vis.where(F.col("day_date") > G.day(10)).unionByName(late)
    return vis.unionByName(late), first, second


def test_last_visible_day_stream_survives_a_restart(spark, scratch):
    src = G.sources(spark)
    cal = period_calendar(src.calendar_days, "WEEK")
    everything, first, second = drops(spark, scratch)
    folder, target, checkpoint = f"{scratch}/drops", f"{scratch}/target", f"{scratch}/checkpoint"
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = table_stream(spark, folder, "visibility_daily")
        report = reports.last_visible_day_stream(stream, cal)
        report.run(target, checkpoint, state_partitions=2)
    got = sorted(tuple(r) for r in report.current(target).select("article_id", "period_id", "last_visible_day").collect())
    want = sorted(tuple(r) for r in last_visible_day(everything, cal, dt.date(2024, 1, 1), dt.date(2024, 2, 29)).collect())
    assert got == want


def test_duplicate_groups_stream_counts_late_rows(spark, scratch):
    src = G.sources(spark)
    everything, first, second = drops(spark, scratch, late_article=3, late_day=12)
    folder = f"{scratch}/drops"
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = table_stream(spark, folder, "visibility_daily")
        report = reports.duplicate_groups_stream(stream, src.articles, src.calendar_days)
        report.run(f"{scratch}/target", f"{scratch}/checkpoint", state_partitions=2)
    got = {(r["day_date"], r["dup_key"]): r["article_count"] for r in report.current(f"{scratch}/target").collect()}
    # The late row puts article 3 (BoRain) on day 12 next to article 8: a new group.
    assert got == {(G.day(9), "BoRain"): 3, (G.day(11), "AlPine"): 2, (G.day(12), "BoRain"): 2}


def test_upsert_is_idempotent_when_a_batch_is_replayed(spark, scratch):
    batch = spark.createDataFrame([(1, 202402, G.day(10)), (2, 202402, G.day(9))], "article_id long, period_id int, last_visible_day date")
    target, keys = f"{scratch}/t", ["article_id", "period_id"]
    upsert(batch, target, 0, "period_id")
    newer = spark.createDataFrame([(1, 202402, G.day(12))], "article_id long, period_id int, last_visible_day date")
    upsert(newer, target, 1, "period_id")
    upsert(newer, target, 1, "period_id")  # the same batch replayed after a failure
    got = sorted(tuple(r) for r in current_rows(spark, target, keys).select("article_id", "period_id", "last_visible_day").collect())
    assert got == [(1, 202402, G.day(12)), (2, 202402, G.day(9))]
    compact(spark, target, keys)
    later = spark.createDataFrame([(2, 202402, G.day(14))], "article_id long, period_id int, last_visible_day date")
    upsert(later, target, 2, "period_id")
    got = sorted(tuple(r) for r in current_rows(spark, target, keys).select("article_id", "period_id", "last_visible_day").collect())
    assert got == [(1, 202402, G.day(12)), (2, 202402, G.day(14))]
    compact(spark, target, keys)
    got = sorted(tuple(r) for r in current_rows(spark, target, keys).select("article_id", "period_id", "last_visible_day").collect())
    assert got == [(1, 202402, G.day(12)), (2, 202402, G.day(14))]
