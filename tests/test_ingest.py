"""Loading raw version files and incremental visibility loads."""

import datetime as dt

from pyspark.sql import functions as F

import golden as G
from plenum.functions.columns import ntz
from plenum.operators.history import current_table
from plenum.sources import ingest
from plenum.sources.ingest import _append_batch, ingest_article_versions, load_visibility_increments
from plenum.sources.tables import SCHEMAS


def test_ingest_quarantines_unreadable_rows_and_drops_repeats(spark, scratch):
    # Made-up raw rows stored as text, as a careless export would: one id is not
    # a number, one time is NULL, one row appears twice.
    rows = [
        ("1", "2024-01-02 08:00:00", "2024-01-02 09:00:00", "0", "7", "Ada", "Tides", "PC", "x", "0", "4.5", "5"),
        ("1", "2024-01-02 08:00:00", "2024-01-02 09:00:00", "0", "7", "Ada", "Tides", "PC", "x", "0", "4.5", "5"),
        ("1", "2024-01-02 08:00:00", "2024-01-03 09:00:00", "1", "7", "Ada", "Tides", "PC", "x", "0", "4.5", "5"),
        ("abc", "2024-01-02 08:00:00", "2024-01-02 09:00:00", "0", "7", "Ada", "Tides", "PC", "x", "0", None, "5"),
        ("2", None, "2024-01-02 09:00:00", "0", "7", "Bo", "Rain", "cr", "y", "0", None, "1"),
        ("3", "2024-01-04 10:00:00", "2024-01-04 11:00:00", "0", None, " pc ", "", "pc ", None, "1", "x1", "2"),
    ]
    cols = [f.split()[0] for f in SCHEMAS["article_versions"].split(", ")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    raw.write.parquet(f"{scratch}/raw")
    out = ingest_article_versions(spark, f"{scratch}/raw", f"{scratch}/table", f"{scratch}/quarantine")
    got = sorted((r["id"], r["visibility_aspects"]) for r in out.collect())
    assert got == [(1, 0), (1, 1)]
    q = {r["id"]: r["reason"] for r in current_table(spark, f"{scratch}/quarantine").collect()}
    assert q == {"abc": "unreadable id", "2": "null updated_at", "3": "unreadable rating"}
    assert "update_day=2024-01-02" in str(current_table(spark, f"{scratch}/table").inputFiles())


def test_long_days_are_split_over_files_and_short_ones_are_not(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "FILE_ROWS", 1000)
    # Invented versions: 4,000 on the first day, each twice, and 10 on every later one.
    rows = spark.range(8000).selectExpr("id % 4000 AS id", "DATE'2024-01-01' AS day").unionAll(
        spark.range(300).selectExpr("id", "date_add(DATE'2024-01-02', int(id % 30)) AS day")
    )
    made = {"id": "id", "updated_at": "CAST(day AS TIMESTAMP_NTZ)", "loaded_at": "CAST(day AS TIMESTAMP_NTZ)", "visibility_aspects": "0", "content": "'x'"}
    fields = [f.split() for f in SCHEMAS["article_versions"].split(", ")]
    rows.selectExpr(*(f"CAST({made.get(n, 'NULL')} AS {t}) AS {n}" for n, t in fields)).repartition(16).write.parquet(f"{scratch}/raw")
    out = ingest_article_versions(spark, f"{scratch}/raw", f"{scratch}/table", f"{scratch}/quarantine")
    assert out.count() == 4300
    files = current_table(spark, f"{scratch}/table").inputFiles()
    first = sum("update_day=2024-01-01" in f for f in files)
    assert 1 < first <= 8 and len(files) - first == 30


def test_load_without_a_good_row_is_an_empty_table(spark, scratch):
    fields = [f.split() for f in SCHEMAS["article_versions"].split(", ")]
    spark.range(3).selectExpr(*(f"CAST(NULL AS {t}) AS {n}" for n, t in fields)).write.parquet(f"{scratch}/raw")
    out = ingest_article_versions(spark, f"{scratch}/raw", f"{scratch}/table", f"{scratch}/quarantine")
    assert out.count() == 0 and out.columns == [n for n, _ in fields]
    assert current_table(spark, f"{scratch}/quarantine").count() == 3


def visibility_rows(spark):
    base = G.tables(spark)["visibility_daily"]
    late = base.where("article_id IN (1, 2)").withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 5 DAYS"))
    return base.unionByName(late).unionByName(base.where("article_id = 3"))


def expected(spark):
    return sorted(
        tuple(r)
        for r in visibility_rows(spark).groupBy("article_id", "day_date")
        .agg(F.min("loaded_at").alias("f"), F.count(F.lit(1)).alias("n")).collect()
    )


def test_incremental_load_is_independent_of_batch_size_and_stops(spark, scratch):
    src = visibility_rows(spark)
    one = load_visibility_increments(src, f"{scratch}/a", f"{scratch}/a_state", dt.timedelta(days=60))
    load_visibility_increments(src, f"{scratch}/b", f"{scratch}/b_state", dt.timedelta(days=1), max_batches=2)
    many = load_visibility_increments(src, f"{scratch}/b", f"{scratch}/b_state", dt.timedelta(days=1))
    assert sorted(tuple(r) for r in one.collect()) == expected(spark)
    assert sorted(tuple(r) for r in many.collect()) == expected(spark)
    again = load_visibility_increments(src, f"{scratch}/b", f"{scratch}/b_state", dt.timedelta(days=1))
    assert sorted(tuple(r) for r in again.collect()) == expected(spark)


def test_batch_reapplied_after_a_crash_counts_once(spark, scratch):
    src = visibility_rows(spark)
    target, state = f"{scratch}/t", f"{scratch}/s"
    load_visibility_increments(src, target, state, dt.timedelta(days=3), max_batches=1)
    # The next batch reaches the table but the process stops before its state is written.
    hwm = spark.read.parquet(state).agg(F.max("high_water_mark")).first()[0]
    pending = src.where(F.col("loaded_at") > ntz(hwm))
    first = pending.agg(F.min("loaded_at")).first()[0]
    upper = pending.where(F.col("loaded_at") < ntz(first + dt.timedelta(days=3))).agg(F.max("loaded_at")).first()[0]
    _append_batch(pending.where(F.col("loaded_at") <= ntz(upper)), target, "unrecorded")
    # Before the restart newer rows arrive, and the next run has another batch span.
    newer = src.limit(5).withColumn("loaded_at", F.lit(upper) + F.expr("INTERVAL 1 HOUR"))
    newer = spark.createDataFrame(newer.collect(), newer.schema)
    done = load_visibility_increments(src.unionByName(newer), target, state, dt.timedelta(days=9))
    want = src.unionByName(newer).groupBy("article_id", "day_date").agg(F.min("loaded_at"), F.count(F.lit(1)))
    assert sorted(map(tuple, done.collect())) == sorted(map(tuple, want.collect()))


def test_stored_clean_lengths_give_the_same_flags(spark, scratch):
    from plenum.plans.analysis import CompletenessPlan

    src = G.sources(spark)
    src.article_versions.write.parquet(f"{scratch}/raw")
    ingest_article_versions(spark, f"{scratch}/raw", f"{scratch}/versions", f"{scratch}/q")
    stored = current_table(spark, f"{scratch}/versions")
    assert "clean_length" in stored.columns
    plain = CompletenessPlan(src, "WEEK", G.START, G.END).flags
    with_lengths = CompletenessPlan(src.with_tables(article_versions=stored), "WEEK", G.START, G.END).flags
    assert sorted(tuple(r) for r in plain.collect()) == sorted(tuple(r) for r in with_lengths.collect())
