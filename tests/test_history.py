"""Stored tables, histories, gates and reruns."""

import datetime as dt

import pytest

import golden as G
from plenum.operators import history
from plenum.operators.checks import RowCountError, row_count_check
from plenum.plans import corrections, jobs
from plenum.plans.analysis import CompletenessPlan
from plenum.plans.published import described_tables
from plenum.plans.workspace import Workspace

T1, T2 = dt.datetime(2024, 1, 15, 12), dt.datetime(2024, 1, 22, 12)


def test_append_is_idempotent_per_run(spark, scratch):
    plan = CompletenessPlan(G.sources(spark), "WEEK", G.START, G.END)
    path = f"{scratch}/rates"
    first = history.append_history(plan.rates, path, T1).count()
    again = history.append_history(plan.rates, path, T1).count()
    assert first == again == 3
    both = history.append_history(plan.rates, path, T2)
    assert both.count() == 6
    assert {r["computed_at"] for r in both.collect()} == {T1, T2}


def test_partial_append_is_completed_on_retry(spark, scratch):
    plan = CompletenessPlan(G.sources(spark), "WEEK", G.START, G.END)
    path = f"{scratch}/rates"
    history.append_history(plan.rates.where("inv_category = 'PAID'"), path, T1)
    hist = history.append_history(plan.rates, path, T1)
    assert sorted(r["inv_category"] for r in hist.collect()) == ["ALL INVENTORY", "NOT PAID", "PAID"]


def test_latest_rows_prefer_the_newest_run_and_keep_missing_segments(spark, scratch):
    plan = CompletenessPlan(G.sources(spark), "WEEK", G.START, G.END)
    path = f"{scratch}/rates"
    history.append_history(plan.rates, path, T1)
    changed = plan.rates.where("inv_category <> 'PAID'").withColumn("nr_articles_total", plan.rates["nr_articles_total"] + 100)
    hist = history.append_history(changed, path, T2)
    latest = {r["inv_category"]: r["nr_articles_total"] for r in history.latest_rates(hist).collect()}
    assert latest == {"ALL INVENTORY": 108, "NOT PAID": 103, "PAID": 4}
    assert "computed_at" not in history.latest_rates(hist).columns


def test_row_count_gate(spark):
    df = spark.range(5)
    ok = row_count_check([("t", df, 5)]).collect()
    assert ok[0]["passed"] and ok[0]["row_count"] == 5
    with pytest.raises(RowCountError, match="t: 5 rows, minimum 6"):
        row_count_check([("t", df, 6)])


def test_failed_gate_stops_before_any_append(spark, scratch):
    ws = Workspace(scratch)
    with pytest.raises(RowCountError):
        jobs.completeness_run_range(
            G.sources(spark), "WEEK", G.START, G.END, T1, ws, jobs.Minimums(categories=1, duplicates=0, flags=9)
        )
    assert history.read_if_exists(spark, ws.history("WEEK", "rates")) is None
    assert history.current_table(spark, ws.table("WEEK", "category_detected")) is not None


def test_full_run_twice_and_resume(spark, scratch):
    ws = Workspace(scratch)
    src = G.sources(spark)
    mins = jobs.Minimums(categories=1, duplicates=0, flags=1)
    report = jobs.completeness_run(src, "WEEK", "2024-01-17", T1, ws, minimums=mins)
    rows = {r["inv_category"]: r for r in report.collect()}
    assert rows["PAID"]["median_score"] == 0.563
    # A rerun that stopped after the analysis, then a restart with the same stamp.
    jobs.completeness_run(src, "WEEK", "2024-01-17", T1, ws, minimums=mins, stop_after="analysis")
    jobs.completeness_run(src, "WEEK", "2024-01-17", T1, ws, minimums=mins)
    assert jobs.rate_history(src, "WEEK", ws).count() == 3
    assert jobs.score_history(src, "WEEK", ws).count() == 3
    latest = jobs.stored_table(src, "WEEK", ws, "latest_scores").collect()
    assert {r["inv_category"]: r["mean_score"] for r in latest} == {"ALL INVENTORY": 0.516, "NOT PAID": 0.5, "PAID": 0.594}


def test_replacing_a_table_keeps_earlier_generations(spark, scratch):
    path = f"{scratch}/t"
    history.replace_table(spark.range(3), path)
    second = history.replace_table(spark.range(5), path)
    assert second.count() == 5 and history.current_table(spark, path).count() == 5
    assert spark.read.parquet(path).select("generation").distinct().count() == 2


def test_weekly_and_monthly_tables_are_separate(spark, scratch):
    ws = Workspace(scratch)
    src = G.sources(spark)
    mins = jobs.Minimums(categories=1, duplicates=0, flags=1)
    jobs.completeness_run(src, "WEEK", "2024-01-17", T1, ws, minimums=mins)
    jobs.completeness_run(src, "MONTH", "2024-02-01", T1, ws, minimums=mins)
    weekly = {r["period_id"] for r in jobs.rate_history(src, "WEEK", ws).collect()}
    monthly = {r["period_id"] for r in jobs.rate_history(src, "MONTH", ws).collect()}
    assert weekly == {202402} and monthly == {202401}


def test_tables_have_catalog_names_and_comments(spark, scratch):
    ws = Workspace(scratch, database="default")
    src = G.sources(spark)
    mins = jobs.Minimums(categories=1, duplicates=0, flags=1)
    for _ in range(2):
        jobs.completeness_run(src, "WEEK", "2024-01-17", T1, ws, minimums=mins)
    assert spark.table("default.latest_rates_weekly").count() == 3
    assert spark.table("default.rate_history_weekly").count() == 3
    comments = {c.name for c in spark.catalog.listColumns("default.score_history_weekly") if c.description}
    assert comments == {"inv_category", "computed_at"}
    history.replace_table(spark.range(4), f"{scratch}/t", name="default.numbers")
    history.replace_table(spark.range(2), f"{scratch}/t", name="default.numbers")
    assert spark.table("default.numbers").count() == 2


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def record(src, ws, end, stamp):
    plan = CompletenessPlan(src, "WEEK", G.START, end)
    history.append_history(plan.rates, ws.history("WEEK", "rates"), stamp)
    history.append_history(plan.summary, ws.history("WEEK", "scores"), stamp)


def test_retracted_run_leaves_what_the_others_recorded(spark, scratch):
    src, ws, alone = G.sources(spark), Workspace(f"{scratch}/a", database="default"), Workspace(f"{scratch}/b")
    record(src, ws, G.END, T1)
    record(src, ws, G.day(9), T2)  # saw two days only
    record(src, alone, G.END, T1)
    before = {name: rows_of(history.read_history(spark, ws.history("WEEK", name))) for name in corrections.HISTORIES}
    unknown = corrections.retract_run(src, "WEEK", ws, dt.datetime(2020, 1, 1))
    assert {r["nr_articles_total"] for r in unknown.collect()} != {r["nr_articles_total"] for r in history.read_history(spark, alone.history("WEEK", "rates")).collect()}
    assert all(history.history_folder(spark, ws.history("WEEK", n)) == ws.history("WEEK", n) for n in corrections.HISTORIES)

    want = rows_of(corrections.retract_run(src, "WEEK", alone, T2))
    for _ in range(2):
        assert rows_of(corrections.retract_run(src, "WEEK", ws, T2)) == want
        for name in corrections.HISTORIES:
            path = ws.history("WEEK", name)
            assert rows_of(history.read_history(spark, path)) == rows_of(history.read_history(spark, alone.history("WEEK", name)))
            assert rows_of(history.current_table(spark, history.safety_copy(path, T2))) == before[name]
            copies = spark.read.parquet(history.safety_copy(path, T2)).select("generation").distinct().count()
            assert copies == 1
    assert spark.table("default.rate_history_weekly").count() == 3
    record(src, ws, G.END, T2)  # later runs append to what remains
    assert jobs.rate_history(src, "WEEK", ws).count() == 6


def test_retraction_removes_keys_that_only_that_run_had(spark, scratch):
    src, ws = G.sources(spark), Workspace(scratch)
    record(src, ws, G.END, T1)
    assert corrections.retract_run(src, "WEEK", ws, T1).count() == 0
    assert jobs.rate_history(src, "WEEK", ws).count() == 0


def test_restatement_records_only_what_changed(spark, scratch):
    src, ws = G.sources(spark), Workspace(scratch)
    # Article 1, which is paid, was first loaded without its visible days.
    early = src.with_tables(visibility_daily=src.visibility_daily.where("article_id <> 1"))
    record(early, ws, G.END, T1)
    new = corrections.restate_periods(src, "WEEK", G.START, G.END, ws, T2).collect()
    assert {(r["inv_category"], r["computed_at"]) for r in new} == {("PAID", T2), ("ALL INVENTORY", T2)}
    assert corrections.restate_periods(src, "WEEK", G.START, G.END, ws, T2 + dt.timedelta(days=1)).count() == 0
    assert jobs.rate_history(src, "WEEK", ws).count() == 5
    latest = jobs.stored_table(src, "WEEK", ws, "latest_rates")
    plan = CompletenessPlan(src, "WEEK", G.START, G.END)
    assert rows_of(latest.select(*plan.rates.columns)) == rows_of(plan.rates)
    assert rows_of(jobs.stored_table(src, "WEEK", ws, "latest_scores").select(*plan.summary.columns)) == rows_of(plan.summary)


def test_published_tables_are_described(spark, scratch):
    spark.sql("CREATE DATABASE published")
    ws, src = Workspace(scratch, database="published"), G.sources(spark)
    mins = jobs.Minimums(categories=1, duplicates=0, flags=1)
    jobs.completeness_run_range(src, "WEEK", G.START, G.END, T1, ws, mins)
    first = rows_of(described_tables(spark, "published"))
    jobs.completeness_run_range(src, "WEEK", G.START, G.END, T1, ws, mins)
    assert rows_of(described_tables(spark, "published")) == first
    jobs.completeness_run_range(src, "MONTH", G.START, G.END, T1, ws, mins)
    rows = described_tables(spark, "published").collect()
    assert set(first) < set(rows_of(described_tables(spark, "published")))
    names = "category_detected duplicate_groups last_visible_day last_visible_status version_criteria completeness_flags completeness_scores latest_rates latest_scores rate_history score_history".split()
    assert {r["table_name"] for r in rows} == {f"{name}_{grain}" for name in names for grain in ("weekly", "monthly")}
    told = {(r["table_name"], r["column_name"]): r for r in rows}
    assert told["rate_history_weekly", "computed_at"]["column_type"] == "timestamp_ntz" and told["rate_history_weekly", "computed_at"]["row_count"] == 3
    commented = {key for key, r in told.items() if r["comment"]}
    assert len(commented) == 2 * (2 + 8 + 2) and {t.split("_")[1] for t, _ in commented} == {"history"}


def test_newest_generation_is_the_last_complete_one(spark, scratch):
    import os

    history.replace_table(spark.range(3), f"{scratch}/t")
    os.makedirs(f"{scratch}/t/generation=z/_temporary")  # a write that never finished
    assert history.current_table(spark, f"{scratch}/t").count() == 3
    assert history.current_table(spark, f"{scratch}/never") is None
