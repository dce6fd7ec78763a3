"""Edge cases of the analysis, each a small change to the golden week.

All rows are made up for the tests.
"""

import datetime as dt


import golden as G
from plenum.functions.columns import FLAGS
from plenum.plans.analysis import CompletenessPlan
from plenum.sources.tables import SCHEMAS


def plan_with(spark, **frames):
    return CompletenessPlan(G.sources(spark, **frames), "WEEK", G.START, G.END)


def test_null_author_title_rain_twice_forms_key_rain(spark):
    arts = spark.createDataFrame([(21, None, "Rain"), (22, None, "Rain")], SCHEMAS["articles"])
    vis = spark.createDataFrame(
        [(21, G.day(9), dt.datetime(2024, 1, 10)), (22, G.day(9), dt.datetime(2024, 1, 10))], SCHEMAS["visibility_daily"]
    )
    got = {(r["dup_key"], r["article_count"]) for r in plan_with(spark, articles=arts, visibility_daily=vis).duplicates.collect()}
    assert got == {("Rain", 2)}


def test_null_author_and_title_fail_title_and_never_duplicate(spark):
    base = G.tables(spark)
    versions = base["article_versions"].where("id <> 8").unionByName(
        spark.createDataFrame(
            [(8, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3, 1), 0, 2, None, None, "cr", "x", 0, None, 1)],
            SCHEMAS["article_versions"],
        )
    )
    arts = base["articles"].where("id <> 8").unionByName(spark.createDataFrame([(8, None, None)], SCHEMAS["articles"]))
    flags = {r["article_id"]: r for r in plan_with(spark, article_versions=versions, articles=arts).flags.collect()}
    assert flags[8]["dup_key"] is None
    assert flags[8]["is_display_friendly_title"] == 0
    assert flags[8]["no_duplicates"] == 1


def test_repeated_visibility_row_on_last_day_duplicates_itself(spark):
    base = G.tables(spark)
    vis = base["visibility_daily"].unionByName(base["visibility_daily"].where("article_id = 4"))
    flags = {r["article_id"]: r for r in plan_with(spark, visibility_daily=vis).flags.collect()}
    assert flags[4]["no_duplicates"] == 0


def test_visible_and_hidden_versions_with_one_timestamp_fan_out(spark):
    base = G.tables(spark)
    extra = spark.createDataFrame(
        [(5, dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 8, 2), 1, 4, "Di", "x" * 121, "PC", None, 1, None, 6)],
        SCHEMAS["article_versions"],
    )
    flags = [r for r in plan_with(spark, article_versions=base["article_versions"].unionByName(extra)).flags.collect() if r["article_id"] == 5]
    assert len(flags) == 2
    assert {r["is_mobile_friendly"] for r in flags} == {0, 1}


def test_no_paid_articles_gives_no_paid_row(spark):
    base = G.tables(spark)
    types = base["article_types"].where("is_premium IS NULL OR is_premium <> 1")
    segs = {r["inv_category"] for r in plan_with(spark, article_types=types).report.collect()}
    assert segs == {"ALL INVENTORY", "NOT PAID"}


def test_versions_after_the_last_visible_day_change_nothing(spark):
    base = G.tables(spark)
    late = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 20, 1), 0, 1, "Ada", "Tides", "zz", None, 1, None, 1)],
        SCHEMAS["article_versions"],
    )
    before = sorted(tuple(r) for r in plan_with(spark).flags.collect())
    after = sorted(tuple(r) for r in plan_with(spark, article_versions=base["article_versions"].unionByName(late)).flags.collect())
    assert before == after


def test_repeated_entity_rows_and_repartitioning_change_nothing(spark):
    base = G.tables(spark)
    before = sorted(tuple(r) for r in plan_with(spark).report.collect())
    after = sorted(
        tuple(r)
        for r in plan_with(
            spark,
            title_entities=base["title_entities"].unionByName(base["title_entities"]).repartition(5),
            tag_entities=base["tag_entities"].unionByName(base["tag_entities"]),
            article_versions=base["article_versions"].repartition(7),
        ).report.collect()
    )
    assert before == after


def test_score_sum_4004_over_1000_articles_rounds_up(spark):
    from plenum.operators.metrics import score_summary
    from plenum.sources.tables import generate_calendar, period_calendar

    # 1,000 made-up articles: one with score 8, 999 with score 4 -> 4004 / 8000.
    rows = [(202402, i, 1, 8 if i < 1 else 4) for i in range(1000)]
    scores = spark.createDataFrame(rows, "period_id int, article_id long, is_premium int, article_completeness_score int")
    cal = period_calendar(generate_calendar(spark, "2024-01-01", "2024-01-31"), "WEEK")
    got = {r["inv_category"]: (r["mean_score"], r["median_score"]) for r in score_summary(scores, cal).collect()}
    assert got["ALL INVENTORY"] == (0.501, 0.5)
    assert "NOT PAID" not in got


def test_scores_and_flags_are_in_range(spark):
    for r in plan_with(spark).flags.collect():
        assert all(r[f] in (0, 1) for f in FLAGS)
    for r in plan_with(spark).scores.collect():
        assert 0 <= r["article_completeness_score"] <= 8


def test_range_spanning_two_weeks_gives_a_row_per_period(spark):
    p = CompletenessPlan(G.sources(spark), "WEEK", dt.date(2024, 1, 1), dt.date(2024, 1, 21))
    got = {(r["article_id"], r["period_id"]) for r in p.last_days.collect()}
    assert {(1, 202402), (1, 202403), (11, 202401)} <= got  # day 7 is the Sunday of week 1
    assert (11, 202402) not in got


def test_results_do_not_depend_on_the_session_time_zone(spark):
    # A version saved at 23:30 on the last day of the range must count in every zone.
    base = G.tables(spark)
    evening = spark.createDataFrame(
        [(4, dt.datetime(2024, 1, 14, 23, 30), dt.datetime(2024, 1, 15, 1), 0, 3, "Cy", "x" * 120, "PC", "x", 0, 2.0, 5)],
        SCHEMAS["article_versions"],
    )
    versions = base["article_versions"].unionByName(evening)

    def flags():
        rows = {r["article_id"]: r for r in plan_with(spark, article_versions=versions).flags.collect()}
        assert rows[4]["date_last_status"] == dt.datetime(2024, 1, 14, 23, 30)
        return sorted(tuple(r) for r in rows.values())

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for z in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", z)
            results.append(flags())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results[0] == results[1] == results[2]


def test_pair_keys_keep_author_and_title_apart(spark):
    concat = plan_with(spark)
    pair = CompletenessPlan(G.sources(spark), "WEEK", G.START, G.END, key_mode="pair")
    concat_groups = {(r["day_date"], r["article_count"]) for r in concat.duplicates.collect()}
    pair_groups = {(r["day_date"], r["article_count"]) for r in pair.duplicates.collect()}
    assert (G.day(11), 2) in concat_groups and (G.day(11), 2) not in pair_groups  # Al+Pine vs AlP+ine
    flags = {r["article_id"]: r["no_duplicates"] for r in pair.flags.collect()}
    assert flags[6] == 1 and flags[7] == 1 and flags[2] == 0


def test_rows_in_period_and_catalog_sources(spark, scratch):
    from plenum.operators.periods import rows_in_period
    from plenum.sources.tables import Sources

    vis = G.tables(spark)["visibility_daily"]
    days = {r["day_date"] for r in rows_in_period(vis, "day_date", "WEEK", "2024-01-17").collect()}
    assert days == {G.day(d) for d in (8, 9, 10, 11, 12, 14)}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS plenum_test LOCATION '{scratch}/catalog'")
    G.tables(spark)["articles"].write.mode("overwrite").saveAsTable("plenum_test.articles")
    assert Sources.from_catalog(spark, "plenum_test").articles.count() == len(G.ARTICLES)


def test_catalog_version_table_keeps_stored_lengths(spark, scratch):
    from plenum.functions.columns import clean_text_length
    from plenum.sources.tables import Sources

    spark.sql(f"CREATE DATABASE IF NOT EXISTS plenum_lengths LOCATION '{scratch}/catalog'")
    versions = G.tables(spark)["article_versions"]
    versions.withColumn("clean_length", clean_text_length("content")).write.mode("overwrite").saveAsTable(
        "plenum_lengths.article_versions"
    )
    src = Sources.from_catalog(spark, "plenum_lengths")
    assert "clean_length" in src.article_versions.columns
    plain = sorted(tuple(r) for r in plan_with(spark).flags.collect())
    stored = CompletenessPlan(G.sources(spark, article_versions=src.article_versions), "WEEK", G.START, G.END)
    assert sorted(tuple(r) for r in stored.flags.collect()) == plain


def test_replacing_a_stage_rebuilds_what_depends_on_it(spark):
    plan = plan_with(spark)
    before = plan.flags.count()
    assert before == len(G.EXPECTED_FLAGS)
    fewer = plan.last_days.where("article_id <> 1")
    replaced = plan.with_stage(last_days=fewer)
    assert replaced.flags.count() == before - 1
    assert "categories" in replaced.stages  # built from sources only, so kept
