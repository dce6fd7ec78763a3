"""Property tests on random small inputs (all made up by the generator)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plenum.operators.snapshot import last_visible_status
from plenum.operators.visibility import last_visible_day
from plenum.sources.tables import SCHEMAS, generate_calendar, period_calendar

BASE = dt.datetime(2024, 1, 1)
versions_st = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 40 * 24), st.sampled_from([0, 0, 1, 8])), max_size=25
)
visible_st = st.lists(st.tuples(st.integers(1, 5), st.integers(0, 40)), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions=versions_st, visible=visible_st)
def test_last_visible_status_matches_brute_force(spark, versions, visible):
    vrows = [
        (i, BASE + dt.timedelta(hours=h), BASE + dt.timedelta(hours=h + 1), a, None, None, None, None, None, None, None, None)
        for i, h, a in versions
    ]
    vis_rows = [(i, (BASE + dt.timedelta(days=d)).date(), BASE + dt.timedelta(days=d + 1)) for i, d in visible]
    vdf = spark.createDataFrame(vrows, SCHEMAS["article_versions"])
    visdf = spark.createDataFrame(vis_rows, SCHEMAS["visibility_daily"])
    cal = period_calendar(generate_calendar(spark, "2024-01-01", "2024-03-31"), "WEEK")
    start, end = dt.date(2024, 1, 1), dt.date(2024, 2, 9)
    days = last_visible_day(visdf, cal, start, end)
    got = {(r[0], r[1]): r[2] for r in last_visible_status(vdf, days, end).collect()}
    want = {}
    for r in days.collect():
        times = [BASE + dt.timedelta(hours=h) for i, h, a in versions if i == r["article_id"] and a == 0]
        times = [t for t in times if t.date() <= r["last_visible_day"]]
        if times:
            want[(r["article_id"], r["last_visible_day"])] = max(times)
    assert got == want


def _half_up(x, places=3):
    from fractions import Fraction
    import math

    scaled = Fraction(x) * 10**places
    return math.floor(scaled + Fraction(1, 2)) / 10**places


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores=st.lists(st.tuples(st.integers(0, 8), st.sampled_from([0, 1, None, 2])), min_size=1, max_size=60))
def test_score_summary_is_exact(spark, scores):
    from fractions import Fraction

    from plenum.operators.metrics import score_summary

    rows = [(202402, i, p, s) for i, (s, p) in enumerate(scores)]
    df = spark.createDataFrame(rows, "period_id int, article_id long, is_premium int, article_completeness_score int")
    cal = period_calendar(generate_calendar(spark, "2024-01-01", "2024-01-31"), "WEEK")
    got = {r["inv_category"]: (r["mean_score"], r["median_score"]) for r in score_summary(df, cal).collect()}
    segments = {"ALL INVENTORY": [s for s, _ in scores], "PAID": [s for s, p in scores if p == 1],
                "NOT PAID": [s for s, p in scores if p == 0]}
    for seg, values in segments.items():
        if not values:
            assert seg not in got
            continue
        values = sorted(values)
        n = len(values)
        mean = Fraction(sum(values), 8 * n)
        median = Fraction(values[(n - 1) // 2] + values[n // 2], 16)
        assert got[seg] == (_half_up(mean), _half_up(median))
