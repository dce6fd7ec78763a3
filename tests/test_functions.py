"""Column expressions and period arithmetic on small hand-built rows."""

import datetime as dt

import pytest

from plenum.functions import columns as C
from plenum.operators.periods import period_bounds
from plenum.sources.tables import generate_calendar


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_text_length_edge_cases(spark):
    cases = {
        "1 < 2 > 0": 3,  # a span between < and > is removed even if it is not a tag
        "<p>" + "x" * 10 + "   <b>y</b></p>": 12,
        "a  \t  b": 5,  # only runs of U+0020 collapse; the tab stays
        "no close <b": 11,  # a '<' with no later '>' stays
        "x > y": 5,
        "<<a>b>": 2,
        "é 漢字 🙂": 6,  # code points, not bytes
        "  lead and trail  ": 16,
        "&amp;": 5,
        "": 0,
    }
    df = one_col(spark, list(cases) + [None], "content string")
    got = dict(df.select("content", C.clean_text_length("content").alias("n")).collect())
    for text, n in cases.items():
        assert got[text] == n, text
    assert got[None] is None


def test_source_label_is_exact(spark):
    df = one_col(spark, [None, "PC", "cr", "pc", "CR", "PC ", "zz", "rss"], "source string")
    got = dict(df.select("source", C.source_label("source").alias("l")).collect())
    assert got == {
        None: "unknown", "PC": "Premium Customer", "cr": "Crawled",
        "pc": None, "CR": None, "PC ": None, "zz": None, "rss": None,
    }


def test_dup_key_skips_null_and_empty(spark):
    rows = [("Al", "Pine"), ("AlP", "ine"), (None, "Rain"), ("", "Rain"), (None, None), ("", ""), ("Bo", None)]
    df = spark.createDataFrame(rows, "a string, t string")
    got = [r[0] for r in df.select(C.dup_key("a", "t")).collect()]
    assert got == ["AlPine", "AlPine", "Rain", "Rain", None, None, "Bo"]


def test_title_flag_bounds(spark):
    df = one_col(spark, ["x" * 120, "x" * 121, "", None, "  ", "🙂" * 120], "title string")
    got = [r[0] for r in df.select(C.is_display_friendly_title("title")).collect()]
    assert got == [1, 0, 0, 0, 1, 1]


def test_other_flags_treat_null_as_fail(spark):
    df = spark.createDataFrame(
        [(0, 0.0, 5, 1), (1, None, 6, 0), (None, 4.5, None, None), (0, None, 5, 3)],
        "g int, r double, p int, b int",
    )
    got = df.select(
        C.is_mobile_friendly("g"), C.reader_rating_shown("r"), C.is_featured("p"), C.author_bio_shown("b")
    ).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, 1), (0, 0, 0, 0), (0, 1, 0, 0), (1, 0, 1, 1)]


def test_length_flag_bounds_are_inclusive(spark):
    df = one_col(spark, [2999, 3000, 15000, 15001, None], "n int")
    assert [r[0] for r in df.select(C.is_reasonable_length("n")).collect()] == [0, 1, 1, 0, 0]


@pytest.mark.parametrize(
    "num,den,expected",
    [(4004, 8000, 0.501), (4003, 8000, 0.5), (5, 8, 0.625), (9, 16, 0.563), (7, 16, 0.438), (8, 16, 0.5), (1, 3, 0.333), (2, 3, 0.667)],
)
def test_half_up_rounding_is_exact(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(C.round_half_up_ratio("a", "b")).first()[0] == expected


def test_period_bounds():
    assert period_bounds("MONTH", "2024-03-01") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert period_bounds("MONTH", "2024-03-31") == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert period_bounds("WEEK", "2024-12-31") == (dt.date(2024, 12, 23), dt.date(2024, 12, 29))
    assert period_bounds("WEEK", "2024-12-30") == (dt.date(2024, 12, 23), dt.date(2024, 12, 29))
    assert period_bounds("WEEK", "2024-12-29") == (dt.date(2024, 12, 16), dt.date(2024, 12, 22))
    with pytest.raises(ValueError):
        period_bounds("DAY", "2024-01-01")


def test_generated_calendar_uses_iso_weeks(spark):
    cal = generate_calendar(spark, "2022-12-31", "2025-01-01")
    rows = {r["day_date"]: r for r in cal.collect()}
    assert rows[dt.date(2023, 1, 1)]["week_id"] == 202252
    assert rows[dt.date(2024, 12, 30)]["week_id"] == 202501
    assert rows[dt.date(2024, 12, 30)]["week_start_day"] == dt.date(2024, 12, 30)
    assert rows[dt.date(2024, 12, 29)]["week_end_day"] == dt.date(2024, 12, 29)
    assert rows[dt.date(2024, 2, 10)]["month_id"] == 202402
    assert rows[dt.date(2024, 2, 10)]["month_end_day"] == dt.date(2024, 2, 29)
