"""Repair times against a walk over each article's versions; anomalies against plain Python; on invented rows."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from plenum.operators import anomalies, repairs
from plenum.operators.criteria import VERSION_FLAGS
from plenum.sources.tables import SCHEMAS, generate_calendar, period_calendar

T0 = dt.datetime(2024, 3, 30, 22)


def versions(spark, seed, articles=12):
    """Invented versions: a ticker saved many times an hour, ties at one time, repeated rows, NULLs."""
    draw, rows = random.Random(seed), []
    for article in range(articles):
        at = T0
        for _ in range(200 if article == 0 else draw.randint(1, 25)):
            at += dt.timedelta(seconds=draw.choice([0, 7, 1800, 86_400])) + dt.timedelta(microseconds=draw.choice([0, 1]))
            row = (article, at, at, draw.choice([0, 1]), 1, "a", draw.choice(["t", "", None, "t" * 121]), "PC",
                   draw.choice([None, "x" * 2999, "x" * 3000, "<b>" + "x" * 15000]), draw.choice([0, 1, None]), draw.choice([None, 0.0]), draw.choice([5, 5, 4, None]))
            rows += [row] * draw.choice([1, 1, 2])
    draw.shuffle(rows)
    return rows, spark.createDataFrame(rows, SCHEMAS["article_versions"])


def walk(rows):
    times = defaultdict(lambda: [False] * 5)
    for article, at, _, _, _, _, title, _, content, frame, rating, prominence in rows:
        length = len((content or "").replace("<b>", ""))
        own = [3000 <= length <= 15000, 0 < len(title or "") <= 120, frame == 0, rating is not None, prominence == 5]
        times[article, at] = [a or b for a, b in zip(times[article, at], own)]
    out = {}
    for bit, name in enumerate(VERSION_FLAGS):
        begun, hours, open_since, last = 0, [], {}, None
        for (article, at), passed in sorted(times.items()):
            if passed[bit] and article in open_since:
                hours.append((at - open_since.pop(article)) / dt.timedelta(hours=1))
            elif not passed[bit] and article not in open_since:
                open_since[article] = at
                begun += 1
        out[name] = (begun, len(hours), statistics.median(hours) if hours else None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repair_times_equal_a_walk_over_the_versions(spark, seed):
    rows, table = versions(spark, seed)
    got = {r["criterion"]: (r["failures"], r["repaired"], r["median_hours"]) for r in repairs.criterion_repair_times(table).collect()}
    for name, (begun, repaired, median) in walk(rows).items():
        assert got[name][:2] == (begun, repaired) and got[name][2] == pytest.approx(median, abs=1e-9)


def test_repair_times_without_versions(spark):
    _, table = versions(spark, 1)
    got = repairs.criterion_repair_times(table.where("false")).collect()
    assert sorted(map(tuple, got)) == sorted((name, 0, 0, None) for name in VERSION_FLAGS)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 1000, 20_001])
def test_exact_medians(spark, size):
    draw = random.Random(size)
    rows = [("a", draw.choice([draw.random(), 0.5])) for _ in range(size)] + [("b", None), ("c", 2.0)]
    got = dict(map(tuple, repairs.exact_medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()))
    assert got == {"a": pytest.approx(statistics.median(v for k, v in rows if k == "a"), abs=1e-12), "c": 2.0}


def report(spark, skip=()):
    """An invented report: 20 weeks of two segments, one week missing, one with far fewer articles."""
    cal = period_calendar(generate_calendar(spark, "2024-01-01", "2024-12-31"), "WEEK")
    draw, rows = random.Random(5), []
    for week in range(1, 21):
        for segment in ("PAID", "ALL INVENTORY"):
            if week not in skip and (segment == "PAID" or week > 4):
                n = 100 + draw.randint(-3, 3) if week != 17 else 20
                rows.append((segment, 202400 + week, n, *(0.5 for _ in range(8)), 0.5 + draw.random() / 100))
    columns = ["inv_category string, period_id int, nr_articles_total long", *(f"{m} double" for m in anomalies.METRICS[1:])]
    return cal, rows, spark.createDataFrame(rows, ", ".join(columns))


def expected(rows, weeks, window=8, least=4, threshold=3.0):
    known = {(r[0], r[1], m): float(v) for r in rows for m, v in zip(anomalies.METRICS, r[2:]) if r[1] in weeks}
    out = {}
    for segment in {k[0] for k in known}:
        for metric in anomalies.METRICS:
            values = [known.get((segment, w, metric), 0.0 if metric == anomalies.COUNTED else None) for w in weeks]
            for i, week in enumerate(weeks):
                base = [v for v in values[max(0, i - window) : i] if v is not None]
                mean, sd = (statistics.mean(base), statistics.stdev(base)) if len(base) >= least else (None, None)
                odd = None if mean is None or values[i] is None else abs(values[i] - mean) > threshold * sd + 1e-9
                out[segment, week, metric] = (values[i], mean, sd, odd)
    return out


def test_anomalies_equal_plain_python_and_never_look_ahead(spark):
    cal, rows, table = report(spark, skip=(9,))
    weeks = list(range(202402, 202420))

    def found(end):
        got = anomalies.completeness_anomalies(table, cal, dt.date(2024, 1, 3), end).collect()
        return {tuple(r)[:3]: tuple(r)[3:] for r in got}

    late, early = found(dt.date(2024, 5, 15)), found(dt.date(2024, 4, 28))
    want = expected(rows, weeks)
    assert late.keys() == want.keys()
    for key, row in want.items():
        assert late[key] == pytest.approx(row, abs=1e-9, nan_ok=False), key
    assert late["PAID", 202409, "nr_articles_total"][0] == 0 and late["PAID", 202409, "nr_articles_total"][3]
    assert early and all(late[key] == row for key, row in early.items())
