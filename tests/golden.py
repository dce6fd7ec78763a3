"""A hand-derived week of articles that exercises every criterion and edge of the analysis.

All rows are made up for the tests.  Grain WEEK, 2024-01-08 to 2024-01-14,
period 202402.  ``x(n)`` is n letters; ``h(n)`` is HTML that cleans to exactly
n characters.
"""

import datetime as dt

from plenum.sources.tables import SCHEMAS, Sources, generate_calendar

START, END = dt.date(2024, 1, 8), dt.date(2024, 1, 14)
CAT = "ARTICLE_CATEGORY"


def x(n):
    return "x" * n


def h(n):
    return "<p>" + "x" * (n - 2) + "   <b>y</b></p>"


def ts(text):
    return dt.datetime.fromisoformat(text)


def day(d):
    return dt.date(2024, 1, d)


# id, author_name, title, visible days (January 2024), is_premium ("none" = no row), title entities, tag entities
ARTICLES = [
    (1, "Ada", "Tides", [8, 10, 15], 1, [CAT, CAT], [CAT]),
    (2, "Bo", "Rain", [9], 1, [], [CAT]),
    (3, "Bo", "Rain", [9], 0, ["PERSON"], []),
    (4, "Cy", x(120), [14], 0, [], []),
    (5, "Di", x(121), [8], 1, [], []),
    (6, "Al", "Pine", [11], 0, [CAT], []),
    (7, "AlP", "ine", [11], None, [], []),
    (8, "Bo", "Rain", [9, 12], 1, [], []),
    (9, "Ed", "Gone", [10], "none", [], []),
    (10, "Fay", "Late", [10], 0, [], []),
    (11, "Gus", "Old", [7], 0, [], [CAT]),
]

# id, updated_at, visibility_aspects, author_id, source, content, is_gframe, rating, prominence
HISTORY = [
    (1, "2024-01-02 08:00:00", 0, 1, "PC", x(10), 1, None, 1),
    (1, "2024-01-10 23:59:59", 0, 1, "PC", x(3000), 0, 4.5, 5),
    (1, "2024-01-11 00:00:00", 0, 1, "PC", x(10), 1, None, 1),
    (2, "2023-12-20 09:00:00", 0, 2, "cr", x(15000), 0, 0.0, 4),
    (2, "2024-01-09 09:00:00", 1, 2, "cr", x(10), 1, None, 5),
    (3, "2024-01-09 10:00:00", 0, 2, None, x(15001), 1, None, 5),
    (4, "2024-01-01 00:00:00", 0, 3, "zz", h(2999), None, 3.0, None),
    (5, "2024-01-08 00:00:00", 0, 4, "PC", None, 0, None, 6),
    (6, "2024-01-05 00:00:00", 0, 5, "cr", h(15000), 0, 2.0, 5),
    (7, "2024-01-05 00:00:00", 0, 6, "cr", x(10), 1, None, 1),
    (8, "2024-01-03 00:00:00", 0, 2, "cr", x(5000), 0, None, 1),
    (9, "2024-01-03 00:00:00", 0, 7, "cr", x(5000), 0, 1.0, 1),
    (10, "2024-01-11 00:00:00", 0, 8, "cr", x(5000), 0, 1.0, 1),
    (11, "2024-01-03 00:00:00", 0, 9, "cr", x(5000), 0, 1.0, 1),
]

AUTHORS = [(1, "Ada", 1), (2, "Bo", 0), (3, "Cy", None), (5, "Al", 2), (6, "AlP", 1)]

EXPECTED_DUPLICATES = {(day(9), "BoRain", 3), (day(11), "AlPine", 2)}
EXPECTED_CATEGORIES = {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 1, 7: 0, 8: 0, 9: 0, 10: 0}

# id: (last_visible_day, date_last_status, article_source, eight flags)
EXPECTED_FLAGS = {
    1: (day(10), ts("2024-01-10 23:59:59"), "Premium Customer", (1, 1, 1, 1, 1, 1, 1, 1)),
    2: (day(9), ts("2023-12-20 09:00:00"), "Crawled", (1, 1, 1, 1, 0, 0, 1, 0)),
    3: (day(9), ts("2024-01-09 10:00:00"), "unknown", (0, 1, 0, 0, 1, 0, 0, 0)),
    4: (day(14), ts("2024-01-01 00:00:00"), None, (0, 1, 0, 1, 0, 0, 0, 1)),
    5: (day(8), ts("2024-01-08 00:00:00"), "Premium Customer", (0, 0, 1, 0, 0, 0, 0, 1)),
    6: (day(11), ts("2024-01-05 00:00:00"), "Crawled", (1, 1, 1, 1, 1, 1, 1, 0)),
    7: (day(11), ts("2024-01-05 00:00:00"), "Crawled", (0, 1, 0, 0, 0, 1, 0, 0)),
    8: (day(12), ts("2024-01-03 00:00:00"), "Crawled", (1, 1, 1, 0, 0, 0, 0, 1)),
}

# segment: (n, pass counts of the eight criteria, mean_score, median_score)
EXPECTED_REPORT = {
    "ALL INVENTORY": (8, (4, 7, 5, 4, 3, 3, 3, 4), 0.516, 0.438),
    "NOT PAID": (3, (1, 3, 1, 2, 2, 1, 1, 1), 0.5, 0.375),
    "PAID": (4, (3, 3, 4, 2, 1, 1, 2, 3), 0.594, 0.563),
}


def tables(spark):
    """The golden week as source DataFrames, keyed by table name."""
    arts, vis, types, title_e, tag_e, versions = [], [], [], [], [], []
    names = {}
    for aid, author, title, days, premium, t_ents, g_ents in ARTICLES:
        names[aid] = (author, title)
        arts.append((aid, author, title))
        for d in days:
            vis.append((aid, day(d), dt.datetime.combine(day(d) + dt.timedelta(days=1), dt.time(2))))
        if premium != "none":
            types.append((aid, premium))
        title_e += [(aid, e, "v", 0.9) for e in t_ents]
        tag_e += [(aid, e, "v", 0.9) for e in g_ents]
    for aid, updated, aspects, author_id, source, content, gframe, rating, prominence in HISTORY:
        author, title = names[aid]
        u = ts(updated)
        versions.append(
            (aid, u, u + dt.timedelta(hours=1), aspects, author_id, author, title, source, content, gframe, rating, prominence)
        )
    frames = {
        "articles": spark.createDataFrame(arts, SCHEMAS["articles"]),
        "visibility_daily": spark.createDataFrame(vis, SCHEMAS["visibility_daily"]),
        "article_types": spark.createDataFrame(types, SCHEMAS["article_types"]),
        "title_entities": spark.createDataFrame(title_e, SCHEMAS["title_entities"]),
        "tag_entities": spark.createDataFrame(tag_e, SCHEMAS["tag_entities"]),
        "article_versions": spark.createDataFrame(versions, SCHEMAS["article_versions"]),
        "authors": spark.createDataFrame(AUTHORS, SCHEMAS["authors"]),
        "engagement_daily": spark.createDataFrame([], SCHEMAS["engagement_daily"]),
        "calendar_days": generate_calendar(spark, "2023-12-01", "2024-02-29"),
    }
    return frames


def sources(spark, **replace):
    frames = tables(spark)
    frames.update(replace)
    return Sources(spark, None, frames)
