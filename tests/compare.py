"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = (
    "article_versions", "articles", "visibility_daily", "article_types", "authors",
    "title_entities", "tag_entities", "engagement_daily", "calendar_days",
)


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def diff_rows(spark_rows, duck_rows, digits: int = 9, limit: int = 10):
    """Rows only on one side (as two lists), after normalisation."""
    from collections import Counter

    a, b = Counter(normalize(spark_rows, digits)), Counter(normalize(duck_rows, digits))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def assert_same(spark_df, con, sql: str, digits: int = 9):
    rows = [tuple(r) for r in spark_df.collect()]
    res = con.sql(sql)
    duck_cols = [c for c in res.columns]
    duck = res.fetchall()
    assert list(spark_df.columns) == duck_cols, (spark_df.columns, duck_cols)
    only_spark, only_duck = diff_rows(rows, duck, digits)
    assert not only_spark and not only_duck, f"spark only: {only_spark}\nduckdb only: {only_duck}"
    return len(rows)
