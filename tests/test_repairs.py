"""Empty ranges and tables, and rows that differ only in which column is NULL."""

from plenum.operators.categories import category_detection_sources
from plenum.operators.checks import row_fingerprint
from plenum.operators.history import replace_table


def test_rows_that_differ_in_the_place_of_a_null_are_no_repeats(spark):
    rows = spark.createDataFrame([(1, None, "a"), (None, 1, "a"), (1, None, "a")], "x int, y int, z string")
    prints = [r[0] for r in rows.select(row_fingerprint(rows)).collect()]
    assert prints[0] == prints[2] != prints[1]


def test_partitioned_table_without_rows_reads_back(spark, scratch):
    empty = spark.createDataFrame([], "day date, id long, name string")
    stored = replace_table(empty, f"{scratch}/empty", ["day"])
    assert stored.count() == 0 and set(stored.columns) == {"day", "id", "name"}


def test_detection_sources_of_an_empty_range(spark):
    import golden

    tables = golden.tables(spark)
    visible = spark.createDataFrame([], "id long")
    out = category_detection_sources(visible, tables["title_entities"], tables["tag_entities"])
    assert sorted((r["detected_by"], r["articles"], r["share"]) for r in out.collect()) == [
        (name, 0, None) for name in ("both", "none", "tag_only", "title_only")
    ]
