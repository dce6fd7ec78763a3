"""The named tables of a database, described from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def described_tables(spark: SparkSession, database: str) -> DataFrame:
    """table_name, column_name, column_type, comment (NULL without one) and the table's row_count, for every column."""
    columns, tables = [], sorted(table.name for table in spark.catalog.listTables(database))
    for table in tables:
        rows = spark.table(f"{database}.{table}").count()
        for column in spark.catalog.listColumns(f"{database}.{table}"):
            columns.append((table, column.name, column.dataType, column.description or None, rows))
    return spark.createDataFrame(columns, "table_name string, column_name string, column_type string, comment string, row_count bigint")
