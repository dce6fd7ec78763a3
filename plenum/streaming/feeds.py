"""Streaming reads of the source tables as they land, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files of ``table`` arriving in ``folder``, oldest first.

    Each load drops new files; each micro-batch takes up to
    ``files_per_batch`` of them, in arrival order, with the declared schema.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
