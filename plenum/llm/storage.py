"""Files and tables in the cluster's shared folder, written and read by tasks."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..plans.workspace import shared_folder


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which driver and executors share."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written once as Parquet and read back, so later steps neither recompute them nor depend on executors."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str):
    """(pyarrow file system, path in it) for a folder URI as Spark writes it."""
    from pyarrow import fs

    local = re.fullmatch(r"(?:file:)?/*(/.*)", uri)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(uri)


def publish(files, temporary: str, final: str) -> None:
    """Give a finished file its name; a repeated task finds the same bytes under it and keeps them."""
    from pyarrow import fs

    if files.get_file_info(final).type == fs.FileType.NotFound:
        files.move(temporary, final)
    else:
        files.delete_file(temporary)
