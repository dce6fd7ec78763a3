"""Moving versions that no report can need out of the version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history


def marked_superseded(versions: DataFrame) -> DataFrame:
    """``versions`` with ``superseded``: a visible version of the same article was saved later on the same day.

    Reports read an article by its newest visible version of a day, so they
    never reach such a row, whatever is loaded later.
    """
    rows = versions.withColumn("_day", F.to_date("updated_at"))
    last = rows.where("visibility_aspects = 0").groupBy("id", "_day").agg(F.max("updated_at").alias("_last"))
    superseded = F.coalesce(F.col("updated_at") < F.col("_last"), F.lit(False))
    return rows.join(last, ["id", "_day"], "left").select(*versions.columns, superseded.alias("superseded"))


def archive_superseded_versions(spark: SparkSession, table: str, archive: str) -> DataFrame:
    """Move the superseded rows of the table at ``table`` to the archive, and return the rows that stay.

    Each run archives under the name of the table's generation that it read,
    before the next generation, without those rows, takes its place.  A run
    that stopped in between is repeated without archiving a row twice, and a
    run that finds nothing to move writes nothing.
    """
    folder = history.current_folder(spark, table)
    if folder is None:
        raise ValueError(f"no version table at {table}")
    versions = spark.read.parquet(folder)
    marked = marked_superseded(versions)
    part = f"{archive.rstrip('/')}/{folder.rsplit('=', 1)[1]}"
    moved = marked.where("superseded").drop("superseded")
    if history.current_folder(spark, part) is None:
        if moved.isEmpty():
            return versions
        history.replace_table(moved, part)
    return history.replace_table(marked.where("NOT superseded").drop("superseded"), table)


def archived_versions(spark: SparkSession, archive: str) -> DataFrame | None:
    """All rows in the archive, or None if nothing was ever moved."""
    rows = history.read_if_exists(spark, f"{archive.rstrip('/')}/*/{history.GENERATION}*")
    return rows
