"""Stored tables: replaced working tables, append-only KPI histories, latest rows.

Tables are Parquet folders addressed by path.  A working table is replaced
on every run by a new generation (nothing is deleted).  A history is appended
to, and a rerun of the same run (same ``computed_at``) appends nothing, so a
retried job is harmless; a faulty run can be taken out again, which also makes
a new generation.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import ntz
from ..plans.workspace import computed_once

HISTORY_KEY = ("inv_category", "period_id", "computed_at")
GENERATION = "generation="


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def name_in_catalog(df: DataFrame, folder: str, name: str, comments: dict[str, str] | None = None) -> None:
    """Let the catalog name ``name`` stand for the Parquet files in ``folder``, which have the columns of ``df``.

    The name is a view, so it moves to a new folder in one step and no file is
    touched.  ``comments`` describe columns.
    """
    told = {column: (comments or {}).get(column) for column in df.columns}
    columns = ", ".join(f"`{c}`" + (f" COMMENT {_quoted(text)}" if text else "") for c, text in told.items())
    chosen = ", ".join(f"`{c}`" for c in told)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} ({columns}) AS SELECT {chosen} FROM parquet.`{folder.replace('`', '``')}`")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, name: str | None = None) -> DataFrame:
    """Make ``df`` the current content of the table at ``path`` and return it read back.

    Each replacement is written to a new folder ``generation=<time-sortable
    id>`` under ``path``; readers take the newest generation that has data
    files.  Spark moves a write's files into place only when the write
    commits, so a reader never sees a half-written table, a failed write
    leaves the previous generation current, and nothing is ever deleted.
    Reading back cuts the lineage, so later steps start from the stored rows
    instead of recomputing them.  With ``name``, the catalog's view of that
    name then shows the new generation.
    """
    spark = df.sparkSession
    generation = f"g{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{GENERATION}{generation}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    stored = spark.read.schema(df.schema).parquet(target)  # a partitioned table without rows has no file to infer from
    parts = partition_by or []
    stored = stored.select(*(c for c in df.columns if c not in parts), *parts)
    if name:
        name_in_catalog(stored, target, name)
    return stored


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The newest generation under ``path`` that has data, or None; only folder names are listed, never the files of old ones."""
    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(folder) -> list[str]:
        return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []

    for name in sorted((n for n in names(root) if n.startswith(GENERATION)), reverse=True):
        folder = f"{path.rstrip('/')}/{name}"
        if any(not child.startswith(("_", ".")) for child in names(sc._jvm.org.apache.hadoop.fs.Path(folder))):
            return folder
    return None


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest generation of the table at ``path``, or None if it was never written."""
    folder = current_folder(spark, path)
    return None if folder is None else spark.read.parquet(folder)


def stamp(metrics: DataFrame, computed_at: dt.datetime) -> DataFrame:
    """Add the run's ``computed_at``: one literal per run, never taken per row."""
    return metrics.withColumn("computed_at", ntz(computed_at))


def append_history(
    metrics: DataFrame, path: str, computed_at: dt.datetime, key: tuple[str, ...] = HISTORY_KEY
) -> DataFrame:
    """Append stamped metric rows to the history at ``path``; return the whole history.

    The table is created on first use (an empty append still leaves a typed
    table behind).  Rows whose key (segment, period, computed_at) is already
    stored are not appended again, so a retry, or a restart after a partial
    append, adds only what is missing.  Existing rows are never rewritten.
    """
    spark = metrics.sparkSession
    new, folder = stamp(metrics, computed_at), history_folder(spark, path)
    existing = read_if_exists(spark, folder, new.schema)
    if existing is not None:
        same_run = existing.where(F.col("computed_at") == ntz(computed_at)).select(*key)
        new = new.join(same_run, list(key), "left_anti").select(*new.columns)
    new.write.mode("append").parquet(folder)
    return spark.read.schema(stamp(metrics, computed_at).schema).parquet(folder)


def history_folder(spark: SparkSession, path: str) -> str:
    """Where the rows of the history at ``path`` are: the path itself, or its newest generation once rows were taken out."""
    return current_folder(spark, path) or path


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_exists(spark, history_folder(spark, path))


def append_changes(metrics: DataFrame, path: str, computed_at: dt.datetime) -> DataFrame:
    """Append the metric rows that differ from their key's newest row, or have none; return what was appended.

    The history must exist.  Once appended, a row is its key's newest, so a
    second call appends nothing.
    """
    spark, folder = metrics.sparkSession, history_folder(metrics.sparkSession, path)
    values = [c for c in metrics.columns if c not in HISTORY_KEY]
    newest = latest_rows(spark.read.parquet(folder)).select(*HISTORY_KEY[:2], F.struct(*values).alias("_known"))
    compared = metrics.join(newest, list(HISTORY_KEY[:2]), "left")
    changed = compared.where(~F.struct(*values).eqNullSafe(F.col("_known"))).select(*metrics.columns)
    new = computed_once(stamp(changed, computed_at))
    new.write.mode("append").parquet(folder)
    return new


def retract(spark: SparkSession, path: str, computed_at: dt.datetime) -> None:
    """Take the rows stamped ``computed_at`` out of the history at ``path``, after a copy of the whole.

    The copy is written first and once (see ``safety_copy``).  The other rows
    become a new generation, which readers and later appends turn to when it is
    complete; until then they see the old rows.  Nothing is deleted, and
    without a row of that stamp nothing is written.  No other job may append
    meanwhile.
    """
    rows = read_history(spark, path)
    if rows is None or rows.where(F.col("computed_at") == ntz(computed_at)).isEmpty():
        return
    copy = safety_copy(path, computed_at)
    if current_folder(spark, copy) is None:
        replace_table(rows, copy)
    replace_table(rows.where(F.col("computed_at") != ntz(computed_at)), path)


def safety_copy(path: str, computed_at: dt.datetime) -> str:
    """Where ``retract`` keeps the history as it was before the run of that time left it."""
    return f"{path.rstrip('/')}_before_retraction_of_{computed_at:%Y%m%dT%H%M%S%f}"


def latest_rows(history: DataFrame, key: tuple[str, ...] = ("inv_category", "period_id")) -> DataFrame:
    """Newest row (greatest computed_at) per key, without computed_at.

    Ordered by period descending, then segment.  A segment missing from a
    later run keeps its older row.
    """
    w = Window.partitionBy(*key).orderBy(F.desc("computed_at"))
    return (
        history.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "computed_at")
        .orderBy(F.desc("period_id"), "inv_category")
    )


def latest_rates(rate_history: DataFrame) -> DataFrame:
    """Newest rate row per segment and period."""
    return latest_rows(rate_history)


def latest_scores(score_history: DataFrame) -> DataFrame:
    """Newest score row per segment and period."""
    return latest_rows(score_history)
