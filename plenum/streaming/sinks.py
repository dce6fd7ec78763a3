"""Upsert sink for streaming aggregates, as an append-only change table.

A streaming aggregate in ``update`` mode emits, per micro-batch, the new
value of every key the batch touched (the state store holds the running
value).  ``upsert`` appends those rows, tagged with the batch id, to a
Parquet table partitioned by a coarse column; ``current_rows`` reads the
newest row per key.  Writes never rewrite or delete files, and replaying a
batch after a failure appends rows that read back as the same values, so
the sink is idempotent.  ``compact`` folds the changes into a base
generation from time to time, which keeps reads short on long-running
streams without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.history import current_table, read_if_exists, replace_table

BATCH_COLUMN = "batch_id"


def upsert(batch: DataFrame, target: str, batch_id: int, partition_by: str) -> None:
    """Append the rows of one micro-batch to the change table at ``target``, tagged with the batch id.

    Nothing is rewritten or deleted.  A batch replayed after a failure
    appends the same rows with the same id, which ``current_rows`` treats as
    one.
    """
    batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
        partition_by
    ).parquet(target)


BASE = "_base"  # compacted rows; a folder name Spark's readers skip when listing the change table


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    newest = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def _merged(spark: SparkSession, target: str, keys: list[str]) -> DataFrame | None:
    changes = read_if_exists(spark, target)
    base = current_table(spark, f"{target.rstrip('/')}/{BASE}")
    if base is None:
        return None if changes is None else _newest(changes, keys)
    through = base.agg(F.max(BATCH_COLUMN)).first()[0]
    rows = base.drop("generation")
    if changes is not None:
        rows = rows.unionByName(changes.where(F.col(BATCH_COLUMN) > F.lit(through)), allowMissingColumns=True)
    return _newest(rows, keys)


def current_rows(spark: SparkSession, target: str, keys: list[str]) -> DataFrame | None:
    """The newest row of every key: the compacted base plus the changes appended after it."""
    merged = _merged(spark, target, keys)
    return None if merged is None else merged.drop(BATCH_COLUMN)


def compact(spark: SparkSession, target: str, keys: list[str]) -> None:
    """Fold the change table into a new base generation, so reads skip the changes it covers.

    The base keeps each key's newest row with its batch id; later reads take
    only changes with a greater batch id, a filter Parquet row-group
    statistics answer without reading the older files.  Nothing is deleted.
    """
    merged = _merged(spark, target, keys)
    if merged is not None:
        replace_table(merged, f"{target.rstrip('/')}/{BASE}")


def upsert_stream(
    aggregate: DataFrame,
    target: str,
    checkpoint: str,
    keys: list[str],
    partition_by: str,
    name: str | None = None,
    state_partitions: int | None = None,
):
    """Run a streaming aggregate until all available input is processed, upserting into ``target``.

    The checkpoint keeps source offsets and aggregation state, so a later
    call with the same checkpoint resumes where this one stopped.
    ``state_partitions`` sets the number of state-store partitions; it is
    fixed by the first start of a checkpoint (later starts reuse it), and
    defaults to the session's shuffle partitions.
    """
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: upsert(df, target, batch_id, partition_by))
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    conf = aggregate.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()  # the query keeps its own copy of the session settings
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
