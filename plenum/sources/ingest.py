"""Loading source files into the warehouse tables.

``ingest_article_versions`` reads raw version files whatever their stored
types, casts every column to the declared type, sends rows that cannot be
read to a quarantine with the reason, drops exact repeats and writes the
table partitioned by update day.

``load_visibility_increments`` loads daily visibility rows in batches of
load time.  A small state table records the greatest load time taken; a
restart continues after it.  Batches are appended, never merged in place,
so re-running a batch after a crash between the two writes changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import clean_text_length, ntz
from ..operators.history import read_if_exists, replace_table
from .tables import SCHEMAS

KEY_COLUMNS = ("id", "updated_at", "visibility_aspects")
#: Versions per file of the table; a day with more is spread over several tasks and files.
FILE_ROWS = 250_000


def _declared(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def ingest_article_versions(
    spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str, store_clean_length: bool = True
) -> DataFrame:
    """Typed, de-duplicated version table; unreadable rows go to the quarantine with a reason.

    The quarantine keeps the values as stored (as text) next to the reason.
    With ``store_clean_length`` the table also stores each version's clean
    content length, computed once here, so later analyses never read or
    clean the content again.  The returned frame has the declared columns.

    A row is quarantined when a key column (id, updated_at,
    visibility_aspects) is NULL or when any column holds a value that cannot
    be read as its declared type.  Values are kept as stored: no trimming,
    case change or repair.  Rows equal in every column collapse to one.

    Rows move once: to their day, where a long day is spread over several
    files, so files follow the size of the data.  Equal rows have the same
    place, so repeats are dropped there.
    """
    raw = spark.read.parquet(raw_path)
    schema = _declared("article_versions")
    typed, problems = [], []
    for field in schema.fields:
        present = field.name in raw.columns
        value = raw[field.name].try_cast(field.dataType) if present else F.lit(None).cast(field.dataType)
        typed.append(value.alias(field.name))
        if field.name in KEY_COLUMNS:
            missing = raw[field.name].isNull() if present else F.lit(True)
            problems.append(F.when(missing, F.lit(f"null {field.name}")))
        if present and raw.schema[field.name].dataType != field.dataType:
            problems.append(F.when(raw[field.name].isNotNull() & value.isNull(), F.lit(f"unreadable {field.name}")))
    as_stored = [
        (raw[f.name].cast("string") if f.name in raw.columns else F.lit(None).cast("string")).alias(f"raw_{f.name}")
        for f in schema.fields
    ]
    rows = raw.select(*typed, *as_stored, F.coalesce(*problems).alias("reason"))
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{f.name}").alias(f.name) for f in schema.fields], "reason"
    )
    replace_table(quarantine, quarantine_path)
    good = rows.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields])
    good = _by_day(good.withColumn("update_day", F.to_date("updated_at")))
    if store_clean_length:
        good = good.withColumn("clean_length", clean_text_length("content"))
    stored = replace_table(good, table_path, ["update_day"])
    return stored.select(*[f.name for f in schema.fields])


def _by_day(versions: DataFrame) -> DataFrame:
    """The distinct rows, partitioned by ``update_day`` and by as many files as the day's rows fill."""
    days = versions.groupBy("update_day").agg(F.ceil(F.count(F.lit(1)) / FILE_ROWS).alias("_files"))
    file = F.pmod(F.xxhash64(*versions.columns), F.col("_files"))
    placed = versions.join(F.broadcast(days), "update_day").withColumn("_file", file).drop("_files")
    partitions = int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(partitions, "update_day", "_file").distinct().drop("_file")


VERSION_KEY = ("id", "updated_at")


def bucketed_versions(versions: DataFrame, name: str, folder: str) -> DataFrame:
    """Save the distinct versions as the catalog table ``name``, bucketed by article and time, and return it.

    A join on both columns, such as that of ``version_snapshot``, then reads
    the table in place: no version moves, however large the other side is.
    Each call writes a table of its own under ``folder`` and then points the
    view ``name`` to it, so readers never see a half-written one.
    """
    spark = versions.sparkSession
    buckets = max(1, -(-versions.count() // FILE_ROWS))
    generation = f"{name}_{uuid.uuid4().hex}"
    placed = versions.repartition(buckets, *VERSION_KEY).distinct()
    writer = placed.write.bucketBy(buckets, *VERSION_KEY).sortBy(*VERSION_KEY)
    writer.option("path", f"{folder.rstrip('/')}/{generation}").saveAsTable(generation)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {generation}")
    return spark.table(name)


TARGET_KEYS = ["article_id", "day_date"]


def _state(spark: SparkSession, state_path: str) -> dt.datetime | None:
    state = read_if_exists(spark, state_path)
    if state is None:
        return None
    return state.agg(F.max("high_water_mark")).first()[0]


def load_visibility_increments(
    source: DataFrame,
    target_path: str,
    state_path: str,
    batch_span: dt.timedelta = dt.timedelta(days=30),
    max_batches: int | None = None,
) -> DataFrame:
    """Load visibility rows batch by batch of load time; return one row per (article_id, day_date).

    Columns: first_loaded_at (earliest load time) and load_count (rows seen,
    repeats and reloads included).  Each batch appends its per-key partial
    counts, tagged with an id of the attempt, and then records that id with
    its high-water mark; nothing is rewritten or deleted.  Only recorded
    attempts count, so what a run left behind that stopped between the two
    writes is ignored, whatever rows or batch span the next run has.  The result does not depend on the batch span or on where a run
    stopped.
    """
    spark = source.sparkSession
    for _ in range(max_batches if max_batches is not None else 1 << 30):
        hwm = _state(spark, state_path)
        pending = source if hwm is None else source.where(F.col("loaded_at") > ntz(hwm))
        first = pending.agg(F.min("loaded_at")).first()[0]
        if first is None:
            break
        upper = pending.where(F.col("loaded_at") < ntz(first + batch_span)).agg(F.max("loaded_at")).first()[0]
        attempt = uuid.uuid4().hex
        _append_batch(pending.where(F.col("loaded_at") <= ntz(upper)), target_path, attempt)
        spark.createDataFrame([(upper, attempt)], "high_water_mark timestamp_ntz, attempt string").write.mode("append").parquet(state_path)
    return loaded_visibility(spark, target_path, state_path)


def _append_batch(batch: DataFrame, target_path: str, attempt: str) -> None:
    partial = batch.groupBy(*TARGET_KEYS).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("load_count")
    )
    partial = partial.withColumn("attempt", F.lit(attempt)).repartition("day_date")  # one file for each day, not one for each task
    partial.write.mode("append").partitionBy("day_date").parquet(target_path)


def loaded_visibility(spark: SparkSession, target_path: str, state_path: str) -> DataFrame:
    """One row per (article_id, day_date) from the partials of the recorded attempts."""
    parts = read_if_exists(spark, target_path)
    recorded = read_if_exists(spark, state_path)
    if parts is None or recorded is None:
        return spark.createDataFrame([], "article_id bigint, day_date date, first_loaded_at timestamp_ntz, load_count bigint")
    return parts.join(recorded.select("attempt"), "attempt", "left_semi").groupBy(*TARGET_KEYS).agg(
        F.min("first_loaded_at").alias("first_loaded_at"), F.sum("load_count").cast("long").alias("load_count")
    )
