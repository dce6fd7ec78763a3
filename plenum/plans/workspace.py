"""Where jobs keep their tables.

A workspace is a folder on shared storage.  Working tables are replaced per
run, histories are appended, published tables are replaced; all are Parquet
folders named by grain, so weekly and monthly runs never touch each other's
tables.  With a database, results also have a name in the catalog, such as
``reports.latest_rates_monthly``, which always shows their current rows.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Workspace:
    root: str
    database: str | None = None

    def table(self, grain: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{grain.lower()}/{name}"

    def history(self, grain: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{grain.lower()}/history/{name}"

    def name(self, grain: str, name: str) -> str | None:
        """The table's name in the catalog, if the workspace has a database."""
        return f"{self.database}.{name}_{grain.lower()}ly" if self.database else None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is the one location every executor can read and write; jobs keep
    their tables under it unless told otherwise.  Only a local-mode session
    (one machine, so any folder is shared) gets a fresh folder when none is
    set; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (or pass an explicit workspace)")
        folder = tempfile.mkdtemp(prefix="plenum-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def computed_once(df: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the shared folder, for results that are read several times."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def fresh_workspace(spark: SparkSession, label: str = "work") -> Workspace:
    """A new, empty workspace under the shared folder."""
    return Workspace(f"{shared_folder(spark).rstrip('/')}/plenum-{label}-{uuid.uuid4().hex[:12]}")
