"""Reading the inputs and storing derived tables as snapshots.

A derived table is stored as a series of immutable snapshot folders,
``<root>/<name>/snap-<stamp>-<token>``.  Spark's file committer writes
``_SUCCESS`` only after every task has committed, so a reader that takes the
newest snapshot holding ``_SUCCESS`` never sees a partial table, and a job
that fails or is rerun simply leaves an unused folder behind.  Given a database,
the store also keeps a view of each table's newest snapshot there, so that SQL can
read the table by name.  Nothing is deleted: ``superseded`` lists the folders
that a retention job may remove.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as Parquet under ``base``."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class InputTables:
    """The input tables of one dataset folder, read with declared schemas."""

    spark: SparkSession
    base: str

    @property
    def payouts(self) -> DataFrame:
        return read_input(self.spark, self.base, "payouts")

    @property
    def industries(self) -> DataFrame:
        return read_input(self.spark, self.base, "industries")

    @property
    def countries(self) -> DataFrame:
        return read_input(self.spark, self.base, "countries")

    @property
    def scenario_draws(self) -> DataFrame:
        return read_input(self.spark, self.base, "scenario_draws")

    @property
    def holiday_calendar(self) -> DataFrame:
        return read_input(self.spark, self.base, "holiday_calendar")


class TableStore:
    """Snapshot-per-write table store under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hadoop_path, jvm

    def snapshots(self, name: str) -> list[str]:
        """Committed snapshot folders of ``name``, oldest first."""
        fs, table_path, jvm = self._fs_and_path(f"{self.root}/{name}")
        if not fs.exists(table_path):
            return []
        found = []
        for status in fs.listStatus(table_path):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("snap-"):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    found.append(child.toString())
        return sorted(found)

    def superseded(self, name: str, keep: int = 1) -> list[str]:
        """Committed snapshots of ``name`` older than the newest ``keep``."""
        return self.snapshots(name)[: -max(keep, 1)]

    def sql_name(self, name: str) -> str:
        """The name under which SQL reads table ``name``."""
        return f"`{self.database}`.`{name}`"

    def latest(self, name: str) -> str | None:
        found = self.snapshots(name)
        return found[-1] if found else None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new snapshot of ``name`` and return its folder."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.root}/{name}/snap-{stamp}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS SELECT * FROM parquet.`{path}`")
        return path

    def read(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no committed snapshot of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the current contents of ``name`` and read it back."""
        path = self.write(df, name, partition_by)
        return self.spark.read.parquet(path)
