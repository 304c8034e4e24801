"""Layered warehouse of Parquet tables.

Tables live under one root folder, in four layers: ``raw``,
``transformed``, ``curated`` and ``quarantine``.  The root comes from the
session: ``spark.salesloom.warehouse`` when set, else Spark's own
``spark.sql.warehouse.dir``, so on a cluster it is whatever shared
storage the cluster names.

Every overwrite goes to a new version folder of the table, and a table is
its newest version whose write has finished.  So a reader keeps the files
it has listed, a failed write leaves the table as it was, and writers do
not disturb each other.  Old versions stay until storage retention removes
them.
"""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.salesloom.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """The warehouse's root folder.  On a cluster it must be shared, so the
    default beside the working directory is refused there."""
    named = spark.conf.get(WAREHOUSE_CONF, None) or spark.sparkContext.getConf().get("spark.sql.warehouse.dir", None)
    if not named and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WAREHOUSE_CONF} or spark.sql.warehouse.dir to a folder that the whole cluster shares")
    return (named or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names in ``spark.checkpoint.dir``;
    only when that is unset, a folder under the warehouse root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def of(cls, spark: SparkSession) -> "Warehouse":
        return cls(spark, warehouse_root(spark))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current(self, layer: str, name: str) -> str:
        """The folder of the table's newest finished version, or the
        table's own folder where it has no versions."""
        table = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        files = table.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(table):
            found = sorted(f.getPath().getName() for f in files.listStatus(table))
            for version in reversed([f for f in found if f.startswith("version-")]):
                if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(table, f"{version}/_SUCCESS")):
                    return f"{self.path(layer, name)}/{version}"
        return self.path(layer, name)

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by=()) -> DataFrame:
        """Replace the table's rows and schema with ``df`` and return what
        this call wrote, read back from storage."""
        folder = f"{self.path(layer, name)}/version-{time.time_ns():020d}-{uuid4().hex[:8]}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def overwrite_all(self, writes: list) -> list:
        """Write independent tables, given as (df, layer, name) or (df,
        layer, name, partition_by), as concurrent Spark jobs, so a small
        table's few tasks do not leave the cluster idle while it waits its
        turn; returns the tables read back, in order.  The first failure
        is raised."""
        with ThreadPoolExecutor(max_workers=max(1, min(len(writes), 4))) as pool:
            futures = [pool.submit(self.overwrite, *w) for w in writes]
            return [f.result() for f in futures]

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        df.write.mode("append").parquet(self.current(layer, name))

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by) -> None:
        """Replace only the partitions ``df`` has rows for; others stay.
        ``df`` may read the partitions that it replaces."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.current(layer, name)))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current(layer, name))

    def read_as(self, layer: str, name: str, schema) -> DataFrame:
        """The table's rows in a declared schema; none if nothing has been
        written yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.current(layer, name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def publish(self, layer: str, stored: str, name: str) -> None:
        """Let SQL read the table's newest version as ``layer.name``.  A name
        that this warehouse did not publish is left alone."""
        table, folder = f"{layer}.{name}", self.current(layer, stored)
        schema = self.spark.read.parquet(folder).schema
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} holds data of its own; drop it before publishing under this name")
            if self.spark.table(table).schema == schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
                self.spark.catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.read(layer, name).schema
        except AnalysisException:
            return False
        return True
