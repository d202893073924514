"""A folder of Parquet tables that screening jobs write to and read from.

The folder must be shared by the whole cluster. Jobs take it from the session setting
``spark.checkpoint.dir`` (the same shared folder Spark uses for reliable checkpoints) unless a
path is passed explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


class Warehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse in the shared folder, for one run."""
        return cls(spark, f"{shared_folder(spark)}/groundwork/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str, schema: T.StructType | None = None) -> bool:
        """True when the table's folder exists (an empty table needs its schema to be read)."""
        try:
            self.read(table, schema or T.StructType([T.StructField("_probe", T.LongType())]))
            return True
        except AnalysisException:
            return False

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def create_if_absent(self, table: str, schema: T.StructType,
                         partition_by: list[str] | None = None) -> bool:
        """Create an empty table unless it exists; existing rows are kept. True when created."""
        if self.exists(table, schema):
            return False
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return True

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table))
