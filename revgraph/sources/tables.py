"""Typed access to a folder of landed Parquet tables (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revgraph.schemas import LANDED_TABLES


class LandedTables:
    """Lazily reads the landed tables under ``root`` with their fixed schemas.

    Reading with an explicit schema skips footer inference and keeps column
    pruning and filter pushdown into the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = LANDED_TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return self.table(name)
        raise AttributeError(name)
