"""Parquet tables laid out by a key, so that a job reads and replaces only the parts it needs.

Rows are partitioned into buckets, one folder each: by a hash of the key, or by blocks of
neighbouring ids where new rows mostly have new ids.  Inside a bucket they are sorted by key,
and a bucket that is large because of one busy key is spread over several files.  A table
keeps the division that it was first written with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BUCKET = "bucket"


def hash_bucket(key: str, buckets: int = 64) -> Column:
    """One of a fixed number of buckets; equal keys always share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("bigint")


def id_block(key: str, bits: int = 20) -> Column:
    """Blocks of 2^bits neighbouring ids."""
    return F.shiftright(key, bits)


def write_buckets(df: DataFrame, path: str, bucket: Column, order: Sequence[str],
                  append: bool = False) -> None:
    """Write ``df`` by buckets, replacing just those that it has rows for.

    With ``append`` nothing is replaced.  The rows must not come from ``path`` itself.
    """
    (df.withColumn(BUCKET, bucket).repartitionByRange(BUCKET, *order)
     .sortWithinPartitions(BUCKET, *order).write.partitionBy(BUCKET)
     .option("partitionOverwriteMode", "dynamic").mode("append" if append else "overwrite")
     .parquet(path))


def read_buckets(spark: SparkSession, path: str, schema: StructType, bucket: Column,
                 keys: DataFrame | None = None) -> DataFrame:
    """The table at ``path``, or the whole buckets that hold any of ``keys``.

    A table that has not been written yet is empty.
    """
    schema = StructType([*schema.fields, StructField(BUCKET, LongType())])
    spark.createDataFrame([], schema).write.mode("append").partitionBy(BUCKET).parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    if keys is not None:
        # At most one number per bucket reaches Spark's driver.
        touched = [r[0] for r in keys.select(bucket).distinct().collect()]
        rows = rows.where(F.col(BUCKET).isin(touched))
    return rows.drop(BUCKET)
