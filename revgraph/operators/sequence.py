"""Row numbers inside groups that stay parallel when one group is huge.

A plain ``row_number()`` window puts each whole group in one task, so a
page holding a tenth of all revisions would be sorted by a single core.
Here every group is cut into ordered buckets (for example, days): bucket
sizes come from a partially aggregated count, a cumulative sum over the
small per-bucket table gives each bucket its offset, and the row number is
the offset plus a window inside the bucket.  The result equals
``row_number()`` over the whole group as long as the bucket key is monotone
in the requested order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(df: DataFrame, group: Sequence[str], bucket: Column,
                        order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` by ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group; rows of
    one bucket are numbered by one task, so buckets should be small.  With no
    ``group`` the numbering is global and the per-bucket table (one row per
    bucket, not per input row) is summed in a single task.
    """
    keyed = df.withColumn("_bucket", bucket)
    offsets = _running_total(keyed, group, F.count(F.lit(1)))
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    numbered = keyed.withColumn("_local", F.row_number().over(inner))
    return (_with_offsets(numbered, offsets, group)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_offset", "_local"))


def _running_total(keyed: DataFrame, group: Sequence[str], measure: Column) -> DataFrame:
    """Per group and bucket the ``_offset``: the sum of ``measure`` over all earlier buckets."""
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    return (keyed.groupBy(*group, "_bucket").agg(measure.alias("_n"))
            .select(*group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                    .alias("_offset")))


def _with_offsets(keyed: DataFrame, offsets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Join on group and bucket, in which nulls are values like any other."""
    keys = [*group, "_bucket"]
    renamed = offsets.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return keyed.join(renamed, same).drop(*[f"_of_{k}" for k in keys])


def count_up_to(rows: DataFrame, marks: DataFrame, group: Sequence[str], time: str,
                name: str) -> DataFrame:
    """Add ``name``: how many ``marks`` of a row's group lie at or before its ``time``.

    An as-of lookup without a range join: number a group's marks in time order, and the
    count is the number of the latest one that a row can see.  Rows and marks share the
    columns ``group`` and ``time``; rows without a time are left out.
    """
    both = (rows.where(F.col(time).isNotNull()).withColumn("_mark", F.lit(0))
            .unionByName(marks.select(*group, time).withColumn("_mark", F.lit(1)),
                         allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.unix_micros(time) / F.lit(_DAY_MICROS))))
    offsets = _running_total(both, group, F.sum("_mark"))
    so_far = Window.partitionBy(*group, "_bucket").orderBy(time).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = both.withColumn("_local", F.sum("_mark").over(so_far)).where("_mark = 0")
    return (_with_offsets(counted, offsets, group)
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_mark", "_bucket", "_offset", "_local"))


# Rows with a time are bucketed by UTC day; rows without one sort after all
# times, bucketed by blocks of 2^20 revision ids.
_NULL_TIME_BASE = 1 << 40
_DAY_MICROS = 86_400_000_000


def time_bucket(ts: Column, rev_id: Column) -> Column:
    """Bucket key monotone in ``(ts nulls last, rev_id)``."""
    return F.when(ts.isNotNull(), F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS))).otherwise(
        F.lit(_NULL_TIME_BASE) + F.shiftright(rev_id, 20))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "pos",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total ``order``.

    A range repartition sorts the rows across many tasks (boundaries come
    from a sample, so a heavy key range is split).  Each row then gets its
    index inside its sorted partition; the result is checkpointed so both
    passes below see the same partitions.  Per-partition counts are one row
    per partition, a table whose size is bounded by the partition count,
    summed in one small task and broadcast back as offsets.
    ``order`` must be a total order (unique keys), or positions among equal
    keys are arbitrary.
    """
    from revgraph.session import cut_lineage

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id())
                               .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first"))
                              .cast("bigint"))
                  .drop("_part", "_mid", "_first", "_offset"))
