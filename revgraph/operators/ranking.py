"""Top-k per group without sending a whole large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups per group in the first pass; each keeps at most k rows.
SPLITS = 64


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    tiebreak: str, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    First each group is split by a hash of ``tiebreak`` and ranked inside the
    splits, keeping k rows per split; the final ranking then sees at most
    ``SPLITS * k`` rows per group, however large the group is.
    """
    split = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(SPLITS))
    local = Window.partitionBy(*group, split).orderBy(*order)
    pruned = (df.withColumn("_local", F.row_number().over(local))
                .where(F.col("_local") <= k).drop("_local"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (pruned.withColumn(name, F.row_number().over(final))
                  .where(F.col(name) <= k))
