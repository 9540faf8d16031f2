"""Reading landed tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from revgraph.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    Later steps read it instead of computing it again, a lost executor costs
    nothing, and the planner knows its true size: it broadcasts the table in a
    join only where that size is below the session's threshold.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], text: str, size: int
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text.

    A batch from Spark may hold tens of megabytes, and several times that once its
    texts are Python strings.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], len(part)]):
            yield batch.slice(start, end - start)
