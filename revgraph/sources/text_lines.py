"""Lines of text files with their 0-based position inside each file.

Spark reads large files in several splits, and no row knows its line
number.  Each split's rows get consecutive ids from
``monotonically_increasing_id`` (a split is read in order by one task), so
after materialising them once, a split's line numbers are its offset in the
file plus the distance from its first id.  The offsets come from a table of
one row per split, summed per file in split order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgraph.session import cut_lineage


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """``(file, line_no, line)`` of every line of the text files under ``path``.

    Lines are split on ``line_sep`` only, so a carriage return stays part of
    its line.  ``file`` is the full path Spark reports for the file.
    """
    read = spark.read.option("lineSep", line_sep).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    read = cut_lineage(read)
    splits = read.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_id").alias("_first"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (read.join(offsets, ["file", "_block"])
                .select("file", (F.col("_offset") + F.col("_id") - F.col("_first"))
                        .cast("bigint").alias("line_no"), "line"))


def read_edge_list(spark: SparkSession, path: str, sep: str | None = None,
                   rejects: bool = False) -> DataFrame:
    """Ordered pairs ``(src, dst, pos)`` from edge-list text files under ``path``.

    Each line is right-stripped and split on the literal ``sep`` (by default
    tab for ``.tsv`` files, comma otherwise); positions count every line of
    every file, by file then line.  ``rejects=True`` returns the lines with
    fewer than two fields instead.
    """
    from revgraph.operators.edges import parse_edge_lines

    return parse_edge_lines(read_text_lines(spark, path), rejects, sep)
