"""Joining values of vertices to their edges when a few vertices have very many.

A plain join on the vertex brings all edges of a busy page or editor to one task.  Here the
edges of such a hub are dealt over parts, and its value is copied once for each part; all
other vertices have one part.  The table of hubs is small by its definition: with ``n``
edges there are at most ``n / PART_EDGES`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.session import cut_lineage

#: Edges of one vertex that a task may get.
PART_EDGES = 200_000


def busy_vertices(edges: DataFrame, vertex: str, part_edges: int = PART_EDGES) -> DataFrame:
    """``(vertex, _parts)`` of the vertices with more than ``part_edges`` edges."""
    return (edges.groupBy(vertex).agg(F.ceil(F.count(F.lit(1)) / part_edges).alias("_parts"))
            .where("_parts > 1"))


def deal(edges: DataFrame, vertex: str, other: str, hubs: DataFrame) -> DataFrame:
    """Add ``_part``, which part of its vertex an edge belongs to."""
    parts = F.coalesce("_parts", F.lit(1).cast("bigint"))
    return (edges.join(F.broadcast(hubs), vertex, "left")
            .withColumn("_part", F.pmod(F.xxhash64(other), parts)).drop("_parts"))


def copy_to_parts(values: DataFrame, vertex: str, hubs: DataFrame) -> DataFrame:
    """Copy the row of each vertex to all its parts."""
    last = F.coalesce(F.col("_parts") - 1, F.lit(0).cast("bigint"))
    return (values.join(F.broadcast(hubs), vertex, "left")
            .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
            .drop("_parts"))


def meet(edges: DataFrame, values: DataFrame, vertex: str, other: str,
         part_edges: int = PART_EDGES) -> DataFrame:
    """Join ``values``, one row per ``vertex``, to ``edges``, each hub's edges in several parts."""
    hubs = busy_vertices(edges, vertex, part_edges)
    return deal(edges, vertex, other, hubs).join(
        copy_to_parts(values, vertex, hubs), [vertex, "_part"]).drop("_part")


def moved(values: DataFrame) -> DataFrame:
    """``values`` for joins that bring both sides together by key.

    A table small enough to be copied to all tasks would pass through Spark's driver, in every
    step of a loop anew.
    """
    return values.hint("merge")


class DealtEdges:
    """Edges that meet new values of their ``vertex`` again and again.

    They are partitioned and sorted once by vertex and part and written to the checkpoint
    folder, so each :meth:`meet` moves only the values.
    """

    def __init__(self, edges: DataFrame, vertex: str, other: str, part_edges: int = PART_EDGES):
        self.vertex = vertex
        self.hubs = cut_lineage(busy_vertices(edges, vertex, part_edges))
        # With a number of partitions given, they stay as they are when the values come.
        parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.edges = cut_lineage(deal(edges, vertex, other, self.hubs)
                                 .repartition(parts, vertex, "_part")
                                 .sortWithinPartitions(vertex, "_part"))

    def meet(self, values: DataFrame) -> DataFrame:
        """The edges with the columns of ``values``, one row per vertex, added."""
        return self.edges.join(moved(copy_to_parts(values, self.vertex, self.hubs)),
                               [self.vertex, "_part"]).drop("_part")
