"""Groups of vertices of a directed graph that can all reach one another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.session import write_step


def _on_loops(edges: DataFrame) -> DataFrame:
    """The edges left when vertices without a way in or a way out are taken away again and again."""
    size = edges.count()
    while size:
        starts = edges.select(F.col("parent").alias("child")).distinct()
        ends = edges.select(F.col("child").alias("parent")).distinct()
        edges = write_step(edges.join(starts, "child", "left_semi").join(ends, "parent", "left_semi")
                            .select("parent", "child"))
        left = edges.count()
        if left == size:
            break
        size = left
    return edges


def _smallest_above(edges: DataFrame) -> DataFrame:
    """``(vertex, top)``: the smallest name among a vertex and all that can reach it.

    Names go down the edges; only those that changed in one step go on in the next.
    """
    tops = write_step(edges.select(F.explode(F.array("parent", "child")).alias("vertex")).distinct()
                       .withColumn("top", F.col("vertex")).withColumn("changed", F.lit(True)))
    while not tops.where("changed").isEmpty():
        offered = (tops.where("changed").select(F.col("vertex").alias("parent"), "top")
                   .join(edges, "parent").groupBy(F.col("child").alias("vertex"))
                   .agg(F.min("top").alias("offer")))
        lower = F.coalesce(F.col("offer") < F.col("top"), F.lit(False))
        tops = write_step(tops.drop("changed").join(offered, "vertex", "left").select(
            "vertex", F.when(lower, F.col("offer")).otherwise(F.col("top")).alias("top"),
            lower.alias("changed")))
    return tops.drop("changed")


def loop_groups(edges: DataFrame) -> DataFrame:
    """``(category, loop_group)`` of every vertex of ``edges`` that can reach itself.

    Two vertices belong together if each can be reached from the other; the group is named
    after its smallest member.  Each round passes names down the edges.  A vertex that keeps
    its own name is reached by no smaller one, and those with its name that lead back to it are
    its group.  They are found for all such vertices at once and taken out of the graph, and
    the next round works on the rest (forward-backward colouring, Orzan, 2004).  A search never
    holds more than one row for each vertex, so ways between loops cost nothing extra.
    """
    edges = write_step(edges.select("parent", "child"))
    found = [edges.select(F.col("parent").alias("category"), F.col("parent").alias("loop_group"))
             .where("category = loop_group").join(
                 edges.where("parent = child").select(F.col("parent").alias("category")),
                 "category", "left_semi").distinct()]
    left = _on_loops(edges.where("parent != child"))
    while not left.isEmpty():
        tops = _smallest_above(left)
        inner = write_step(left.join(tops.toDF("parent", "top"), "parent")
                            .join(tops.toDF("child", "child_top"), "child")
                            .where("top = child_top").select("parent", "child", "top"))
        reached = write_step(tops.where("vertex = top"))
        group = [reached]
        while not reached.isEmpty():
            known = reduce(DataFrame.unionByName, group)
            reached = write_step(
                inner.join(reached.select(F.col("vertex").alias("child")), "child", "left_semi")
                .select(F.col("parent").alias("vertex"), "top").distinct()
                .join(known, ["vertex", "top"], "left_anti"))
            group.append(reached)
        members = write_step(reduce(DataFrame.unionByName, group))
        whole = members.groupBy("top").count().where("count > 1").select("top")
        found.append(members.join(whole, "top", "left_semi").select(
            F.col("vertex").alias("category"), F.col("top").alias("loop_group")))
        gone = members.select("vertex")
        left = _on_loops(write_step(
            left.join(gone.toDF("parent"), "parent", "left_anti")
            .join(gone.toDF("child"), "child", "left_anti").select("parent", "child")))
    # A vertex with a link to itself may be part of a larger group.
    return write_step(reduce(DataFrame.unionByName, found).groupBy("category")
                       .agg(F.min("loop_group").alias("loop_group")))


def loop_links(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The edges that start and end in the same group, with their ``loop_group``."""
    return (edges.join(groups.toDF("parent", "loop_group"), "parent")
            .join(groups.toDF("child", "child_group"), "child")
            .where("loop_group = child_group").select("parent", "child", "loop_group"))
