"""Standing of pages and editors in their network: influence and core.

Both take weighted edges ``(page, editor, weight)``.  An edge without an editor connects
nothing, but its page is still a vertex.  Pages have edges to editors only, so a step
updates one side from the other and then back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgraph.operators.hubs import PART_EDGES, DealtEdges, moved
from revgraph.session import write_step

DAMPING = 0.85
#: Influence is final when no value moves by more than this share of itself in a step.
TOLERANCE = 5e-5
SIDES = ("page", "editor")


def _other(side: str) -> str:
    return SIDES[side == "page"]


def _sides(edges: DataFrame, part_edges: int) -> dict[str, DealtEdges]:
    """The edges that have an editor, dealt by page and by editor."""
    real = edges.where("editor IS NOT NULL")
    return {side: DealtEdges(real, side, _other(side), part_edges) for side in SIDES}


def _with_lone_pages(edges: DataFrame, found: dict[str, DataFrame], name: str, lone: Column
                     ) -> DataFrame:
    """``(vertex, kind, name)`` of both sides; pages without edges get the value ``lone``."""
    connected = [found[side].select(F.col(side).alias("vertex"), F.lit(side).alias("kind"), name)
                 for side in SIDES]
    pages = edges.select(F.col("page").alias("vertex")).where("vertex IS NOT NULL").distinct()
    alone = pages.join(connected[0], "vertex", "left_anti").select(
        "vertex", F.lit("page").alias("kind"), lone.alias(name))
    return connected[0].unionByName(connected[1]).unionByName(alone)


def network_influence(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
                      part_edges: int = PART_EDGES) -> DataFrame:
    """PageRank of every page and editor, with the weight of lone pages shared by all.

    Vertices pass their influence on in proportion to edge weights.  As pages and editors take
    turns, a step counts as two.  The share of all influence that lies with pages follows
    from the numbers of vertices alone; it is set before the first step, which leaves less to
    be evened out by steps.
    """
    edges = write_step(edges.select("page", "editor", "weight"))
    real, dealt = edges.where("editor IS NOT NULL"), _sides(edges, part_edges)
    # Whatever the weights' scale, only an edge's part in its vertex's total counts.
    strengths = {side: write_step(real.groupBy(side).agg(
        F.sum("weight").cast("double").alias("strength"))) for side in SIDES}
    count = {side: strengths[side].count() for side in SIDES}
    lone = edges.select("page").where("page IS NOT NULL").distinct().count() - count["page"]
    n = lone + count["page"] + count["editor"]
    if not n:
        return _with_lone_pages(edges, {s: strengths[s].withColumn("influence", F.lit(0.0))
                                        for s in SIDES}, "influence", F.lit(0.0))
    # What each vertex gets from all: lone ones have just that, x = base + damping * lone * x / n.
    base = (1 - damping) / n / (1 - damping * lone / n)
    total = (base * (count["editor"] + damping * count["page"])) / (1 - damping ** 2)
    weight = real.agg(F.sum("weight")).first()[0] or 1

    ranks = {"editor": strengths["editor"].select(
        "editor", (F.col("strength") * total / weight).alias("influence"))}
    change = None
    while change is None or change > tolerance:
        for side in SIDES:
            giver = _other(side)
            shares = ranks[giver].join(moved(strengths[giver]), giver).select(
                giver, (F.col("influence") / F.col("strength")).alias("share"))
            new = (dealt[giver].meet(shares).groupBy(side)
                   .agg((F.sum(F.col("weight") * F.col("share")) * damping + base)
                        .alias("influence")))
            if side == "editor":
                new = new.join(moved(ranks[side].withColumnRenamed("influence", "last")), side)
            ranks[side] = write_step(new)
        change = ranks["editor"].agg(F.max(F.abs(F.col("influence") / F.col("last") - 1))).first()[0] or 0
        ranks["editor"] = ranks["editor"].drop("last")
    return _with_lone_pages(edges, ranks, "influence", F.lit(base))


def network_core(edges: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """The core number of every page and editor: how deep in the network it sits.

    Starts from the number of neighbours and lowers each value to the largest ``k`` for which
    ``k`` neighbours have at least ``k`` themselves, until nothing changes; what is left are
    the core numbers (Lu et al., 2016).  A vertex needs only counts of its neighbours' values,
    so the neighbours of a hub are never gathered.
    """
    edges = write_step(edges.select("page", "editor").distinct())
    dealt = _sides(edges, part_edges)
    cores = {side: write_step(dealt[side].edges.groupBy(side).agg(F.count(F.lit(1)).alias("core")))
             for side in SIDES}
    changed = True
    while changed:
        changed = False
        for side in SIDES:
            # A value above one's own counts as much as one's own.
            seen = (dealt[_other(side)].meet(cores[_other(side)]).select(side, F.col("core").alias("k"))
                    .groupBy(side, "k").agg(F.count(F.lit(1)).alias("n")))
            at_least = Window.partitionBy(side).orderBy(F.desc("k"))
            reached = (seen.withColumn("above", F.sum("n").over(at_least))
                       .groupBy(side).agg(F.max(F.least("k", "above")).alias("reached")))
            new = write_step(cores[side].join(moved(reached), side).select(
                side, F.least("core", "reached").alias("core"), (F.col("reached") < F.col("core"))
                .alias("lower")))
            changed |= not new.where("lower").isEmpty()
            cores[side] = new.drop("lower")
    return _with_lone_pages(edges, cores, "core", F.lit(0).cast("bigint"))
