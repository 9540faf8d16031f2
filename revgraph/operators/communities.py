"""Communities of editors who mostly work on the same pages.

Editors who share a page are linked through it, so the weighted page-editor network is
searched as it is; the network of all editor pairs, which grows with the square of a page's
editors, is never built.  A community holds pages and editors, and a division is good if
more edits stay inside communities than the activity of their pages and editors would give
by chance (modularity for two kinds of vertices, Barber, 2007).

All values are whole numbers and ties go to the smallest name, so the result does not
depend on how rows are dealt over tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgraph.operators.hubs import PART_EDGES, DealtEdges, moved
from revgraph.session import write_step

_WHOLE = "decimal(38, 0)"


def _best(name: str, score: Column) -> Column:
    """The ``name`` with the highest score, of equal ones the smallest."""
    return F.min_by(name, F.struct(-score, name))


class Network:
    """Page-editor edges with the strengths of both sides."""

    def __init__(self, edges: DataFrame, part_edges: int):
        self.edges = write_step(edges.select("page", "editor", F.col("weight").cast(_WHOLE)
                                              .alias("weight")))
        self.total = self.edges.agg(F.sum("weight")).first()[0] or Decimal(0)
        self.dealt = {side: DealtEdges(self.edges, side, other, part_edges)
                      for side, other in (("page", "editor"), ("editor", "page"))}
        self.strength = {side: write_step(self.edges.groupBy(side).agg(
            F.sum("weight").cast(_WHOLE).alias("strength"))) for side in self.dealt}

    def sizes(self, side: str, groups: DataFrame) -> DataFrame:
        """``(group, size)``: the strength of each group's members on one side."""
        return (self.strength[side].join(moved(groups), side).groupBy("group")
                .agg(F.sum("strength").cast(_WHOLE).alias("size")))

    def choose(self, side: str, other: str, groups: DataFrame) -> tuple[DataFrame, Decimal]:
        """The best group for every vertex of ``side``, given those of the ``other`` side.

        Also returns the modularity reached, times the square of the total weight.
        """
        score = F.col("weight") * F.lit(self.total) - F.col("strength") * F.col("size")
        toward = (self.dealt[other].meet(groups).groupBy(side, "group")
                  .agg(F.sum("weight").cast(_WHOLE).alias("weight"))
                  .join(moved(self.sizes(other, groups)), "group")
                  .join(moved(self.strength[side]), side)
                  .select(side, "group", score.cast(_WHOLE).alias("score")))
        chosen = write_step(toward.groupBy(side).agg(_best("group", F.col("score")).alias("group"),
                                                      F.max("score").alias("score")))
        reached = chosen.agg(F.sum("score")).first()[0] or Decimal(0)
        return chosen.drop("score"), reached

    def merge(self, groups: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], Decimal]:
        """Merge groups that are better as one; also returns a gain in modularity reached at least.

        Each group looks for its best partner.  It joins that one if the partner is the larger
        of the two and does not move itself.  Where several join the same group, they are
        taken in order of their gains, each charged for the size of those before it, so that
        together they gain, too.
        """
        between = (self.dealt["page"].meet(groups["page"].withColumnRenamed("group", "a"))
                   .groupBy("editor", "a").agg(F.sum("weight").alias("weight"))
                   .join(moved(groups["editor"].withColumnRenamed("group", "b")), "editor")
                   .where("a != b"))
        links = (between.select("a", "b", "weight")
                 .unionByName(between.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
                 .groupBy("a", "b").agg(F.sum("weight").cast(_WHOLE).alias("weight")))
        sizes = write_step(self.sizes("page", groups["page"]).withColumnRenamed("size", "pages").join(
            moved(self.sizes("editor", groups["editor"]).withColumnRenamed("size", "editors")),
            "group", "full")
            .fillna(0))
        of = lambda end: sizes.toDF(end, f"pages_{end}", f"editors_{end}")
        gain = (F.col("weight") * F.lit(self.total) - F.col("pages_a") * F.col("editors_b")
                - F.col("pages_b") * F.col("editors_a"))
        rank = lambda end: F.struct(F.col(f"pages_{end}") + F.col(f"editors_{end}"), F.col(end))
        gains = (links.join(moved(of("a")), "a").join(moved(of("b")), "b").withColumn("gain", gain.cast(_WHOLE))
                 .withColumn("moves", rank("a") < rank("b")).where("gain > 0"))
        partner = F.struct("b", "gain", "moves", "pages_a", "editors_a").alias("partner")
        wishes = write_step(gains.groupBy("a").agg(F.min_by(partner, F.struct(-F.col("gain"), "b"))
                                                   .alias("partner")).select("a", "partner.*"))
        centres = wishes.where("NOT moves").select(F.col("a").alias("b"))
        earlier = Window.partitionBy("b").orderBy(F.desc("gain"), "a").rowsBetween(
            Window.unboundedPreceding, -1)
        before = lambda name: F.coalesce(F.sum(name).over(earlier), F.lit(0)).cast(_WHOLE)
        charged = (F.col("gain") - F.col("pages_a") * before("editors_a")
                   - F.col("editors_a") * before("pages_a"))
        moves = write_step(wishes.where("moves").join(moved(centres), "b")
                           .withColumn("gained", charged.cast(_WHOLE)).where("gained > 0")
                           .select(F.col("a").alias("group"), F.col("b").alias("into"), "gained"))
        gained = moves.agg(F.sum("gained")).first()[0] or Decimal(0)
        if not gained:
            return groups, gained
        return {side: write_step(found.join(moved(moves), "group", "left").select(
            side, F.coalesce("into", "group").alias("group"))) for side, found in groups.items()}, gained


def editor_communities(edges: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """The community of every editor of ``edges`` (``page``, ``editor``, ``weight``).

    Starts with a community for each editor.  Pages and editors choose in turn the community
    in which they gain most; when that stops helping, whole communities merge, and the members
    choose again.  Every step raises modularity, so the search ends.

    Returns ``editor``, ``community`` (its smallest editor name), ``n_editors``, ``n_pages`` and
    ``inside``, the share of the editor's edits on pages of the community.
    """
    network = Network(edges.where("page IS NOT NULL AND editor IS NOT NULL"), part_edges)
    editors = network.strength["editor"].select("editor", F.col("editor").alias("group"))
    pages, best = network.choose("page", "editor", editors)
    groups = {"page": pages, "editor": editors}
    gained = True
    while gained:
        while True:
            pages, _ = network.choose("page", "editor", groups["editor"])
            editors, reached = network.choose("editor", "page", pages)
            if reached <= best:
                break
            best, groups = reached, {"page": pages, "editor": editors}
        before = best
        while gained:
            groups, gained = network.merge(groups)
            best += gained
        gained = best > before

    named = groups["editor"].groupBy("group").agg(F.min("editor").alias("community"),
                                                  F.count(F.lit(1)).alias("n_editors"))
    sizes = named.join(groups["page"].groupBy("group").agg(F.count(F.lit(1)).alias("n_pages")), "group")
    own = (network.dealt["page"].meet(groups["page"].withColumnRenamed("group", "page_group"))
           .groupBy("editor", "page_group").agg(F.sum("weight").alias("weight")))
    inside = (groups["editor"].join(own, "editor").groupBy("editor", "group").agg(
        F.sum(F.when(F.col("group") == F.col("page_group"), F.col("weight")).otherwise(0))
        .alias("own"), F.sum("weight").alias("all")))
    return inside.join(sizes, "group").select(
        "editor", "community", "n_editors", "n_pages",
        (F.col("own").cast("double") / F.col("all").cast("double")).alias("inside"))
