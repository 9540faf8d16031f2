"""The page-editor network: edges, degrees, co-editing pairs and components."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.functions.editors import SURROGATE_KINDS, editor_key
from revgraph.functions.timestamps import utc_date
from revgraph.operators.hubs import PART_EDGES, meet
from revgraph.session import cut_lineage, write_step

PAGE_PREFIX = "p:"
EDITOR_PREFIX = "u:"


def with_vertices(df: DataFrame) -> DataFrame:
    """Add ``page`` ('p:' + page_id) and ``editor`` ('u:' + id, or name for other_anon).

    The prefixes keep page 7 and editor 7 apart.
    """
    return (df.withColumn("page", F.concat(F.lit(PAGE_PREFIX), F.col("page_id").cast("string")))
              .withColumn("editor", F.concat(F.lit(EDITOR_PREFIX), editor_key(
                  F.col("editor_kind"), F.col("user_id"), F.col("user_name")))))


def page_editor_edges(revisions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One weighted edge per (page, editor) over cleaned revisions.

    ``revisions`` needs page_id, rev_id, ts, editor_kind, user_id, user_name;
    ``keys`` adds grouping columns such as ``seed``.  ``editor_kind`` is kept.
    """
    return (with_vertices(revisions)
            .groupBy(*keys, "page", "editor")
            .agg(F.count(F.lit(1)).alias("weight"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"), F.min("rev_id").alias("first_rev_id"),
                 F.max("rev_id").alias("last_rev_id"),
                 F.max("editor_kind").alias("editor_kind")))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Degree (distinct neighbours) and strength (edge weight sum) of every vertex."""
    pages = edges.groupBy(F.col("page").alias("vertex")).agg(
        F.count_distinct("editor").alias("degree"), F.sum("weight").alias("strength"))
    editors = edges.groupBy(F.col("editor").alias("vertex")).agg(
        F.count_distinct("page").alias("degree"), F.sum("weight").alias("strength"))
    return (pages.withColumn("kind", F.lit("page"))
                 .unionByName(editors.withColumn("kind", F.lit("editor")))
                 .select("vertex", "kind", "degree", F.col("strength").cast("bigint")
                         .alias("strength")))


# Side of the square of editor pairs that one cell of the grid counts.
COEDIT_BLOCK = 1_000


def coedit_edges(edges: DataFrame, block: int = COEDIT_BLOCK) -> DataFrame:
    """Pairs of editors sharing pages, with the page count and summed smaller weights.

    Surrogate editors (hidden, conversion, masked) are left out: each of them
    stands for one revision, not a person.  The answer holds every pair of
    editors of a page, so a page with ``E`` editors yields about ``E^2 / 2``
    pairs however it is computed.  Pairs are therefore never moved: editors are
    hashed into groups, and a cell for each two groups gets all edges of their editors,
    so that a pair meets on all its pages in one cell and is counted there.  An edge is
    copied once per group; there are as many groups as keep a cell near ``block^2`` pairs.
    """
    real = write_step(edges.where(~F.col("editor_kind").isin(*SURROGATE_KINDS)
                                  & F.col("page").isNotNull() & F.col("editor").isNotNull())
                      .select("page", "editor", "weight"))
    n = F.col("count").cast("double")
    pairs = real.groupBy("page").count().agg(F.sum(n * (n - 1))).first()[0] or 0
    groups = max(1, math.ceil(math.sqrt(pairs) / block))
    own, other = F.col("_own"), F.col("_other")
    cells = (real.withColumn("_own", F.pmod(F.xxhash64("editor"), F.lit(groups)))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
             .withColumn("_cell", F.least(own, other) * groups + F.greatest(own, other))
             .repartition(groups * (groups + 1) // 2, "_cell"))
    editor = F.struct("editor", "weight")
    # In a cell of one group with itself, its editors stand on both sides.
    sides = cells.groupBy("_cell", "page").agg(
        F.collect_list(F.when(own <= other, editor)).alias("_a"),
        F.collect_list(F.when(own >= other, editor)).alias("_b"))
    met = (sides.select("_cell", "_b", F.explode("_a").alias("a"))
           .select("_cell", "a", F.explode("_b").alias("b"))
           .where((F.col("_cell") % (groups + 1) != 0) | (F.col("a.editor") < F.col("b.editor"))))
    return met.groupBy("_cell", F.least("a.editor", "b.editor").alias("editor_a"),
                       F.greatest("a.editor", "b.editor").alias("editor_b")).agg(
        F.count(F.lit(1)).alias("shared_pages"),
        F.sum(F.least("a.weight", "b.weight")).cast("bigint").alias("min_weight_sum")).drop("_cell")


def _large_star(edges: DataFrame, part_edges: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (meet(both.where(F.col("v") > F.col("u")), low, "u", "v", part_edges)
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame, part_edges: int) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (meet(oriented, low, "u", "v", part_edges)
              .select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v")))
    centres = low.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centres).distinct()


def connected_components(edges: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """``(vertex, component, size)``: component is the smallest vertex string in it.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) shrink
    every component to a star around its minimum in a logarithmic number of
    rounds; each round is a few aggregations and joins, checkpointed, and the
    loop stops when a round leaves the edge set unchanged.  No task gets more than about
    ``part_edges`` edges of one vertex.  An edge with an
    unknown (null) endpoint connects nothing; the null vertex stands alone.
    """
    current = cut_lineage(edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
                          .where(F.col("u") != F.col("v")).distinct())
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    while True:
        nxt = cut_lineage(_small_star(_large_star(current, part_edges), part_edges))
        changed = not (nxt.join(current, ["u", "v"], "left_anti").isEmpty()
                       and current.join(nxt, ["u", "v"], "left_anti").isEmpty())
        current = nxt
        if not changed:
            break
    links = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    labelled = (vertices.join(lowest, vertices["vertex"] == lowest["u"], "left")
                        .select("vertex", F.least(F.col("vertex"), F.coalesce("m", "vertex"))
                                .alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # Most vertices may lie in one component.
    joined = meet(labelled.where("component IS NOT NULL"), sizes, "component", "vertex", part_edges)
    alone = labelled.where("component IS NULL").withColumn("size", F.lit(1).cast("bigint"))
    return joined.select("vertex", "component", "size").unionByName(alone)


def editor_page_tenure(revisions: DataFrame) -> DataFrame:
    """Per page and editor (registered or ipv4, timed rows): edits, span and active days."""
    rows = revisions.where(F.col("ts").isNotNull()
                           & F.col("editor_kind").isin("registered", "ipv4"))
    agg = rows.groupBy("page_id", "editor_kind", "user_id").agg(
        F.count(F.lit(1)).alias("n_edits"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count_distinct(utc_date(F.col("ts"))).alias("active_days"))
    tenure = F.floor((F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / 86400)
    return agg.withColumn("tenure_days", tenure.cast("bigint"))
