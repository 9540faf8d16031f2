"""The category graph: clean listings, exclusions and depth-bounded traversals.

Traversals run all seeds at once as a frontier loop on the Spark driver: each
level is one join of the frontier with the subcategory edges, the new rows are
checkpointed (a reliable lineage cut) and the loop stops at the depth bound or
when a level adds nothing.  No rows pass through the driver; only an emptiness
check per level does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revgraph.functions.titles import normalize_title
from revgraph.operators.loops import loop_groups, loop_links
from revgraph.session import StepTables, cut_lineage

PATH_COUNT = DecimalType(38, 0)


def category_members(links: DataFrame) -> DataFrame:
    """Distinct ``(category, member_type, member_title)`` members of each category.

    Titles are cleaned (white space, underscores, ``Category:`` case), exact
    repeats and re-fetches collapse, and ``member_id`` is the largest non-null
    landed id of the member.
    """
    cleaned = links.select(normalize_title(F.col("category")).alias("category"), "member_type",
                           "member_id", normalize_title(F.col("member_title")).alias("member_title"))
    return (cleaned.groupBy("category", "member_type", "member_title")
                   .agg(F.max("member_id").alias("member_id"))
                   .select("category", "member_type", "member_id", "member_title"))


def exclusion_filter(members: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    """Drop links whose category or member title is excluded (exact match of clean titles).

    Descendants of an excluded category keep their own links; whether they are
    reached is left to the traversal.
    """
    if exclusions is None:
        return members
    titles = exclusions.select(F.col("title").alias("_x")).distinct()
    kept = members.join(titles, members["category"] == titles["_x"], "left_anti")
    return kept.join(titles, kept["member_title"] == titles["_x"], "left_anti")


def subcat_edges(members: DataFrame) -> DataFrame:
    """Distinct ``(parent, child)`` subcategory edges."""
    return (members.where(F.col("member_type") == "subcat")
                   .select(F.col("category").alias("parent"), F.col("member_title").alias("child"))
                   .distinct())


def page_members(members: DataFrame) -> DataFrame:
    """Page members with an id: ``(category, page_id, page_title)``."""
    return (members.where((F.col("member_type") == "page") & F.col("member_id").isNotNull())
                   .select("category", F.col("member_id").alias("page_id"),
                           F.col("member_title").alias("page_title")))


def live_seeds(seeds: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    """Distinct seed titles, minus excluded ones: ``(seed)``."""
    out = seeds.select("seed").distinct()
    if exclusions is not None:
        titles = exclusions.select(F.col("title").alias("seed"))
        out = out.join(titles, "seed", "left_anti")
    return out


def walk_edges(members: DataFrame, exclusions: DataFrame | None) -> DataFrame:
    """Subcategory edges of the filtered graph, materialised once per traversal.

    Hash-partitioned by ``parent`` before the checkpoint, so each level's join
    only moves the (small) frontier.
    """
    return cut_lineage(subcat_edges(exclusion_filter(members, exclusions)).repartition("parent"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def category_closure(members: DataFrame, seeds: DataFrame, depth: int,
                     exclusions: DataFrame | None = None) -> DataFrame:
    """Every category within ``depth`` subcategory hops of each seed, once each.

    Returns ``(seed, category, min_depth)``; the seed itself has depth 0, even
    when absent from the graph.  A visited set (anti join against all earlier
    levels) keeps cycles from repeating a category.  Excluded seeds and a
    negative depth give no rows.
    """
    start = live_seeds(seeds, exclusions)
    level0 = start.select("seed", F.col("seed").alias("category"),
                          F.lit(0).alias("min_depth"))
    if depth < 0:
        return level0.where(F.lit(False))
    edges = walk_edges(members, exclusions)
    steps = StepTables()
    frontier, _ = steps.add(level0)
    parts = [frontier]
    for level in range(1, depth + 1):
        reached = (frontier.join(edges, frontier["category"] == edges["parent"])
                           .select("seed", F.col("child").alias("category")).distinct())
        known = _union(parts).select("seed", "category")
        fresh = (reached.join(known, ["seed", "category"], "left_anti")
                        .withColumn("min_depth", F.lit(level)))
        fresh, any_fresh = steps.add(fresh)
        if not any_fresh:
            break
        parts.append(fresh)
        frontier = fresh
    return _union(parts)


def category_articles(members: DataFrame, seeds: DataFrame, depth: int,
                      exclusions: DataFrame | None = None,
                      closure: DataFrame | None = None) -> DataFrame:
    """The distinct articles of the categories in each seed's closure.

    Returns ``(seed, page_id, page_title, min_depth)``: ``page_title`` is the
    greatest member title listed for the page, ``min_depth`` the smallest
    closure depth of a category listing it.
    """
    if closure is None:
        closure = category_closure(members, seeds, depth, exclusions)
    pages = page_members(exclusion_filter(members, exclusions))
    return (closure.join(pages, "category")
                   .groupBy("seed", "page_id")
                   .agg(F.max("page_title").alias("page_title"),
                        F.min("min_depth").alias("min_depth")))


def article_path_counts(members: DataFrame, seeds: DataFrame, depth: int,
                        exclusions: DataFrame | None = None) -> DataFrame:
    """Articles counted once per walk from the seed that reaches them.

    A walk is any sequence of up to ``depth`` subcategory edges, categories
    may repeat.  The loop carries the number of walks ending at each category
    per level (so walks are counted, never listed), then each page collects
    ``walks(category) x copies of the page in the category``.  Counts are exact
    ``DECIMAL(38,0)``.
    """
    start = live_seeds(seeds, exclusions)
    graph = exclusion_filter(members, exclusions)
    schema_probe = start.select("seed", F.col("seed").alias("category"),
                                F.lit(1).cast(PATH_COUNT).alias("n"))
    if depth < 0:
        walks = schema_probe.where(F.lit(False))
    else:
        edges = walk_edges(members, exclusions)
        steps = StepTables()
        frontier, _ = steps.add(schema_probe)
        parts = [frontier]
        for _ in range(1, depth + 1):
            step = (frontier.join(edges, frontier["category"] == edges["parent"])
                            .groupBy("seed", F.col("child").alias("category"))
                            .agg(F.sum("n").cast(PATH_COUNT).alias("n")))
            step, any_step = steps.add(step)
            if not any_step:
                break
            parts.append(step)
            frontier = step
        walks = _union(parts).groupBy("seed", "category").agg(
            F.sum("n").cast(PATH_COUNT).alias("n"))
    pages = (page_members(graph).groupBy("category", "page_id")
                                .agg(F.count(F.lit(1)).alias("copies"),
                                     F.max("page_title").alias("page_title")))
    return (walks.join(pages, "category")
                 .groupBy("seed", "page_id")
                 .agg(F.max("page_title").alias("page_title"),
                      F.sum((F.col("n") * F.col("copies")).cast(PATH_COUNT)).cast(PATH_COUNT)
                       .alias("n_paths"))
                 .where(F.col("n_paths") > 0))


def unrepeated_articles(members: DataFrame, seeds: DataFrame, depth: int,
                        exclusions: DataFrame | None = None,
                        closure: DataFrame | None = None) -> DataFrame:
    """The legacy selection that drops every article found more than once per level.

    ``U(c, r)`` for remaining depth ``r`` holds the page ids occurring exactly
    once among ``c``'s own pages and ``U(s, r-1)`` of each subcategory ``s``.
    It is computed bottom-up for ``r = 0 .. depth`` over the categories that
    can need it (closure depth at most ``depth - r``), one grouped count per
    level, and the answer is ``U(seed, depth)``.  Returns
    ``(seed, page_id, page_title)``.
    """
    if closure is None:
        closure = category_closure(members, seeds, depth, exclusions)
    graph = exclusion_filter(members, exclusions)
    pages_all = page_members(graph)
    own_pages = cut_lineage(pages_all.select("category", "page_id").distinct())
    edges = walk_edges(members, exclusions)
    need = closure.groupBy("category").agg(F.min("min_depth").alias("d"))
    unique = None
    steps = StepTables(every=3)
    for r in range(0, max(depth, -1) + 1):
        cats = need.where(F.col("d") <= depth - r).select("category")
        own = own_pages.join(cats, "category", "left_semi")
        if unique is None:
            current = own
        else:
            below = (edges.join(cats.withColumnRenamed("category", "parent"), "parent", "left_semi")
                          .join(unique.withColumnRenamed("category", "child"), "child")
                          .select(F.col("parent").alias("category"), "page_id"))
            current = (own.unionByName(below).groupBy("category", "page_id")
                          .agg(F.count(F.lit(1)).alias("k"))
                          .where(F.col("k") == 1).drop("k"))
        unique, _ = steps.add(current, check_empty=False)
    roots = live_seeds(seeds, exclusions)
    if unique is None:
        return roots.select("seed", F.lit(None).cast("bigint").alias("page_id"),
                            F.lit(None).cast("string").alias("page_title")).where(F.lit(False))
    picked = roots.join(unique, roots["seed"] == unique["category"]).select("seed", "page_id")
    titles = category_articles(members, seeds, depth, exclusions, closure=closure)
    return picked.join(titles.select("seed", "page_id", "page_title"), ["seed", "page_id"])


def category_cycles(members: DataFrame) -> DataFrame:
    """Categories that reach themselves, with the fewest edges of such a path.

    A cycle never leaves its loop group, so only the links inside groups are searched.  A
    breadth-first search runs from every category in a group at once; a source stops
    expanding as soon as it meets itself.
    """
    edges = subcat_edges(members)
    edges = cut_lineage(loop_links(edges, loop_groups(edges)).select("parent", "child"))
    step = edges.select(F.col("parent").alias("src"), F.col("child").alias("node"))
    found_parts = [step.where(F.col("src") == F.col("node"))
                       .select(F.col("src").alias("category"), F.lit(1).alias("cycle_length"))]
    frontier = cut_lineage(step.where(F.col("src") != F.col("node"))
                               .join(found_parts[0].select(F.col("category").alias("src")),
                                     "src", "left_anti"))
    seen = [frontier]
    length = 1
    while not frontier.isEmpty():
        length += 1
        reached = (frontier.join(edges, frontier["node"] == edges["parent"])
                           .select("src", F.col("child").alias("node")).distinct())
        hits = cut_lineage(reached.where(F.col("src") == F.col("node"))
                                  .select(F.col("src").alias("category"),
                                          F.lit(length).alias("cycle_length")))
        found_parts.append(hits)
        fresh = (reached.where(F.col("src") != F.col("node"))
                        .join(_union(seen), ["src", "node"], "left_anti")
                        .join(hits.select(F.col("category").alias("src")), "src", "left_anti"))
        frontier = cut_lineage(fresh)
        seen.append(frontier)
    return _union(found_parts)


def category_loop_groups(members: DataFrame) -> DataFrame:
    """Categories that contain one another: their group, its size and its inner links."""
    edges = cut_lineage(subcat_edges(members))
    groups = loop_groups(edges)
    links = loop_links(edges, groups).groupBy("loop_group").agg(F.count(F.lit(1)).alias("n_links"))
    sizes = groups.groupBy("loop_group").agg(F.count(F.lit(1)).alias("n_categories"))
    return groups.join(sizes, "loop_group").join(links, "loop_group").select(
        "category", "loop_group", "n_categories", "n_links")


def category_cohorts(templates: DataFrame, members: DataFrame, start: int = 1990,
                     end: int = 2010, cutoff: int = 2000) -> DataFrame:
    """Category titles per topic and year from ``{0}`` templates, with era and presence.

    Each template row expands to its years with ``explode(sequence(...))``,
    a narrow per-row step; the presence test is an outer join against the
    known category titles.
    """
    if start > end:
        years = F.array().cast("array<int>")
    else:
        years = F.sequence(F.lit(start), F.lit(end))
    cohorts = templates.select("topic", "template", F.explode(years).alias("year")).select(
        "topic", "year",
        F.when(F.col("year") <= cutoff, "pre").otherwise("post").alias("era"),
        F.translate(F.replace(F.col("template"), F.lit("{0}"), F.col("year").cast("string")),
                    "_", " ").alias("category"))
    known = (members.select("category")
                    .unionByName(members.where(F.col("member_type") == "subcat")
                                        .select(F.col("member_title").alias("category")))
                    .distinct().withColumn("in_graph", F.lit(True)))
    return (cohorts.join(known, "category", "left")
                   .select("topic", "year", "era", "category",
                           F.coalesce(F.col("in_graph"), F.lit(False)).alias("in_graph")))


def category_depth_profile(closure: DataFrame, articles: DataFrame) -> DataFrame:
    """Per seed and level: categories first reached there and articles first reached there."""
    cats = closure.groupBy("seed", F.col("min_depth").alias("level")).agg(
        F.count(F.lit(1)).alias("n_categories"))
    arts = articles.groupBy("seed", F.col("min_depth").alias("level")).agg(
        F.count(F.lit(1)).alias("n_articles"))
    return (cats.join(arts, ["seed", "level"], "full")
                .select("seed", "level",
                        F.coalesce("n_categories", F.lit(0).cast("bigint")).alias("n_categories"),
                        F.coalesce("n_articles", F.lit(0).cast("bigint")).alias("n_articles")))


def seed_overlap(articles: DataFrame) -> DataFrame:
    """Articles selected by two or more seeds, with the sorted seed titles."""
    return (articles.groupBy("page_id")
                    .agg(F.count_distinct("seed").alias("n_seeds"),
                         F.sort_array(F.collect_set("seed")).alias("seeds"))
                    .where(F.col("n_seeds") >= 2))
