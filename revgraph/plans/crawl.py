"""Category-crawl jobs: title lists, the cleaned graph and article selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import categories as cat
from revgraph.plans.common import DEFAULT_DEPTH, Inputs


def title_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All title lists, cleaned and classified."""
    return Inputs.of(spark, tables_dir).titles()


def category_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed category listings as one clean row per member."""
    return Inputs.of(spark, tables_dir).members()


def exclusion_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category members minus links that touch an excluded title."""
    inp = Inputs.of(spark, tables_dir)
    return cat.exclusion_filter(inp.members(), inp.exclusions())


def category_closure(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                     depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Categories within ``depth`` hops of each listed seed."""
    inp = Inputs.of(spark, tables_dir)
    return cat.category_closure(inp.members(), inp.seeds(seed_list), depth,
                                inp.exclusions(seed_list))


def category_articles(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                      depth: int = DEFAULT_DEPTH) -> DataFrame:
    """The default article selection of each listed seed."""
    inp = Inputs.of(spark, tables_dir)
    return cat.category_articles(inp.members(), inp.seeds(seed_list), depth,
                                 inp.exclusions(seed_list))


def article_path_counts(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                        depth: int = 3) -> DataFrame:
    """Articles with the number of walks from the seed that reach them."""
    inp = Inputs.of(spark, tables_dir)
    return cat.article_path_counts(inp.members(), inp.seeds(seed_list), depth,
                                   inp.exclusions(seed_list)).select(
        "seed", "page_id", "page_title", "n_paths")


def unrepeated_articles(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                        depth: int = DEFAULT_DEPTH) -> DataFrame:
    """The legacy selection that drops articles found more than once per level."""
    inp = Inputs.of(spark, tables_dir)
    return cat.unrepeated_articles(inp.members(), inp.seeds(seed_list), depth,
                                   inp.exclusions(seed_list))


def category_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that are their own ancestors, with the shortest cycle length."""
    return cat.category_cycles(Inputs.of(spark, tables_dir).members())


def category_loop_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of categories that all contain one another, with the links to untangle."""
    return cat.category_loop_groups(Inputs.of(spark, tables_dir).members())


def category_depth_profile(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                           depth: int = DEFAULT_DEPTH) -> DataFrame:
    """How each seed's tree fans out level by level."""
    inp = Inputs.of(spark, tables_dir)
    members, seeds, excl = inp.members(), inp.seeds(seed_list), inp.exclusions(seed_list)
    closure = cat.category_closure(members, seeds, depth, excl)
    articles = cat.category_articles(members, seeds, depth, excl, closure=closure)
    return cat.category_depth_profile(closure, articles)


def seed_overlap(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                 depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Articles shared by several seeds."""
    return cat.seed_overlap(category_articles(spark, tables_dir, seed_list, depth))


def category_cohorts(spark: SparkSession, tables_dir: str, start: int = 1990, end: int = 2010,
                     cutoff: int = 2000) -> DataFrame:
    """Topic-by-year category titles with era and presence in the graph."""
    inp = Inputs.of(spark, tables_dir)
    return cat.category_cohorts(inp.tables.category_templates, inp.members(), start, end, cutoff)


def crawl_summary(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                  depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Crawl figures as ``(seed, title, metric, n)``.

    ``pages`` and ``subcats`` per visited category, ``revisions`` per selected
    article; zero counts are kept by outer joins.
    """
    inp = Inputs.of(spark, tables_dir)
    members, seeds, excl = inp.members(), inp.seeds(seed_list), inp.exclusions(seed_list)
    closure = cat.category_closure(members, seeds, depth, excl)
    graph = cat.exclusion_filter(members, excl)
    per_cat = graph.groupBy("category").agg(
        F.count_distinct(F.when(F.col("member_type") == "page", F.col("member_title")))
         .alias("pages"),
        F.count_distinct(F.when(F.col("member_type") == "subcat", F.col("member_title")))
         .alias("subcats"))
    cats = closure.join(per_cat, "category", "left").select(
        "seed", F.col("category").alias("title"),
        F.coalesce("pages", F.lit(0).cast("bigint")).alias("pages"),
        F.coalesce("subcats", F.lit(0).cast("bigint")).alias("subcats"))
    cat_rows = cats.select("seed", "title", F.explode(F.array(
        F.struct(F.lit("pages").alias("metric"), F.col("pages").alias("n")),
        F.struct(F.lit("subcats").alias("metric"), F.col("subcats").alias("n")))).alias("m")
    ).select("seed", "title", "m.metric", "m.n")
    articles = cat.category_articles(members, seeds, depth, excl, closure=closure)
    revs = (inp.tables.raw_revisions.select("page_id", "rev_id")
               .groupBy("page_id").agg(F.count_distinct("rev_id").alias("n")))
    art_rows = articles.join(revs, "page_id", "left").select(
        "seed", F.col("page_title").alias("title"), F.lit("revisions").alias("metric"),
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))
    return cat_rows.unionByName(art_rows)


def seed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed title with its kind and whether the landed data knows it.

    Categories are looked up among listing categories and subcategory members,
    articles among landed page titles, editors among landed editor names.
    """
    inp = Inputs.of(spark, tables_dir)
    titles = inp.titles()
    members = inp.members()
    cat_hits = (members.groupBy(F.col("category").alias("title"))
                       .agg(F.count(F.lit(1)).alias("n_hits"))
                       .withColumn("kind", F.lit("category")))
    subcat_titles = (members.where(F.col("member_type") == "subcat")
                            .select(F.col("member_title").alias("title")).distinct()
                            .withColumn("kind", F.lit("category")))
    raw = inp.tables.raw_revisions
    art_hits = (raw.groupBy(F.col("page_title").alias("title"))
                   .agg(F.count_distinct("page_id").alias("n_hits"))
                   .withColumn("kind", F.lit("article")))
    user_hits = (raw.where(F.col("user_name").isNotNull())
                    .groupBy(F.col("user_name").alias("title"))
                    .agg(F.count_distinct("rev_id").alias("n_hits"))
                    .withColumn("kind", F.lit("user")))
    hits = cat_hits.unionByName(art_hits).unionByName(user_hits)
    known = (cat_hits.select("title", "kind").unionByName(subcat_titles)
                     .unionByName(art_hits.select("title", "kind"))
                     .unionByName(user_hits.select("title", "kind")).distinct()
                     .withColumn("found", F.lit(True)))
    return (titles.join(known, ["title", "kind"], "left")
                  .join(hits, ["title", "kind"], "left")
                  .select("list_name", "title", "kind", "excluded",
                          F.coalesce("found", F.lit(False)).alias("found"),
                          F.coalesce("n_hits", F.lit(0).cast("bigint")).alias("n_hits")))


def exclusion_impact(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                     depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Articles each seed loses to the exclusions, and why."""
    inp = Inputs.of(spark, tables_dir)
    members, seeds, excl = inp.members(), inp.seeds(seed_list), inp.exclusions(seed_list)
    full = cat.category_articles(members, seeds, depth, None)
    kept = cat.category_articles(members, seeds, depth, excl)
    lost = full.join(kept.select("seed", "page_id"), ["seed", "page_id"], "left_anti")
    excluded_titles = excl.select(F.col("title").alias("_t")).distinct()
    excluded_seeds = (seeds.select("seed")
                      .join(excluded_titles.withColumnRenamed("_t", "seed"), "seed", "left_semi")
                      .distinct().withColumn("_seed_out", F.lit(True)))
    revs = (inp.tables.raw_revisions.select("page_id", "rev_id")
               .groupBy("page_id").agg(F.count_distinct("rev_id").alias("n_revisions")))
    marked = (lost.join(excluded_titles, lost["page_title"] == excluded_titles["_t"], "left")
                  .join(excluded_seeds, "seed", "left"))
    reason = (F.when(F.col("_seed_out"), "unreachable")
               .when(F.col("_t").isNotNull(), "excluded_title")
               .otherwise("unreachable"))
    return (marked.join(revs, "page_id", "left")
                  .select("seed", "page_id", reason.alias("reason"),
                          F.coalesce("n_revisions", F.lit(0).cast("bigint"))
                           .alias("n_revisions")))
