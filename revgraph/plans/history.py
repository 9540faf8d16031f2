"""Revision-history jobs: seed histories, editor contributions and their exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revgraph.functions.editors import editor_key
from revgraph.functions.timestamps import utc_month
from revgraph.functions.titles import strip_space
from revgraph.operators import categories as cat
from revgraph.operators import history as hist
from revgraph.operators import landing as land
from revgraph.operators import titles as tl
from revgraph.operators.ranking import top_k_per_group
from revgraph.plans.common import DEFAULT_DEPTH, Inputs

EXPORT_COLUMNS = ("seed", "page_id", "user_id", "page_title", "user_name", "ts", "rev_id", "size")


def revision_history(spark: SparkSession, tables_dir: str, seed_list: str = "mixed",
                     depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Revisions of every seed's selection; seeds are categories or single articles."""
    inp = Inputs.of(spark, tables_dir)
    return _history(inp, seed_list, depth)


def _history(inp: Inputs, seed_list: str, depth: int, unrepeated: bool = False,
             columns: Sequence[str] = hist.HISTORY_COLUMNS) -> DataFrame:
    seeds = inp.seeds(seed_list, kinds=("category", "article"))
    excl = inp.exclusions(seed_list)
    members = inp.members()
    landing = inp.landing(sorted(set(columns) | {"page_id", "page_title", "rev_id"},
                                 key=land.LANDING_COLUMNS.index))
    articles = None
    if unrepeated:
        articles = cat.unrepeated_articles(
            members, seeds.where(F.col("kind") == "category").select("seed"), depth, excl)
    selection = hist.selected_pages(members, seeds, landing, depth, excl, articles)
    return hist.revision_history(landing, selection, tuple(columns))


def unrepeated_revision_history(spark: SparkSession, tables_dir: str,
                                seed_list: str = "categories",
                                depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Category-seed histories over the legacy unrepeated article selection."""
    inp = Inputs.of(spark, tables_dir)
    seeds = inp.seeds(seed_list)
    excl = inp.exclusions(seed_list)
    members = inp.members()
    landing = inp.landing(hist.HISTORY_COLUMNS)
    articles = cat.unrepeated_articles(members, seeds.select("seed"), depth, excl)
    return hist.revision_history(landing, articles.select("seed", "page_id"))


def user_contributions(spark: SparkSession, tables_dir: str, user_list: str = "users"
                       ) -> DataFrame:
    """Landed revisions of the listed editors, matched by raw name."""
    inp = Inputs.of(spark, tables_dir)
    editors = tl.editor_names(inp.titles(), user_list)
    landing = inp.landing(["page_id", "page_title", "rev_id", "iso_ts", "user_name",
                           "raw_user_id", "size", "ns", "comment"])
    return hist.user_contributions(landing, editors).select(
        "editor", "page_id", "page_title", "rev_id", "iso_ts", "raw_user_id", "size", "ns",
        "comment")


def export_frame(inp: Inputs, seeds: DataFrame, exclusions: DataFrame | None, depth: int,
                 salt: str = "") -> DataFrame:
    """Cleaned revisions of each category seed's articles, with the editor kind kept."""
    members = inp.members()
    articles = cat.category_articles(members, seeds.select("seed"), depth, exclusions)
    rows = inp.cleaned(["page_id", "page_title"], salt)
    return articles.select("seed", "page_id").join(rows, "page_id")


def category_revision_export(spark: SparkSession, tables_dir: str,
                             seed_list: str = "categories", depth: int = DEFAULT_DEPTH,
                             salt: str = "") -> DataFrame:
    """Rows of the per-seed revision export of the listed categories."""
    inp = Inputs.of(spark, tables_dir)
    frame = export_frame(inp, inp.seeds(seed_list), inp.exclusions(seed_list), depth, salt)
    return frame.select(*EXPORT_COLUMNS)


def category_depth_export(spark: SparkSession, tables_dir: str, seed_list: str = "batch",
                          depths: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """Per category seed and per requested depth, its articles' revisions (pooled ids).

    One traversal at the largest depth serves all depths: the closure at depth
    ``d`` is the set of categories first reached at ``d`` or less, so each
    article is repeated for the requested depths not below its own.
    """
    inp = Inputs.of(spark, tables_dir)
    wanted = sorted({int(d) for d in depths if int(d) >= 0})
    if not wanted:
        wanted_max = -1
    else:
        wanted_max = wanted[-1]
    members = inp.members()
    articles = cat.category_articles(members, inp.seeds(seed_list).select("seed"), wanted_max,
                                     None)
    per_depth = articles.select(
        "seed", "page_id",
        F.explode(F.filter(F.array(*[F.lit(d) for d in wanted] or [F.lit(None).cast("int")]),
                           lambda d: d >= F.col("min_depth"))).alias("depth"))
    rows = land.resolve_editors_pooled(inp.landing(
        ["page_id", "page_title", "rev_id", "iso_ts", "user_name", "raw_user_id", "is_anon",
         "is_hidden", "size"]))
    return per_depth.join(rows, "page_id").select(
        "seed", F.col("depth").cast("int").alias("depth"), "page_id", "user_id", "page_title",
        "user_name", "iso_ts", "rev_id", F.coalesce("size", F.lit(0).cast("bigint")).alias("size"))


def title_history_export(spark: SparkSession, tables_dir: str, title: str | None = None,
                         depth: int = 1, exclusions: Sequence[str] = ()) -> DataFrame:
    """Full history of one title (a category to ``depth`` or one article), pooled ids.

    Without ``title`` the first line of the ``categories`` list is used.
    """
    inp = Inputs.of(spark, tables_dir)
    if title is None:
        listed = (inp.tables.title_lists.where(F.col("list_name") == "categories")
                     .where(F.length(strip_space(F.col("value"))) > 0))
        lines = listed.agg(F.min_by("value", "line_no").alias("value")).select(
            F.lit("title").alias("list_name"), "value")
    else:
        lines = spark.createDataFrame([("title", title)], "list_name string, value string")
    wanted = tl.prepare_titles(lines).select(F.col("title").alias("seed"), "kind")
    excl = None
    if exclusions:
        excl = tl.prepare_titles(spark.createDataFrame(
            [("exclusions", x) for x in exclusions], "list_name string, value string")
        ).select("title")
    landing = inp.landing(["page_id", "page_title", "rev_id", "iso_ts", "user_name",
                           "raw_user_id", "is_anon", "is_hidden", "size"])
    known_pages = (inp.tables.wiki_pages.select("page_id", "page_title")
                      .unionByName(landing.select("page_id", "page_title")))
    selection = hist.selected_pages(inp.members(), wanted, known_pages, depth, excl)
    rows = land.resolve_editors_pooled(landing)
    return (rows.join(selection.select("page_id").distinct(), "page_id", "left_semi")
                .select("page_id", "user_id", "page_title", "user_name",
                        F.col("iso_ts").alias("timestamp"), "rev_id",
                        F.coalesce("size", F.lit(0).cast("bigint")).alias("size")))


def contribution_frame(inp: Inputs, user_list: str = "users", salt: str = "") -> DataFrame:
    """Cleaned contributions of the listed editors, editor kind kept."""
    editors = tl.editor_names(inp.titles(), user_list)
    contribs = land.contribution_landing(inp.tables.contributions)
    matched = hist.user_contributions(contribs.withColumn("_name", F.col("user_name")),
                                      editors).withColumnRenamed("_name", "user_name")
    return land.resolve_editors(land.normalize_revisions(matched), salt)


def editor_contribution_export(spark: SparkSession, tables_dir: str, user_list: str = "users",
                               salt: str = "") -> DataFrame:
    """Rows of the per-editor contribution export."""
    rows = contribution_frame(Inputs.of(spark, tables_dir), user_list, salt)
    return rows.select("editor", "page_id", "user_id", "page_title", "user_name", "ts", "rev_id",
                       "size", "ns", F.coalesce("comment", F.lit("")).alias("comment"))


def cohort_frame(inp: Inputs, start: int, end: int, cutoff: int, depth: int) -> DataFrame:
    """Cleaned revisions of each cohort category, labelled by topic, year and era."""
    members = inp.members()
    cohorts = cat.category_cohorts(inp.tables.category_templates, members, start, end, cutoff)
    lines = cohorts.select(F.lit("categories").alias("list_name"),
                           F.col("category").alias("value"), "topic", "year", "era")
    labelled = tl.prepare_titles(lines, keep=("topic", "year", "era"))
    seeds = labelled.select(F.col("title").alias("seed")).distinct()
    frame = export_frame(inp, seeds, None, depth)
    return labelled.join(frame, labelled["title"] == frame["seed"]).select(
        "topic", "year", "era", F.col("title").alias("category"), "page_id", "user_id",
        "user_name", "editor_kind", "ts", "rev_id")


def cohort_revision_export(spark: SparkSession, tables_dir: str, start: int = 1990,
                           end: int = 2010, cutoff: int = 2000, depth: int = 1) -> DataFrame:
    """Revisions of the topic-by-year cohort categories, labelled by cohort."""
    frame = cohort_frame(Inputs.of(spark, tables_dir), start, end, cutoff, depth)
    return frame.select("topic", "year", "era", "category", "page_id", "user_id", "user_name",
                        "ts", "rev_id")


def cohort_activity(spark: SparkSession, tables_dir: str, start: int = 1990, end: int = 2010,
                    cutoff: int = 2000, depth: int = 1) -> DataFrame:
    """Size and activity of every cohort, zero for cohorts without revisions."""
    inp = Inputs.of(spark, tables_dir)
    frame = cohort_frame(inp, start, end, cutoff, depth)
    stats = frame.groupBy("topic", "year").agg(
        F.count_distinct("page_id").alias("n_articles"),
        F.count_distinct("rev_id").alias("n_revisions"),
        F.count_distinct(editor_key(F.col("editor_kind"), F.col("user_id"), F.col("user_name")))
         .alias("n_editors"))
    cohorts = cat.category_cohorts(inp.tables.category_templates, inp.members(), start, end,
                                   cutoff)
    zero = F.lit(0).cast("bigint")
    return cohorts.join(stats, ["topic", "year"], "left").select(
        "topic", "year", "era", "in_graph",
        F.coalesce("n_articles", zero).alias("n_articles"),
        F.coalesce("n_revisions", zero).alias("n_revisions"),
        F.coalesce("n_editors", zero).alias("n_editors"))


def most_edited_articles(spark: SparkSession, tables_dir: str, k: int = 10,
                         seed_list: str = "mixed", depth: int = DEFAULT_DEPTH) -> DataFrame:
    """The ``k`` most revised pages of each seed's history."""
    inp = Inputs.of(spark, tables_dir)
    rows = _history(inp, seed_list, depth, columns=("page_id", "page_title", "rev_id"))
    per_page = rows.groupBy("seed", "page_id").agg(
        F.count_distinct("rev_id").alias("n_revisions"),
        F.max_by("page_title", "rev_id").alias("page_title"))
    ranked = top_k_per_group(per_page, ["seed"], [F.col("n_revisions").desc(), F.col("page_id")],
                             k, tiebreak="page_id")
    return ranked.select("seed", "rank", "page_id", "page_title", "n_revisions")


def editor_kind_shares(spark: SparkSession, tables_dir: str, seed_list: str = "mixed",
                       depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Per seed, the share of revisions made by each editor kind."""
    inp = Inputs.of(spark, tables_dir)
    rows = _history(inp, seed_list, depth, columns=("page_id", "page_title", "rev_id",
                                                    "user_name", "raw_user_id", "is_anon",
                                                    "is_hidden"))
    kinds = land.resolve_editors(rows)
    counts = kinds.groupBy("seed", "editor_kind").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("seed"))
    return counts.select("seed", "editor_kind", "n", (F.col("n") / total).alias("share"))


def monthly_edit_activity(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                          depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Per seed and UTC month: revisions, distinct editors and newly edited pages."""
    inp = Inputs.of(spark, tables_dir)
    frame = export_frame(inp, inp.seeds(seed_list), inp.exclusions(seed_list), depth)
    timed = frame.where(F.col("ts").isNotNull()).withColumn("month", utc_month(F.col("ts")))
    first = (timed.groupBy("seed", "page_id").agg(F.min("ts").alias("_first"))
                  .groupBy("seed", utc_month(F.col("_first")).alias("month"))
                  .agg(F.count(F.lit(1)).alias("n_new_pages")))
    stats = timed.groupBy("seed", "month").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_distinct(editor_key(F.col("editor_kind"), F.col("user_id"), F.col("user_name")))
         .alias("n_editors"))
    return stats.join(first, ["seed", "month"], "left").select(
        "seed", "month", "n_revisions", "n_editors",
        F.coalesce("n_new_pages", F.lit(0).cast("bigint")).alias("n_new_pages"))


def editor_namespace_counts(spark: SparkSession, tables_dir: str, user_list: str = "users"
                            ) -> DataFrame:
    """Per watched editor and namespace: edits, pages and first and last time."""
    rows = contribution_frame(Inputs.of(spark, tables_dir), user_list)
    return rows.groupBy("editor", "ns").agg(
        F.count_distinct("rev_id").alias("n_edits"), F.count_distinct("page_id").alias("n_pages"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
