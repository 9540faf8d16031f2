"""Summaries of cleaned revision histories: per page, per editor cohort, approximate sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgraph.functions.editors import editor_key
from revgraph.functions.timestamps import utc_month

ANON_KINDS = ("ipv4", "masked_ip", "other_anon", "conversion")
# log2 of the HLL sketch buckets: a relative standard error near 0.8%.
SKETCH_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def editor_identity():
    """One editor: kind plus id, other_anon editors told apart by name.

    A struct, so an editor whose id is unknown still counts as one editor.
    """
    return F.struct(F.col("editor_kind"),
                    editor_key(F.col("editor_kind"), F.col("user_id"), F.col("user_name")))


def page_history_stats(revisions: DataFrame) -> DataFrame:
    """One row per page: revisions, editors, anonymous and hidden edits, time and size range.

    ``revisions`` are normalised and resolved (``ts``, ``size`` with 0 for
    null, ``editor_kind``, ``user_id``, ``user_name``).
    """
    return revisions.groupBy("page_id").agg(
        F.max_by("page_title", "rev_id").alias("page_title"),
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_distinct(editor_identity()).alias("n_editors"),
        F.count_if(F.col("editor_kind").isin(*ANON_KINDS)).alias("n_anon"),
        F.count_if(F.col("editor_kind") == "hidden").alias("n_hidden"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("size").alias("min_size"), F.max("size").alias("max_size"))


def newcomer_months(revisions: DataFrame, kinds=("registered", "ipv4")) -> DataFrame:
    """Per month and editor kind: editors first seen that month and editors active then."""
    rows = (revisions.where(F.col("ts").isNotNull() & F.col("editor_kind").isin(*kinds))
                     .select("editor_kind", "user_id", utc_month(F.col("ts")).alias("month")))
    active = rows.distinct()
    firsts = (active.groupBy("editor_kind", "user_id").agg(F.min("month").alias("month"))
                    .groupBy("month", "editor_kind").agg(F.count(F.lit(1)).alias("n_new")))
    n_active = active.groupBy("month", "editor_kind").agg(F.count(F.lit(1)).alias("n_active"))
    zero = F.lit(0).cast("bigint")
    return (n_active.join(firsts, ["month", "editor_kind"], "full")
                    .select("month", "editor_kind", F.coalesce("n_new", zero).alias("n_new"),
                            F.coalesce("n_active", zero).alias("n_active")))


def approx_size_quantiles(revisions: DataFrame) -> DataFrame:
    """Per page: exact revision count, approximate median and 90th percentile size.

    ``percentile_approx`` keeps a bounded summary per page and merges
    partial summaries, so a page holding a large share of all revisions
    needs no single task to sort it.
    """
    agg = revisions.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.percentile_approx("size", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("page_id", "n_revisions", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"))


def page_editor_sketches(revisions: DataFrame) -> DataFrame:
    """``(page_id, sketch)``: an HLL sketch of the distinct editors of each page."""
    return revisions.groupBy("page_id").agg(
        F.hll_sketch_agg(F.to_json(editor_identity()), SKETCH_LG_K).alias("sketch"))


def approx_distinct_editors(closure: DataFrame, page_members: DataFrame,
                            page_sketches: DataFrame) -> DataFrame:
    """Approximate distinct editors per closure category and per seed.

    Editors are sketched once per page; a category's sketch is the union of
    its pages' sketches and a seed's is the union of its categories'.  A
    union of sketches is a set union, so a page listed in many categories or
    reached by several paths counts each editor once, and revisions are never
    copied once per seed.  Categories without revisions report 0.
    """
    per_category = (page_members.select("category", "page_id").distinct()
                                .join(page_sketches, "page_id")
                                .groupBy("category")
                                .agg(F.hll_union_agg("sketch", True).alias("sketch")))
    scoped = closure.select("seed", "category").join(per_category, "category", "left")
    cats = scoped.select("seed", F.lit("category").alias("scope"), "category",
                         F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0).cast("bigint"))
                          .alias("approx_editors"))
    seeds = (scoped.groupBy("seed").agg(F.hll_union_agg("sketch", True).alias("sketch"))
                   .select("seed", F.lit("seed").alias("scope"), F.col("seed").alias("category"),
                           F.coalesce(F.hll_sketch_estimate("sketch"),
                                      F.lit(0).cast("bigint")).alias("approx_editors")))
    return cats.unionByName(seeds)


def value_counts(df: DataFrame, cols) -> DataFrame:
    """The distinct values of ``cols`` and how many rows hold each (nulls form a group)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def json_key_counts(records: DataFrame, col: str = "value") -> DataFrame:
    """``(key, n_records)``: how many raw JSON objects carry each top-level key.

    Read from the JSON text, because a typed struct cannot tell an absent
    key from a null value; presence flags are keys with empty values.
    """
    keys = records.select(F.explode(F.json_object_keys(F.col(col))).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"))


def editor_return_gaps(revisions: DataFrame, return_after_days: int = 30,
                       kinds=("registered", "ipv4")) -> DataFrame:
    """Per editor and page: edits, the longest pause between consecutive edits, and returns.

    A return is a pause longer than ``return_after_days``.  Only timed edits
    of identifiable editors (registered or IP, with an id) count.  Consecutive pauses are found without one
    window over a whole (page, editor) group, which a bot on a busy page
    would make huge: pauses inside a UTC day come from a window over the
    (page, editor, day) rows, and pauses across days from a window over the
    per-day first and last times, at most one row per day.
    """
    from revgraph.functions.timestamps import utc_date

    key = ["page_id", "editor_kind", "user_id"]
    rows = (revisions.where(F.col("ts").isNotNull() & F.col("editor_kind").isin(*kinds)
                            & F.col("user_id").isNotNull())
                     .select(*key, "rev_id", F.unix_micros("ts").alias("_t"),
                             utc_date(F.col("ts")).alias("_day")))
    from pyspark.sql import Window

    in_day = Window.partitionBy(*key, "_day").orderBy("_t", "rev_id")
    within = (rows.withColumn("_gap", F.col("_t") - F.lag("_t").over(in_day))
                  .groupBy(*key).agg(F.count(F.lit(1)).alias("n_edits"),
                                     F.max("_gap").alias("_within")))
    days = rows.groupBy(*key, "_day").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    across_w = Window.partitionBy(*key).orderBy("_day")
    threshold = return_after_days * 86_400 * 1_000_000
    across = (days.withColumn("_gap", F.col("_first") - F.lag("_last").over(across_w))
                  .groupBy(*key).agg(F.max("_gap").alias("_across"),
                                     F.count_if(F.col("_gap") > threshold).alias("n_returns")))
    longest = F.greatest("_within", "_across")
    return within.join(across, key).select(
        *key, "n_edits", (longest / 1_000_000).cast("bigint").alias("longest_gap_seconds"),
        "n_returns")
