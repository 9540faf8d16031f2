"""Profile jobs: per-page summaries, newcomers and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revgraph.operators import categories as cat
from revgraph.operators import profiling as prof
from revgraph.plans.common import DEFAULT_DEPTH, Inputs


def page_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per page of the landed revisions."""
    return prof.page_history_stats(Inputs.of(spark, tables_dir).cleaned(["page_id", "page_title"]))


def newcomer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editors first seen and active per month, registered and IP editors."""
    return prof.newcomer_months(Inputs.of(spark, tables_dir).cleaned([]))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile revision size per page."""
    rows = Inputs.of(spark, tables_dir).landing(["page_id", "rev_id", "size"])
    return prof.approx_size_quantiles(rows.fillna(0, subset=["size"]))


def approx_distinct_editors(spark: SparkSession, tables_dir: str, seed_list: str = "categories",
                            depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Approximate distinct editors per closure category and per seed."""
    inp = Inputs.of(spark, tables_dir)
    members, seeds, excl = inp.members(), inp.seeds(seed_list), inp.exclusions(seed_list)
    closure = cat.category_closure(members, seeds, depth, excl)
    pages = cat.page_members(cat.exclusion_filter(members, excl))
    sketches = prof.page_editor_sketches(inp.cleaned(["page_id"]))
    return prof.approx_distinct_editors(closure, pages, sketches)


def editor_return_gaps(spark: SparkSession, tables_dir: str, return_after_days: int = 30
                       ) -> DataFrame:
    """How long identifiable editors stay away from a page before editing it again."""
    return prof.editor_return_gaps(Inputs.of(spark, tables_dir).cleaned(["page_id"]),
                                   return_after_days)
