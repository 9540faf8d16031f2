"""Jobs on past texts and editors' work: authorship, categories over time, sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.functions.editors import SURROGATE_KINDS
from revgraph.operators import landing as land
from revgraph.operators import page_texts as pt
from revgraph.operators import sessions as ss
from revgraph.operators.network import with_vertices
from revgraph.plans.common import Inputs
from revgraph.session import cut_lineage


def _past_texts(inp: Inputs) -> DataFrame:
    return pt.past_texts(inp.cleaned(["page_id", "content"]))


def text_authorship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who wrote what each page says today."""
    return pt.text_authorship(_past_texts(Inputs.of(spark, tables_dir)))


def category_membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each page entered and left each category, read from its past texts."""
    return pt.category_membership_history(_past_texts(Inputs.of(spark, tables_dir)))


def contribution_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched editors' contributions with the categories their pages were in at the time."""
    inp = Inputs.of(spark, tables_dir)
    edits = land.normalize_revisions(land.contribution_landing(inp.tables.contributions)).select(
        "rev_id", "page_id", "user_name", "ts")
    memberships = cut_lineage(pt.category_membership_history(_past_texts(inp)))
    return pt.topics_at_edits(edits, memberships).select(
        "rev_id", "category", "page_id", "user_name", "ts", "since_ts")


def edit_sessions(spark: SparkSession, tables_dir: str, pause: timedelta = ss.PAUSE) -> DataFrame:
    """Editors' working sessions over all landed revisions and contributions.

    Editors that stand for a single revision, or have no name, cannot be followed.
    """
    inp = Inputs.of(spark, tables_dir)
    columns = ["page_id", "rev_id", "iso_ts", "user_name", "raw_user_id", "is_anon", "is_hidden"]
    revisions = inp.landing(columns)
    others = land.contribution_landing(inp.tables.contributions).select(*columns).join(
        inp.tables.raw_revisions.select("rev_id"), "rev_id", "left_anti")
    edits = with_vertices(land.resolve_editors(land.normalize_revisions(
        revisions.unionByName(others))))
    followed = edits.where(~F.col("editor_kind").isin(*SURROGATE_KINDS)
                           & F.col("editor").isNotNull() & F.col("ts").isNotNull())
    return ss.edit_sessions(followed.select("editor", "ts", "page_id"), pause)
