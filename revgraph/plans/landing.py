"""Landing jobs: typed revision and contribution tables, quarantine and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revgraph.operators import landing as land
from revgraph.operators.history import ordered_history as _ordered
from revgraph.operators.profiling import value_counts
from revgraph.plans.common import Inputs


def revision_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per landed revision, replays removed."""
    return Inputs.of(spark, tables_dir).landing()


def contribution_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per landed contribution."""
    return land.contribution_landing(Inputs.of(spark, tables_dir).tables.contributions)


def revision_diff_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync-target revisions with parent, text and server diff.

    A target page without landed revisions is reported by one row with
    ``has_revisions`` false, so a caller can see it was asked for.
    """
    inp = Inputs.of(spark, tables_dir)
    cols = ["page_id", "page_title", "rev_id", "parent_id", "iso_ts", "user_name", "raw_user_id",
            "comment", "content", "diff"]
    targets = inp.tables.sync_targets.select("page_id").distinct()
    raw = inp.tables.raw_revisions.join(targets, "page_id", "left_semi")
    revs = land.revision_landing(raw, cols, key=("page_id", "rev_id"))
    return (targets.join(revs, "page_id", "left")
                   .select("page_id", F.col("rev_id").isNotNull().alias("has_revisions"),
                           *cols[1:]))


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions set aside with the reason: unreadable time or missing content."""
    return land.landing_rejects(Inputs.of(spark, tables_dir).tables.raw_revisions)


def landing_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions that landed more than once."""
    return land.landing_replays(Inputs.of(spark, tables_dir).tables.raw_revisions)


def late_landings(spark: SparkSession, tables_dir: str, lag_days: float = 30) -> DataFrame:
    """Back-filled revisions per page and landing month."""
    return land.late_landings(Inputs.of(spark, tables_dir).tables.raw_revisions, lag_days)


def revision_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed times as timestamps and epoch seconds, missing sizes as 0."""
    rows = Inputs.of(spark, tables_dir).landing(["page_id", "rev_id", "iso_ts", "size"])
    return land.normalize_revisions(rows).select("rev_id", "page_id", "iso_ts", "ts", "epoch",
                                                 "size")


def editor_resolution(spark: SparkSession, tables_dir: str, salt: str = "") -> DataFrame:
    """Editor kind and repeatable ids per revision."""
    rows = Inputs.of(spark, tables_dir).landing(["rev_id", "user_name", "raw_user_id", "is_anon",
                                              "is_hidden"])
    return land.resolve_editors(rows, salt).select("rev_id", "editor_kind", "user_id", "user_name")


def editor_resolution_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editor kind and ids per revision in the older pooled scheme."""
    rows = Inputs.of(spark, tables_dir).landing(["rev_id", "user_name", "raw_user_id", "is_anon",
                                              "is_hidden"])
    return land.resolve_editors_pooled(rows).select("rev_id", "editor_kind", "user_id",
                                                    "user_name")


def store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed revisions projected to the store schema."""
    rows = Inputs.of(spark, tables_dir).landing(["page_id", "page_title", "rev_id", "parent_id",
                                              "iso_ts", "user_name", "raw_user_id", "comment",
                                              "diff"])
    return land.to_store_rows(rows)


def ordered_history(spark: SparkSession, tables_dir: str, by: str = "page") -> DataFrame:
    """Per-page (or per-editor) sequence numbers of revisions in time order."""
    rows = Inputs.of(spark, tables_dir).cleaned(["page_id"])
    return _ordered(rows, by)


def field_presence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed records carry each field."""
    return land.field_presence_counts(Inputs.of(spark, tables_dir).tables.raw_revisions)


def editor_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned editors with their revision counts."""
    rows = Inputs.of(spark, tables_dir).cleaned([])
    return value_counts(rows, ["editor_kind", "user_id", "user_name"])


COMPARED_FIELDS = ("page_id", "page_title", "iso_ts", "user_name", "raw_user_id", "size", "ns",
                   "comment")


def contribution_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions in both landings whose recorded fields disagree, with the field names."""
    inp = Inputs.of(spark, tables_dir)
    contribs = land.contribution_landing(inp.tables.contributions).select(
        "rev_id", *[F.col(c).alias(f"c_{c}") for c in COMPARED_FIELDS])
    revs = inp.landing(["rev_id", *COMPARED_FIELDS])
    both = revs.join(contribs, "rev_id")
    differing = F.filter(
        F.array(*[F.when(~F.equal_null(F.col(c), F.col(f"c_{c}")), F.lit(c)) for c in
                  sorted(COMPARED_FIELDS)]),
        lambda x: x.isNotNull())
    return (both.select("rev_id", differing.alias("diff_fields"))
                .where(F.size("diff_fields") > 0))
